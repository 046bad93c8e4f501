"""Exact ranking over groups of any size. As with SQL ``RANK``, ties share a rank and leave gaps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from yardbook.operators.joins import lookup_join
from yardbook.operators.ordering import rows_before, with_exclusive_prefix_sums
from yardbook.operators.skew import apply_by_group_size
from yardbook.session import partitions_for, task_rows
from yardbook.workspace import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True, eq=False)
class Ranking:
    """Specification of a rank column: its name, the numeric measure and the eligible rows.

    If ``rank_missing`` is true, rows with a null measure tie for last. Otherwise they get a null
    rank, as do rows that do not satisfy ``among``. Unranked rows do not affect other ranks.
    """

    name: str
    measure: str
    highest_first: bool = True
    rank_missing: bool = True
    among: Column | None = None

    def competes(self) -> Column:
        """Return whether a row is eligible for ranking."""
        is_eligible = (
            lit(True) if self.among is None else coalesce(self.among, lit(False))
        )
        return (
            is_eligible
            if self.rank_missing
            else is_eligible & col(self.measure).isNotNull()
        )

    def score(self) -> Column:
        """Return the measure as an ascending sort key, negated if ``highest_first`` is set."""
        value = col(self.measure).cast("double")
        return -value if self.highest_first else value


def with_ranks(
    rows: DataFrame,
    rankings: Sequence[Ranking],
    group_by: Sequence[str] = (),
    narrow: bool = False,
) -> DataFrame:
    """Add an integer rank column for each ranking, within each group or over the whole table.

    The input is materialised and counted first. A small table is ranked directly with window
    functions. For a larger table, only the scores are shuffled for ranking, and each ranking of
    each group is processed separately. The task count scales with the table, which keeps per-task
    memory bounded.

    Set ``narrow`` for a table with few columns and few rankings, where shuffling full rows once is
    cheaper than joining the ranks back. Groups that fit in one task are then ranked directly.
    """
    indexed_df = rows.withColumn("_row", monotonically_increasing_id())
    checkpointed_df, metrics = checkpoint_with_metrics(indexed_df, row_count=count("*"))
    score_count = metrics["row_count"] * len(rankings)
    if score_count <= task_rows(rows.sparkSession):
        ranked_df = _rank_by_window(checkpointed_df, rankings, group_by)
    else:
        partitions = partitions_for(rows.sparkSession, score_count)
        rank_fn = _rank_whole_rows if narrow and group_by else _rank_narrow_scores
        ranked_df = rank_fn(checkpointed_df, rankings, group_by, partitions)
    return ranked_df.select(*rows.columns, *(ranking.name for ranking in rankings))


def top_ranked(
    rows: DataFrame, ranking: Ranking, group_by: Sequence[str], places: int
) -> DataFrame:
    """Return the rows of each group with a rank of at most ``places``, including ties.

    Each partition is first filtered to its local top ranks. Any row that outranks a qualifying row
    also passes this filter, so ranking the candidates is exact. Even a very large tie for first
    stays distributed across partitions.
    """
    local_window = Window.partitionBy(*group_by, "_partition").orderBy(
        ranking.score().asc_nulls_last()
    )
    candidates_df = (
        rows.filter(ranking.competes())
        .withColumn("_partition", spark_partition_id())
        .withColumn("_place", F.rank().over(local_window))
        .filter(col("_place") <= places)
        .select(*rows.columns)
    )
    return with_ranks(candidates_df, [ranking], group_by).filter(
        col(ranking.name) <= places
    )


def with_rank_bounds(
    rows: DataFrame, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's min and max rank among ties as ``first_place`` and ``last_place``.

    The mean of the two is the mid-rank used in rank statistics. Scores are ranked in ascending
    order, and nulls tie for last. ``rows`` is evaluated more than once, so its scores must not
    depend on summation order.
    """
    return apply_by_group_size(
        rows,
        group_by,
        small=lambda groups_df: _rank_bounds_by_window(groups_df, score, group_by),
        large=lambda groups_df: _rank_bounds_by_counting(groups_df, score, group_by),
    )


def _rank_by_window(
    rows: DataFrame, rankings: Sequence[Ranking], group_by: Sequence[str]
) -> DataFrame:
    def build_rank_column(ranking: Ranking) -> Column:
        is_eligible = ranking.competes()
        order_by = is_eligible.desc(), ranking.score().asc_nulls_last()
        return when(
            is_eligible, F.rank().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )

    return rows.withColumns(
        {ranking.name: build_rank_column(ranking) for ranking in rankings}
    )


def _rank_whole_rows(
    rows: DataFrame,
    rankings: Sequence[Ranking],
    group_by: Sequence[str],
    partitions: int,
) -> DataFrame:
    def rank_small_groups(groups_df: DataFrame) -> DataFrame:
        # A row is about twice as wide as a score. Hash partitioning would spread groups unevenly.
        repartitioned_df = groups_df.repartitionByRange(2 * partitions, *group_by)
        return _rank_by_window(repartitioned_df, rankings, group_by)

    def rank_large_groups(groups_df: DataFrame) -> DataFrame:
        scores_df = _unpivot_scores(groups_df, rankings, group_by)
        ranking_keys = ["_ranking", *group_by]
        return _join_ranks(
            groups_df,
            _rank_bounds_by_slice(scores_df, ranking_keys, partitions),
            rankings,
            partitions,
        )

    return apply_by_group_size(
        rows, group_by, small=rank_small_groups, large=rank_large_groups
    )


def _rank_narrow_scores(
    rows: DataFrame,
    rankings: Sequence[Ranking],
    group_by: Sequence[str],
    partitions: int,
) -> DataFrame:
    ranking_keys = ["_ranking", *group_by]

    def rank_small_groups(groups_df: DataFrame) -> DataFrame:
        scores_df = _unpivot_scores(groups_df, rankings, group_by).repartition(
            partitions, *ranking_keys
        )
        return _rank_bounds_by_window(scores_df, "_score", ranking_keys).select(
            "_row", "_ranking", "first_place"
        )

    def rank_large_groups(groups_df: DataFrame) -> DataFrame:
        return _rank_bounds_by_slice(
            _unpivot_scores(groups_df, rankings, group_by), ranking_keys, partitions
        )

    ranked_df = apply_by_group_size(
        rows, group_by, small=rank_small_groups, large=rank_large_groups
    )
    return _join_ranks(rows, ranked_df, rankings, partitions)


def _unpivot_scores(
    rows: DataFrame, rankings: Sequence[Ranking], group_by: Sequence[str]
) -> DataFrame:
    score_structs = [
        struct(
            lit(index).alias("_ranking"),
            ranking.score().alias("_score"),
            ranking.competes().alias("_competes"),
        )
        for index, ranking in enumerate(rankings)
    ]
    return rows.select("_row", *group_by, inline(array(*score_structs))).filter(
        "_competes"
    )


def _join_ranks(
    rows: DataFrame, ranked_df: DataFrame, rankings: Sequence[Ranking], partitions: int
) -> DataFrame:
    rank = col("first_place").cast("int")
    rank_columns = (
        F.max(when(col("_ranking") == index, rank)).alias(ranking.name)
        for index, ranking in enumerate(rankings)
    )
    pivoted_df = (
        ranked_df.repartition(partitions, "_row").groupBy("_row").agg(*rank_columns)
    )
    return rows.repartition(partitions, "_row").join(
        pivoted_df.hint("merge"), "_row", "left"
    )


def _rank_bounds_by_slice(
    scores_df: DataFrame, ranking_keys: Sequence[str], partitions: int
) -> DataFrame:
    """Rank within evenly sized range partitions, then offset by the row count of earlier ones."""
    slice_keys = [*ranking_keys, "_slice"]
    score_order = asc_nulls_last("_score")
    sliced_df = checkpoint(
        scores_df.repartitionByRange(partitions, *ranking_keys, score_order, "_row")
        .withColumn("_slice", spark_partition_id())
        .repartitionById(partitions, "_slice")
        .withColumn(
            "_place",
            F.rank().over(Window.partitionBy(*slice_keys).orderBy(score_order)),
        )
    )
    boundaries_df = checkpoint(
        sliced_df.groupBy(*slice_keys).agg(
            zeroifnull(
                F.sum(count("*")).over(rows_before(ranking_keys, ["_slice"]))
            ).alias("_ahead"),
            max_by("_score", "_place").alias("_score"),
            F.max("_place").alias("_place"),
        )
    )
    # A tie that spans slices takes its rank from the first slice that ends with that score.
    global_rank = col("_ahead") + col("_place")
    tie_keys = [*ranking_keys, "_score"]
    tie_ranks_df = boundaries_df.groupBy(*tie_keys).agg(
        F.min(global_rank).alias("_tie_place")
    )
    ranked_df = lookup_join(
        lookup_join(sliced_df, boundaries_df.select(*slice_keys, "_ahead"), slice_keys),
        tie_ranks_df,
        tie_keys,
        "left",
    )
    return ranked_df.select(
        "_row", "_ranking", coalesce("_tie_place", global_rank).alias("first_place")
    )


def _rank_bounds_by_window(
    rows: DataFrame, score: str, group_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(asc_nulls_last(score))
    min_rank = F.rank().over(window).cast("bigint")
    max_rank = count("*").over(window)
    return rows.withColumns({"first_place": min_rank, "last_place": max_rank})


def _rank_bounds_by_counting(
    rows: DataFrame, score: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute rank bounds from per-score counts, so that a tie of any size is sorted as one row."""
    counts_df = rows.groupBy(*group_by, score).agg(count("*").alias("_tied"))
    bounds_df = with_exclusive_prefix_sums(
        counts_df, group_by, [asc_nulls_last(score)], {"_ahead": "_tied"}
    )
    min_rank = col("_ahead") + 1
    max_rank = col("_ahead") + col("_tied")
    bounds_df = bounds_df.select(
        *group_by, score, min_rank.alias("first_place"), max_rank.alias("last_place")
    )
    return lookup_join(rows, bounds_df, [*group_by, score])
