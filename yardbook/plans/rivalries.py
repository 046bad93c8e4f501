"""Head-to-head records for players who often play the same tournaments.

A self-join on tournament would produce a row count quadratic in the field size. Instead, players
with similar schedules are assigned to fixed-size *groups* (the ``squad`` column). A group's scores
in one tournament form a *score batch*. Each task takes the batches from the tournaments two groups
share, aggregates them in a small matrix, and returns only the player pairs with enough meetings.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from yardbook.catalog import job
from yardbook.functions.measures import settled
from yardbook.operators.joins import lookup_join
from yardbook.operators.ordering import with_row_numbers
from yardbook.plans.cleaning import clean_results
from yardbook.rules import RESULT_KEY
from yardbook.session import task_rows
from yardbook.workspace import checkpoint, checkpoint_with_metrics

PLAYER_GROUP_SIZE = 256

_GROUP_COLUMNS = ("squad_a", "squad_b")
_PLAYER_COLUMNS = ("player_a", "player_b")
_COUNT_COLUMNS = ("meetings", "a_better", "b_better")
_HEAD_TO_HEAD_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _PLAYER_COLUMNS + _COUNT_COLUMNS), "margin double"]
)


def compute_head_to_head(
    cleaned_df: DataFrame, min_meetings: int, squad_size: int = PLAYER_GROUP_SIZE
) -> DataFrame:
    """Compute exact head-to-head records for player pairs with at least ``min_meetings`` meetings.

    A meeting is a tournament in which both players have SG data.
    """
    scores_df = checkpoint(cleaned_df.select(*RESULT_KEY, "sg_total").dropna())
    batches_df = _build_score_batches(scores_df, min_meetings, squad_size)
    pairs_per_task = max(task_rows(cleaned_df.sparkSession) // squad_size, 1)
    batch_pairs_df, is_salted = _find_candidate_batch_pairs(
        batches_df, min_meetings, pairs_per_task
    )
    stats_df = _aggregate_batch_pairs(batch_pairs_df, min_meetings)
    if is_salted:
        sums = (F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "margin"))
        stats_df = (
            stats_df.groupBy(*_PLAYER_COLUMNS)
            .agg(*sums)
            .filter(col("meetings") >= min_meetings)
        )
    return stats_df.select(
        *_PLAYER_COLUMNS,
        *_COUNT_COLUMNS,
        (col("meetings") - col("a_better") - col("b_better")).alias("draws"),
        settled(col("margin") / col("meetings")).alias("avg_margin"),
    )


@job
def head_to_head(
    spark: SparkSession, data_dir: str, min_meetings: int = 10
) -> DataFrame:
    """Compare pairs of players across the tournaments in which both have SG data."""
    return compute_head_to_head(clean_results(spark, data_dir), min_meetings)


def pair_score_batches(batches_df: DataFrame, pairs_per_task: int) -> DataFrame:
    """Return every unordered pair of score batches within a tournament, including self-pairs.

    Each tournament's batches are hashed into blocks, and each block pair gets its own join key.
    This spreads large tournaments across tasks to avoid skew, whatever their size or number.
    """
    num_blocks = ceil(count("*") / math.isqrt(pairs_per_task)).alias("blocks")
    block_counts_df = (
        batches_df.groupBy("tournament_id").agg(num_blocks).filter("blocks > 1")
    )
    with_blocks_df = lookup_join(
        batches_df, block_counts_df, ["tournament_id"], "left"
    ).fillna(1, "blocks")

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return _with_side_suffix(with_blocks_df, side).withColumns(
            {
                f"block_{side}": pmod(xxhash64(f"squad_{side}"), col("blocks")),
                f"block_{other_side}": explode(sequence(lit(0), col("blocks") - 1)),
            }
        )

    block_keys = ["blocks", "block_a", "block_b"]
    joined_df = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["tournament_id", *block_keys]
    )
    return joined_df.filter(col("squad_a") <= col("squad_b")).drop(*block_keys)


def _build_score_batches(
    scores_df: DataFrame, min_meetings: int, squad_size: int
) -> DataFrame:
    """Build one row per tournament and player group. Group assignment only affects performance."""
    candidates_df = (
        scores_df.groupBy("player_id")
        .agg(count("*").alias("starts"), F.min("tournament_id").alias("debut"))
        .filter(col("starts") >= min_meetings)
    )
    numbered_df = with_row_numbers(candidates_df, ["debut", "player_id"], "seat")
    player_groups_df = numbered_df.select(
        "player_id", expr(f"seat div {squad_size}").alias("squad")
    )
    return checkpoint(
        lookup_join(scores_df, player_groups_df, ["player_id"])
        .groupBy("tournament_id", "squad")
        .agg(collect_list(struct("player_id", "sg_total")).alias("card"))
        .select("tournament_id", "squad", "card.player_id", "card.sg_total")
    )


def _find_candidate_batch_pairs(
    batches_df: DataFrame, min_meetings: int, pairs_per_task: int
) -> tuple[DataFrame, bool]:
    """Return per-tournament batch pairs for group pairs that may contain a qualifying player pair.

    Players who meet n times must meet at least once outside the n - 1 largest tournaments. Those
    are therefore skipped when generating candidates and joined only to group pairs found elsewhere.
    Group pairs with many shared tournaments are salted; the returned flag is True if any were.
    """
    tournament_sizes_df = (
        batches_df.groupBy("tournament_id")
        .count()
        .orderBy(desc("count"), "tournament_id")
    )
    largest_ids_df = broadcast(
        checkpoint(tournament_sizes_df.limit(max(min_meetings - 1, 0)))
    )
    largest_df = batches_df.join(largest_ids_df, "tournament_id", "left_semi")
    remaining_df = batches_df.join(largest_ids_df, "tournament_id", "left_anti")

    pairs_df = pair_score_batches(remaining_df, pairs_per_task)
    num_salts = ceil(count("*") / pairs_per_task).alias("parts")
    is_skewed = col("parts") > 1
    group_pairs_df, metrics = checkpoint_with_metrics(
        pairs_df.groupBy(*_GROUP_COLUMNS).agg(num_salts), long=count_if(is_skewed)
    )
    side_a_df = lookup_join(
        group_pairs_df.drop("parts"), _with_side_suffix(largest_df, "a"), ["squad_a"]
    )
    largest_pairs_df = lookup_join(
        side_a_df, _with_side_suffix(largest_df, "b"), ["tournament_id", "squad_b"]
    )

    candidates_df = (
        lookup_join(
            pairs_df.unionByName(largest_pairs_df),
            group_pairs_df.filter(is_skewed),
            _GROUP_COLUMNS,
            "left",
        )
        .fillna(1, "parts")
        .withColumn("part", pmod(xxhash64("tournament_id"), col("parts")))
    )
    return candidates_df, metrics["long"] > 0


def _with_side_suffix(batches_df: DataFrame, side: str) -> DataFrame:
    renames = {"squad": "squad", "player_id": "players", "sg_total": "scores"}
    return batches_df.withColumnsRenamed(
        {old: f"{new}_{side}" for old, new in renames.items()}
    )


def _aggregate_batch_pairs(batch_pairs_df: DataFrame, min_meetings: int) -> DataFrame:
    def build_score_matrix(
        batches: pa.Table, side: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a group's player ids and player-by-tournament score matrix (NaN if absent)."""
        players = batches[f"players_{side}"].combine_chunks()
        scores = batches[f"scores_{side}"].combine_chunks()
        player_ids, row_indices = np.unique(players.flatten(), return_inverse=True)
        matrix = np.full((len(player_ids), len(batches)), np.nan)
        matrix[
            row_indices, np.repeat(np.arange(len(batches)), players.value_lengths())
        ] = scores.flatten()
        return player_ids, matrix

    def aggregate_group_pair(batches: pa.Table) -> pa.Table:
        (ids_a, scores_a), (ids_b, scores_b) = build_score_matrix(
            batches, "a"
        ), build_score_matrix(batches, "b")
        played_a = ~np.isnan(scores_a)
        played_b = ~np.isnan(scores_b)
        meetings = (played_a.astype(float) @ played_b.astype(float).T).astype(np.int64)

        # Counts for a salted group pair are partial, so min_meetings cannot be applied yet.
        pair_mask = meetings >= (
            max(min_meetings, 1) if batches["parts"][0].as_py() == 1 else 1
        )
        if batches["squad_a"][0] == batches["squad_b"][0]:
            pair_mask = np.triu(pair_mask, 1)

        wins, losses = np.zeros((2, *pair_mask.shape), dtype=np.int64)
        margin = np.zeros(pair_mask.shape)
        for row_idx in np.flatnonzero(pair_mask.any(axis=1)):
            opponent_mask = pair_mask[row_idx]
            played_mask = played_a[row_idx]
            sg_diff = (
                scores_a[row_idx, played_mask] - scores_b[:, played_mask][opponent_mask]
            )
            wins[row_idx, opponent_mask], losses[row_idx, opponent_mask] = (
                sg_diff > 0
            ).sum(1), (sg_diff < 0).sum(1)
            margin[row_idx, opponent_mask] = np.nansum(sg_diff, axis=1)

        a, b = np.nonzero(pair_mask)
        a, b = ids_a[a], ids_b[b]
        return pa.table(
            {
                "player_a": np.minimum(a, b),
                "player_b": np.maximum(a, b),
                "meetings": meetings[pair_mask],
                "a_better": np.where(a < b, wins[pair_mask], losses[pair_mask]),
                "b_better": np.where(a < b, losses[pair_mask], wins[pair_mask]),
                "margin": np.where(a < b, margin[pair_mask], -margin[pair_mask]),
            }
        )

    return batch_pairs_df.groupBy(*_GROUP_COLUMNS, "part").applyInArrow(
        aggregate_group_pair, _HEAD_TO_HEAD_SCHEMA
    )
