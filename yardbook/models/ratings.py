"""Player strength ratings from pairwise comparisons (Bradley and Terry, 1952).

Each pair of players in a tournament counts as one game, in which strength a beats strength b with
probability a / (a + b). A player's games in one tournament have a total weight of 1. The
likelihood is maximised when every player's expected wins equal their observed wins.

The pairs are never materialised. Observed wins come from a player's rank in the field and expected
wins from a histogram of the field's strengths, so the cost is linear in the number of results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    exp,
    floor,
    get,
    lit,
    log,
    sequence,
    struct,
    transform,
)

from yardbook.catalog import job
from yardbook.functions.measures import logistic
from yardbook.operators.fixed_point import solve
from yardbook.operators.joins import HotKeys, find_hot_keys, lookup_join
from yardbook.operators.ranking import with_rank_bounds
from yardbook.plans.cleaning import clean_results
from yardbook.rules import RESULT_KEY
from yardbook.workspace import Scratch, checkpoint

# Histogram bins per unit of log-strength. The interpolation error is about 0.05%.
_BINS = 16

# Absolute error tolerance for log-strength, equivalent to a relative tolerance for strength.
_TOLERANCE = 0.003


def rate_players(results: DataFrame, prior_games: float = 10.0) -> DataFrame:
    """Estimate ``strength`` for every player with an SG comparison against at least one opponent.

    As a prior, each player wins half of ``prior_games`` against an opponent of strength 1. This
    fixes the scale and keeps the strengths of unbeaten players finite.
    """
    games = col("starts") + prior_games
    wins = col("wins") + prior_games / 2
    with Scratch(results.sparkSession) as scratch:
        entries = scratch.store("entries", _observed_win_shares(results))
        hot_keys = {key: find_hot_keys(entries, [key]) for key in RESULT_KEY}

        def update_ratings(players: DataFrame) -> DataFrame:
            prior_win_prob = logistic(col("value"))
            expected_total = col("expected_wins") + prior_games * prior_win_prob
            # Only the prior constrains a shift of all strengths, so its curvature bounds the error.
            prior_curvature = prior_games * prior_win_prob * (1 - prior_win_prob)
            entrants = lookup_join(
                entries,
                _with_strength_bins(players),
                ["player_id"],
                hot=hot_keys["player_id"],
            )
            entrants = scratch.store("entrants", entrants.drop("won"))
            expected_wins = _expected_wins(entrants, hot_keys["tournament_id"])
            return players.join(expected_wins, "player_id").withColumns(
                {
                    "step": _log_odds(wins, games) - _log_odds(expected_total, games),
                    "error": F.abs(wins - expected_total) / prior_curvature,
                }
            )

        initial_state = (
            entries.groupBy("player_id")
            .agg(count("*").alias("starts"), F.sum("won").alias("wins"))
            .withColumn("value", _log_odds(wins, games))
        )
        solution = solve(
            scratch.store("start", initial_state),
            update_ratings,
            lit(_TOLERANCE),
            scratch,
        )
        return checkpoint(
            solution.select("player_id", "starts", exp("value").alias("strength"))
        )


@job
def head_to_head_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player ratings that are comparable across strong and weak fields."""
    return rate_players(clean_results(spark, data_dir))


def _observed_win_shares(results: DataFrame) -> DataFrame:
    """Compute the fraction of opponents beaten for each result with SG data.

    Ties count as half a win. Results with no opponents are dropped.
    """
    scores = checkpoint(results.select(*RESULT_KEY, "sg_total").dropna())
    opponents = col("opponents")
    opponent_counts = scores.groupBy("tournament_id").agg(
        (count("*") - 1).alias("opponents")
    )
    ranked = with_rank_bounds(scores, "sg_total", ["tournament_id"])
    with_opponents = lookup_join(
        ranked, opponent_counts.filter(opponents > 0), ["tournament_id"]
    )
    wins = (col("first_place") + col("last_place")) / 2 - 1
    return with_opponents.select(*RESULT_KEY, (wins / opponents).alias("won"))


def _with_strength_bins(players: DataFrame) -> DataFrame:
    """Map each player's log-strength ``value`` to a bin index and a fractional offset."""
    position = col("value") * _BINS
    return players.select(
        "player_id",
        floor(position).alias("bin"),
        (position - floor(position)).alias("excess"),
    )


def _expected_wins(entrants: DataFrame, hot_tournament_keys: HotKeys) -> DataFrame:
    """Compute each player's expected wins by interpolating between per-bin win shares."""
    index = (col("bin") - col("first_bin")).cast("int")
    lower_share = get("share_by_bin", index)
    upper_share = get("share_by_bin", index + 1)
    return (
        lookup_join(
            entrants,
            _field_win_shares(entrants),
            ["tournament_id"],
            hot=hot_tournament_keys,
        )
        .groupBy("player_id")
        .agg(
            F.sum(lower_share + col("excess") * (upper_share - lower_share)).alias(
                "expected_wins"
            )
        )
    )


def _field_win_shares(entrants: DataFrame) -> DataFrame:
    """Compute the expected win share per tournament and strength bin, starting at ``first_bin``."""

    def compute_win_share(player_bin: Column) -> Column:
        def add_wins(acc: Column, opponents: Column) -> Column:
            # Linear binning: each opponent is split across two adjacent bins, weighted by proximity.
            log_strength_diff = (player_bin - opponents.bin) / _BINS
            lower_weight = opponents.players - opponents.excess
            upper_weight = opponents.excess
            return (
                acc
                + lower_weight * logistic(log_strength_diff)
                + upper_weight * logistic(log_strength_diff - 1 / _BINS)
            )

        # The histogram includes the entrant, so start at -0.5 to cancel the self-comparison.
        return aggregate("bins", lit(-0.5), add_wins) / (col("size") - 1)

    first_bin = array_min("bins.bin")
    last_bin = array_max("bins.bin") + 1
    bins = collect_list(struct("bin", "players", "excess")).alias("bins")
    return (
        entrants.groupBy("tournament_id", "bin")
        .agg(count("*").alias("players"), F.sum("excess").alias("excess"))
        .groupBy("tournament_id")
        .agg(bins, F.sum("players").alias("size"))
        .select(
            "tournament_id",
            first_bin.alias("first_bin"),
            transform(sequence(first_bin, last_bin), compute_win_share).alias(
                "share_by_bin"
            ),
        )
    )


def _log_odds(wins: Column, games: Column) -> Column:
    return log(wins / (games - wins))
