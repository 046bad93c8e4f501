"""Models that impute missing strokes gained and forecast next-season form and made cuts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lead,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from yardbook.catalog import job
from yardbook.functions.measures import (
    clamp,
    is_finite,
    logistic,
    settled,
    strokes_vs_par,
)
from yardbook.models.styles import SKILL_MEANS
from yardbook.operators.joins import lookup_join
from yardbook.operators.keys import has_complete_key
from yardbook.operators.regression import fit_logistic, fit_ridge
from yardbook.plans.cleaning import clean_results
from yardbook.plans.player_seasons import is_known_player, is_regular, summarise_seasons
from yardbook.rules import EVENT_KEY, PLAYER_SEASON_KEY, RESULT_KEY
from yardbook.workspace import checkpoint

# First season excluded from training, so it can be used to evaluate the models.
HELD_OUT_SEASON = 2022

# Strokes per 18 holes, relative to par or the field, beyond which a value is a recording error.
# Outliers are clamped to this bound, so their rows stay in training without distorting the fit.
MAX_ABS_SCORE = 25.0

# Per-season exponential decay applied to a player's history.
_DECAY_FACTOR = 0.5
# Pseudo-count of average starts used to smooth a player's history.
_PRIOR_STARTS = 3.0


def estimate_sg(
    results: DataFrame,
    held_out_season: int = HELD_OUT_SEASON,
    wildest_score: float = MAX_ABS_SCORE,
) -> DataFrame:
    """Estimate ``sg_total`` where it is null, and for all results from the held-out season on.

    Strokes gained is essentially the field's score minus the player's, so those are the features.
    Training uses all earlier labelled results, with values clamped to +/- ``wildest_score``.
    """
    scores = results.filter(
        has_complete_key([*RESULT_KEY, "strokes", "hole_par"]) & (col("n_rounds") > 0)
    )
    own_score = _clamped_score_vs_par(wildest_score).alias("own_score")
    scores = checkpoint(scores.select(*RESULT_KEY, "season", "sg_total", own_score))
    field_stats = scores.groupBy(*EVENT_KEY).agg(avg("own_score").alias("field_score"))
    dataset = lookup_join(scores, field_stats, EVENT_KEY)

    is_training_season = col("season") < held_out_season
    training_set = dataset.filter(is_training_season & col("sg_total").isNotNull())
    training_set = training_set.withColumn(
        "sg_total", clamp(col("sg_total"), wildest_score)
    )
    model = fit_ridge(
        training_set, ["own_score", "field_score"], "sg_total", penalty=1.0
    )
    estimate = settled(model.score()) if model else lit(0.0)
    prediction_set = dataset.filter(~is_training_season | col("sg_total").isNull())
    return prediction_set.select(
        *RESULT_KEY, "season", "sg_total", estimate.alias("estimate")
    )


@job
def estimate_missing_sg(
    spark: SparkSession,
    data_dir: str,
    held_out_season: int = HELD_OUT_SEASON,
    wildest_score: float = MAX_ABS_SCORE,
) -> DataFrame:
    """Estimate total strokes gained from raw scores, alongside the actual value if available."""
    return estimate_sg(clean_results(spark, data_dir), held_out_season, wildest_score)


def forecast_seasons(summaries: DataFrame) -> DataFrame:
    """Forecast each regular's next-season mean SG by ridge regression on their four skill means.

    The model is trained on players who were regulars in two consecutive seasons.
    """
    regulars = summaries.filter(
        is_known_player() & is_regular() & is_finite(*SKILL_MEANS, "avg_sg_total")
    )
    player_window = Window.partitionBy("player_id").orderBy("season")
    has_next_season = lead("season").over(player_window) - col("season") == 1
    label = when(has_next_season, lead("avg_sg_total").over(player_window)).alias(
        "next_avg_sg_total"
    )
    dataset = checkpoint(regulars.select(*PLAYER_SEASON_KEY, *SKILL_MEANS, label))
    model = fit_ridge(dataset.dropna(), SKILL_MEANS, "next_avg_sg_total", penalty=1.0)
    forecast = model.score() if model else lit(None).cast("double")
    return dataset.select(
        *PLAYER_SEASON_KEY, "next_avg_sg_total", forecast.alias("forecast")
    )


@job
def next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each regular's next-season strokes gained, alongside the actual value if known."""
    return forecast_seasons(summarise_seasons(clean_results(spark, data_dir)))


def forecast_cuts(
    results: DataFrame,
    season: int = HELD_OUT_SEASON,
    wildest_score: float = MAX_ABS_SCORE,
) -> DataFrame:
    """Predict each entrant's probability of making the cut in ``season`` from earlier seasons.

    Fits a logistic regression on the player's history, the field size and the field's mean form.
    Only entry lists are used from the forecast season. Scores are clamped to
    +/- ``wildest_score``.
    """
    has_cut = (col("no_cut") == 0) & col("made_cut").isin(0, 1)
    entries = results.filter(
        has_complete_key(RESULT_KEY) & (col("season") <= season)
    ).select(
        *RESULT_KEY,
        "season",
        when(has_cut, col("made_cut")).alias("made_cut"),
        clamp(
            coalesce("sg_total", -_clamped_score_vs_par(wildest_score)), wildest_score
        ).alias("gained"),
    )
    entries = checkpoint(entries)
    entrants = checkpoint(
        lookup_join(
            entries.drop("gained"), _decayed_player_history(entries), PLAYER_SEASON_KEY
        )
    )
    field_stats = entrants.groupBy(*EVENT_KEY).agg(
        avg("form").alias("field_form"), log(count("*")).alias("field_size")
    )
    dataset = checkpoint(
        lookup_join(
            entrants.filter(col("made_cut").isNotNull()), field_stats, EVENT_KEY
        )
    )
    feature_cols = ["form", "cut_record", "field_form", "field_size"]
    model = fit_logistic(
        dataset.filter(col("season") < season), feature_cols, "made_cut", penalty=1.0
    )
    probability = settled(logistic(model.score())).alias("probability")
    return dataset.filter(col("season") == season).select(
        *RESULT_KEY, "made_cut", probability
    )


@job
def made_cut_forecast(
    spark: SparkSession,
    data_dir: str,
    season: int = HELD_OUT_SEASON,
    wildest_score: float = MAX_ABS_SCORE,
) -> DataFrame:
    """Predict each entrant's probability of making the cut, alongside the actual outcome."""
    return forecast_cuts(clean_results(spark, data_dir), season, wildest_score)


def _clamped_score_vs_par(wildest_score: float) -> Column:
    per_18_holes = when(col("n_rounds") > 0, strokes_vs_par() / col("n_rounds"))
    return clamp(per_18_holes, wildest_score)


def _decayed_player_history(entries: DataFrame) -> DataFrame:
    """Compute exponentially weighted means of earlier seasons for each player-season.

    A value of 0 means average performance or no history.
    """
    outcomes = {"form": col("gained"), "cut_record": col("made_cut") - 0.5}
    season_stats = entries.groupBy(*PLAYER_SEASON_KEY).agg(
        *(
            struct(
                "season",
                zeroifnull(F.sum(outcome)).alias("sum"),
                count(outcome).alias("count"),
            ).alias(name)
            for name, outcome in outcomes.items()
        )
    )
    player_window = Window.partitionBy("player_id").orderBy("season")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    history = season_stats.withColumns(
        {name: collect_list(name).over(history_window) for name in outcomes}
    )

    def sum_with_decay(name: str, stat: str) -> Column:
        def add_season(acc: Column, stats: Column) -> Column:
            return acc + stats[stat] * _DECAY_FACTOR ** (
                col("season") - stats["season"] - 1
            )

        return aggregate(name, lit(0.0), add_season)

    return history.withColumns(
        {
            name: sum_with_decay(name, "sum")
            / (sum_with_decay(name, "count") + _PRIOR_STARTS)
            for name in outcomes
        }
    )
