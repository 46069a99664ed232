"""Train and apply the models on a dataset directory. Predictive models log their metrics on the holdout period."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wetlane.models import conditions, forecast, odds, plausibility, regimes, severity
from wetlane.plans.staging import (
    TYPED_ACCIDENT_COLUMNS,
    stage_accidents,
    parse_accidents,
)
from wetlane.plans.weather_hours import weather_hours, with_weather
from wetlane.schemas import CELL_KEY, CELL_HOUR_KEY, MEASURES
from wetlane.sources.dataset import read_raw_accidents, read_raw_weather
from wetlane.sources.workspace import materialize, new_scratch_path, write_scratch_table

CUTOFF = date(2026, 4, 1)

log = logging.getLogger(__name__)


def _load_examples(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Load staged accidents joined with weather, materialized for reuse in training, scoring and evaluation."""
    required_columns = list(
        dict.fromkeys(["data_inversa", "horario", *CELL_KEY, *columns])
    )
    accidents_df = stage_accidents(
        read_raw_accidents(spark, data_dir), required_columns
    )
    return materialize(
        with_weather(accidents_df, read_raw_weather(spark, data_dir), measures)
    )


def fatal_accident_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train and save a model on accidents before `cutoff`, then predict fatality probability from `cutoff` onward."""
    accidents_df = _load_examples(
        spark, data_dir, [*severity.ACCIDENT_INPUTS, "mortos"], severity.WEATHER_INPUTS
    )
    path = new_scratch_path(spark, "fatality_model")
    severity.train_fatality_model(accidents_df, cutoff, path)
    scores_df = severity.score_fatality(
        accidents_df.where(F.col("data_inversa") >= cutoff), path
    )
    log.info(
        "saved %s; area under the ROC curve %.3f",
        path,
        severity.area_under_roc(scores_df),
    )
    return scores_df


def injury_count_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train and save a model on accidents before `cutoff`, then predict injury counts from `cutoff` onward."""
    accidents_df = _load_examples(
        spark, data_dir, [*severity.ACCIDENT_INPUTS, "feridos"], severity.WEATHER_INPUTS
    )
    path = new_scratch_path(spark, "injury_model")
    severity.train_injury_model(accidents_df, cutoff, path)
    scores_df = severity.score_injuries(
        accidents_df.where(F.col("data_inversa") >= cutoff), path
    )
    errors = severity.evaluate_injury_model(scores_df, accidents_df, cutoff)
    log.info(
        "saved %s; mean squared error %s, of the training mean %s",
        path,
        errors.model,
        errors.baseline,
    )
    return scores_df


def impute_officer_condition(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the officer-reported condition for each accident with measured weather.

    Predictions can be used to impute missing conditions and to flag reports that disagree with them.
    """
    accidents_df = conditions.assign_split_roles(
        _load_examples(spark, data_dir, ["condicao_metereologica"]), cutoff
    )
    path = new_scratch_path(spark, "condition_model")
    conditions.train_condition_model(accidents_df, path)
    predictions_df = conditions.predict_conditions(accidents_df, path)
    log.info(
        "saved %s; accuracy on the test rows %s",
        path,
        conditions.held_out_accuracy(predictions_df),
    )
    return predictions_df


def weather_fatality_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted fatality odds ratios for four weather measures, nighttime and rural roads."""
    accidents_df = parse_accidents(read_raw_accidents(spark, data_dir))
    return odds.estimate_fatality_odds(
        with_weather(accidents_df, read_raw_weather(spark, data_dir))
    )


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hourly weather into six regimes and return the regime of each hour with no missing measures."""
    measures_df = weather_hours(
        read_raw_weather(spark, data_dir), regimes.REGIME_MEASURES
    )
    hours_df = write_scratch_table(measures_df, "weather_hours").dropna()
    if hours_df.isEmpty():
        return hours_df.select(*CELL_HOUR_KEY, F.lit(1).alias("regime"))
    return regimes.assign_regimes(
        hours_df, regimes.fit_regimes(hours_df, new_scratch_path(spark, "regimes"))
    )


def forecast_daily_accidents(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual accident counts per state for the 14 days from `cutoff`, for patrol planning."""
    forecasts_df = materialize(
        forecast.forecast_accidents(
            parse_accidents(read_raw_accidents(spark, data_dir)), cutoff
        )
    )
    log.info(
        "mean absolute error %s, of repeating the last week %s",
        *forecast.evaluate_forecasts(forecasts_df)
    )
    return forecasts_df.drop("last_week")


def flag_implausible_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reports by descending anomaly score to catch errors that rule-based checks miss."""
    return plausibility.rank_implausible(
        _load_examples(spark, data_dir, TYPED_ACCIDENT_COLUMNS)
    )
