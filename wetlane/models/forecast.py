"""Forecast daily accident counts per state."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count, sums_or_zero
from wetlane.sources.workspace import materialize

# Smoothing pseudo-count: at this many accidents, state and national weekday patterns carry equal weight.
_PRIOR_ACCIDENTS = 100
_MIN_WEIGHT = 2.0**-30


def forecast_accidents(
    accidents_df: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    half_life_weeks: float = 4,
) -> DataFrame:
    """Return a `forecast` per state and day from `start_date`, with the `actual` and `last_week` counts.

    The forecast is the national weighted median for the weekday, which is robust to holidays and reporting
    gaps, times the state's share. It uses the full history before `start_date` and no later data.
    Weights decay exponentially with a half-life of `half_life_weeks` but never reach zero.
    """
    weekday = F.pmod("day", F.lit(7)).alias("weekday")
    weight = F.greatest(
        F.pow(0.5, F.floor(-(F.col("day") + 1) / 7) / half_life_weeks),
        F.lit(_MIN_WEIGHT),
    )
    day_offset = F.datediff("data_inversa", F.lit(start_date)).alias("day")
    daily_df = materialize(
        accidents_df.groupBy("uf", day_offset).agg(row_count("actual")).dropna()
    )
    history_df = daily_df.where("day < 0")

    calendar_df = history_df.agg(
        F.explode(F.sequence(F.least(F.min("day"), F.lit(-7)), F.lit(-1))).alias("day")
    )
    national_df = (
        calendar_df.unionByName(history_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(*sums_or_zero("actual"))
    )
    frequency = (weight / _MIN_WEIGHT).cast("bigint")
    medians_df = national_df.groupBy(weekday).agg(
        F.percentile("actual", 0.5, frequency).alias("typical")
    )

    shares_df = _compute_state_shares(
        history_df.select("uf", weekday, (F.col("actual") * weight).alias("weighted"))
    )
    weekday_forecast_df = shares_df.join(medians_df, "weekday").selectExpr(
        "uf", "weekday", "typical * share AS forecast"
    )
    horizon_df = weekday_forecast_df.selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1})) AS day"
    ).where("day % 7 = weekday")
    last_week_df = history_df.where("day >= -7").select(
        "uf", weekday, F.col("actual").alias("last_week")
    )
    joined_df = (
        horizon_df.join(daily_df, ["uf", "day"], "left")
        .join(last_week_df, ["uf", "weekday"], "left")
        .fillna(0)
    )
    return joined_df.select(
        "uf",
        F.date_add(F.lit(start_date), "day").alias("fecha"),
        "actual",
        "forecast",
        "last_week",
    )


def _compute_state_shares(history_df: DataFrame) -> DataFrame:
    """Compute each state's smoothed national `share` per weekday, aggregating `weighted` to seven rows per state."""
    state_weekdays_df = (
        history_df.select("uf")
        .distinct()
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    )
    padded_df = history_df.unionByName(state_weekdays_df, allowMissingColumns=True)
    totals_df = padded_df.groupBy("uf", "weekday").agg(*sums_or_zero("weighted"))

    def sum_over(*partition_cols: str) -> Column:
        return F.sum("weighted").over(Window.partitionBy(*partition_cols))

    overall_share = sum_over("uf") / sum_over()
    weekday_factor = (F.col("weighted") + _PRIOR_ACCIDENTS) / (
        overall_share * sum_over("weekday") + _PRIOR_ACCIDENTS
    )
    return totals_df.select(
        "uf", "weekday", (overall_share * weekday_factor).alias("share")
    )


def evaluate_forecasts(forecasts_df: DataFrame) -> Row:
    """Return the mean absolute error of the `model` and of a seasonal naive `baseline` (last observed week)."""
    errors_df = forecasts_df.selectExpr(
        "avg(abs(forecast - actual)) AS model",
        "avg(abs(last_week - actual)) AS baseline",
    )
    return errors_df.first()
