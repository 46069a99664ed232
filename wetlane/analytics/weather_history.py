"""Historical weather aggregations: weather code counts, daily summaries and rain spells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count, sums, sums_or_zero
from wetlane.functions.clock import (
    hour_bitmask,
    epoch_hour,
    bitmask_to_hours,
    epoch_hour_to_timestamp,
)
from wetlane.functions.weather_codes import standard_label, verbose_label
from wetlane.operators.joins import hash_sql
from wetlane.plans.weather_hours import with_accident_totals
from wetlane.schemas import CELL_KEY, CELL_DAY_KEY

DAILY_MEASURES = ("precipitation", "weather_code", "temperature_2m", "wind_gusts_10m")


def count_by_weather_code(weather: DataFrame) -> DataFrame:
    """Count typed weather rows per WMO code, with the code's standard and verbose labels."""
    return weather.groupBy("weather_code").agg(
        standard_label().alias("weather_desc"),
        verbose_label().alias("cond_desc"),
        row_count("n_hours"),
    )


def summarize_by_day(hourly_weather: DataFrame) -> DataFrame:
    """Aggregate hourly weather to one row per grid cell and day.

    `main_code` is the most frequent weather code, with ties broken by the largest code.
    Also grouping by the hash of the cell-day key reuses the partitioning from `weather_hours`, avoiding a shuffle.
    """
    # Use one fixed-size aggregate per hour. Collecting a list per day would make Spark sort all rows again.
    hourly_codes = F.array(
        *(F.expr(f"max(IF(hora = {hour}, weather_code, NULL))") for hour in range(24))
    )
    daily = hourly_weather.groupBy(
        *CELL_DAY_KEY, F.expr(hash_sql(CELL_DAY_KEY)).alias("_bundle")
    ).agg(
        bitmask_to_hours(F.bitwise_not(F.bit_or(hour_bitmask()))).alias(
            "missing_hours"
        ),
        *sums("precipitation"),
        F.expr("int(count_if(precipitation > 0)) AS wet_hours"),
        F.min("temperature_2m").alias("min_temperature"),
        F.avg("temperature_2m").alias("mean_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        F.max("wind_gusts_10m").alias("max_gust"),
        F.array_compact(hourly_codes).alias("codes"),
    )
    by_frequency = "transform(array_distinct(codes), code -> struct(-size(array_remove(codes, code)), code AS code))"
    return daily.withColumn(
        "main_code", F.expr(f"array_max({by_frequency}).code")
    ).drop("_bundle", "codes")


def find_rain_spells(hourly_weather: DataFrame, accidents: DataFrame) -> DataFrame:
    """Find runs of consecutive wet hours per grid cell (gaps and islands) and count the typed accidents in each.

    Each window partition has at most one row per hour, regardless of duplicates in the raw data.
    """
    wet_hours = with_accident_totals(
        hourly_weather.where("precipitation > 0"), accidents
    ).withColumn("hour_no", epoch_hour())
    spell_id = F.col("hour_no") - F.row_number().over(
        Window.partitionBy(*CELL_KEY).orderBy("hour_no")
    )
    spells = (
        wet_hours.withColumn("spell", spell_id)
        .groupBy(*CELL_KEY, "spell")
        .agg(
            epoch_hour_to_timestamp(F.min("hour_no")).alias("started_at"),
            F.expr("int(count(*)) AS n_hours"),
            F.sum("precipitation").alias("total_precipitation"),
            F.max("precipitation").alias("peak_precipitation"),
            *sums_or_zero("accidents"),
            F.expr("coalesce(min_by(accidents, hour_no), 0) AS first_hour_accidents"),
        )
    )
    return spells.drop("spell")
