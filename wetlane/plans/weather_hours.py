"""Hourly weather, deduplicated to one row per grid cell and hour so that joins cannot duplicate accidents.

For each cell and hour, the raw row that sorts first by its ten measure strings is kept in full.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count, sums
from wetlane.functions.clock import hour_of_day
from wetlane.functions.text import all_not_null
from wetlane.operators.joins import prefilter_by_keys, salted_join
from wetlane.operators.ranking import ascending
from wetlane.operators.spread import ShufflePlan
from wetlane.plans.staging import (
    MIN_MEASURES_SQL,
    parse_measures,
    plan_weather_shuffle,
    with_weather_keys,
)
from wetlane.schemas import CELL_HOUR_KEY, MEASURES
from wetlane.sources.warehouse import Warehouse
from wetlane.sources.workspace import materialize

# Shuffling and sorting in this key order leaves rows sorted by date, which enables data skipping once stored.
_DATE_FIRST_KEYS = ("fecha", "lat_r", "lon_r", "hora")


def deduplicate_weather_hours(
    keyed_df: DataFrame, shuffle_plan: ShufflePlan, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Deduplicate `with_weather_keys` output using its `plan_weather_shuffle` result, and parse `measures`."""
    # Later measures only break ties between rows that agree on the requested ones, so they are never read.
    sort_cols = MEASURES[: max(map(MEASURES.index, measures)) + 1]
    valid_df = keyed_df.where(all_not_null(*CELL_HOUR_KEY)).select(
        *CELL_HOUR_KEY, *sort_cols
    )
    deduplicated_df = shuffle_plan.first(
        valid_df, _DATE_FIRST_KEYS, ascending(*sort_cols), gather=True
    )
    return deduplicated_df.select(*CELL_HOUR_KEY, *parse_measures(measures))


def weather_hours(
    raw: DataFrame, measures: Sequence[str] = MEASURES, keys_df: DataFrame | None = None
) -> DataFrame:
    """Return one weather row per grid cell and hour, with typed `measures`.

    `keys_df` holds a subset of the cell, date and hour columns. Hours that match none of its rows may
    be dropped, which saves most of the work because few stored hours have an accident.
    """
    keyed_df = with_weather_keys(raw)
    filtered_df = (
        keyed_df
        if keys_df is None
        else prefilter_by_keys(keyed_df, keys_df, keys_df.columns)
    )
    return deduplicate_weather_hours(filtered_df, plan_weather_shuffle(raw), measures)


def with_accident_hour(accidents: DataFrame) -> DataFrame:
    """Add `fecha` and `hora`, which together with the grid cell form the weather join key."""
    return accidents.withColumns(
        {"fecha": F.col("data_inversa"), "hora": hour_of_day()}
    )


def count_accidents_by_cell_hour(accidents: DataFrame) -> DataFrame:
    """Count typed accidents per grid cell and hour, and materialize the result.

    The counts are used both to prefilter the weather and to detect hot keys.
    """
    return materialize(with_accident_hour(accidents).groupBy(*CELL_HOUR_KEY).count())


def join_weather_hours(
    accidents: DataFrame, hourly_df: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Left-join typed accidents to hourly weather and add a `has_weather` flag. Null keys never match.

    Pass `counts` to reuse the result of `count_accidents_by_cell_hour(accidents)`.
    """
    flagged_df = hourly_df.where(all_not_null(*CELL_HOUR_KEY)).withColumn(
        "has_weather", F.lit(True)
    )
    return salted_join(
        with_accident_hour(accidents), flagged_df, CELL_HOUR_KEY, counts=counts
    ).fillna({"has_weather": False})


def with_weather(
    accidents: DataFrame, raw_weather: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Enrich typed accidents with hourly weather `measures` and `has_weather`, keeping one row per accident."""
    counts = count_accidents_by_cell_hour(accidents)
    return join_weather_hours(
        accidents, weather_hours(raw_weather, measures, counts.drop("count")), counts
    )


def with_accident_totals(hourly_df: DataFrame, accidents: DataFrame) -> DataFrame:
    """Add the count of typed `accidents` and their total `mortos` to each weather hour, or null if there are none."""
    totals_df = (
        with_accident_hour(accidents)
        .groupBy(*_DATE_FIRST_KEYS)
        .agg(row_count(), *sums("mortos"))
    )
    # A shuffle hash join on the small accident side avoids sorting the much larger weather side.
    return hourly_df.join(
        totals_df.hint("shuffle_hash"), list(_DATE_FIRST_KEYS), "left"
    )


def filter_invalid_weather_keys(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose location or timestamp is missing or invalid."""
    return (
        with_weather_keys(raw).where(~all_not_null(*CELL_HOUR_KEY)).select(*raw.columns)
    )


def deduplicate_weather_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate weather by cell and hour, adding the raw row count `n_rows` and the distinct count `n_versions`."""
    valid_df = with_weather_keys(raw).where(all_not_null(*CELL_HOUR_KEY))
    hourly_df = plan_weather_shuffle(raw).reduce(
        valid_df, _DATE_FIRST_KEYS, _count_with_aggregates, dealt=_count_with_window
    )
    return hourly_df.select(*CELL_HOUR_KEY, *parse_measures(), "n_rows", "n_versions")


def _count_with_aggregates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate and count with a two-stage aggregation, so no task receives all rows or versions of an hour."""
    versions_df = rows.groupBy(*keys, *MEASURES).agg(row_count("n_rows"))
    hourly_df = versions_df.groupBy(*keys).agg(
        F.expr(f"{MIN_MEASURES_SQL} AS kept"), *sums("n_rows"), row_count("n_versions")
    )
    return hourly_df.select("*", "kept.*").select(
        *keys, *MEASURES, "n_rows", "n_versions"
    )


def _count_with_window(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate and count with one descending sort: keep the last row, whose row number and rank are the counts."""
    desc_window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_first, MEASURES))
    ranked_df = rows.select(
        *keys,
        *MEASURES,
        F.row_number().over(desc_window).cast("bigint").alias("n_rows"),
        F.dense_rank().over(desc_window).cast("bigint").alias("n_versions"),
        F.lead("hora").over(desc_window).isNull().alias("_last"),
    )
    return ranked_df.where("_last").drop("_last")


def compact_weather(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write deduplicated weather with counts, quarantine rows with invalid keys, and return the stored hourly table."""
    warehouse.replace("staging", "clima_unplaced", filter_invalid_weather_keys(raw))
    return warehouse.replace(
        "staging", "clima_hours", deduplicate_weather_with_counts(raw)
    )
