"""Weather lookups for staged accidents, across neighbouring cells and surrounding hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.clock import (
    HOUR,
    epoch_hour,
    wall_clock_seconds,
    to_timestamp_ntz,
)
from wetlane.functions.grid import grid_steps
from wetlane.functions.text import all_not_null
from wetlane.operators.joins import prefilter_by_keys, salted_join
from wetlane.plans.staging import plan_weather_shuffle, with_weather_keys
from wetlane.plans.weather_hours import (
    deduplicate_weather_hours,
    weather_hours,
    with_accident_hour,
)
from wetlane.schemas import CELL_KEY, CELL_DAY_KEY, CELL_HOUR_KEY

TIME_AND_CELL_COLUMNS = ("data_inversa", "horario", *CELL_KEY)
NEAREST_MEASURES = ("precipitation", "weather_code", "temperature_2m")
INTERPOLATED_MEASURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
_AXES = ("lat", "lon")


def nearest_cell_weather(
    accidents: DataFrame,
    raw_weather: DataFrame,
    measures: Sequence[str] = NEAREST_MEASURES,
    max_steps: int = 3,
) -> DataFrame:
    """Look up weather from the nearest cell with data for the accident's hour, within `max_steps` on each axis.

    Cells are binned into square blocks as wide as the search area. Each distinct accident cell and hour
    joins to at most four blocks, so the number of candidates is bounded regardless of accident density.
    """
    block_width = 2 * max_steps + 1
    block_hour_key = ["lat_block", "lon_block", "fecha", "hora"]
    block_cols = {
        f"{axis}_block": F.floor(grid_steps(f"{axis}_r") / block_width)
        for axis in _AXES
    }

    keyed_accidents = with_accident_hour(accidents)
    search_keys = keyed_accidents.select(*CELL_HOUR_KEY).dropna().distinct()
    for axis in _AXES:
        block_bounds = (
            F.floor((grid_steps(f"{axis}_r") + shift) / block_width)
            for shift in (-max_steps, max_steps)
        )
        search_keys = search_keys.withColumn(
            f"{axis}_block", F.explode(F.array_distinct(F.array(*block_bounds)))
        )

    filtered_weather = prefilter_by_keys(
        with_weather_keys(raw_weather).withColumns(block_cols),
        search_keys,
        block_hour_key,
    )
    # Force a sort-merge join: Spark greatly underestimates the size of the exploded keys and would broadcast them.
    hourly_weather = (
        deduplicate_weather_hours(
            filtered_weather, plan_weather_shuffle(raw_weather), measures
        )
        .withColumns(block_cols)
        .hint("merge")
    )
    candidates = search_keys.join(
        hourly_weather.withColumnsRenamed(
            {"lat_r": "weather_lat", "lon_r": "weather_lon"}
        ),
        block_hour_key,
    )
    offsets = {
        f"{axis}_steps": grid_steps(F.expr(f"abs(weather_{axis} - {axis}_r)"))
        for axis in _AXES
    }
    nearest = (
        candidates.withColumns(offsets)
        .where(F.greatest(*offsets) <= max_steps)
        .withColumn(
            "steps_squared",
            F.expr("int(lat_steps * lat_steps + lon_steps * lon_steps)"),
        )
        .groupBy(*CELL_HOUR_KEY)
        .agg(
            F.min(
                F.struct("steps_squared", "weather_lat", "weather_lon", *measures)
            ).alias("nearest")
        )
        .select(*CELL_HOUR_KEY, "nearest.*")
    )
    return salted_join(keyed_accidents, nearest, CELL_HOUR_KEY).select(
        "id_accidente", "weather_lat", "weather_lon", "steps_squared", *measures
    )


def with_nearby_readings(
    accidents: DataFrame,
    raw_weather: DataFrame,
    measures: Sequence[str],
    hours_before: int,
    hours_after: int,
) -> DataFrame:
    """Add `readings`, an array of the cell's hourly weather around the accident's hour, sorted by `hour_no`.

    Readings are collected per cell and date, including those from neighbouring dates that are within range.
    Each accident then needs one lookup instead of one per hour.
    """
    day_offsets_sql = f"sequence(int(floor((hora - {hours_after}) / 24)), int(floor((hora + {hours_before}) / 24)))"
    daily_readings = (
        weather_hours(raw_weather, measures)
        .withColumn("reading", F.struct(epoch_hour().alias("hour_no"), *measures))
        .selectExpr("*", f"explode({day_offsets_sql}) AS shift")
        .groupBy(*CELL_KEY, F.date_add("fecha", "shift").alias("fecha"))
        .agg(F.sort_array(F.collect_list("reading")).alias("readings"))
    )
    joined = salted_join(
        with_accident_hour(accidents).withColumn("hour_no", epoch_hour()),
        daily_readings,
        CELL_DAY_KEY,
    )
    in_range_sql = f"reading.hour_no >= hour_no - {hours_before} AND reading.hour_no <= hour_no + {hours_after}"
    return joined.withColumn(
        "readings", F.expr(f"filter(readings, reading -> {in_range_sql})")
    )


def interpolate_weather(
    accidents: DataFrame,
    raw_weather: DataFrame,
    measures: Sequence[str] = INTERPOLATED_MEASURES,
    max_hours: int = 3,
) -> DataFrame:
    """Linearly interpolate each measure at the accident time from the nearest readings within `max_hours` each way."""
    with_readings = with_nearby_readings(
        accidents, raw_weather, measures, max_hours, max_hours
    )
    timestamped = with_readings.select(
        "id_accidente",
        wall_clock_seconds(to_timestamp_ntz()).alias("second"),
        "readings",
    )

    def nearest_reading_sql(measure: str, comparison: str, index: int) -> str:
        offset = f"(r.hour_no * {HOUR} - second)"
        predicate = f"r.{measure} IS NOT NULL AND {offset} {comparison} AND abs({offset}) <= {max_hours * HOUR}"
        candidates = f"transform(filter(readings, r -> {predicate}), r -> struct(abs({offset}) AS gap, r.{measure} AS value))"
        return f"try_element_at({candidates}, {index})"

    def interpolation_sql(measure: str) -> str:
        before = f"{measure}_before"
        after = f"{measure}_after"
        interpolated = f"{before}.value + ({after}.value - {before}.value) * {before}.gap / ({before}.gap + {after}.gap)"
        return f"coalesce({interpolated}, {before}.value, {after}.value) AS {measure}"

    bounding_readings = timestamped.selectExpr(
        "id_accidente",
        *(
            f"{nearest_reading_sql(measure, '<= 0', -1)} AS {measure}_before"
            for measure in measures
        ),
        *(
            f"{nearest_reading_sql(measure, '> 0', 1)} AS {measure}_after"
            for measure in measures
        ),
    )
    return bounding_readings.selectExpr(
        "id_accidente", *map(interpolation_sql, measures)
    )


def with_prior_rainfall(accidents: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Compute rainfall over the 3 and 24 clock hours ending with the accident's hour, and hours since the last rain."""
    with_readings = with_nearby_readings(
        accidents.where(all_not_null(*TIME_AND_CELL_COLUMNS)),
        raw_weather,
        ["precipitation"],
        23,
        0,
    )
    readings = with_readings.selectExpr(
        "id_accidente", "hour_no AS own_hour", "inline_outer(readings)"
    )
    return (
        readings.withColumn("age", F.expr("int(own_hour - hour_no)"))
        .groupBy("id_accidente")
        .agg(
            F.expr("int(count(precipitation)) AS n_hours"),
            F.expr("sum(IF(age < 3, precipitation, NULL)) AS rain_3h"),
            F.expr("sum(precipitation) AS rain_24h"),
            F.expr("min(IF(precipitation > 0, age, NULL)) AS hours_since_rain"),
        )
    )
