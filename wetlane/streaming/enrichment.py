"""Streaming jobs that enrich incoming accidents with weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.clock import seconds_between, to_timestamp_ntz
from wetlane.operators.columns import prefix_columns
from wetlane.operators.dates import distinct_dates, date_filter
from wetlane.operators.joins import prefilter_by_keys, salted_join
from wetlane.plans.mart import enrich
from wetlane.plans.staging import parse_accidents
from wetlane.plans.weather_hours import weather_hours, with_accident_hour
from wetlane.schemas import (
    CELL_KEY,
    CELL_HOUR_KEY,
    MART_WEATHER_COLUMNS,
    MATCH_FLAG,
    RAW_WEATHER_KEY,
    typed_schema,
)
from wetlane.sources.committed import AppendTable
from wetlane.sources.workspace import materialize
from wetlane.streaming.job import StreamJob
from wetlane.streaming.memory import PartitionedTable, append_new_rows

_REPORT_COLUMNS = ("id_origen", "data_inversa", "horario", "uf")
JOINED_MEASURES = ("precipitation", "weather_code", "temperature_2m")


def enriched_updates_job(
    updates: DataFrame, hours: DataFrame, folder: str
) -> StreamJob:
    """Enrich each streamed report with its arrival delay and matching weather from the static `hours` table."""
    weather_schema = typed_schema((*MART_WEATHER_COLUMNS, MATCH_FLAG))
    schema = f"update_id bigint, {typed_schema(_REPORT_COLUMNS)}, delay_seconds bigint, {weather_schema}"
    table = AppendTable(updates.sparkSession, f"{folder}/reports", schema)
    parsed = parse_accidents(
        updates, ["update_id", "received_at", *_REPORT_COLUMNS, *CELL_KEY]
    )
    reports = with_accident_hour(parsed).withColumn(
        "delay_seconds", seconds_between(to_timestamp_ntz(), F.col("received_at"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        candidate_hours = hours.where(
            date_filter("fecha", distinct_dates(batch, "fecha"))
        )
        table.append(
            enrich(batch, prefilter_by_keys(candidate_hours, batch, CELL_HOUR_KEY)),
            batch_id,
        )

    return StreamJob(reports, process_batch, table.read, folder)


def accident_weather_job(
    raw_accidents: DataFrame, raw_weather: DataFrame, folder: str
) -> StreamJob:
    """Join the accident and hourly weather streams, emitting each match exactly once regardless of arrival order.

    Each weather hour is new in exactly one batch. A batch joins its new accidents to previously stored
    hours, and all accidents so far to its new hours, so no match is duplicated. Accidents that are
    still unmatched appear in the result with null weather columns.
    """
    spark = raw_accidents.sparkSession
    accident_columns = (*_REPORT_COLUMNS, *CELL_HOUR_KEY)
    accidents = PartitionedTable(
        spark, f"{folder}/accidents", typed_schema(accident_columns), F.col("fecha")
    )
    hours = PartitionedTable(
        spark,
        f"{folder}/hours",
        typed_schema((*CELL_HOUR_KEY, *JOINED_MEASURES)),
        F.col("fecha"),
    )
    matches = AppendTable(
        spark, f"{folder}/matches", typed_schema((*accident_columns, *JOINED_MEASURES))
    )

    parsed = with_accident_hour(
        parse_accidents(raw_accidents, (*_REPORT_COLUMNS, *CELL_KEY))
    )
    readings = raw_weather.select(*RAW_WEATHER_KEY, *JOINED_MEASURES)
    combined_stream = parsed.withColumn("is_accident", F.lit(True)).unionByName(
        readings.withColumn("is_accident", F.lit(False)), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        accidents.add(
            new_accidents := materialize(
                batch.where("is_accident").select(*accident_columns)
            ),
            batch_id,
        )
        new_readings = batch.where("NOT is_accident").select(*readings.columns)
        new_hours = append_new_rows(
            hours, weather_hours(new_readings, JOINED_MEASURES), CELL_HOUR_KEY, batch_id
        )
        existing_hours = hours.read(batch_id, hours.parts_of(new_accidents))
        candidate_accidents = accidents.read(
            batch_id + 1, accidents.parts_of(new_hours)
        )
        immediate_matches = _join_weather_hours(new_accidents, existing_hours, "inner")
        matches.append(
            immediate_matches.unionByName(
                _join_weather_hours(candidate_accidents, new_hours, "inner")
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        unmatched = _join_weather_hours(
            accidents.read(), hours.read().select(*CELL_HOUR_KEY), "left_anti"
        )
        all_accidents = (
            matches.read()
            .withColumn(MATCH_FLAG, F.lit(True))
            .unionByName(
                unmatched.withColumn(MATCH_FLAG, F.lit(False)), allowMissingColumns=True
            )
        )
        output = all_accidents.select(
            *_REPORT_COLUMNS, *CELL_KEY, MATCH_FLAG, *JOINED_MEASURES
        )
        return prefix_columns(output, JOINED_MEASURES, "clima_")

    return StreamJob(combined_stream, process_batch, read_result, folder)


def _join_weather_hours(accidents: DataFrame, hours: DataFrame, how: str) -> DataFrame:
    """Join accidents to hourly weather, prefiltering `hours` before the shuffle because few match an accident."""
    return salted_join(
        accidents,
        prefilter_by_keys(hours, accidents, CELL_HOUR_KEY),
        CELL_HOUR_KEY,
        how,
    )
