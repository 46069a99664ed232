"""Entry points that run each streaming job on a replayed dataset directory and return its persisted result."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wetlane.functions.clock import wall_clock_seconds
from wetlane.plans.weather_hours import weather_hours
from wetlane.sources.dataset import (
    TABLE_SCHEMAS,
    read_raw_weather,
    read_table,
    table_path,
)
from wetlane.sources.filesystem import make_directory
from wetlane.sources.named_files import write_binary_files
from wetlane.sources.workspace import new_scratch_path, write_scratch_table
from wetlane.streaming import bursts, enrichment, health, ingest, totals
from wetlane.streaming.job import replay_table_as_stream


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_table_as_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def _new_stream_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")


def stream_accident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw accidents from a landing directory and return them with their source file names.

    The files are delivered in three batches, oldest first, and the stream is restarted for each batch.
    """
    files = read_table(spark, data_dir, "accident_files").withColumn(
        "second", wall_clock_seconds(F.col("modified_at"))
    )
    landing_dir = new_scratch_path(spark, "deliveries")
    make_directory(spark, landing_dir)
    job = ingest.build_accident_ingest_job(spark, landing_dir, _new_stream_dir(spark))
    for lower, upper in pairwise(
        [
            float("-inf"),
            *files.approxQuantile("second", [1 / 3, 2 / 3], 0.01),
            float("inf"),
        ]
    ):
        write_binary_files(
            files.where((F.col("second") > lower) & (F.col("second") <= upper)),
            landing_dir,
        )
        job.catch_up()
    return job.result()


def stream_weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw weather and return deduplicated hourly records, taking each hour from the first batch containing it."""
    return ingest.weather_hours_job(
        _replay_table(spark, data_dir, "clima_raw"), _new_stream_dir(spark)
    ).catch_up()


def stream_enrich_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed update with its weather and its arrival delay, in seconds since the accident."""
    hourly_weather = write_scratch_table(
        weather_hours(read_raw_weather(spark, data_dir)), "weather_hours"
    )
    updates = _replay_table(spark, data_dir, "accident_updates")
    return enrichment.enriched_updates_job(
        updates, hourly_weather, _new_stream_dir(spark)
    ).catch_up()


def stream_accident_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the accident stream to the weather stream, returning one row per accident regardless of arrival time."""
    accidents = _replay_table(spark, data_dir, "accidentes_raw")
    weather = _replay_table(spark, data_dir, "clima_raw")
    return enrichment.accident_weather_job(
        accidents, weather, _new_stream_dir(spark)
    ).catch_up()


def stream_daily_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all accident reports and return the running totals per date, state and weather condition."""
    return totals.daily_totals_job(
        _replay_table(spark, data_dir, "accidentes_raw"), _new_stream_dir(spark)
    ).catch_up()


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals per state and date, counting only the latest version of each report."""
    return totals.corrected_totals_job(
        _replay_table(spark, data_dir, "accident_updates"), _new_stream_dir(spark)
    ).catch_up()


def stream_highway_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each three-hour window in which a highway had at least three accidents."""
    return totals.highway_alerts_job(
        _replay_table(spark, data_dir, "accidentes_raw"), _new_stream_dir(spark)
    ).catch_up()


def stream_accident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accident bursts: sessions of two or more accidents in a municipality, with gaps of at most one hour."""
    return bursts.bursts_job(
        _replay_table(spark, data_dir, "accidentes_raw"), _new_stream_dir(spark)
    ).catch_up()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API request counts per hour and outcome, which show when the request rate was too high."""
    return health.fetch_health_job(
        _replay_table(spark, data_dir, "hourly_replies"), _new_stream_dir(spark)
    ).catch_up()
