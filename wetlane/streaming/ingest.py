"""Streaming ingestion of accident files and hourly weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wetlane.plans.weather_hours import filter_invalid_weather_keys, weather_hours
from wetlane.schemas import (
    ACCIDENT_COLUMNS,
    CELL_HOUR_KEY,
    MEASURES,
    string_schema,
    typed_schema,
)
from wetlane.sources.accident_files import (
    as_raw_accidents,
    list_sources,
    source_records,
)
from wetlane.sources.committed import AppendTable
from wetlane.sources.intake import FileIntake
from wetlane.streaming.job import StreamJob
from wetlane.streaming.memory import PartitionedTable, append_new_rows


def build_accident_ingest_job(
    spark: SparkSession, input_dir: str, folder: str
) -> StreamJob:
    """Append the records of each new source file in `input_dir` to a raw table exactly once.

    Spark's file source skips some file names and fails on others. A rate source is used instead, only
    to trigger micro-batches and assign batch IDs. Each batch claims the files added since the previous one.
    """
    table = AppendTable(
        spark, f"{folder}/accidents", string_schema(("file_name", *ACCIDENT_COLUMNS))
    )
    intake = FileIntake(spark, f"{folder}/files")

    def process_batch(_: DataFrame, batch_id: int) -> None:
        if (
            files := intake.claim(
                list_sources(spark, input_dir, required=False), batch_id
            )
        ) is not None:
            table.append(
                as_raw_accidents(source_records(files), keep=["file_name"]), batch_id
            )

    return StreamJob(
        spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
        process_batch,
        table.read,
        folder,
    )


def weather_hours_job(raw_weather: DataFrame, folder: str) -> StreamJob:
    """Parse and store a raw weather stream, deduplicated by cell and hour. Rows with invalid keys are quarantined."""
    spark = raw_weather.sparkSession
    hours = PartitionedTable(
        spark,
        f"{folder}/hours",
        typed_schema((*CELL_HOUR_KEY, *MEASURES)),
        F.col("fecha"),
    )
    quarantine = AppendTable(spark, f"{folder}/unplaced", raw_weather.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(filter_invalid_weather_keys(batch), batch_id)
        append_new_rows(hours, weather_hours(batch), CELL_HOUR_KEY, batch_id)

    return StreamJob(raw_weather, process_batch, hours.read, folder)
