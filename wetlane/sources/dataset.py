"""Readers for a dataset: a directory that stores each input table as a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from wetlane.schemas import (
    ACCIDENT_COLUMNS,
    UPDATE_SCHEMA,
    WEATHER_COLUMNS,
    string_schema,
)
from wetlane.sources.named_files import write_binary_files
from wetlane.sources.workspace import new_scratch_path

_FILE_BUNDLE_SCHEMA = "file_name string, modified_at timestamp_ntz, content binary"

TABLE_SCHEMAS = {
    "accidentes_raw": string_schema(ACCIDENT_COLUMNS),
    "clima_raw": string_schema(WEATHER_COLUMNS),
    "accident_updates": UPDATE_SCHEMA,
    "accident_files": _FILE_BUNDLE_SCHEMA,
    "weather_files": _FILE_BUNDLE_SCHEMA,
    "fetch_ledger": "fecha string, status string",
    "archive_days": "fecha string, latitude double, longitude double, body string",
    "service_faults": "fecha string, batch_no int, attempt int, http_status int",
    "hourly_replies": (
        "reply_id bigint, request_id bigint, attempt int, fecha string, sent_at timestamp_ntz,"
        " latitudes array<double>, longitudes array<double>, http_status int, body string"
    ),
    "lookup_replies": (
        "lookup_id bigint, case_id bigint, provider string, id string, fecha string, horario string,"
        " latitude double, longitude double, http_status int, body string"
    ),
    "dashboard_filters": (
        "filter_id bigint, uf string, date_from date, date_to date, last_n int, last_unit string, as_of date"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accidentes_raw")


def read_raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clima_raw")


def unpack_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Extract a table with one row per file into a scratch directory and return the directory's path."""
    output_dir = new_scratch_path(spark, name)
    write_binary_files(read_table(spark, data_dir, name), output_dir)
    return output_dir
