"""Incremental jobs that run on a dataset directory. Each writes its initial table to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from wetlane.maintenance.keyed_accidents import KeyedAccidentTable
from wetlane.maintenance.mart import MartTable
from wetlane.maintenance.reports import ReportTable, build_report_history
from wetlane.maintenance.weather import WeatherTable
from wetlane.plans.weather_hours import weather_hours
from wetlane.schemas import MART_WEATHER_COLUMNS
from wetlane.sources.dataset import (
    read_raw_accidents,
    read_raw_weather,
    read_table,
    unpack_folder,
)
from wetlane.sources.workspace import new_scratch_path


def upsert_accident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates and return the raw accident table, with one row per updated id and other rows unchanged."""
    table = ReportTable(spark, new_scratch_path(spark, "reports"))
    table.start_from(read_raw_accidents(spark, data_dir))
    table.upsert(read_table(spark, data_dir, "accident_updates"))
    return table.read()


def merge_weather_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refetched API responses and return the hourly weather table with each row's source `reply_id`."""
    table = WeatherTable(spark, new_scratch_path(spark, "weather_hours"))
    table.start_from(weather_hours(read_raw_weather(spark, data_dir)))
    table.merge_replies(read_table(spark, data_dir, "hourly_replies"))
    return table.read()


def append_with_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming source files and return the keyed accident table.

    Existing rows keep their surrogate keys, so downstream references stay valid.
    """
    table = KeyedAccidentTable(spark, new_scratch_path(spark, "keyed_accidents"))
    table.start_from(read_raw_accidents(spark, data_dir))
    table.append_files(unpack_folder(spark, data_dir, "accident_files"))
    return table.read().select(
        "id_accidente",
        "id_origen",
        "data_inversa",
        "horario",
        "uf",
        "municipio",
        "mortos",
        "is_new",
    )
