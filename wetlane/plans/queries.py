"""Entry points that run the transformation layers on a dataset folder. Output goes to the shared working folder."""

from pyspark.sql import DataFrame, SparkSession
from wetlane.plans import staging
from wetlane.plans.weather_hours import compact_weather
from wetlane.sources.dataset import (
    read_raw_accidents,
    read_raw_weather,
    read_table,
    unpack_folder,
)
from wetlane.sources.workspace import new_scratch_path


def stage_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per raw accident, with a surrogate key and the grid cell used to join weather."""
    return staging.stage_accidents(read_raw_accidents(spark, data_dir))


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, labelled weather, deduplicated on the raw location and timestamp to remove refetched rows."""
    return staging.stage_weather(read_raw_weather(spark, data_dir))
