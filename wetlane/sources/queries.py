"""Conversion and load queries over a dataset directory. Output is written to the shared working directory."""

from pyspark.sql import DataFrame, SparkSession

from wetlane.operators.columns import create_literal_df
from wetlane.sources.dataset import read_raw_accidents, read_raw_weather, unpack_folder
from wetlane.sources.workspace import new_scratch_path
