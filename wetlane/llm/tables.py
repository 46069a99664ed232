"""Readers for the corpus tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wetlane.sources.dataset import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: `doc_id` and the 0/1 flags `quality` and `toxic`, for a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table: `item_id` and `text` of the test items that must be excluded from training."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
