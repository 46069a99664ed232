"""Staged accident table whose surrogate keys stay stable as new files are appended."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wetlane.plans.staging import next_surrogate_key, stage_accidents
from wetlane.schemas import STAGED_ACCIDENT_COLUMNS, typed_schema
from wetlane.sources.accident_files import (
    as_raw_accidents,
    list_sources,
    source_records,
)
from wetlane.sources.committed import AppendTable
from wetlane.sources.intake import FileIntake


class KeyedAccidentTable:
    """Append-only accident table. Each step claims all pending files and commits once their rows are written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._rows = AppendTable(
            spark,
            f"{folder}/rows",
            f"{typed_schema(STAGED_ACCIDENT_COLUMNS)}, is_new boolean",
        )
        self._intake = FileIntake(spark, f"{folder}/files")

    def start_from(self, raw_accidents_df: DataFrame) -> None:
        """Run the initial load, unless the table is already initialized."""
        if not self._rows.steps():
            self._rows.append(
                stage_accidents(raw_accidents_df).withColumn("is_new", F.lit(False)),
                step=0,
            )

    def append_files(self, folder: str) -> None:
        """Append unprocessed source files as one batch, assigning surrogate keys after the current maximum.

        A step interrupted after claiming its files is completed first, with exactly those files.
        """
        source_files = list_sources(self.spark, folder, required=False)
        while (
            claimed_files := self._intake.claim(
                source_files, step := self._rows.next_step()
            )
        ) is not None:
            staged_df = stage_accidents(
                as_raw_accidents(source_records(claimed_files)),
                first_key=next_surrogate_key(self.read()),
            )
            self._rows.append(staged_df.withColumn("is_new", F.lit(True)), step)

    def read(self) -> DataFrame:
        """Return the staged columns plus `is_new`, which is true for rows appended after the initial load."""
        return self._rows.read()
