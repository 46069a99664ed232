"""Helpers for writing a stream to tables and replaying a table as a stream."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wetlane.sources.named_files import list_directory
from wetlane.sources.workspace import new_scratch_path


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its `foreachBatch` handler (`store`) and a reader for its output (`result`).

    Offsets, state and tables are all stored under `folder`. A job recreated with the same folder
    resumes from the last checkpoint without losing or duplicating input.
    """

    stream: DataFrame
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with the given trigger, such as `processingTime="1 minute"`."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self.store)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def replay_table_as_stream(
    spark: SparkSession, path: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of approximately `n_batches` micro-batches.

    Spark's file source reads whole files, so the table is first rewritten as evenly sized files.
    """
    df = spark.read.schema(schema).parquet(path)
    replay_dir = new_scratch_path(spark, "portions")
    n_files = n_batches * spark.sparkContext.defaultParallelism
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
        replay_dir
    )
    n_written = sum(name.endswith(".parquet") for name in list_directory(replay_dir))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", math.ceil(n_written / n_batches))
        .parquet(replay_dir)
    )
