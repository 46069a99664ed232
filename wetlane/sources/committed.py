"""Parquet tables with atomic commits.

Each commit, or step, is a regular Spark write to a new, numbered subdirectory and becomes visible only
once Spark writes its `_SUCCESS` marker. Nothing is overwritten or deleted, so an interrupted write
leaves either the old or the new table version, never a partial one. Streaming jobs use the batch ID as
the step number and read the table as it was `before` that ID, which makes batch replays idempotent.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wetlane.operators.joins import lookup_join, salted_join, anti_join_with_prefilter
from wetlane.operators.ranking import first_per_key
from wetlane.sources.filesystem import list_committed_outputs, literal_path

# Some clusters disable the `_SUCCESS` marker by default.
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def list_committed_steps(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each committed step to its subdirectory. If a step was committed more than once, use only one attempt."""
    return {
        int(name.partition("-")[0]): f"{folder}/{name}"
        for name in list_committed_outputs(spark, folder)
    }


def write_step(
    df: DataFrame, folder: str, step: int, partition_by: Sequence[str] = ()
) -> str:
    """Write a step to a new, uniquely named subdirectory and return its path."""
    path = f"{folder}/{step:08d}-{uuid.uuid4().hex}"
    df.write.option(_SUCCESS_MARKER_CONF, True).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return path


class AppendTable:
    """An append-only table whose contents are the union of all committed steps."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark, self.folder = spark, folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def steps(self, before: int | None = None) -> dict[int, str]:
        committed_steps = list_committed_steps(self.spark, self.folder)
        return {
            step: path
            for step, path in committed_steps.items()
            if before is None or step < before
        }

    def next_step(self) -> int:
        return max(self.steps(), default=-1) + 1

    def append(self, df: DataFrame, step: int) -> None:
        write_step(df.selectExpr(*self.schema.names), self.folder, step)

    def read(self, before: int | None = None) -> DataFrame:
        return self.scan(*self.steps(before).values())

    def read_step(self, step: int) -> DataFrame:
        return self.scan(self.steps()[step])

    def scan(self, *paths: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*map(literal_path, paths))
        return df if paths else df.where("false")


class KeyedTable:
    """A merge-on-read table in which an upserted row replaces all earlier rows with the same `keys`.

    A merge writes only a delta, so its cost does not grow with the table. Readers apply the deltas to
    the latest snapshot, and a new snapshot is written every `compact_after` merges. A merged row that
    fails the SQL predicate `live` is a tombstone that deletes its key. Set `hot_keys` to use a salted
    join if the initial rows may contain duplicate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        live: str = "true",
        compact_after: int = 16,
        hot_keys: bool = False,
    ):
        self.copies = AppendTable(spark, f"{folder}/copies", schema)
        self.merges = AppendTable(spark, f"{folder}/merges", self.copies.schema)
        self.keys = keys
        self.live = live
        self.compact_after = compact_after
        self._join = salted_join if hot_keys else lookup_join

    def next_step(self) -> int:
        return max(self.copies.next_step(), self.merges.next_step())

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with `df`, which may have duplicate keys. Missing columns are set to null."""
        self.copies.append(df.to(self.copies.schema), self.next_step())

    def merge(self, df: DataFrame, step: int | None = None) -> None:
        """Upsert `df`, which must have unique keys."""
        step = self.next_step() if step is None else step
        self.merges.append(df, step)
        if step - max(self.copies.steps(), default=-1) >= self.compact_after:
            self.copies.append(self.read(before=step + 1), step)

    def read(self, before: int | None = None) -> DataFrame:
        snapshots = self.copies.steps(before)
        snapshot_step = max(snapshots, default=-1)
        base = (
            self.copies.scan(snapshots[snapshot_step])
            if snapshots
            else self.copies.scan()
        )
        deltas = [
            self.merges.scan(path).withColumn("_step", F.lit(step))
            for step, path in self.merges.steps(before).items()
            if step > snapshot_step
        ]
        if not deltas:
            return base
        changes = reduce(DataFrame.union, deltas)
        latest = (
            changes
            if len(deltas) == 1
            else first_per_key(changes, self.keys, [F.desc("_step")])
        ).drop("_step")
        return anti_join_with_prefilter(base, latest, self.keys, self._join).union(
            latest.where(self.live)
        )
