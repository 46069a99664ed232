"""Persistent streaming state in partitioned tables, so each batch reads only the partitions it affects."""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wetlane.functions.aggregates import sums_or_zero
from wetlane.operators.joins import lookup_join, anti_join_with_prefilter
from wetlane.operators.ranking import first_per_key
from wetlane.operators.spread import repartition_if_needed, estimate_num_partitions
from wetlane.sources.filesystem import literal_path, make_directory, qualify_path
from wetlane.sources.named_files import list_directory, open_file, publishing
from wetlane.sources.workspace import materialize, write_scratch_table


class PartitionedTable:
    """A Parquet table partitioned by `partition_expr` (a date or bucket number) and written once per batch.

    Each batch writes a new folder, then commits it by publishing an index of each partition's folders.
    A batch reads only the previous batch's index, so replays are idempotent. A partition that reaches
    `most_folders` folders is compacted on its next write, so cost does not grow with the number of batches.

    If `keys` are given, writes are upserts: a row replaces the earlier row with the same key, which must be
    in the same partition. A row that fails the SQL predicate `live` is a tombstone and deletes that key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_expr: Column,
        keys: Sequence[str] = (),
        live: str = "true",
        most_folders: int = 8,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self.live = live
        self.most_folders = most_folders
        self._part = F.coalesce(partition_expr.cast("string"), F.lit("none")).alias(
            "part"
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`.

        Collecting them is safe: the result is bounded by the number of dates or buckets, not the row count.
        """
        return {
            partition for (partition,) in df.select(self._part).distinct().collect()
        }

    def read(
        self, before: int | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the partitions in `parts` (default: all) from the snapshot preceding batch `before` (default: latest)."""
        return self._current(self._scan(self._index(before), parts)).drop("_batch")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit `df` as batch `batch_id`. If the table has keys, they must be unique in `df`."""
        index, batch_dir = (
            self._index(before=batch_id),
            f"{batch_id:08d}-{uuid.uuid4().hex}",
        )
        df = df.select(
            *self.schema.names, F.lit(batch_id).cast("bigint").alias("_batch")
        )
        to_compact = {
            partition
            for partition, folders in index.items()
            if len(folders) >= self.most_folders
        }
        if to_compact:
            df = materialize(df)
            to_compact &= self.parts_of(df)
            df = df.union(self._current(self._scan(index, to_compact)))
        output_df = df.select("*", self._part).hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(f"{self.folder}/rows/{batch_dir}")

        index = {
            partition: folders
            for partition, folders in index.items()
            if partition not in to_compact
        }
        for entry in list_directory(f"{self.folder}/rows/{batch_dir}"):
            if entry.startswith("part="):
                index.setdefault(entry.removeprefix("part="), []).append(batch_dir)
        make_directory(self.spark, f"{self.folder}/index")
        with publishing(f"{self.folder}/index", str(batch_id)) as file:
            file.write(json.dumps(index).encode())

    def _index(self, before: int | None) -> dict[str, list[str]]:
        if before is None:
            before = (
                max(
                    map(
                        int, filter(str.isdigit, list_directory(f"{self.folder}/index"))
                    ),
                    default=-1,
                )
                + 1
            )
        if before == 0:
            return {}
        with open_file(f"{self.folder}/index/{before - 1}") as file:
            return json.load(file)

    def _scan(
        self, index: dict[str, list[str]], parts: Iterable[str] | None
    ) -> DataFrame:
        partitions = index if parts is None else parts
        paths = [
            f"{self.folder}/rows/{batch_dir}/part={part}"
            for part in partitions
            for batch_dir in index.get(part, ())
        ]
        reader = self.spark.read.schema(self.schema.toNullable().add("_batch", "long"))
        df = reader.option("recursiveFileLookup", True).parquet(
            *map(literal_path, paths)
        )
        return df if paths else df.where("false")

    def _current(self, df: DataFrame) -> DataFrame:
        return (
            first_per_key(df, self.keys, [F.desc("_batch")]).where(self.live)
            if self.keys
            else df
        )


def append_new_rows(
    table: PartitionedTable, df: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Deduplicate `df` against all earlier batches, however old, then append and return the new rows.

    `keys` must be unique in `df`. Duplicates are detected using only the key columns, so most full rows
    are shuffled only for the write.
    """
    df = write_scratch_table(df, "batch")
    if batch_id:
        existing_df = table.read(batch_id, table.parts_of(df))
        all_keys = df.selectExpr(*keys, "true AS _new").union(
            existing_df.selectExpr(*keys, "false AS _new")
        )
        grouped = repartition_if_needed(
            all_keys, estimate_num_partitions(all_keys), F.xxhash64(*keys)
        ).groupBy(F.xxhash64(*keys), *keys)
        duplicate_keys = (
            grouped.agg(F.expr("min(_new) != max(_new) AS _twice"))
            .where("_twice")
            .select(*keys)
        )
        df = anti_join_with_prefilter(
            df, write_scratch_table(duplicate_keys, "repeats"), keys
        )
    table.add(df, batch_id)
    return df


def increment_totals(
    table: PartitionedTable, deltas_df: DataFrame, batch_id: int
) -> None:
    """Sum `deltas_df` by the table's keys and add the sums to the totals stored in its non-key columns."""
    sum_exprs = sums_or_zero(
        *(name for name in table.schema.names if name not in table.keys)
    )
    deltas_df = materialize(deltas_df.groupBy(*table.keys).agg(*sum_exprs))
    existing_df = table.read(batch_id, table.parts_of(deltas_df))
    previous_totals = lookup_join(
        existing_df, deltas_df.select(*table.keys), table.keys, "left_semi"
    )
    table.add(
        deltas_df.unionByName(previous_totals).groupBy(*table.keys).agg(*sum_exprs),
        batch_id,
    )
