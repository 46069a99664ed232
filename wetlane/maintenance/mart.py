"""Incremental mart updates that rewrite only the affected date partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wetlane.functions.grid import grid_cell
from wetlane.functions.text import all_populated
from wetlane.operators.columns import create_literal_df
from wetlane.operators.dates import (
    Dates,
    distinct_dates,
    raw_date_prefix_filter,
    date_filter,
)
from wetlane.operators.joins import salted_join
from wetlane.operators.numbering import add_global_row_number
from wetlane.operators.versions import select_newer_versions
from wetlane.plans.mart import (
    MART_PARTITION,
    arrange_by_date,
    enrich,
    enrich_from_raw,
    read_mart,
)
from wetlane.plans.staging import (
    TYPED_ACCIDENT_COLUMNS,
    next_surrogate_key,
    parse_accidents,
)
from wetlane.plans.weather_hours import weather_hours
from wetlane.schemas import (
    MART_ACCIDENT_COLUMNS,
    MART_COLUMNS,
    MATCH_FLAG,
    UPDATE_VERSION_COLUMNS,
    typed_schema,
)
from wetlane.sources.committed import AppendTable, KeyedTable
from wetlane.sources.filesystem import exists, make_directory
from wetlane.sources.workspace import materialize, write_scratch_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_APPLIED_SCHEMA = "id_origen string, received_at timestamp_ntz, update_id bigint"


class MartTable:
    """Date-partitioned mart with a write-ahead journal.

    Partition overwrites are not atomic, so a failure mid-write would lose the partition's unchanged rows.
    The new contents of all affected partitions are therefore journaled first, and every job starts by
    replaying any entry not marked as done. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        # Spark readers ignore underscore-prefixed paths, and a full rebuild also clears this directory.
        self._journal = AppendTable(
            spark, f"{path}/_changes/journal", typed_schema(MART_COLUMNS)
        )
        self._applied_updates = KeyedTable(
            spark, f"{path}/_changes/updates", _APPLIED_SCHEMA, ["id_origen"]
        )

    def read(self) -> DataFrame:
        return read_mart(self.spark, self.path)

    def refresh(self, updates_df: DataFrame, raw_weather_df: DataFrame) -> Dates:
        """Upsert the latest version of each updated id, enriched with weather, replacing all its existing rows.

        A corrected report keeps its smallest surrogate key and a new report gets the next available one.
        Returns the rewritten partition dates, covering both the old and new dates of each report.
        """
        self._finish_last_change()
        parsed_df = parse_accidents(
            updates_df.where(all_populated("id")),
            [*TYPED_ACCIDENT_COLUMNS, *UPDATE_VERSION_COLUMNS],
        )
        newer_df = select_newer_versions(
            parsed_df,
            self._applied_updates.read(),
            ["id_origen"],
            UPDATE_VERSION_COLUMNS,
        )
        latest_df = write_scratch_table(newer_df, "updates")
        updated_ids_df = latest_df.select("id_origen")

        existing_df = self.read()
        existing_keys_df = existing_df.select(
            "id_origen", "id_accidente", MART_PARTITION
        )
        replaced_df = materialize(
            salted_join(existing_keys_df, updated_ids_df, ["id_origen"], "left_semi")
        )
        new_dates = distinct_dates(latest_df, MART_PARTITION)
        affected_dates = new_dates | distinct_dates(replaced_df, MART_PARTITION)
        if not affected_dates:
            return affected_dates

        enriched_df = enrich_from_raw(
            latest_df,
            raw_weather_df.where(raw_date_prefix_filter("timestamp", new_dates)),
        )
        upserts_df = enriched_df.join(
            _assign_surrogate_keys(updated_ids_df, replaced_df, existing_keys_df),
            "id_origen",
        ).select(*MART_COLUMNS)
        unchanged_df = salted_join(
            existing_df.where(date_filter(MART_PARTITION, affected_dates)),
            updated_ids_df,
            ["id_origen"],
            "left_anti",
        )
        self._replace_dates(affected_dates, unchanged_df.unionByName(upserts_df))
        self._applied_updates.merge(latest_df)
        return affected_dates

    def backfill(self, new_raw_weather_df: DataFrame) -> DataFrame:
        """Backfill unmatched rows with newly fetched weather and return the updated rows as stored."""
        self._finish_last_change()
        hours_df = materialize(
            weather_hours(write_scratch_table(new_raw_weather_df, "weather"))
        )
        existing_df = self.read()
        unmatched_df = (
            existing_df.where(
                date_filter(MART_PARTITION, distinct_dates(hours_df, "fecha"))
                & ~F.col(MATCH_FLAG)
            )
            .select(*MART_ACCIDENT_COLUMNS)
            .withColumns(
                {"lat_r": grid_cell("latitude"), "lon_r": grid_cell("longitude")}
            )
        )
        backfilled_df = materialize(
            enrich(unmatched_df, hours_df).where(MATCH_FLAG).select(*MART_COLUMNS)
        )
        affected_dates = distinct_dates(backfilled_df, MART_PARTITION)
        partition_filter = date_filter(MART_PARTITION, affected_dates)
        backfilled_keys_df = backfilled_df.select("id_accidente").hint("merge")
        if affected_dates:
            unchanged_df = existing_df.where(partition_filter).join(
                backfilled_keys_df, "id_accidente", "left_anti"
            )
            self._replace_dates(affected_dates, unchanged_df.unionByName(backfilled_df))
        return (
            self.read()
            .where(partition_filter)
            .join(backfilled_keys_df, "id_accidente", "left_semi")
        )

    def _replace_dates(self, dates: Dates, df: DataFrame) -> None:
        """Journal and overwrite the partitions. A null-key marker row per date ensures emptied ones are recorded."""
        markers_df = create_literal_df(
            self.spark, [[day] for day in dates], f"{MART_PARTITION} date"
        )
        self._journal.append(
            df.unionByName(markers_df, allowMissingColumns=True),
            self._journal.next_step(),
        )
        self._finish_last_change()

    def _finish_last_change(self) -> None:
        step = self._journal.next_step() - 1
        done_marker_path = f"{self.path}/_changes/done/{step}"
        if step < 0 or exists(self.spark, done_marker_path):
            return
        self._overwrite_dates(self._journal.read_step(step))
        make_directory(self.spark, done_marker_path)

    def _overwrite_dates(self, journal_entry_df: DataFrame) -> None:
        output_df = arrange_by_date(journal_entry_df.dropna(subset="id_accidente"))
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", MART_PARTITION
        )
        empty_partitions_df = (
            journal_entry_df.groupBy(MART_PARTITION)
            .agg(F.count("id_accidente").alias("n"))
            .where("n = 0")
        )
        empty_df = journal_entry_df.drop(MART_PARTITION).where("false")
        for day in distinct_dates(empty_partitions_df, MART_PARTITION):
            empty_df.write.parquet(
                f"{self.path}/{MART_PARTITION}={day or _NULL_PARTITION}", "overwrite"
            )


def _assign_surrogate_keys(
    ids_df: DataFrame, replaced_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Map each source id to an `id_accidente`, reusing its smallest existing key or generating a new one."""
    reused_keys_df = replaced_df.groupBy("id_origen").agg(
        F.min("id_accidente").alias("id_accidente")
    )
    new_ids_df = ids_df.join(reused_keys_df, "id_origen", "left_anti")
    return reused_keys_df.unionByName(
        add_global_row_number(
            new_ids_df,
            ["id_origen"],
            "id_accidente",
            first=next_surrogate_key(existing_df),
        )
    )
