"""Late-arriving and corrected accident reports. Each update is a full record, and ids are compared as exact strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wetlane.functions.text import all_populated
from wetlane.operators.numbering import add_global_row_number, add_group_row_number
from wetlane.operators.versions import select_newer_versions
from wetlane.schemas import ACCIDENT_COLUMNS, UPDATE_SCHEMA, UPDATE_VERSION_COLUMNS
from wetlane.sources.committed import KeyedTable


class ReportTable:
    """Raw accident table with upsert support. The latest version of an id replaces all its existing rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._reports = KeyedTable(
            spark, f"{path}/reports", UPDATE_SCHEMA, ["id"], hot_keys=True
        )
        self._rejected = KeyedTable(
            spark, f"{path}/rejected", UPDATE_SCHEMA, ["update_id"]
        )

    def start_from(self, raw_accidents_df: DataFrame) -> None:
        self._reports.replace(raw_accidents_df)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert a batch of updates. Idempotent and independent of batch order."""
        self._rejected.merge(updates_df.where(~all_populated("id")))
        self._reports.merge(
            select_newer_versions(
                updates_df.where(all_populated("id")),
                self._reports.read(),
                ["id"],
                UPDATE_VERSION_COLUMNS,
            )
        )

    def read(self) -> DataFrame:
        """Return the raw columns plus `update_id`, which is null for rows that were never updated."""
        return self._reports.read().select(*ACCIDENT_COLUMNS, "update_id")

    def rejected(self) -> DataFrame:
        """Return the updates rejected because their id is null, empty or NA."""
        return self._rejected.read()


def build_report_history(updates_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each version's validity interval, changed columns and full record.

    Consecutive duplicates do not create a version, but reverting to earlier content does. Adjacent rows
    are matched with a self-join on row number instead of a window, so heavily skewed ids still scale.
    """
    numbered_df = add_global_row_number(
        updates_df.where(all_populated("id")), ["id", *UPDATE_VERSION_COLUMNS], "row_no"
    )
    previous_df = numbered_df.select(
        "id",
        F.expr("row_no + 1 AS row_no"),
        F.struct(*ACCIDENT_COLUMNS).alias("previous"),
    )
    changed_columns_sql = ", ".join(
        f"IF(is_first OR {name} <=> previous.{name}, NULL, '{name}')"
        for name in ACCIDENT_COLUMNS
    )
    diff_df = numbered_df.join(previous_df, ["id", "row_no"], "left").selectExpr(
        "* EXCEPT (previous)",
        "previous IS NULL AS is_first",
        f"array_compact(array({changed_columns_sql})) AS changed_columns",
    )
    versions_df = add_group_row_number(
        diff_df.where("is_first OR size(changed_columns) > 0"),
        ["id"],
        ["row_no"],
        "version_no",
    )
    next_version_df = versions_df.selectExpr(
        "id", "version_no - 1 AS version_no", "received_at AS valid_to"
    )
    return versions_df.join(next_version_df, ["id", "version_no"], "left").selectExpr(
        "id",
        "int(version_no) AS version_no",
        "update_id",
        "received_at AS valid_from",
        "valid_to",
        "changed_columns",
        *ACCIDENT_COLUMNS[1:],
    )
