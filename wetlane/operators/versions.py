"""Selection of the latest record version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.operators.ranking import first_per_key


def select_newer_versions(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key by `version_cols`, unless the stored row is at least as new.

    This makes replayed and out-of-order batches safe. A stored row with a null version is treated as the oldest.
    """
    latest_df = first_per_key(
        incoming_df, keys, [F.desc(name) for name in version_cols]
    )
    stored_versions_df = stored_df.where(F.isnotnull(version_cols[0])).select(
        *keys, F.struct(*version_cols).alias("_applied")
    )
    joined_df = latest_df.join(stored_versions_df, list(keys), "left")
    return joined_df.where(
        F.isnull("_applied") | (F.struct(*version_cols) > F.col("_applied"))
    ).drop("_applied")
