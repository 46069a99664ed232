"""Consecutive row numbers without moving a whole table or group into a single partition.

Rows are range partitioned, sorted and numbered within each partition, then offset by the sizes of
the preceding partitions. The sorted rows are checkpointed first: range bounds are sampled, so
recomputation after an executor loss could otherwise move rows between partitions.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count
from wetlane.operators.joins import lookup_join
from wetlane.operators.ranking import ascending
from wetlane.sources.workspace import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's position within its partition.
_POSITION_BITS = 33


def _range_partition_with_positions(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Return `columns` with the range partition ID (`_block`) and the zero-based `_position` within it."""
    order = ascending(*order_by)
    # Break ties by input partition ID so that even identical rows can span several ranges.
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*order, "_origin")
    position = F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    indexed_df = partitioned_df.sortWithinPartitions(*order).select(
        *columns, F.spark_partition_id().alias("_block"), position.alias("_position")
    )
    return materialize(indexed_df)


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    columns: Sequence[Column | str] | None = None,
    first: int = 1,
) -> DataFrame:
    """Number all rows starting at `first`, ordered by `order_by` ascending with nulls last.

    Returns the row number and `columns` (all by default). Selecting fewer columns reduces the checkpoint size.
    """
    indexed_df = _range_partition_with_positions(
        df, order_by, df.columns if columns is None else columns
    )
    sizes = dict(indexed_df.groupBy("_block").count().collect())
    offsets = np.cumsum(
        [
            first,
            *(
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
        ],
        dtype=np.int64,
    )
    row_number = F.get(F.lit(offsets), "_block") + F.col("_position")
    return indexed_df.select(row_number.alias(output_col), "*").drop(
        "_block", "_position"
    )


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, ordered by `order_by`, and add a `group_size` column."""
    indexed_df = _range_partition_with_positions(df, [*keys, *order_by], df.columns)
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_size").over(group_window.orderBy("_block")) - F.col(
        "_size"
    )
    partition_stats_df = indexed_df.groupBy(*keys, "_block").agg(
        row_count("_size"), F.min("_position").alias("_first")
    )
    offsets_df = partition_stats_df.select(
        *keys,
        "_block",
        (preceding_count - F.col("_first") + 1).alias("_shift"),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    joined_df = lookup_join(indexed_df, offsets_df, [*keys, "_block"])
    return joined_df.withColumn(output_col, F.expr("_position + _shift")).drop(
        "_block", "_position", "_shift"
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's `median` and `group_size` over its non-null values.

    Avoids Spark's built-in `median`, which buffers all distinct values of a group in one task's memory.
    """
    ranked_df = add_group_row_number(
        df.select(*keys, value_col).where(F.isnotnull(value_col)),
        keys,
        [value_col],
        "_rank",
    )
    middle_df = ranked_df.where("2 * _rank BETWEEN group_size AND group_size + 2")
    return middle_df.groupBy(*keys, "group_size").agg(F.avg(value_col).alias("median"))
