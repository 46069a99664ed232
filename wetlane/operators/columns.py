"""Column transformation helpers."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter and join key that references it, which would
    parse the same string several times. Wrapping the columns in a generator acts as an optimization barrier.
    """
    projected_df = df.select(
        "*", *(expr.alias(f"_{name}") for name, expr in columns.items())
    )
    fields_sql = ", ".join(f"`_{name}` AS `{name}`" for name in columns)
    return projected_df.selectExpr("*", f"inline(array(struct({fields_sql})))").drop(
        *(f"_{name}" for name in columns)
    )


def prefix_columns(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    return df.withColumnsRenamed({name: prefix + name for name in columns})


def value_counts(df: DataFrame) -> DataFrame:
    """Count rows (`n`) per `column_name` and `value` in one scan. A zero-count row per column keeps empty ones listed."""
    counts_df = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts_df = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, count bigint",
    )
    return counts_df.unionByName(
        zero_counts_df, allowMissingColumns=True
    ).withColumnRenamed("count", "n")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation. Unlike `createDataFrame` on a list, it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
