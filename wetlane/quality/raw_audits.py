"""Audits of the raw tables before type conversion."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions import parsing
from wetlane.functions.aggregates import row_count, sums
from wetlane.functions.text import NOT_AVAILABLE
from wetlane.operators.columns import value_counts
from wetlane.plans.staging import ColumnParser, find_unparseable_values

_DATETIME_PATTERNS = {
    "data_inversa": parsing.DATE_PATTERN,
    "horario": parsing.TIME_PATTERN,
    "timestamp": parsing.TIMESTAMP_PATTERN,
}


def find_duplicate_ids(raw_accidents: DataFrame) -> DataFrame:
    """Find duplicated source IDs. One version means exact duplicates; more than one means conflicting reports."""
    versions_df = (
        raw_accidents.where("id IS NOT NULL")
        .groupBy(*raw_accidents.columns)
        .agg(row_count("n_rows"))
    )
    return (
        versions_df.withColumn("day", parsing.parse_date("data_inversa"))
        .groupBy("id")
        .agg(
            *sums("n_rows"),
            row_count("n_versions"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .where("n_rows > 1")
    )


def find_format_failures(
    raw: DataFrame, table: str, parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    """Find values that would fail a strict build, classified as `impossible` (e.g. 2026-02-30) or `malformed`."""
    counts_df = (
        find_unparseable_values(raw, parsers)
        .groupBy("column_name", "raw_value")
        .agg(row_count("n_rows"))
    )
    pattern_checks = (
        F.when(
            F.col("column_name") == name, parsing.matches_pattern("raw_value", pattern)
        )
        for name, pattern in _DATETIME_PATTERNS.items()
    )
    problem = (
        F.when(F.coalesce(*pattern_checks), "impossible")
        .otherwise("malformed")
        .alias("problem")
    )
    return counts_df.select(
        F.lit(table).alias("table_name"), "column_name", "raw_value", problem, "n_rows"
    )


def profile_columns(raw: DataFrame, table: str) -> DataFrame:
    """Profile every column in one scan: missing value counts, exact distinct count, maximum length and mode."""
    return (
        value_counts(raw)
        .groupBy(F.lit(table).alias("table_name"), "column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.expr("sum(IF(value = '', n, 0)) AS n_empty"),
            F.expr(f"sum(IF(value = '{NOT_AVAILABLE}', n, 0)) AS n_na"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min(IF(value IS NOT NULL, struct(-n, value), NULL)).value AS top_value"
            ),
            F.expr("max(IF(value IS NOT NULL, n, 0)) AS top_count"),
        )
    )
