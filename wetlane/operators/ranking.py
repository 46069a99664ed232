"""Window helpers for top-k selection, deduplication and percent of group total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wetlane.functions.aggregates import percent


def ascending(*names: str) -> list[Column]:
    """Return the library's standard sort order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `k` rows from
    each input partition.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_col) <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order`. Null keys are treated as equal."""
    return top_k_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def percent_of_total(measure: str, *keys: str) -> Column:
    """Return `measure` as a percentage of its group total. Intended for aggregated data with few rows per group."""
    return percent(measure, F.sum(measure).over(Window.partitionBy(*keys)))
