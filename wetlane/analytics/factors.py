"""Frequent itemset mining over cause, road and weather factors, with the fatality lift of each itemset."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count, sums
from wetlane.functions.text import split_semicolon_list
from wetlane.functions.weather_codes import standard_label
from wetlane.operators.joins import lookup_join
from wetlane.sources.workspace import materialize

FACTOR_COLUMNS = (
    "causa_acidente",
    "tipo_acidente",
    "fase_dia",
    "tipo_pista",
    "uso_solo",
)


def find_frequent_itemsets(accidents: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find all factor itemsets with at least `min_percent` support.

    `accidents` must be the output of `with_weather`. `fatal_lift` is the itemset's fatal accident rate
    divided by the overall rate.
    """
    baskets = materialize(
        accidents.select(_factor_items().alias("items"), F.expr("mortos > 0 AS fatal"))
    )
    n_accidents, n_fatal = baskets.agg(row_count(), F.count_if("fatal")).first()
    min_count = math.ceil(n_accidents * Fraction(str(min_percent)) / 100)
    # FPGrowth rounds its minimum count up, so subtract 0.5 to absorb floating-point error.
    raw_itemsets = (
        FPGrowth(minSupport=max(min_count - 0.5, 0) / max(n_accidents, 1))
        .fit(baskets)
        .freqItemsets
    )
    frequent_itemsets = materialize(
        raw_itemsets.selectExpr("sort_array(items) AS items", "freq AS accidents")
    )

    fatal_counts = _count_itemset_support(baskets.where("fatal"), frequent_itemsets)
    return (
        frequent_itemsets.join(fatal_counts, "items", "left")
        .fillna({"n": 0})
        .selectExpr(
            "array_join(items, '|') AS factors",
            "size(items) AS n_factors",
            "accidents",
            "n AS fatal_accidents",
            f"try_divide(n / accidents, try_divide({n_fatal}, {n_accidents})) AS fatal_lift",
        )
    )


def _factor_items() -> Column:
    """Return an array of the accident's distinct `column=value` items, sorted by code point."""
    column_items = [F.expr(f"'{name}=' || {name}") for name in FACTOR_COLUMNS]
    weather_item = F.when(
        F.col("has_weather"), F.concat(F.lit("weather_desc="), standard_label())
    )
    layout_items = F.transform(
        split_semicolon_list("tracado_via"),
        lambda layout: F.concat(F.lit("layout="), layout),
    )
    return F.sort_array(
        F.array_union(
            F.array_compact(F.array(*column_items, weather_item)),
            F.coalesce(layout_items, F.array()),
        )
    )


def _count_itemset_support(
    baskets: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Count the baskets that contain each frequent itemset, as column `n`.

    Every prefix of a frequent itemset is also frequent (the Apriori property), so the subsets of each
    distinct basket are extended one item at a time and infrequent ones are pruned. This avoids both
    a cross join with all itemsets and enumerating each basket's power set.
    """
    itemsets = frequent_itemsets.select("items")
    max_itemset_size = itemsets.agg(F.max(F.size("items"))).first()[0] or 0
    current_subset_sql = "array(struct(items, slice(rest, 1, 0) AS rest))"
    extended_subsets_sql = """transform(
        rest, (item, i) -> struct(array_append(items, item) AS items, slice(rest, i + 2, size(rest)) AS rest)
    )"""

    distinct_baskets = baskets.groupBy("items").agg(row_count("n"))
    subsets = distinct_baskets.selectExpr(
        "n", "slice(items, 1, 0) AS items", "items AS rest"
    )
    for _ in range(max_itemset_size):
        candidates = subsets.selectExpr(
            "n", f"inline({current_subset_sql} || {extended_subsets_sql})"
        )
        subsets = lookup_join(candidates, itemsets, ["items"], "left_semi")
    return subsets.groupBy("items").agg(*sums("n"))
