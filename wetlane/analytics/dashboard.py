"""The five dashboard panels and the dashboard's precomputed aggregates.

Panel 1 shows the top causes, panels 2 and 3 accidents and deaths by weekday, and panels 4 and 5
accidents and casualties by the weather condition that the officer reported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.analytics.filters import (
    DashboardFilter,
    resolve_date_bounds,
    in_date_range,
)
from wetlane.functions.aggregates import row_count, sums
from wetlane.operators.joins import lookup_join
from wetlane.operators.ranking import ascending, percent_of_total, top_k_per_group
from wetlane.schemas import CASUALTY_COLUMNS

TOP_CAUSES = 5
CUBE_DIMENSIONS = ("uf", "month", "dia_semana", "condicao_metereologica")
NO_FILTER = DashboardFilter()


def build_panels(
    mart: DataFrame, dashboard_filter: DashboardFilter = NO_FILTER
) -> DataFrame:
    """Aggregate the mart rows that match the filter into one row per panel and label."""
    filtered_mart = mart.where(dashboard_filter.condition())
    return _format_panels(
        lambda dimensions: _aggregate_by_label(filtered_mart, dimensions), by=[]
    )


def build_panels_per_filter(mart: DataFrame, filters: DataFrame) -> DataFrame:
    """Build the panels for every saved filter in `filters`, without scanning the mart once per filter.

    The mart is pre-aggregated by state and day, and by day across all states. Each filter is then
    joined only to the aggregates for its scope.
    """
    first_day, last_day = resolve_date_bounds(
        *map(F.col, ("date_from", "date_to", "last_n", "last_unit", "as_of"))
    )
    filter_bounds = filters.select(
        "filter_id",
        "uf",
        F.isnull("uf").alias("all_states"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    )

    def aggregate_per_filter(dimensions: Sequence[str]) -> DataFrame:
        daily_keys = ["data_inversa", "dimension", "label"]
        agg_exprs = sums("accidents", *CASUALTY_COLUMNS)
        daily_totals = (
            _aggregate_by_label(mart, dimensions, by=["uf", "data_inversa"])
            .groupingSets([["uf", *daily_keys], daily_keys], "uf", *daily_keys)
            .agg((F.grouping("uf") == 1).alias("all_states"), *agg_exprs)
        )
        joined = lookup_join(daily_totals, filter_bounds, ["all_states", "uf"], "inner")
        filtered = joined.where(in_date_range(F.col("first_day"), F.col("last_day")))
        return filtered.groupBy("filter_id", "dimension", "label").agg(*agg_exprs)

    return _format_panels(aggregate_per_filter, by=["filter_id"])


def _aggregate_by_label(
    mart: DataFrame, dimensions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    unpivoted = mart.unpivot([*by, *CASUALTY_COLUMNS], dimensions, "dimension", "label")
    return unpivoted.groupBy(*by, "dimension", "label").agg(
        row_count(), *sums(*CASUALTY_COLUMNS)
    )


def _format_panels(
    aggregate_fn: Callable[[Sequence[str]], DataFrame], by: Sequence[str]
) -> DataFrame:
    """Reshape per-label totals into panel rows.

    Causes are high-cardinality free text, so they are limited to the top k before shares are computed over a window.
    """
    causes = top_k_per_group(
        aggregate_fn(["causa_acidente"]),
        by,
        [F.desc("accidents"), *ascending("label")],
        TOP_CAUSES,
    )
    other_panels = aggregate_fn(["dia_semana", "condicao_metereologica"]).withColumn(
        "panel",
        F.expr("explode(IF(dimension = 'dia_semana', array(2, 3), array(4, 5)))"),
    )
    return other_panels.unionByName(
        causes.drop("rank").withColumn("panel", F.lit(1))
    ).select(
        *by,
        "panel",
        "label",
        "accidents",
        F.when(
            F.expr("panel IN (1, 4)"), percent_of_total("accidents", *by, "panel")
        ).alias("share_pct"),
        F.expr("IF(panel IN (3, 5), mortos, NULL) AS mortos"),
        F.expr("IF(panel = 5, feridos_leves, NULL) AS feridos_leves"),
        F.expr("IF(panel = 5, feridos_graves, NULL) AS feridos_graves"),
    )


def cube(accidents: DataFrame) -> DataFrame:
    """Compute totals and exact distinct town counts for all 16 grouping sets of state, month, weekday and condition.

    `grouped_by` identifies each row's grouping set. Accidents are pre-aggregated by town, so the cube's
    16-fold row expansion applies only to those aggregates.
    """
    town_totals = (
        accidents.withColumn("month", F.trunc("data_inversa", "month"))
        .groupBy(*CUBE_DIMENSIONS, "municipio")
        .agg(row_count(), *sums(*CASUALTY_COLUMNS))
    )
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    totals = town_totals.cube(*CUBE_DIMENSIONS).agg(
        grouped_by.alias("grouped_by"),
        *sums("accidents", *CASUALTY_COLUMNS),
        F.count_distinct("municipio").alias("n_towns"),
    )
    return totals.select(
        "grouped_by", *CUBE_DIMENSIONS, "accidents", *CASUALTY_COLUMNS, "n_towns"
    )
