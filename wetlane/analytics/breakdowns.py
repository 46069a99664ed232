"""Accident aggregates by cause, weekday, condition, state and day.

Labels are grouped by exact match, and null forms its own group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wetlane.functions.aggregates import percent, row_count, sums, sums_or_zero
from wetlane.functions.clock import weekday_number
from wetlane.operators.joins import lookup_join
from wetlane.operators.ranking import ascending, percent_of_total, top_k_per_group
from wetlane.plans.staging import stage_weather
from wetlane.plans.weather_hours import with_accident_hour
from wetlane.schemas import CASUALTY_COLUMNS, CELL_HOUR_KEY
from wetlane.sources.workspace import materialize


def top_causes(accidents: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` causes nationally and per state, with their shares of the top `k` and of all accidents."""
    group_cols = ["scope", "uf"]
    counts = accidents.groupingSets(
        [["uf", "causa_acidente"], ["causa_acidente"]], "uf", "causa_acidente"
    ).agg(F.expr("IF(grouping(uf) = 1, 'national', 'state') AS scope"), row_count())
    top_k = top_k_per_group(
        counts, group_cols, [F.desc("accidents"), *ascending("causa_acidente")], k
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("accidents").alias("total"))
    return lookup_join(top_k, totals, group_cols).select(
        *group_cols,
        "rank",
        "causa_acidente",
        "accidents",
        percent_of_total("accidents", *group_cols).alias("share_top_pct"),
        percent("accidents", "total").alias("share_all_pct"),
    )


def totals_by_weekday(accidents: DataFrame) -> DataFrame:
    """Aggregate accidents and deaths by the stored weekday label, in calendar order."""
    counts = accidents.groupBy("dia_semana").agg(
        weekday_number().alias("weekday_no"), row_count(), *sums("mortos")
    )
    shares = {f"{name}_pct": percent_of_total(name) for name in ("accidents", "mortos")}
    return counts.withColumns(shares).orderBy(ascending("weekday_no", "dia_semana"))


def casualties_by_condition(accidents: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Aggregate casualties and maximum measured precipitation by reported weather condition.

    Totals match the mart, where an accident is counted once per matching weather row.
    Both sides are pre-aggregated by cell and hour to avoid hot keys in the join.
    """
    condition_col = "condicao_metereologica"
    totals = (
        with_accident_hour(accidents)
        .groupBy(*CELL_HOUR_KEY, condition_col)
        .agg(row_count(), *sums(*CASUALTY_COLUMNS))
    )
    totals = materialize(totals)
    hourly_weather = (
        stage_weather(raw_weather, wanted=totals)
        .groupBy(*CELL_HOUR_KEY)
        .agg(row_count("matches"), F.max("precipitation").alias("precipitation"))
    )
    return (
        totals.join(hourly_weather, list(CELL_HOUR_KEY), "left")
        .groupBy(condition_col)
        .agg(
            *(
                F.expr(f"sum({name} * coalesce(matches, 1)) AS {name}")
                for name in ("accidents", *CASUALTY_COLUMNS)
            ),
            F.expr("coalesce(sum(accidents * matches), 0) AS n_matched"),
            F.max("precipitation").alias("max_precipitation"),
        )
    )


def severity_rates(
    accidents: DataFrame,
    dimensions: Sequence[str] = ("dia_semana", "condicao_metereologica"),
) -> DataFrame:
    """Compute deaths and casualties (deaths plus injuries) per accident for each label of each dimension."""
    totals = (
        accidents.unpivot(["mortos", "feridos"], dimensions, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(row_count(), *sums_or_zero("mortos", "feridos"))
    )
    return totals.selectExpr(
        "* EXCEPT (feridos)",
        "mortos + feridos AS affected",
        "mortos / accidents AS deaths_per_accident",
        "(mortos + feridos) / accidents AS affected_per_accident",
    )


def state_vs_national(
    accidents: DataFrame,
    dimensions: Sequence[str] = ("causa_acidente", "condicao_metereologica"),
) -> DataFrame:
    """Compute each label's share of accidents per state and nationally, and the ratio of the two."""
    label_cols = ["dimension", "label"]
    counts = (
        accidents.unpivot("uf", dimensions, *label_cols)
        .groupBy("uf", *label_cols)
        .agg(row_count())
    )
    label_totals = counts.groupBy(*label_cols).agg(
        F.sum("accidents").alias("label_total")
    )
    state_totals = (
        counts.groupBy("uf", "dimension")
        .agg(F.sum("accidents").alias("state_total"))
        .withColumn("total", F.sum("state_total").over(Window.partitionBy("dimension")))
    )
    shares = lookup_join(
        lookup_join(counts, label_totals, label_cols), state_totals, ["uf", "dimension"]
    ).select(
        *counts.columns,
        percent("accidents", "state_total").alias("state_pct"),
        percent("label_total", "total").alias("national_pct"),
    )
    return shares.withColumn("ratio", F.expr("state_pct / national_pct"))


def daily_trend(accidents: DataFrame) -> DataFrame:
    """Compute rolling 7-day accident counts, week-over-week change and year-to-date deaths per state and day.

    Days without accidents are omitted.
    """
    dated_accidents = accidents.dropna(subset="data_inversa")
    daily_totals = dated_accidents.groupBy("uf", "data_inversa").agg(
        row_count(), *sums_or_zero("mortos")
    )
    date_window = Window.partitionBy("uf").orderBy(F.unix_date("data_inversa"))
    ytd_window = Window.partitionBy("uf", F.year("data_inversa")).orderBy(
        "data_inversa"
    )
    rolling_totals = daily_totals.select(
        "*",
        F.sum("accidents").over(date_window.rangeBetween(-6, 0)).alias("accidents_7d"),
        F.zeroifnull(F.sum("accidents").over(date_window.rangeBetween(-13, -7))).alias(
            "previous_7d"
        ),
    )
    return rolling_totals.select(
        "*",
        F.expr(
            "try_divide(100D * (accidents_7d - previous_7d), previous_7d) AS change_pct"
        ),
        F.sum("mortos").over(ytd_window).alias("mortos_ytd"),
    )
