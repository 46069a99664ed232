"""Analyses of measured weather against accidents. Unless noted, `accidents` is the output of `with_weather`."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count, sums_or_zero
from wetlane.functions.clock import hour_bitmask
from wetlane.functions.weather_codes import standard_label
from wetlane.operators.columns import create_literal_df
from wetlane.operators.joins import salted_join
from wetlane.operators.ranking import percent_of_total
from wetlane.plans.weather_hours import (
    weather_hours,
    with_accident_hour,
    with_accident_totals,
)
from wetlane.schemas import CELL_DAY_KEY, NUMERIC_MEASURES

BAND_WIDTHS = {
    "precipitation": 2.5,
    "wind_gusts_10m": 10,
    "cloud_cover_low": 20,
    "shortwave_radiation": 200,
    "temperature_2m": 5,
}
OUTCOMES = ("mortos", "feridos", "veiculos")


def reported_vs_measured(accidents: DataFrame) -> DataFrame:
    """Cross-tabulate the officer-reported condition against the label of the measured weather code."""
    pair_counts = (
        accidents.where("has_weather")
        .groupBy("condicao_metereologica", standard_label().alias("weather_desc"))
        .agg(row_count(), F.avg("precipitation").alias("mean_precipitation"))
    )
    return pair_counts.select(
        "condicao_metereologica",
        "weather_desc",
        "accidents",
        percent_of_total("accidents", "condicao_metereologica").alias("reported_pct"),
        percent_of_total("accidents", "weather_desc").alias("measured_pct"),
        "mean_precipitation",
    )


def severity_by_band(
    accidents: DataFrame, widths: Mapping[str, float] = BAND_WIDTHS
) -> DataFrame:
    """Compute deaths and injuries per accident for fixed-width bins of each weather measure."""
    binned = accidents.selectExpr(
        "mortos",
        "feridos",
        *(
            f"floor({name} / {width}D) * {width}D AS {name}"
            for name, width in widths.items()
        ),
    )
    totals = (
        binned.unpivot(["mortos", "feridos"], list(widths), "measure", "band_from")
        .dropna(subset="band_from")
        .groupBy("measure", "band_from")
        .agg(row_count(), *sums_or_zero("mortos", "feridos"))
    )
    return totals.selectExpr(
        "*",
        "mortos / accidents AS deaths_per_accident",
        "feridos / accidents AS injured_per_accident",
    )


def casualty_correlations(accidents: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each measure and outcome, using rows where both are non-null."""
    by_measure = accidents.unpivot(OUTCOMES, NUMERIC_MEASURES, "measure", "x")
    pairs = by_measure.unpivot(["measure", "x"], OUTCOMES, "outcome", "y").dropna()
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    correlations = pairs.groupBy("measure", "outcome").agg(
        row_count("n_pairs"),
        F.expr(
            f"IF({has_variance}, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL) AS correlation"
        ),
    )
    all_pairs = list(product(NUMERIC_MEASURES, OUTCOMES))
    all_pairs_df = create_literal_df(
        accidents.sparkSession, all_pairs, "measure string, outcome string"
    )
    return all_pairs_df.join(correlations, ["measure", "outcome"], "left").fillna(
        {"n_pairs": 0}
    )


def rate_by_weather(accidents: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Compute accidents per 1000 hours of each weather condition, split by day and night.

    Expects typed accidents. Hours with no accidents count toward the exposure.
    """
    exposure = (
        with_accident_totals(
            weather_hours(raw_weather, ["weather_code", "is_day"]), accidents
        )
        .groupBy(standard_label().alias("weather_desc"), "is_day")
        .agg(row_count("n_hours"), *sums_or_zero("accidents", "mortos"))
    )
    return exposure.withColumn(
        "accidents_per_1000_hours", F.expr("1000D * accidents / n_hours")
    )


def rain_relative_risk(accidents: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Compute the Mantel-Haenszel rate ratio of wet to dry hours for each accident type.

    Expects typed accidents. Stratifies by grid cell and date to control for traffic differences across roads and days.
    """
    accidents_with_hour = with_accident_hour(accidents)
    strata = (
        weather_hours(raw_weather, ["precipitation"])
        .groupBy(*CELL_DAY_KEY)
        .agg(
            F.bit_or(
                F.when(F.col("precipitation") > 0, hour_bitmask()).otherwise(0)
            ).alias("wet_hours"),
            F.bit_or(
                F.when(F.col("precipitation") <= 0, hour_bitmask()).otherwise(0)
            ).alias("dry_hours"),
        )
    )
    stratum_counts = (
        salted_join(accidents_with_hour, strata, CELL_DAY_KEY, "inner")
        .where("getbit(wet_hours | dry_hours, hora) = 1")
        .withColumns(
            {"n_wet": F.bit_count("wet_hours"), "n_dry": F.bit_count("dry_hours")}
        )
        .groupBy("tipo_acidente", *CELL_DAY_KEY, "n_wet", "n_dry")
        .agg(
            F.expr("sum(getbit(wet_hours, hora)) AS in_wet"),
            F.expr("sum(getbit(dry_hours, hora)) AS in_dry"),
        )
        .withColumn("n_hours", F.expr("n_wet + n_dry"))
    )
    return stratum_counts.groupBy("tipo_acidente").agg(
        F.sum("in_wet").alias("wet_accidents"),
        F.sum("in_dry").alias("dry_accidents"),
        F.expr("count_if(n_wet > 0 AND n_dry > 0) AS n_strata"),
        F.expr(
            "try_divide(sum(in_wet * n_dry / n_hours), sum(in_dry * n_wet / n_hours)) AS rate_ratio"
        ),
    )
