"""Approximate aggregates with known error, computed from bounded-size sketches and histograms."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count, sums_or_zero
from wetlane.functions.text import all_not_null
from wetlane.schemas import CELL_KEY, NUMERIC_MEASURES

# Each sketch keeps the 2**14 smallest hashes: exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_BITS = 14
_DISTINCT_COUNTS = {
    "n_towns": ("municipio",),
    "n_cells": CELL_KEY,
    "n_cell_days": (*CELL_KEY, "data_inversa"),
}

PERCENTILES = (5, 25, 50, 75, 95, 99)


def build_location_sketches(accidents: DataFrame) -> DataFrame:
    """Build theta sketches of the distinct towns, cells and cell-days per state and month.

    Theta sketch estimates are unaffected by row order and duplicate rows.
    """
    sketches = (
        F.theta_sketch_agg(
            F.when(all_not_null(*columns), F.xxhash64(*columns)), _SKETCH_BITS
        ).alias(name)
        for name, columns in _DISTINCT_COUNTS.items()
    )
    dated_accidents = accidents.dropna(subset="data_inversa")
    return dated_accidents.groupBy(
        "uf", F.trunc("data_inversa", "month").alias("month")
    ).agg(row_count(), *sketches)


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Roll up `build_location_sketches` output into distinct counts per state and month, per state and nationally."""
    agg_exprs = [
        *sums_or_zero("accidents"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in _DISTINCT_COUNTS
        ),
    ]
    state_rollup = sketches.groupingSets([["uf", "month"], ["uf"]], "uf", "month").agg(
        *agg_exprs
    )
    with_level = state_rollup.selectExpr(
        "IF(month IS NULL, 'state', 'month') AS level", "*"
    )
    return with_level.unionByName(
        sketches.agg(F.lit("national").alias("level"), *agg_exprs),
        allowMissingColumns=True,
    )


def monthly_quantiles(
    hourly_weather: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
    tasks: int = 1,
) -> DataFrame:
    """Approximate the monthly percentiles of each numeric weather measure, with at most `rank_error` error in rank.

    `tasks` is the `estimate_num_partitions` result for the underlying raw weather. It determines how
    the sketches are combined.
    """
    with_month = hourly_weather.withColumn("month", F.trunc("fecha", "month"))
    if tasks == 1:
        quantiles = _sketched_quantiles(
            with_month,
            ["month"],
            [percentile / 100 for percentile in percentiles],
            rank_error,
        )
    else:
        quantiles = _pooled_quantiles(with_month, percentiles, rank_error)
    with_percentiles = quantiles.withColumn("percentile", F.lit(list(percentiles)))
    exploded = with_percentiles.select(
        "month", "measure", "n_values", F.inline(F.arrays_zip("percentile", "estimate"))
    )
    return exploded.select("month", "measure", "percentile", "n_values", "estimate")


def _sketched_quantiles(
    hourly_weather: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return `n_values` and an `estimate` array with one quantile per probability, for each `keys` and `measure`."""
    probability_array = F.expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )

    def summarize_measure(measure: str) -> Column:
        estimates = F.percentile_approx(
            F.col(measure).cast("double"), probability_array, round(1 / rank_error)
        )
        return F.struct(
            F.count(measure).alias("n_values"), estimates.alias("estimate")
        ).alias(measure)

    summaries = hourly_weather.groupBy(*keys).agg(
        *map(summarize_measure, NUMERIC_MEASURES)
    )
    return summaries.unpivot(list(keys), NUMERIC_MEASURES, "measure", "summary").select(
        *keys, "measure", "summary.*"
    )


def _pooled_quantiles(
    hourly_weather: DataFrame, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Compute monthly quantiles like `_sketched_quantiles`, but without merging sketches, which grow with each merge.

    Each partition's sketch is sampled at evenly spaced ranks. The samples are then ranked together, weighted
    by their partition's value count. The `rank_error` budget is split equally between sketching and sampling.
    """
    n_samples = math.ceil(1 / rank_error)
    probabilities = [(i + 0.5) / n_samples for i in range(n_samples)]
    with_partition_id = hourly_weather.withColumn("task", F.spark_partition_id())
    weighted_samples = (
        _sketched_quantiles(
            with_partition_id, ["month", "task"], probabilities, rank_error / 2
        )
        .select("month", "measure", "n_values", F.explode("estimate").alias("value"))
        .groupBy("month", "measure", "value")
        .agg(F.sum("n_values").alias("weight"))
    )
    window = Window.partitionBy("month", "measure")
    cumulative_weights = weighted_samples.withColumns(
        {
            "reached": F.sum("weight").over(window.orderBy("value")),
            "total": F.sum("weight").over(window),
        }
    )
    estimates = (
        F.expr(f"min(IF(100 * reached >= {percentile} * total, value, NULL))")
        for percentile in percentiles
    )
    return cumulative_weights.groupBy("month", "measure").agg(
        F.expr(f"sum(weight) DIV {n_samples} AS n_values"),
        F.array(*estimates).alias("estimate"),
    )


def busiest_cells(accidents: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the cells with at least `min_share` of all accidents (heavy hitters), without a count for every cell.

    A Misra-Gries pass yields at most 2 / `min_share` candidates, which bounds the broadcast size.
    A second pass counts only those candidates.
    """
    cells = accidents.where(all_not_null(*CELL_KEY)).select(
        F.struct(*CELL_KEY).alias("cell")
    )
    candidates = cells.freqItems(["cell"], min_share / 2).select(
        F.explode("cell_freqItems").alias("candidate")
    )
    counts = (
        cells.join(F.broadcast(candidates), F.col("cell") == F.col("candidate"), "left")
        .groupBy("candidate")
        .agg(row_count("estimate"))
        .withColumn("n_total", F.sum("estimate").over(Window.partitionBy()))
    )
    heavy_hitters = counts.where(
        F.isnotnull("candidate") & (F.col("estimate") / F.col("n_total") >= min_share)
    )
    return heavy_hitters.select("candidate.*", "estimate", "n_total")


def death_rate_intervals(
    accidents: DataFrame,
    group_col: str = "condicao_metereologica",
    n_resamples: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Compute deaths per accident for each group, with a 95% bootstrap confidence interval.

    Resampling accidents is equivalent to a multinomial draw from their histogram of 0 to 100 deaths,
    so each group is aggregated to at most 101 rows before resampling.
    """

    def bootstrap_group(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("mortos")
        deaths = histogram["mortos"].to_numpy(np.int64)
        counts = histogram["n"].to_numpy()
        size = counts.sum()
        means = (
            np.random.default_rng(seed).multinomial(size, counts / size, n_resamples)
            @ deaths
            / size
        )
        return pd.DataFrame(
            [
                (
                    histogram[group_col].iloc[0],
                    size,
                    counts @ deaths / size,
                    *np.percentile(means, [2.5, 97.5]),
                )
            ]
        )

    histograms = (
        accidents.where("mortos BETWEEN 0 AND 100")
        .groupBy(group_col, "mortos")
        .agg(row_count("n"))
    )
    schema = f"`{group_col}` string, accidents bigint, death_rate double, rate_low double, rate_high double"
    return histograms.groupBy(group_col).applyInPandas(bootstrap_group, schema)
