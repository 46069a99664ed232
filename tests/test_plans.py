"""Tests for physical plan properties that matter at scale."""

import re
from datetime import date, timedelta

import pytest

from tests.builders import accidents, weather
from wetlane.analytics import queries
from wetlane.analytics.dashboard import build_panels
from wetlane.operators.dates import raw_date_prefix_filter
from wetlane.plans.staging import parse_accidents
from wetlane.plans.weather_hours import with_weather
from wetlane.sources.dataset import read_raw_accidents, read_raw_weather
from wetlane.sources.workspace import write_scratch_table


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_weather_join_scans_each_source_once_after_counting_accident_hours(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        with_weather(
            parse_accidents(read_raw_accidents(spark, tiny_dir)),
            read_raw_weather(spark, tiny_dir),
        )
    )
    assert plan.count("accidentes_raw.parquet") == plan.count("clima_raw.parquet") == 1


def test_large_date_filter_is_pushed_down_to_raw_weather(spark, plan_of):
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(900)]
    raw_df = write_scratch_table(
        weather(spark, *({"timestamp": f"{day}T23:00"} for day in days)), "weather"
    )
    selected_days = [day for day in days if day.toordinal() % 3]
    filtered_df = raw_df.where(
        raw_date_prefix_filter("timestamp", [*selected_days, None])
    )
    assert sorted(row.timestamp[:10] for row in filtered_df.collect()) == list(
        map(str, selected_days)
    )
    assert re.search(
        r"PushedFilters: \[Or.*GreaterThanOrEqual\(timestamp,2026-01",
        plan_of(filtered_df),
    )


def test_highway_black_spots_prunes_unused_columns(spark, tiny_dir, plan_of):
    plan = plan_of(queries.highway_black_spots(spark, tiny_dir))
    assert (
        "ReadSchema: struct<latitude:string,longitude:string,timestamp:string,precipitation:string>"
        in plan
    )
    assert "causa_acidente" not in plan


def test_weather_join_deduplicates_before_shuffle_and_splits_skewed_partitions(
    spark, tiny_dir, plan_of, set_conf
):
    def add_skew(df, hot_df, num_copies):
        duplicates_df = hot_df.selectExpr(
            "*", f"explode(sequence(1, {num_copies})) AS copy"
        ).drop("copy")
        return write_scratch_table(df.union(duplicates_df).repartition(8), "skewed")

    skewed_accidents_df = add_skew(
        read_raw_accidents(spark, tiny_dir), accidents(spark, {}), 100_000
    )
    skewed_weather_df = add_skew(
        read_raw_weather(spark, tiny_dir), weather(spark, {}), 300_000
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")

    counts_df = (
        with_weather(parse_accidents(skewed_accidents_df), skewed_weather_df)
        .groupBy("is_day")
        .count()
    )
    assert sum(count for _, count in counts_df.collect()) == skewed_accidents_df.count()
    plan = plan_of(counts_df)
    assert "SortMergeJoin(skew=true)" in plan
    assert (
        "Exchange"
        not in re.search("WindowGroupLimit [^\\n]*Partial.*?FileScan", plan, re.DOTALL)[
            0
        ]
    )
