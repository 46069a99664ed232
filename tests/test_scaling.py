"""Check that driver load, task sizes and shuffles stay small as tables grow. All test data is synthetic."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from tests.builders import accidents, updates, weather
from wetlane.analytics.estimates import monthly_quantiles
from wetlane.analytics.nearby_weather import interpolate_weather, nearest_cell_weather
from wetlane.analytics.queries import approx_weather_quantiles
from wetlane.analytics.weather_effects import rate_by_weather
from wetlane.analytics.weather_history import (
    DAILY_MEASURES,
    count_by_weather_code,
    summarize_by_day,
)
from wetlane.models.regimes import fit_regimes
from wetlane.operators.columns import create_literal_df
from wetlane.plans.staging import stage_accidents, stage_weather, plan_weather_shuffle
from wetlane.plans.weather_hours import deduplicate_weather_with_counts, weather_hours
from wetlane.quality import consistency
from wetlane.schemas import NUMERIC_MEASURES, RAW_WEATHER_KEY
from wetlane.sources.committed import KeyedTable
from wetlane.sources.dataset import table_path
from wetlane.sources.workspace import write_scratch_table
from wetlane.streaming import enrichment
from wetlane.streaming.memory import PartitionedTable, append_new_rows


@pytest.fixture
def plan_after_running(capsys):
    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def inputs_of(monkeypatch):
    """Return a helper that spies on a function or method, recording the positional arguments of each call."""

    def spy(target, name):
        calls, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("wetlane.operators.spread.ROWS_PER_TASK", 200)


@pytest.fixture(scope="module")
def many_days(spark):
    """Return 2,400 hours of raw weather: one day for each of 100 grid cells.

    Some hours also have duplicates, either exact or with reformatted coordinates or different measures.
    """
    records = [
        {
            "latitude": f"{-7 - cell / 100:.2f}",
            "timestamp": f"2026-01-05T{hour:02}:00",
            "temperature_2m": f"{hour}",
        }
        for cell in range(100)
        for hour in range(24)
    ]
    reformatted = [
        record | {"longitude": "-48.290", "precipitation": None}
        for record in records[::7]
    ]
    revised = [
        record | {"precipitation": "1.25", "weather_code": "3"}
        for record in records[::5]
    ]
    return write_scratch_table(
        weather(spark, *records, *records[::11], *reformatted, *revised).coalesce(1),
        "weather",
    )


@pytest.fixture(scope="module")
def uneven_days(spark, many_days):
    """Return `many_days` plus 600 rows for one hour, 300 rows with null keys and two with malformed keys."""
    refetched = [{"precipitation": f"0.{i % 3}"} for i in range(600)]
    null_key_records = [dict.fromkeys(RAW_WEATHER_KEY)] * 300
    extra_df = weather(
        spark,
        *refetched,
        *null_key_records,
        {"latitude": "-7,3"},
        {"timestamp": "soon"},
    )
    return write_scratch_table(many_days.union(extra_df).coalesce(2), "weather")


@pytest.fixture(scope="module")
def refetched_days(spark, many_days):
    """Return `many_days` plus, in the same file, a later day with 100 rows per hour in two versions."""
    records = [
        {
            "timestamp": f"2026-01-06T{hour:02}:00",
            "temperature_2m": f"{hour}",
            "weather_code": code,
        }
        for hour in range(24)
        for code in ("63", "51")
    ]
    return write_scratch_table(
        many_days.union(weather(spark, *records * 50)).coalesce(1), "weather"
    )


def rows_equal(left, right):
    return Counter(map(repr, left)) == Counter(map(repr, right))


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def holds_a_weather_split(plan):
    """Return whether a task sorts or aggregates a whole raw weather input split, however large, before a shuffle."""
    plan_above_scan = plan[: re.search(r"FileScan parquet \[latitude", plan).start()]
    return bool(re.search("Sort|Aggregate", plan_above_scan.rpartition("Exchange")[2]))


def any_scan_holds_weather_split(plan):
    """Return whether `holds_a_weather_split` is true for any weather scan in the plan, such as the hot-day scan."""
    return any(
        map(
            holds_a_weather_split,
            re.findall(r".*?FileScan parquet \[latitude", plan, re.DOTALL),
        )
    )


def find_unbounded_broadcast_joins(plan):
    """Return the plan's broadcast joins, excluding those on the hot-key list or the bitmap, which are bounded."""
    return [
        join
        for join in re.findall("BroadcastHashJoin.*", plan)
        if not re.search("_hot#|_word#", join)
    ]


def test_nearest_cell_avoids_unbounded_broadcasts(spark, plan_after_running):
    nearest_df = nearest_cell_weather(
        stage_accidents(accidents(spark, {})), weather(spark, {"latitude": "-7.32"})
    )
    assert not find_unbounded_broadcast_joins(plan_after_running(nearest_df))
    assert [row.steps_squared for row in nearest_df.collect()] == [4]


def test_fit_regimes_trains_on_all_hours_with_bounded_partitions(
    many_days, small_tasks, inputs_of, tmp_path
):
    hourly_df = write_scratch_table(weather_hours(many_days).coalesce(1), "hours")
    fit_calls = inputs_of(KMeans, "fit")
    model = fit_regimes(hourly_df, str(tmp_path))
    assert sum(model.stages[-1].summary.clusterSizes) == 2400
    assert max_partition_rows(fit_calls[0][1]) <= 480


def test_stage_weather_uses_bounded_partitions(
    many_days, small_tasks, plan_after_running
):
    staged_df = stage_weather(many_days)
    assert not holds_a_weather_split(plan_after_running(staged_df))
    assert max_partition_rows(staged_df) <= 560


def test_repartitioning_preserves_staged_rows_and_isolates_hot_days(
    uneven_days, request
):
    expected = stage_weather(uneven_days).collect()
    request.getfixturevalue("small_tasks")
    assert rows_equal(stage_weather(uneven_days).collect(), expected)
    assert len(plan_weather_shuffle(uneven_days).hot) == 2


def test_weather_code_counts_use_bounded_partitions(
    many_days, small_tasks, plan_after_running
):
    counts_df = count_by_weather_code(stage_weather(many_days))
    assert not holds_a_weather_split(plan_after_running(counts_df))
    assert {row.weather_code: row.n_hours for row in counts_df.collect()} == {
        3: 480,
        61: 1920 + 343,
    }


def test_group_duplicate_reports_avoids_unbounded_broadcasts(
    spark, plan_after_running, inputs_of
):
    component_calls = inputs_of(consistency, "connected_components")
    raw_df = accidents(
        spark,
        {},
        {"horario": "05:00:00"},
        {"id": "2"},
        {"id": "3", "horario": "06:00:00"},
    )
    groups_df = consistency.group_duplicate_reports(stage_accidents(raw_df))
    assert not find_unbounded_broadcast_joins(
        plan_after_running(component_calls[0][0]) + plan_after_running(groups_df)
    )
    assert sorted(groups_df.collect()) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_merge_does_not_shuffle_unchanged_rows(spark, tmp_path, plan_after_running):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.replace(spark.range(1000).selectExpr("nullif(id, 0) AS id", "'old' AS value"))
    table.merge(
        create_literal_df(
            spark, [(None, "new"), (1, "new"), (1000, "new")], "id bigint, value string"
        )
    )
    merged_df = table.read()
    first_branch = plan_after_running(merged_df).partition("FileScan")[0]
    assert (
        re.search("_word#.*LeftAnti", first_branch) and "Exchange" not in first_branch
    )
    expected = [
        (None, "new"),
        (1, "new"),
        (1000, "new"),
        *((key, "old") for key in range(2, 1000)),
    ]
    assert rows_equal(map(tuple, merged_df.collect()), expected)


def test_repartitioning_preserves_weather_hours(uneven_days, request):
    expected = weather_hours(uneven_days).collect()
    request.getfixturevalue("small_tasks")
    assert rows_equal(weather_hours(uneven_days).collect(), expected)


def test_stream_join_shuffles_only_hours_with_accidents(
    spark, many_days, inputs_of, tmp_path
):
    def to_stream(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / name))

    join_calls = inputs_of(enrichment, "salted_join")
    streams = to_stream(
        accidents(spark, {}, {"latitude": "1"}), "accidents"
    ), to_stream(many_days, "weather")
    joined_df = enrichment.accident_weather_job(
        *streams, str(tmp_path / "job")
    ).catch_up()
    assert sorted(row.clima_join_match for row in joined_df.collect()) == [False, True]
    assert max(hourly_df.count() for _, hourly_df, *_ in join_calls) == 1


def test_weather_hours_deduplication_uses_bounded_partitions(
    many_days, small_tasks, plan_after_running
):
    hourly_df = weather_hours(many_days)
    assert not holds_a_weather_split(plan_after_running(hourly_df))
    assert max_partition_rows(hourly_df) <= 480


def test_quantiles_count_each_hour_once_with_bounded_partitions(
    many_days, small_tasks, plan_after_running
):
    quantiles_df = monthly_quantiles(weather_hours(many_days, NUMERIC_MEASURES))
    assert not holds_a_weather_split(plan_after_running(quantiles_df))
    assert {row.n_values for row in quantiles_df.collect()} == {2400}


def test_deduplicate_weather_with_counts_uses_one_shuffle(
    many_days, uneven_days, plan_after_running, request
):
    expected = deduplicate_weather_with_counts(uneven_days).collect()
    request.getfixturevalue("small_tasks")
    assert (
        plan_after_running(deduplicate_weather_with_counts(many_days)).count("Exchange")
        == 1
    )
    assert rows_equal(deduplicate_weather_with_counts(uneven_days).collect(), expected)


def test_daily_summary_uses_bounded_partitions(
    many_days, small_tasks, plan_after_running
):
    daily_df = summarize_by_day(weather_hours(many_days, DAILY_MEASURES))
    assert not holds_a_weather_split(plan_after_running(daily_df))
    assert [
        (row.missing_hours, row.mean_temperature) for row in daily_df.collect()
    ] == [([], 11.5)] * 100


def test_interpolation_does_not_reshuffle_by_accident_id(
    spark, many_days, small_tasks, plan_after_running
):
    raw_df = accidents(
        spark, {}, {"id": "2", "horario": "23:30:00"}, {"id": "3", "horario": None}
    )
    interpolated_df = interpolate_weather(stage_accidents(raw_df), many_days)
    plan = plan_after_running(interpolated_df)
    assert "hashpartitioning(id_accidente" not in plan and not holds_a_weather_split(
        plan
    )
    assert {
        row.id_accidente: row.temperature_2m for row in interpolated_df.collect()
    } == {1: 4.5, 2: 23.0, 3: None}


def test_stream_deduplication_does_not_shuffle_new_rows(
    spark, tmp_path, plan_after_running
):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint, value int", F.col("id") % 2
    )
    for batch_id, end in enumerate([10, 100]):
        batch_df = spark.range(end).selectExpr(
            "nullif(id, 0) AS id", f"{batch_id} AS value"
        )
        new_rows_df = append_new_rows(table, batch_df, ["id"], batch_id)
    first_branch = plan_after_running(new_rows_df).partition("FileScan")[0]
    assert (
        re.search("_word#.*LeftAnti", first_branch) and "Exchange" not in first_branch
    )
    assert sorted(row.id for row in new_rows_df.collect()) == list(range(10, 100))
    assert rows_equal(
        map(tuple, table.read().collect()),
        [(key or None, int(key >= 10)) for key in range(100)],
    )


def test_rate_by_weather_counts_exposure_without_extra_sort(
    spark, many_days, small_tasks, plan_after_running
):
    rates_df = rate_by_weather(stage_accidents(accidents(spark, {}, {})), many_days)
    plan = plan_after_running(rates_df)
    assert "ShuffledHashJoin" in plan and not holds_a_weather_split(plan)
    assert sorted((row.n_hours, row.accidents) for row in rates_df.collect()) == [
        (480, 0),
        (1920, 2),
    ]


def test_weather_code_counts_use_bounded_partitions_for_refetched_days(
    refetched_days, small_tasks, plan_after_running
):
    counts_df = count_by_weather_code(stage_weather(refetched_days))
    assert not any_scan_holds_weather_split(plan_after_running(counts_df))
    assert {row.weather_code: row.n_hours for row in counts_df.collect()} == {
        3: 480,
        51: 24,
        61: 1920 + 343,
    }


def test_refetched_hours_are_deduplicated_before_any_sort(
    refetched_days, plan_after_running, request
):
    expected = weather_hours(refetched_days).collect()
    request.getfixturevalue("small_tasks")
    hourly_df = weather_hours(refetched_days)
    plan = plan_after_running(hourly_df)
    assert not any_scan_holds_weather_split(plan)
    assert "HashAggregate" in plan.rpartition("Sort")[2]
    assert rows_equal(hourly_df.collect(), expected)


def test_quantiles_count_refetched_hours_once_with_bounded_partitions(
    refetched_days, small_tasks, plan_after_running
):
    quantiles_df = monthly_quantiles(weather_hours(refetched_days, NUMERIC_MEASURES))
    assert not any_scan_holds_weather_split(plan_after_running(quantiles_df))
    assert {row.n_values for row in quantiles_df.collect()} == {2424}


def test_daily_summary_uses_bounded_partitions_for_refetched_days(
    refetched_days, small_tasks, plan_after_running
):
    daily_df = summarize_by_day(weather_hours(refetched_days, DAILY_MEASURES))
    assert not any_scan_holds_weather_split(plan_after_running(daily_df))
    assert [
        (row.missing_hours, row.mean_temperature) for row in daily_df.collect()
    ] == [([], 11.5)] * 101
    assert Counter(row.main_code for row in daily_df.collect()) == {51: 1, 61: 100}


def test_monthly_sketches_are_not_merged_in_a_single_task(
    spark, refetched_days, plan_after_running, request, tmp_path
):
    refetched_days.write.parquet(table_path(str(tmp_path), "clima_raw"))
    expected = (
        approx_weather_quantiles(spark, str(tmp_path))
        .where("measure != 'temperature_2m'")
        .collect()
    )
    request.getfixturevalue("small_tasks")
    quantiles_df = approx_weather_quantiles(spark, str(tmp_path))
    sketch_keys = re.findall(
        r"keys=\[(.*?)\], functions=.*percentile_approx",
        plan_after_running(quantiles_df),
    )
    assert sketch_keys and all("task#" in keys for keys in sketch_keys)
    rows = quantiles_df.collect()
    assert rows_equal(
        [row for row in rows if row.measure != "temperature_2m"], expected
    )
    temperatures = {
        row.percentile: row.estimate for row in rows if row.measure == "temperature_2m"
    }
    assert temperatures == {5: 1.0, 25: 5.0, 50: 11.0, 75: 17.0, 95: 22.0, 99: 23.0}


@pytest.mark.parametrize("rank_error", [0.001, 0.03])
def test_quantiles_stay_within_rank_error_on_skewed_partitions(spark, rank_error):
    def make_partition(start, end, date_expr="DATE '2026-01-05'"):
        null_exprs = (
            f"double(NULL) AS {name}"
            for name in NUMERIC_MEASURES
            if name != "precipitation"
        )
        precipitation_expr = f"IF(id % 10 = 9, NULL, sqrt({start} + id * 7919 % {end - start})) AS precipitation"
        return spark.range(start, end, numPartitions=1).selectExpr(
            f"{date_expr} AS fecha", precipitation_expr, *null_exprs
        )

    hourly_df = make_partition(0, 1, "DATE '2026-02-05'")
    for start, end in [
        (0, 3),
        (3, 60_000),
        (55_000, 70_000),
        (70_000, 70_700),
        (9, 10),
    ]:
        hourly_df = hourly_df.union(make_partition(start, end))
    non_null_rows = (
        hourly_df.dropna(subset="precipitation")
        .selectExpr("month(fecha)", "precipitation")
        .collect()
    )
    values_by_month = {
        month: sorted(value for row_month, value in non_null_rows if row_month == month)
        for month in (1, 2)
    }
    rows = (
        monthly_quantiles(hourly_df, range(101), rank_error, tasks=6)
        .orderBy("month", "percentile")
        .collect()
    )
    assert [row.measure for row in rows] == ["precipitation"] * 202
    assert [row.estimate for row in rows[:101]] == sorted(
        row.estimate for row in rows[:101]
    )
    for row in rows:
        values = values_by_month[row.month.month]
        lower_rank = bisect_left(values, row.estimate)
        upper_rank = bisect_right(values, row.estimate)
        assert row.n_values == len(values) and lower_rank < upper_rank
        assert (
            lower_rank / len(values) - rank_error
            <= row.percentile / 100
            <= upper_rank / len(values) + rank_error
        )


@pytest.mark.parametrize("table", ["many_days", "uneven_days", "refetched_days"])
def test_daily_summary_reuses_deduplication_partitioning(
    table, plan_after_running, request
):
    raw_df = request.getfixturevalue(table)
    expected = summarize_by_day(weather_hours(raw_df, DAILY_MEASURES)).collect()
    request.getfixturevalue("small_tasks")
    daily_df = summarize_by_day(weather_hours(raw_df, DAILY_MEASURES))
    plan_after_dedup = plan_after_running(daily_df).partition("Window")[0]
    assert "HashAggregate" in plan_after_dedup and not re.search(
        "Exchange|Sort|ObjectHashAggregate", plan_after_dedup
    )
    assert rows_equal(daily_df.collect(), expected)
