"""Streaming job tests on hand-built micro-batches.

A failure is injected after the last batch is written but before it is committed, so that Spark replays it.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import accidents, load_source_accidents, updates, weather
from tests.comparison import assert_same_rows, run_sql
from wetlane.operators.columns import create_literal_df
from wetlane.plain_sql import load_sql
from wetlane.plans.weather_hours import weather_hours
from wetlane.sources.committed import AppendTable
from wetlane.streaming import bursts, enrichment, health, ingest, queries, totals
from wetlane.streaming.memory import PartitionedTable


def crash_and_recover(job):
    def store_and_fail(batch_df, batch_id):
        job.store(batch_df, batch_id)
        raise InterruptedError("stopped before the commit")

    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        replace(job, store=store_and_fail).catch_up()
    return job.catch_up()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that rebuilds and runs `make_job(*streams, job_dir)` for each batch.

    Each batch is a list with one DataFrame per input stream.
    """

    def run(make_job, *batches, crash=True):
        for batch_number, batch in enumerate(batches, 1):
            streams = []
            for stream_index, df in enumerate(batch):
                df.coalesce(1).write.parquet(
                    str(tmp_path / f"input{stream_index}"), mode="append"
                )
                streams.append(
                    spark.readStream.schema(df.schema).parquet(
                        str(tmp_path / f"input{stream_index}")
                    )
                )
            job = make_job(*streams, str(tmp_path / "job"))
            result_df = (
                crash_and_recover(job)
                if crash and batch_number == len(batches)
                else job.catch_up()
            )
        return result_df

    return run


def test_accident_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    job = ingest.build_accident_ingest_job(spark, str(input_dir), str(tmp_path / "job"))
    (input_dir / "notes.txt").write_text("id\n0\n")
    assert job.catch_up().isEmpty()
    (input_dir / "first [a].csv").write_text("id\n1\n1\n")
    job.catch_up()
    (input_dir / "_at 10:00.csv").write_text("id\n1\n")
    assert_same_rows(
        crash_and_recover(job).select("file_name"),
        [["first [a].csv"]] * 2 + [["_at 10:00.csv"]],
    )


def test_late_weather_duplicate_with_reformatted_key_is_dropped(spark, feed, tmp_path):
    initial_df = weather(spark, {}, {"timestamp": "2099-01-01T00:00"})
    late_df = weather(
        spark,
        {"latitude": "-7.30", "precipitation": "0"},
        {"timestamp": "2018-01-01T01:00"},
        {"latitude": "x"},
    )
    hourly_df = feed(ingest.weather_hours_job, [initial_df], [late_df])
    assert_same_rows(
        hourly_df.select("hora", "precipitation"), [(4, 1.5), (0, 1.5), (1, 1.5)]
    )
    assert_same_rows(
        AppendTable(spark, str(tmp_path / "job/unplaced"), late_df.schema).read(),
        late_df.where("latitude = 'x'"),
    )


def test_updates_are_enriched_exactly_once(spark, feed):
    hourly_df = weather_hours(weather(spark, {}))
    early_df = updates(spark, {"received_at": datetime(2026, 1, 5, 4, 29, 59, 1)})
    null_date_df = updates(spark, {"update_id": 2, "data_inversa": None})
    result_df = feed(
        lambda stream, job_dir: enrichment.enriched_updates_job(
            stream, hourly_df, job_dir
        ),
        [early_df],
        [null_date_df],
    )
    assert_same_rows(
        result_df.select("update_id", "delay_seconds", "clima_join_match"),
        [(1, -1, True), (2, None, False)],
    )


def test_accidents_join_weather_regardless_of_arrival_order(spark, feed):
    first_batch = [
        accidents(
            spark,
            {"id": "before", "horario": "05:00:00"},
            {"id": "never", "latitude": None},
        ),
        weather(spark, {}),
    ]
    second_batch = [
        accidents(
            spark,
            {"id": "after"},
            {"id": "after"},
            {"id": "together", "horario": "05:30:00"},
        ),
        weather(
            spark,
            {"latitude": "-7.30"},
            {"timestamp": "2026-01-05T05:00", "precipitation": "5"},
            {"latitude": None},
        ),
    ]
    assert_same_rows(
        feed(enrichment.accident_weather_job, first_batch, second_batch).select(
            "id_origen", "clima_precipitation"
        ),
        [
            ("before", 5.0),
            ("never", None),
            ("after", 1.5),
            ("after", 1.5),
            ("together", 5.0),
        ],
    )


def test_daily_totals_include_late_rows_after_far_future_date(spark, feed):
    initial_df = accidents(spark, {}, {"data_inversa": "2099-01-01"})
    late_df = accidents(spark, {}, {"data_inversa": "NA"})
    assert_same_rows(
        feed(totals.daily_totals_job, [initial_df], [late_df]).select(
            "data_inversa", "accidents"
        ),
        [(date(2026, 1, 5), 2), (date(2099, 1, 1), 1), (None, 1)],
    )


def test_late_rows_trigger_and_update_alerts(spark, feed):
    initial_df = accidents(
        spark, {}, {}, {"horario": "06:59:59"}, {"data_inversa": "2099-01-01"}
    )
    alerts_df = feed(
        totals.highway_alerts_job,
        [initial_df],
        [accidents(spark, {"horario": "05:00:00"})],
    )
    assert_same_rows(
        alerts_df.selectExpr("hour(period_start)", "accidents"), [(3, 3), (4, 4)]
    )


def test_corrected_totals_drop_empty_groups_and_ignore_stale_updates(spark, feed):
    initial_df = updates(
        spark,
        {"update_id": 5, "uf": None, "mortos": "2"},
        {"id": "2", "update_id": 6, "mortos": "1"},
    )
    corrections_df = updates(
        spark, {"update_id": 7, "mortos": None}, {"id": "2", "update_id": 4, "uf": "SP"}
    )
    assert_same_rows(
        feed(totals.corrected_totals_job, [initial_df], [corrections_df]),
        [("RJ", date(2026, 1, 5), 2, 1, 2)],
    )


def test_late_row_merges_two_bursts(spark, feed):
    initial_df = accidents(
        spark,
        *(
            {"horario": time}
            for time in ("03:00:00", "03:30:00", "05:30:00", "05:40:00", "06:40:01")
        ),
    )
    assert_same_rows(
        feed(
            bursts.bursts_job,
            [initial_df],
            [accidents(spark, {"mortos": "1"}, {"horario": "05:30:00"})],
        ),
        [("RJ", "VILA", datetime(2026, 1, 5, 3), datetime(2026, 1, 5, 5, 40), 6, 1)],
    )


def test_multi_day_burst_is_extended_from_either_end(spark, feed):
    records = [
        {"data_inversa": f"2026-01-0{day}", "horario": f"{hour:02d}:30:00"}
        for day in range(1, 6)
        for hour in range(24)
    ]
    batches = [
        [accidents(spark, *rows)]
        for rows in (
            records[1:20],
            records[20:-1],
            [records[-1]],
            [records[0], records[50]],
        )
    ]
    expected = [
        (
            "RJ",
            "VILA",
            datetime(2026, 1, 1, 0, 30),
            datetime(2026, 1, 5, 23, 30),
            121,
            0,
        )
    ]
    assert_same_rows(feed(bursts.bursts_job, *batches), expected)


def make_history_df(spark, kind, day_offsets):
    dates = [date(2026, 1, 1) + timedelta(offset) for offset in day_offsets]
    if kind == "weather":
        return weather(spark, *({"timestamp": f"{day}T04:00"} for day in dates))
    if kind == "calls":
        calls = [(1, 1, datetime(day.year, day.month, day.day), 200) for day in dates]
        return create_literal_df(
            spark,
            calls,
            "request_id bigint, attempt int, sent_at timestamp_ntz, http_status int",
        )
    return {"accidents": accidents, "updates": updates}[kind](
        spark, *({"id": str(day), "data_inversa": str(day)} for day in dates)
    )


@pytest.mark.parametrize(
    ("make_job", "kinds"),
    [
        (ingest.weather_hours_job, ["weather"]),
        (enrichment.accident_weather_job, ["accidents", "weather"]),
        (health.fetch_health_job, ["calls"]),
        (totals.highway_alerts_job, ["accidents"]),
        (totals.corrected_totals_job, ["updates"]),
        (bursts.bursts_job, ["accidents"]),
    ],
)
def test_small_batch_reads_only_affected_state_partitions(
    spark, feed, monkeypatch, make_job, kinds
):
    file_counts = []
    original_read = PartitionedTable.read

    def spy_read(table, before=None, parts=None):
        df = original_read(table, before, parts)
        if before is not None:
            file_counts.append(len(df.inputFiles()))
        return df

    feed(
        make_job,
        [make_history_df(spark, kind, range(25)) for kind in kinds],
        crash=False,
    )
    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    feed(make_job, [make_history_df(spark, kind, [12]) for kind in kinds], crash=False)
    assert 1 <= max(file_counts) <= 2


def test_partition_is_compacted_and_replay_is_idempotent(spark, tmp_path):
    schema = "key int, n int"
    table = PartitionedTable(
        spark,
        str(tmp_path),
        schema,
        F.col("key") % 2,
        ["key"],
        live="n > 0",
        most_folders=2,
    )
    batches = [[(0, 1), (1, 1), (None, 1)], [(0, 2), (2, 2)], [(2, 0)], [(0, 4)], []]
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.add(create_literal_df(spark, batches[batch_id], schema), batch_id)
    assert_same_rows(table.read(), [(0, 4), (1, 1), (None, 1)])
    assert_same_rows(table.read(before=2, parts=["0"]), [(0, 2), (2, 2)])
    assert len(table.read(parts=["0"]).inputFiles()) <= 2


def test_fetch_health_deduplicates_calls_across_batches(spark, feed):
    schema = "request_id bigint, attempt int, sent_at timestamp_ntz, http_status int"
    timeout = (1, 1, datetime(2026, 5, 1, 9, 59), None)
    throttled = (1, 2, datetime(2026, 5, 1, 9), 429)
    batches = [
        [create_literal_df(spark, calls, schema)]
        for calls in ([timeout], [timeout, throttled, throttled])
    ]
    assert_same_rows(
        feed(health.fetch_health_job, *batches),
        [(datetime(2026, 5, 1, 9), 2, 0, 1, 1, 0, 1, 50.0)],
    )


def test_streaming_ingest_matches_batch_load(spark, data_dir):
    assert_same_rows(
        queries.stream_accident_files(spark, data_dir).drop("file_name"),
        load_source_accidents(data_dir),
    )


def test_streaming_join_matches_same_accidents_as_batch_join(spark, awkward_dir):
    columns = ["id_origen", "data_inversa", "horario", "uf", "clima_join_match"]
    expected_df = run_sql(awkward_dir, load_sql("accidents_with_mart_weather")).select(
        columns
    )
    assert_same_rows(
        queries.stream_accident_weather_join(spark, awkward_dir).select(columns),
        expected_df,
    )
