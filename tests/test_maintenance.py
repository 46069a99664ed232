from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import accidents, load_source_accidents, updates
from tests.comparison import to_tuples, assert_same_rows, run_sql
from wetlane.maintenance import keyed_accidents, queries
from wetlane.maintenance.keyed_accidents import KeyedAccidentTable
from wetlane.maintenance.reports import ReportTable
from wetlane.maintenance.weather import WeatherTable
from wetlane.plain_sql import load_sql
from wetlane.plans.weather_hours import weather_hours
from wetlane.sources.dataset import read_raw_accidents, read_raw_weather, read_table

FIFTH, SIXTH, SEVENTH = (date(2026, 1, day) for day in (5, 6, 7))


def stop(*_):
    raise InterruptedError


def test_batched_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    table = ReportTable(spark, str(tmp_path))
    updates_df = read_table(spark, awkward_dir, "accident_updates")
    table.start_from(read_raw_accidents(spark, awkward_dir))
    for batch_id in (1, 0, 1):
        table.upsert(updates_df.where(F.pmod("update_id", 2) == batch_id))
    assert_same_rows(
        table.read(), run_sql(awkward_dir, load_sql("upsert_accident_updates"))
    )
    assert_same_rows(
        table.rejected(), updates_df.where("id IS NULL OR id IN ('', 'NA')")
    )


def test_batched_weather_merges_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    table = WeatherTable(spark, str(tmp_path))
    responses_df = read_table(spark, awkward_dir, "hourly_replies")
    table.start_from(weather_hours(read_raw_weather(spark, awkward_dir)))
    for batch_id in (1, 0, 1):
        table.merge_replies(responses_df.where(F.pmod("reply_id", 2) == batch_id))
    assert_same_rows(
        table.read(), run_sql(awkward_dir, load_sql("merge_weather_replies"))
    )


def test_appended_rows_get_surrogate_keys_after_existing_rows(spark, tiny_dir):
    columns = "id_accidente, id_origen, data_inversa, horario, uf, municipio, mortos"
    sql = f"SELECT {columns} FROM ({load_sql('stage_accidents')})"
    existing_rows = to_tuples(run_sql(tiny_dir, sql))
    new_rows = to_tuples(
        run_sql(tiny_dir, sql, accidentes_raw=load_source_accidents(tiny_dir))
    )
    expected = [(*row, False) for row in existing_rows] + [
        (key + len(existing_rows), *rest, True) for key, *rest in new_rows
    ]
    assert_same_rows(queries.append_with_stable_keys(spark, tiny_dir), expected)


def test_interrupted_append_ingests_each_file_exactly_once(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "delivered"
    landing_dir.mkdir()
    table = KeyedAccidentTable(spark, str(tmp_path / "table"))
    table.start_from(accidents(spark, {"id": "z"}))
    (landing_dir / "2.csv").write_text("id\ny\nx\n")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_accidents, "source_records", stop)
        table.append_files(str(landing_dir))
    (landing_dir / "1.csv").write_text("id\nx\n")
    (landing_dir / "3.csv").write_text("id\n")
    (landing_dir / "_4:00.csv").write_text("id\na\n")
    for _ in range(2):
        table.append_files(str(landing_dir))
        assert_same_rows(
            table.read().select("id_accidente", "id_origen"),
            list(enumerate("zxyax", 1)),
        )
