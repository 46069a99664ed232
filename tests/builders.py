"""Builders for small test inputs. All accident reports and weather readings are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wetlane.operators.columns import create_literal_df
from wetlane.schemas import (
    ACCIDENT_COLUMNS,
    UPDATE_SCHEMA,
    WEATHER_COLUMNS,
    string_schema,
)
from wetlane.sources.dataset import table_path

_DEFAULT_ACCIDENT_LINE = (
    "1;2026-01-05;segunda-feira;04:30:00;RJ;101;10,5;VILA;Sono;Batida;Com Vítimas;Plena Noite;Crescente;Chuva;"
    "Simples;Reta;Rural;2;0;1;0;1;0;1;2;-7,3;-48,29;REG-RJ;DG1-RJ;POSTO1"
)
_DEFAULT_WEATHER_LINE = (
    "-7.3;-48.29;2026-01-05T04:00;1.5;61;22.0;90;20.0;70;10.0;20.0;0.0;0"
)

DEFAULT_ACCIDENT_ROW = dict(
    zip(ACCIDENT_COLUMNS, _DEFAULT_ACCIDENT_LINE.split(";"), strict=True)
)
DEFAULT_WEATHER_ROW = dict(
    zip(WEATHER_COLUMNS, _DEFAULT_WEATHER_LINE.split(";"), strict=True)
)


def _build_df_with_overrides(
    spark: SparkSession, defaults: Mapping, changes: Iterable[Mapping], schema: str
) -> DataFrame:
    return create_literal_df(
        spark,
        [list({**defaults, **overrides}.values()) for overrides in changes],
        schema,
    )


def accidents(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build raw accident rows by applying each mapping in `changes` to the default row."""
    return _build_df_with_overrides(
        spark, DEFAULT_ACCIDENT_ROW, changes, string_schema(ACCIDENT_COLUMNS)
    )


def weather(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build raw weather rows by applying each mapping in `changes` to the reading for the default accident's hour."""
    return _build_df_with_overrides(
        spark, DEFAULT_WEATHER_ROW, changes, string_schema(WEATHER_COLUMNS)
    )


def updates(spark: SparkSession, *changes: Mapping) -> DataFrame:
    return _build_df_with_overrides(
        spark,
        {"update_id": 1, "received_at": datetime(2026, 2, 1), **DEFAULT_ACCIDENT_ROW},
        changes,
        UPDATE_SCHEMA,
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def parse_csv_records(content: bytes, encoding: str) -> list[list[str]]:
    """Parse file content with the standard library CSV reader, skipping empty lines."""
    return list(
        filter(
            None,
            csv.reader(
                io.StringIO(content.decode(encoding), newline=""), delimiter=";"
            ),
        )
    )


def read_source_files(data_dir: str) -> dict[str, list[list[str]]]:
    """Return the whitespace-trimmed records of each accident source file, including headers."""
    return {
        file["file_name"]: [
            [field.strip() for field in record]
            for record in parse_csv_records(file["content"], "latin-1")
        ]
        for file in read_table_rows(data_dir, "accident_files")
        if file["file_name"].endswith(".csv")
        and not file["file_name"].endswith("_utf8.csv")
    }


def _records_to_table(
    files: Iterable[list[list[str]]], columns: Sequence[str]
) -> pa.Table:
    rows = [
        dict(zip(columns, record, strict=False))
        for records in files
        for record in records[1:]
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.string()) for name in columns])
    )


def load_source_accidents(data_dir: str) -> pa.Table:
    return _records_to_table(read_source_files(data_dir).values(), ACCIDENT_COLUMNS)


def load_converted_accidents(data_dir: str) -> pa.Table:
    """Load rows from the source files, plus any previously converted files that have no matching source."""
    files = read_table_rows(data_dir, "accident_files")
    converted_files = {
        file["file_name"].removesuffix("_utf8.csv")
        + ".csv": parse_csv_records(file["content"], "utf-8")
        for file in files
        if file["file_name"].endswith("_utf8.csv")
    }
    return _records_to_table(
        (converted_files | read_source_files(data_dir)).values(), ACCIDENT_COLUMNS
    )


def load_source_weather(data_dir: str) -> pa.Table:
    files = read_table_rows(data_dir, "weather_files")
    return _records_to_table(
        (parse_csv_records(file["content"], "utf-8") for file in files), WEATHER_COLUMNS
    )
