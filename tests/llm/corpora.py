"""Builders for small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wetlane.sources.dataset import table_path

Document = tuple[int | None, str | None]

# Names of the operators' intermediate and output columns, used to test for name collisions.
CLASHING_COLUMNS = (
    "key",
    "row",
    "count",
    "words",
    "offset",
    "start",
    "label",
    "lot",
    "margin",
    "score",
    "node",
    "number",
    "kept",
    "held_out",
    "_salt",
    "_rank",
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "né", "tu", "ra", "so", "vi"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, null ids, duplicate rows, and one id with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, generate_text(9004, 30_000)),
        (9005, "x" * 70_000),
        (9006, "ÉCOLE İ K 😀 \x00 ß"),
        (None, generate_text(9007, 40)),
        (None, None),
        *[(9008, generate_text(9008, 40))] * 3,
        (9009, generate_text(9009, 40)),
        (9009, generate_text(9010, 40)),
    ]


def to_arrow_table(rows: Sequence[Document], **extra_columns: Sequence) -> pa.Table:
    """Build a table from `rows`, adding `CLASHING_COLUMNS` (some all null) and `extra_columns` as strings."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": [row[1] for row in rows],
    }
    columns |= {
        name: [name if len(name) > 4 else None] * len(rows) for name in CLASHING_COLUMNS
    } | extra_columns
    return pa.table(
        columns,
        pa.schema(
            {name: pa.int64() if name == "doc_id" else pa.string() for name in columns}
        ),
    )


def to_dataframe(
    spark: SparkSession, rows: Sequence[Document], **extra_columns: Sequence
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, **extra_columns)).coalesce(3)


def write_dataset(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


def read_arrow_table(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, table_name))


def read_documents(data_dir: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in read_arrow_table(data_dir, "documents").to_pylist()
    ]
