import random
import re

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    edge_case_documents,
    generate_text,
    read_arrow_table,
    read_documents,
    write_dataset,
)
from wetlane.llm import queries
from wetlane.llm.decontamination import Decontaminator
from wetlane.operators.columns import create_literal_df
from wetlane.plain_sql import load_sql

ITEM_SCHEMA = "item_id bigint, text string"


def test_query_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, tiny_dir, tmp_path
):
    long_doc_words = generate_text(9004, 30_000).split()
    edge_case_items = [
        (900, None),
        (901, "?!"),
        (902, ", ".join(long_doc_words[-10:]).replace("k", "K")),
        (902, " ".join(long_doc_words[:12])),
        (1000, "École"),
        (903, "İ K"),
        (903, "İ K"),
        (None, generate_text(9009, 40)),
        (904, " ".join(long_doc_words[50:59]) + " other"),
    ]
    items = read_arrow_table(tiny_dir, "benchmark").to_pylist() + [
        {"item_id": item_id, "text": text} for item_id, text in edge_case_items
    ]
    tables = {
        "documents": to_arrow_table(read_documents(tiny_dir) + edge_case_documents()),
        "benchmark": pa.Table.from_pylist(
            [item | {"words": 1, "needed": None} for item in items]
        ),
    }
    actual = queries.benchmark_contamination(spark, write_dataset(tmp_path, **tables))
    assert_same_rows(
        actual, run_sql(str(tmp_path), load_sql("benchmark_contamination"), **tables)
    )
    assert not re.search(
        "Python|InArrow|Pandas|Cartesian|NestedLoop",
        actual._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**26], ids=["shuffled", "broadcast"])
def test_finds_all_ngram_matches_in_repetitive_texts(spark, broadcast_bytes):
    rng = random.Random(5)
    docs = [rng.choices("aab", k=rng.randrange(80)) for _ in range(60)]
    items = [rng.choices("aab", k=size) for size in (6, 7, 9, 10, 11, 25, 40)] + [
        ["a"] * 15
    ]
    expected = []
    for doc_id, words in enumerate(docs):
        matched_positions, item_ids = set(), set()
        for item_id, item in enumerate(items):
            ngram_size = min(len(item), 10)
            for start in range(len(words) - ngram_size + 1):
                if "".join(words[start : start + ngram_size]) in "".join(item):
                    matched_positions.update(range(start, start + ngram_size))
                    item_ids.add(item_id)
        expected.append((doc_id, len(words), len(matched_positions), sorted(item_ids)))
    corpus, benchmark = (
        list(enumerate(map(" ".join, texts))) for texts in (docs, items)
    )
    report = Decontaminator(10, broadcast_bytes).report(
        to_dataframe(spark, corpus), create_literal_df(spark, benchmark, ITEM_SCHEMA)
    )
    assert_same_rows(
        report.select("key.doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_finds_matches_at_start_and_end_of_long_text(spark):
    item_text = generate_text(1, 10)
    docs = to_dataframe(
        spark, [(1, f"{item_text} {generate_text(2, 300_000)} {item_text}")]
    )
    report = Decontaminator().report(
        docs, create_literal_df(spark, [(7, item_text)], ITEM_SCHEMA)
    )
    assert_same_rows(report.drop("key"), [(300_020, 20, [7])])


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x100), 0x2028, 0x3000, 0xFFFF, 0x1F600]
    docs = to_dataframe(spark, [(code, f"a{chr(code)}b") for code in code_points])
    report = Decontaminator().report(
        docs, create_literal_df(spark, [(1, "a b")], ITEM_SCHEMA)
    )
    delimiters = {code for code in range(0x80) if not chr(code).isalnum()}
    expected = [
        (code, 2, 2) if code in delimiters else (code, 1, 0) for code in code_points
    ]
    assert_same_rows(report.select("key.doc_id", "n_words", "n_hit"), expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, "plain words"), (2, None), (2, None), (None, "the answers")]
    docs = to_dataframe(
        spark, [*clean_rows, (1, "So: THE answer!"), (None, "the-answer")]
    )
    assert_same_rows(
        Decontaminator().drop_contaminated(
            docs, create_literal_df(spark, [(1, "the answer")], ITEM_SCHEMA)
        ),
        to_arrow_table(clean_rows),
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        Decontaminator()
        .report(
            to_dataframe(spark, []), create_literal_df(spark, [(1, "a")], ITEM_SCHEMA)
        )
        .isEmpty()
    )
    report = Decontaminator().report(
        to_dataframe(spark, [(1, "a b")]), create_literal_df(spark, [], ITEM_SCHEMA)
    )
    assert_same_rows(report.drop("key"), [(2, 0, [])])
