from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    edge_case_documents,
    generate_text,
    read_documents,
    write_dataset,
)
from wetlane.llm import queries
from wetlane.llm.exact_dedup import Fingerprinter, copy_groups, drop_duplicate_texts
from wetlane.plain_sql import load_sql


def test_query_matches_reference_sql(spark, tiny_dir, tmp_path):
    long_text = generate_text(9004, 30_000)
    variant_rows = [
        (9100, long_text.replace("k", "K")),
        (9101, long_text[:-1] + "!"),
        (9102, "É"),
        (9103, "é"),
        (None, "é"),
    ]
    documents = to_arrow_table(
        read_documents(tiny_dir) + edge_case_documents() + variant_rows
    )
    actual = queries.exact_duplicates(
        spark, write_dataset(tmp_path, documents=documents)
    )
    assert_same_rows(
        actual,
        run_sql(str(tmp_path), load_sql("exact_duplicates"), documents=documents),
    )


def test_chunked_fingerprint_matches_polynomial_hash_of_full_text(spark):
    rows = [
        (1, ""),
        (2, "seven b"),
        (3, "Eight by"),
        (4, generate_text(4, 50)),
        (4, generate_text(4, 50)),
    ]
    hasher = Fingerprinter(chunk_bytes=7)
    expected = {
        (
            doc_id,
            sum(byte * hasher.base**i for i, byte in enumerate(text.encode().lower()))
            % hasher.modulus,
        )
        for doc_id, text in rows
    }
    assert_same_rows(
        hasher.fingerprints(to_dataframe(spark, rows)).select(
            "key.doc_id", "fingerprint"
        ),
        list(expected),
    )


def test_colliding_fingerprints_do_not_merge_different_texts(spark):
    rows = list(enumerate([f"{i % 40:06b}" for i in range(100)] + ["a", "A"]))
    groups = copy_groups(
        to_dataframe(spark, rows),
        Fingerprinter(fold_case=False, chunk_bytes=2, modulus=3, base=2),
    )
    ids_by_text = {
        text: [doc_id for doc_id, other_text in rows if other_text == text]
        for _, text in rows
    }
    expected = [
        (doc_id, max(ids_by_text[text]), len(ids_by_text[text]))
        for doc_id, text in rows
    ]
    assert_same_rows(
        groups.selectExpr("key.doc_id", "keeper.doc_id AS keep_id", "group_size"),
        expected,
    )


def test_deduplicates_large_groups_and_identical_rows_preserving_all_columns(spark):
    rows = [
        *((doc_id, "Same") for doc_id in range(600)),
        (700, "twice"),
        (700, "twice"),
        (700, "other"),
        (None, None),
    ]
    expected = [(599, "Same"), (700, "twice"), (700, "other"), (None, None)]
    assert_same_rows(
        drop_duplicate_texts(to_dataframe(spark, rows)), to_arrow_table(expected)
    )


def test_empty_input_returns_no_groups(spark):
    assert copy_groups(to_dataframe(spark, [])).isEmpty()
