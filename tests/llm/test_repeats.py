import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    edge_case_documents,
    generate_text,
    read_documents,
    write_dataset,
)
from wetlane.llm import queries
from wetlane.llm.arrays import Texts
from wetlane.llm.repeats import SubstringDeduplicator
from wetlane.llm.run_length_index import (
    RunLengthIndex,
    build_suffix_array,
    encode_symbols,
)

STRINGS = st.lists(
    st.text("ab\x00", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=30
)


def to_symbols(strings):
    return encode_symbols(Texts.of(pa.array(strings)))


def brute_force_remove_repeats(rows, window_size):
    """Return `(doc_id, original bytes, removed ranges, retained bytes)` for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            data,
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            retained,
        )
    return [results[row] for row in rows]


def test_query_matches_brute_force_deduplication(spark, tiny_dir, tmp_path):
    passage = generate_text(1, 60).replace("é", "e")
    boundary_rows = [
        (9100, f"<{passage[:100]}>"),
        (9101, f"[{passage[:100]}]"),
        (9102, f"({passage[:99]})"),
        (-5, passage[:50]),
    ]
    rows = (
        read_documents(tiny_dir)
        + edge_case_documents()
        + boundary_rows
        + [(9103, "new " + generate_text(9004, 30_000)[5000:30_000])]
    )
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, data, spans, retained in brute_force_remove_repeats(rows, 100)
    ]
    assert_same_rows(
        queries.repeated_substrings(
            spark, write_dataset(tmp_path, documents=to_arrow_table(rows))
        ),
        expected,
    )


def test_frequent_passages_are_deduplicated_over_multiple_rounds(spark):
    rng = random.Random(3)
    passage = generate_text(2, 12)
    texts = [
        "".join(rng.choices("ab", k=30)) + passage + "".join(rng.choices("ab", k=9))
        for _ in range(40)
    ]
    rows = [(None, passage), *enumerate(texts)]
    result_df = SubstringDeduplicator(
        min_bytes=12, anchor_bytes=5, copies_per_part=8
    ).remove(to_dataframe(spark, rows))
    expected = [
        (doc_id, [{"start": start, "end": end} for start, end in spans], retained)
        for doc_id, _, spans, retained in brute_force_remove_repeats(rows, 12)
    ]
    assert_same_rows(result_df.select("key.doc_id", "removed", "kept"), expected)


def test_empty_table_has_no_repeats(spark):
    assert SubstringDeduplicator().remove(to_dataframe(spark, [])).isEmpty()


@given(STRINGS)
@settings(deadline=None, database=None)
def test_suffix_array_matches_naive_sort(strings):
    text = to_symbols(strings)
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:].tolist()
    )


@given(STRINGS, STRINGS, st.integers(1, 12))
@settings(deadline=None, database=None, max_examples=40)
def test_matching_statistics_equal_longest_indexed_prefix_lengths(
    indexed_texts, query_texts, max_length
):
    expected = [
        max(
            size
            for size in range(min(max_length, len(text) - start) + 1)
            if any(
                text[start : start + size] in indexed_text
                for indexed_text in indexed_texts
            )
        )
        for text in query_texts
        for start in range(len(text) + 1)
    ]
    assert (
        RunLengthIndex(to_symbols(indexed_texts))
        .matching_statistics(to_symbols(query_texts), max_length)
        .tolist()
        == expected
    )


@given(STRINGS, st.integers(1, 12))
@settings(deadline=None, database=None)
def test_index_finds_repeats_within_indexed_text(strings, min_length):
    joined = b"|".join(strings)
    windows = {
        start: joined[start : start + min_length]
        for start in range(len(joined) - min_length + 1)
    }
    expected = [
        start
        for start, window in windows.items()
        if b"|" not in window and joined.find(window) < start
    ]
    assert (
        np.sort(RunLengthIndex(to_symbols(strings)).repeats(min_length)).tolist()
        == expected
    )


def test_duplicate_texts_add_few_index_runs():
    baseline_runs, runs_with_duplicates = (
        RunLengthIndex(to_symbols([generate_text(1, 200).encode()] * copies)).n_runs
        for copies in (1, 20)
    )
    assert runs_with_duplicates <= baseline_runs + 20
