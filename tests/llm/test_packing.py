import json
import os
import struct
import zlib
from functools import cache
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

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
from wetlane.llm.bin_completion import BinCompletion, best_fit_decreasing
from wetlane.llm.packing import Packer, create_default_packer
from wetlane.llm.tokenizing import WordwiseTokenizer, read_tokenizer_definition

pytestmark = pytest.mark.usefixtures("tokenizer_files")

FRAGMENTS = [*" \n\t\xa0\u2003\u3000\x1c\x85aé1'.", "  ", " b", "'s", "<|endoftext|>"]


@cache
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def ids_of(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count by dynamic programming over subsets, breaking ties by the last bin's load."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
                for n_bins, load, size in transitions
            )
        )
    return best[-1][0]


def test_query_packs_each_piece_once_without_gaps(spark, tiny_dir, tmp_path):
    rows = (
        read_documents(tiny_dir)
        + edge_case_documents()
        + [(9100 + n, " a" * n) for n in (1022, 1023, 1024, 2047)]
    )
    expected = []
    for doc_id, text in rows:
        ids = [*ids_of(text), 2]
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -1024))])
        ):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, piece_index, start, end - start, checksum))

    actual = queries.packed_pieces(
        spark, write_dataset(tmp_path, documents=to_arrow_table(rows))
    ).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    for _, pieces in groupby(
        sorted((row.sequence_id, row.offset, row.length) for row in actual),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*pieces, strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 1024
    assert len({row.sequence_id for row in actual}) <= len(
        best_fit_decreasing([row.length for row in actual], 1024)
    )


def test_sharded_packing_preserves_all_documents_and_is_near_optimal(spark):
    rows = [(i, generate_text(i, i % 11)) for i in range(400)]
    packer = Packer(
        create_default_packer().tokenizer_definition,
        end_id=7,
        capacity=64,
        shard_pieces=100,
    )
    sequences = packer.sequences(to_dataframe(spark, rows)).collect()
    unpacked = [
        (doc_id, row.ids[start:end])
        for row in sequences
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([0, *accumulate(row.lengths)]), strict=True
        )
    ]
    assert sorted(unpacked) == [(doc_id, [*ids_of(text), 7]) for doc_id, text in rows]
    assert max(len(row.ids) for row in sequences) <= 64
    assert len(sequences) <= sum(len(row.ids) for row in sequences) / 64 + 4


def test_empty_input_returns_no_pieces(spark):
    assert create_default_packer().pack(to_dataframe(spark, [])).isEmpty()


@pytest.fixture(scope="module")
def wordwise():
    return WordwiseTokenizer(create_default_packer().tokenizer_definition)


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@example(["\n\n", "a\n\n<|endoftext|>"])
@settings(deadline=None, database=None, max_examples=500)
def test_wordwise_encoding_matches_full_text_encoding(wordwise, texts):
    for ids, offsets in wordwise.encode([pa.array(texts)] * 2):
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(ids_of, texts)
        )


def test_rejects_tokenizer_that_can_merge_across_words(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(tokenizer().to_str()) | {"pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(str(tmp_path / "other.json"))


@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), min_size=1, max_size=10),
    st.integers(30, 33),
)
@settings(deadline=None, database=None, max_examples=300)
def test_bin_completion_is_optimal(lengths, capacity):
    bins = BinCompletion(lengths, capacity, steps=10**9).solve()
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert max(map(sum, bins)) <= capacity and len(bins) == optimal_bin_count(
        lengths, capacity
    )


def test_bin_completion_beats_best_fit_and_falls_back_with_zero_step_budget():
    lengths = [51, 27, 26, 23, 23] * 12
    assert len(BinCompletion(lengths, 100, steps=10_000).solve()) == 18
    assert (
        len(BinCompletion(lengths, 100, steps=0).solve())
        == len(best_fit_decreasing(lengths, 100))
        == 22
    )
