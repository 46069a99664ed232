import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wetlane.llm.arrays import Texts, slice_batches

TEXTS = st.lists(st.text("ab é\n\x00", max_size=60), max_size=8)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_splitting_and_hashing_depend_only_on_bytes(strings):
    texts = Texts.of(pa.array(["sliced off", *strings])[1:])
    words = texts.words()
    actual = [
        texts.data[start:end].tobytes()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == [word for text in strings for word in text.encode().split()]
    assert words.counts.tolist() == [len(text.encode().split()) for text in strings]
    hashes = texts.hashes(words.starts, words.ends).tolist()
    assert (
        len(set(zip(actual, hashes, strict=True)))
        == len(set(actual))
        == len(set(hashes))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_slice_batches_preserves_rows_and_exceeds_size_limit_by_at_most_one_row(
    strings,
):
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches(
            [pa.record_batch({"text": pa.array(strings, pa.string())})], 50
        )
    ]
    assert [text for batch in batches for text in batch] == strings
    assert all(len("".join(batch[:-1]).encode()) < 50 for batch in batches)
