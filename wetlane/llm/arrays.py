"""Flat NumPy views of Arrow text batches, for vectorized tokenization and hashing inside tasks."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Intermediate arrays take tens of bytes per byte of text; slices of this size keep them in the CPU cache.
SLICE_BYTES = 2**19

_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONG_SPAN_BYTES = 32


def make_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~make_byte_lookup(b" \t\n\v\f\r")
# ASCII letters and digits, plus all non-ASCII bytes.
WORD_BYTES = make_byte_lookup(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values with the SplitMix64 finalizer, which is a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Deduplicate like `np.unique`, but always by sorting, which is several times faster on hashes."""
    values = np.sort(values)
    return values[run_start_mask(values)]


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges within a batch of texts. The spans of text `i` are at `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray, offsets: np.ndarray) -> "Spans":
        """Find the maximal runs of true values in `mask`, split at `offsets`."""
        prev_mask = np.insert(mask, 0, False)
        curr_mask = np.append(mask, False)
        is_boundary = prev_mask != curr_mask
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & curr_mask)
        return cls(
            starts,
            np.flatnonzero(is_boundary & prev_mask),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored in one byte array: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        is_large_type = pa.types.is_large_string(
            column.type
        ) or pa.types.is_large_binary(column.type)
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer,
            np.int64 if is_large_type else np.int32,
            column.offset + len(column) + 1,
        )
        offsets = offsets[column.offset :].astype(np.int64)
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Copy the given byte ranges into a new batch, with one text per range."""
        parts = [
            self.data[start:end]
            for start, end in zip(
                starts.tolist(), (starts + lengths).tolist(), strict=True
            )
        ]
        return Texts(
            np.concatenate([self.data[:0], *parts]), lengths_to_offsets(lengths)
        )

    def words(self, word_bytes: np.ndarray = NOT_SPACE) -> Spans:
        """Tokenize each text into maximal runs of `word_bytes`."""
        return Spans.where(word_bytes[self.data], self.offsets)

    def octets(self) -> np.ndarray:
        """Return the zero-padded little-endian uint64 starting at each byte offset, including the end offset."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        chunks, lengths = self.octets(), ends - starts
        hashes = mix64(
            mix64(lengths.astype(np.uint64))
            ^ (chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        )
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            active = np.flatnonzero(lengths > offset)
            chunk = (
                chunks[starts[active] + offset]
                & _BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
        for span_idx in np.flatnonzero(lengths > _LONG_SPAN_BYTES):
            hashes[span_idx] = xxhash.xxh3_64_intdigest(
                self.data[starts[span_idx] : ends[span_idx]]
            )
        return hashes


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most `max_bytes` of the column `by`, plus one row."""
    for batch in batches:
        if batch.num_rows:
            slice_starts = np.flatnonzero(
                run_start_mask(Texts.of(batch[by]).offsets[:-1] // max_bytes)
            )
            for start, end in pairwise([*slice_starts, batch.num_rows]):
                yield batch.slice(start, end - start)
