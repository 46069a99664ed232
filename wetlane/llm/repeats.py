"""Exact substring deduplication of a corpus using run-length indexes.

A *window* is `min_bytes` consecutive bytes of a text. A large corpus does not fit in a single index,
so windows are partitioned into shards such that identical windows are co-located:

1. A window's *anchor* is its minimizer: the smallest hash among its shorter substrings. Identical windows
   have the same anchor, and adjacent windows usually do. An anchor that occurs once has no duplicates.
2. Every other anchor is assigned a partition key, `home`: one of the text blocks it occurs in. Consecutive
   windows with the same `home` are merged into one *segment*, so a duplicated passage is shuffled only once.
3. Each task indexes the earliest segment of each of its `home` keys, streams the matching statistics of
   the later segments, and marks the long matches. The unmatched remainder can only contain duplicates of
   itself, which are found with a second index.

To handle skew, the `home` of a frequent anchor is salted into `parts`. Windows not marked within their
part are processed again, using whole windows as anchors. Each round leaves one copy per part, so few
rounds are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count
from wetlane.llm.arrays import (
    Spans,
    Texts,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    slice_batches,
)
from wetlane.llm.documents import KEY_TYPE, distinct_texts, select_keyed_texts
from wetlane.llm.run_length_index import RunLengthIndex, encode_symbols
from wetlane.operators.joins import lookup_join, salted_join
from wetlane.sources.workspace import write_scratch_table

_BLOCK_BYTES = 4096
_BLOCK_MASK = 2**31 // _BLOCK_BYTES - 1
_ANCHOR_SLICE_BYTES = 2**16
# Index lookups are random access, so keep each index small enough for the CPU cache.
_INDEX_BYTES = 2**19
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every byte covered by a window that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller key, or at a smaller offset in the same document. Windows
    may overlap, never span documents, and are matched against the original input. `anchor_bytes` and
    `copies_per_part` only affect performance, never the result.
    """

    min_bytes: int = 100
    anchor_bytes: int = 32
    copies_per_part: int = 128

    def __post_init__(self) -> None:
        if min(self.min_bytes, self.anchor_bytes) < 1 or self.copies_per_part < 4:
            raise ValueError(
                "lengths must be positive, and a part must take at least 4 copies"
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return `key`, `n_bytes`, the maximal `removed` byte ranges and the `kept` bytes for each row.

        Texts are processed as UTF-8 bytes, so `kept` may contain partial characters. Null text is treated
        as empty. Identical rows with the same id do not count as earlier occurrences of each other.
        Other columns are ignored.
        """
        ranges_by_key = (
            self.repeated_ranges(docs)
            .groupBy("key")
            .agg(F.collect_list(F.struct("start", "end")).alias("marks"))
        )
        schema = f"key {KEY_TYPE}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
        return lookup_join(select_keyed_texts(docs), ranges_by_key, ["key"]).mapInArrow(
            _remove_marked_bytes, schema
        )

    def repeated_ranges(self, docs: DataFrame) -> DataFrame:
        """Return possibly overlapping byte ranges (`key`, `start`, `end`) covering exactly the duplicate windows."""
        projection = ["key", "0L AS start", "binary(text) AS text"]
        raw_chunks = select_keyed_texts(docs).selectExpr(*projection)
        chunks = distinct_texts(docs).selectExpr(*projection)
        segments = self._segments(
            raw_chunks, chunks, ["key"], min(self.anchor_bytes, self.min_bytes)
        )
        range_dfs = []
        while True:
            partitioned = segments.repartition("shard").sortWithinPartitions("shard")
            results = partitioned.mapInArrow(
                self._judge, f"key {KEY_TYPE}, start bigint, end bigint, text binary"
            )
            results = write_scratch_table(results, "repeats")
            range_dfs.append(results.where("text IS NULL").drop("text"))
            unresolved = results.where("text IS NOT NULL").drop("end")
            if unresolved.isEmpty():
                return reduce(DataFrame.union, range_dfs)
            segments = self._segments(
                unresolved, unresolved, ["key", "start"], self.min_bytes
            )

    def _segments(
        self,
        raw_chunks: DataFrame,
        chunks: DataFrame,
        key_cols: list[str],
        anchor_bytes: int,
    ) -> DataFrame:
        """Return the segments of `chunks` that may contain duplicates, each with its `shard`.

        `key_cols` identify a chunk. Anchors are computed from `raw_chunks`, the same chunks before the
        shuffle that drops duplicate rows.
        """
        schema = f"key {KEY_TYPE}, start bigint, runs array<struct<anchor: bigint, first: int, size: int>>"
        runs = raw_chunks.mapInArrow(
            partial(self._anchor_runs, anchor_bytes), schema
        ).select(*key_cols, F.inline("runs"))
        block_id = F.xxhash64(*key_cols).bitwiseAND(~_BLOCK_MASK) + F.expr(
            f"first DIV {_BLOCK_BYTES}"
        )
        anchors = (
            runs.groupBy("anchor")
            .agg(row_count("count"), F.min(block_id).alias("home"))
            .where("count > 1")
        )
        anchors = write_scratch_table(anchors, "anchors")

        # Round up to a power of two so that a passage's anchors get the same part count and their runs merge.
        parts_expr = f"shiftleft(1L, int(greatest(ceil(log2(count / {self.copies_per_part})), 0))) AS parts"
        routed_runs = salted_join(
            runs,
            anchors.selectExpr("anchor", "home", parts_expr),
            ["anchor"],
            "inner",
            counts=anchors,
        )
        route = F.sort_array(
            F.collect_set(F.struct("first", "size", "home", "parts"))
        ).alias("route")
        routes = write_scratch_table(
            routed_runs.groupBy(*key_cols).agg(route), "routes"
        )

        schema = f"key {KEY_TYPE}, start bigint, text binary, home bigint, parts bigint"
        segments = chunks.join(routes, key_cols).mapInArrow(self._cut_segments, schema)
        return segments.withColumn(
            "shard", F.xxhash64("home", F.pmod(F.xxhash64("key", "start"), "parts"))
        )

    def _anchor_runs(
        self, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's runs of consecutive windows that share an anchor, split at block boundaries."""
        for batch in slice_batches(batches, _ANCHOR_SLICE_BYTES):
            texts = Texts.of(batch["text"])
            n_windows = np.maximum(np.diff(texts.offsets) - self.min_bytes + 1, 0)
            anchors, anchor_at_end = _compute_minimizers(
                texts.data, anchor_bytes, self.min_bytes
            )
            is_boundary = np.append(run_start_mask(anchors), True)
            n_blocks = -(-n_windows // _BLOCK_BYTES)
            is_boundary[
                np.repeat(texts.offsets[:-1], n_blocks)
                + _BLOCK_BYTES * ranges(np.zeros_like(n_blocks), n_blocks)
            ] = True
            is_boundary[texts.offsets[:-1] + n_windows] = True
            # Periodic text repeats within a single run. Split where the anchor first recurs so it is counted twice.
            recurrences = np.flatnonzero(anchor_at_end & ~is_boundary[:-1])
            is_boundary[
                recurrences[
                    run_start_mask(
                        np.searchsorted(np.flatnonzero(is_boundary), recurrences)
                    )
                ]
            ] = True
            boundaries = np.flatnonzero(is_boundary)
            start_idx, end_idx = np.searchsorted(
                boundaries, [texts.offsets[:-1], texts.offsets[:-1] + n_windows]
            )
            run_idx = ranges(start_idx, end_idx - start_idx)
            runs = {
                "anchor": anchors[boundaries[run_idx]],
                "first": (
                    boundaries[run_idx]
                    - np.repeat(texts.offsets[:-1], end_idx - start_idx)
                ).astype(np.int32),
                "size": (boundaries[run_idx + 1] - boundaries[run_idx]).astype(
                    np.int32
                ),
            }
            yield batch.select(["key", "start"]).append_column(
                "runs",
                _build_struct_list_array(lengths_to_offsets(end_idx - start_idx), runs),
            )

    def _cut_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge adjacent runs with the same block, `home` and `parts` into segments, and extract their bytes."""
        for batch in slice_batches(batches):
            rows = np.repeat(np.arange(batch.num_rows), batch["route"].value_lengths())
            first, size, home, parts = (
                field.to_numpy() for field in batch["route"].flatten().flatten()
            )
            cumulative_gap = first - lengths_to_offsets(size)[:-1]
            change_masks = [
                run_start_mask(values)
                for values in (rows, cumulative_gap, home, parts, first // _BLOCK_BYTES)
            ]
            segment_starts = np.flatnonzero(np.any(change_masks, axis=0))
            rows, first, lengths = (
                rows[segment_starts],
                first[segment_starts],
                np.add.reduceat(size, segment_starts) + self.min_bytes - 1,
            )
            texts = Texts.of(batch["text"])
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + first,
                    "text": texts.excerpts(
                        texts.offsets[rows] + first, lengths
                    ).to_arrow(),
                    "home": home[segment_starts],
                    "parts": parts[segment_starts],
                }
            )

    def _judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate ranges with null text, and the unresolved ranges of salted `home` keys with their text."""
        corpus_order = [
            (pc.field(*path), "ascending")
            for path in (("key", "doc_id"), ("key", "variant"), ("start",))
        ]
        for batch in _rebatch_by_shard(batches):
            segments = batch.sort_by(corpus_order, null_placement="at_start")
            texts = Texts.of(segments["text"])
            is_duplicate = self._repeated_windows(texts, segments["home"].to_numpy())
            yield self._as_ranges(segments, is_duplicate, with_text=False)
            n_salted_windows = np.where(
                segments["parts"].to_numpy() > 1,
                np.diff(texts.offsets) - self.min_bytes + 1,
                0,
            )
            is_salted = np.zeros_like(is_duplicate)
            is_salted[ranges(texts.offsets[:-1], n_salted_windows)] = True
            yield self._as_ranges(segments, is_salted & ~is_duplicate, with_text=True)

    def _repeated_windows(self, texts: Texts, partition_keys: np.ndarray) -> np.ndarray:
        """Return a mask of the starts of windows that also occur earlier in `texts`, which must be in corpus order."""
        is_duplicate = np.zeros(len(texts.data), bool)

        def build_index_and_mark_duplicates(
            starts: np.ndarray, lengths: np.ndarray
        ) -> RunLengthIndex:
            index = RunLengthIndex(encode_symbols(texts.excerpts(starts, lengths)))
            is_duplicate[ranges(starts, lengths + 1)[index.repeats(self.min_bytes)]] = (
                True
            )
            return index

        earliest = np.sort(np.unique(partition_keys, return_index=True)[1])
        reference_index = build_index_and_mark_duplicates(
            texts.offsets[earliest], np.diff(texts.offsets)[earliest]
        )
        starts = np.delete(texts.offsets[:-1], earliest)
        lengths = np.delete(np.diff(texts.offsets), earliest)
        match_lengths = reference_index.matching_statistics(
            encode_symbols(texts.excerpts(starts, lengths)), self.min_bytes
        )
        positions = ranges(starts, lengths + 1)
        offsets = lengths_to_offsets(lengths + 1)
        is_duplicate[positions[match_lengths == self.min_bytes]] = True

        unmatched = match_lengths < self.min_bytes
        unmatched[
            ranges(offsets[1:] - self.min_bytes, np.full(len(starts), self.min_bytes))
        ] = False
        if unmatched.any():
            unmatched_spans = Spans.where(unmatched, offsets)
            build_index_and_mark_duplicates(
                positions[unmatched_spans.starts],
                unmatched_spans.ends - unmatched_spans.starts + self.min_bytes - 1,
            )
        return is_duplicate

    def _as_ranges(
        self, segments: pa.RecordBatch, window_mask: np.ndarray, with_text: bool
    ) -> pa.RecordBatch:
        """Convert each run of windows selected by `window_mask` to a byte range within its document."""
        texts = Texts.of(segments["text"])
        runs = Spans.where(window_mask, texts.offsets)
        starts = (segments["start"].to_numpy() - texts.offsets[:-1])[
            runs.owners
        ] + runs.starts
        lengths = runs.ends - runs.starts + self.min_bytes - 1
        text = (
            texts.excerpts(runs.starts, lengths).to_arrow()
            if with_text
            else pa.nulls(len(starts), pa.binary())
        )
        keys = segments["key"].take(runs.owners)
        return pa.record_batch(
            {"key": keys, "start": starts, "end": starts + lengths, "text": text}
        )


def _compute_minimizers(
    data: np.ndarray, anchor_bytes: int, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer of the window at each position, and whether it occurs at the end of that window.

    The minimizer is the smallest hash of any `anchor_bytes` substring within the next `window_bytes`.
    Both the hashes and the sliding minima are computed by repeatedly doubling their width.
    """
    anchors = np.empty(len(data), np.int64)
    anchor_at_end = np.empty(len(data), bool)
    for offset in range(0, len(data), 2 * _ANCHOR_SLICE_BYTES):
        anchor_slice = anchors[offset : offset + 2 * _ANCHOR_SLICE_BYTES]
        padded = np.pad(
            data[offset : offset + len(anchor_slice) + window_bytes],
            (0, window_bytes + 8),
        )
        width = min(8, anchor_bytes)
        values = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,)) << (
            64 - 8 * width
        )
        while width < anchor_bytes:
            step = min(width, anchor_bytes - width)
            values = values[:-step] * _HASH_MULTIPLIER + values[step:]
            values ^= values >> 29
            width += step
        hashes = values = values * _HASH_MULTIPLIER
        while width < window_bytes:
            step = min(width - anchor_bytes + 1, window_bytes - width)
            values = np.minimum(values[:-step], values[step:])
            width += step
        anchor_slice[:] = values[: len(anchor_slice)]
        anchor_at_end[offset : offset + len(anchor_slice)] = (
            hashes[window_bytes - anchor_bytes :][: len(anchor_slice)] == anchor_slice
        )
    return anchors, anchor_at_end


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by `shard` into batches of about `_INDEX_BYTES`, without splitting a shard."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, _INDEX_BYTES // 4):
        shards = batch["shard"].to_numpy()
        last_shard_start = np.searchsorted(shards, shards[-1])
        if buffered_bytes + batch["text"].nbytes >= _INDEX_BYTES and last_shard_start:
            yield pa.concat_batches([*buffer, batch.slice(0, last_shard_start)])
            buffer = []
            buffered_bytes = 0
            batch = batch.slice(last_shard_start)
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _remove_marked_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = Texts.of(batch["text"])
        remove_mask = np.zeros(len(texts.data), bool)
        for offset, byte_ranges in zip(
            texts.offsets.tolist(), batch["marks"].to_pylist(), strict=False
        ):
            for byte_range in byte_ranges or ():
                remove_mask[
                    offset + byte_range["start"] : offset + byte_range["end"]
                ] = True
        runs = Spans.where(remove_mask, texts.offsets)
        doc_offsets = texts.offsets[runs.owners]
        removed_before = lengths_to_offsets(runs.ends - runs.starts)[runs.bounds]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_bytes": np.diff(texts.offsets),
                "removed": _build_struct_list_array(
                    runs.bounds,
                    {
                        "start": runs.starts - doc_offsets,
                        "end": runs.ends - doc_offsets,
                    },
                ),
                "kept": Texts(
                    texts.data[~remove_mask], texts.offsets - removed_before
                ).to_arrow(),
            }
        )


def _build_struct_list_array(
    offsets: np.ndarray, fields: dict[str, np.ndarray]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )
