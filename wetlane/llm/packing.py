"""Pack tokenized documents into fixed-length training sequences, splitting only documents that do not fit.

Pieces are sorted by length and assigned round-robin to shards of bounded size, so each shard has the
same length distribution as the corpus and packs about as efficiently. Each shard is packed with the
bin completion algorithm. Token IDs are left out of the shuffle unless the caller requests them.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.llm.arrays import lengths_to_offsets, ranges, slice_batches
from wetlane.llm.bin_completion import BinCompletion
from wetlane.llm.documents import select_keyed_texts
from wetlane.llm.tokenizing import WordwiseTokenizer, read_tokenizer_definition
from wetlane.operators.numbering import add_global_row_number
from wetlane.sources.workspace import write_scratch_table

# Bytes of text that share one dictionary of distinct words during tokenization.
_DICTIONARY_BYTES = 2**23


@dataclass(frozen=True)
class Packer:
    """Tokenizes documents and packs them into sequences of up to `capacity` tokens.

    `end_id` is appended to each document's token IDs, so a null or empty text is one token. A document
    longer than `capacity` is split into full-length pieces, with the remainder first. For each shard, the
    search runs for at most `shard_pieces * steps_per_piece` steps and returns the best packing found.
    """

    tokenizer_definition: str = field(repr=False)
    end_id: int
    capacity: int = 1024
    shard_pieces: int = 8192
    steps_per_piece: int = 200

    def pack(self, docs: DataFrame, with_ids: bool = False) -> DataFrame:
        """Return the output of `pieces` with each piece's `sequence_id` and `offset` in that sequence.

        Every row of `docs` is packed, including duplicates. Extra columns are ignored.
        """
        return self.place(write_scratch_table(self.pieces(docs, with_ids), "pieces"))

    def sequences(self, docs: DataFrame) -> DataFrame:
        """Return one row per sequence: `sequence_id`, `ids`, and its pieces' `doc_ids` and `lengths` in order."""
        pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        ).alias("pieces")
        packed = self.pack(docs, with_ids=True).groupBy("sequence_id").agg(pieces)
        return packed.selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )

    def pieces(self, docs: DataFrame, with_ids: bool = False) -> DataFrame:
        """Tokenize documents and split them into pieces of up to `capacity` tokens.

        Each row has `doc_id`, a zero-based `piece` index, its `start` in the document, its `length`, and
        `ids_crc32`, the checksum of its token IDs as little-endian uint32.
        """

        def tokenize_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizer = None
            for batch in slice_batches(batches, _DICTIONARY_BYTES):
                tokenizer = tokenizer or WordwiseTokenizer(self.tokenizer_definition)
                chunks = list(slice_batches([batch]))
                for chunk, (ids, offsets) in zip(
                    chunks,
                    tokenizer.encode([chunk["text"] for chunk in chunks]),
                    strict=True,
                ):
                    pieces = self._cut(chunk["doc_id"], ids, offsets)
                    yield pieces if with_ids else pieces.drop_columns("ids")
                # Spark reuses Python workers, so memory retained by Arrow's allocator would outlive the task.
                pa.default_memory_pool().release_unused()

        schema = (
            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
        )
        texts = select_keyed_texts(docs).select("key.doc_id", "text")
        return texts.mapInArrow(
            tokenize_and_split, f"{schema}, ids array<int>" if with_ids else schema
        )

    def place(self, pieces: DataFrame) -> DataFrame:
        """Add `sequence_id` and `offset` to `pieces`, which should already be materialized."""
        n_shards = max(1, -(-pieces.count() // self.shard_pieces))
        numbered = add_global_row_number(
            pieces,
            ["length", "doc_id", "piece", "start", "ids_crc32"],
            "number",
            first=0,
        )
        sharded = numbered.withColumn("shard", F.col("number") % n_shards)
        schema = pieces.selectExpr(
            "*", "0L AS sequence_id", "0L AS offset"
        ).schema.toNullable()
        return sharded.groupBy("shard").applyInArrow(
            lambda shard: self._pack_shard(shard), schema
        )

    def _cut(
        self, doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> pa.RecordBatch:
        ids = np.insert(ids, doc_offsets[1:], self.end_id).astype("<u4", copy=False)
        full_pieces, remainder = np.divmod(np.diff(doc_offsets), self.capacity)
        doc_indices = np.repeat(np.arange(len(doc_ids)), full_pieces + 1)
        piece_indices = ranges(np.zeros_like(full_pieces), full_pieces + 1)
        first_length = remainder[doc_indices] + 1
        lengths = np.where(piece_indices == 0, first_length, self.capacity)
        piece_offsets = lengths_to_offsets(lengths)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": first_length + piece_indices * self.capacity - lengths,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(piece_offsets)
                ],
                "ids": pa.ListArray.from_arrays(
                    piece_offsets.astype(np.int32), ids.view("<i4")
                ),
            }
        )

    def _pack_shard(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        max_steps = self.steps_per_piece * self.shard_pieces
        bins = BinCompletion(
            shard["length"].to_pylist(), self.capacity, max_steps
        ).solve()
        slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        slots_per_bin = np.array([len(items) for items in bins])
        first_slots = np.repeat(lengths_to_offsets(slots_per_bin)[:-1], slots_per_bin)
        # Pieces are sorted by length, so sorting the slots by length maps each piece to a matching slot.
        slot_of_piece = np.argsort(slot_lengths, kind="stable")
        row_numbers = shard["number"].to_numpy()[np.argsort(slot_of_piece)]
        starts = lengths_to_offsets(slot_lengths)[:-1]
        packed = shard.drop_columns(["number", "shard"])
        packed = packed.append_column(
            "sequence_id", pa.array(row_numbers[first_slots][slot_of_piece])
        )
        return packed.append_column(
            "offset", pa.array((starts - starts[first_slots])[slot_of_piece])
        )


def create_default_packer(tokenizer_dir: str | None = None) -> Packer:
    """Create a packer for sequences of 1024 BPE tokens, with end-of-document ID 2.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return Packer(read_tokenizer_definition(path), end_id=2)
