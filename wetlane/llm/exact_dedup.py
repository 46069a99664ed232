"""Exact deduplication using composable polynomial fingerprints.

The fingerprint of a text is the polynomial hash of its bytes modulo a prime, so that
`H(xy) = H(x) + base ** len(x) * H(y)`. A text can therefore be split into chunks that are hashed
independently, shifted by their byte offset and summed with a plain aggregation.

Matching fingerprints only identify candidate duplicates. Their chunks are then compared offset by
offset in a streaming aggregation that holds two chunks at a time, so hash collisions never affect
the result, and large duplicate groups are partially aggregated before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count
from wetlane.llm.arrays import slice_batches
from wetlane.llm.documents import (
    KEY_TYPE,
    ascii_lower,
    distinct_texts,
    drop_documents_and_duplicates,
    select_keyed_texts,
)
from wetlane.operators.joins import salted_join
from wetlane.sources.workspace import write_scratch_table

_FINGERPRINT_COLUMNS = ["fingerprint", "n_bytes"]

# Powers are split into limbs of this width so that a float64 dot product over a chunk is exact.
_LIMB_BITS = 21
_MAX_CHUNK_BYTES = 2 ** (53 - 8 - _LIMB_BITS)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes polynomial fingerprints of texts.

    `fold_case` ignores case for ASCII letters only. `modulus` must be a prime below 2 ** 63.
    """

    fold_case: bool = True
    chunk_bytes: int = 2**16
    modulus: int = 2**61 - 1
    base: int = 0x1F3D5B79A2C4E687

    def __post_init__(self) -> None:
        if not 0 < self.chunk_bytes <= _MAX_CHUNK_BYTES:
            raise ValueError(f"chunk_bytes must be between 1 and {_MAX_CHUNK_BYTES}")

    def chunks(self, texts: DataFrame, first: int = 0) -> DataFrame:
        """Explode `text` into `offset` and `chunk` rows, starting at byte offset `first`."""
        binary_texts = texts.where(F.octet_length("text") > first).withColumn(
            "text", F.col("text").cast("binary")
        )
        offsets = F.sequence(
            F.lit(first), F.length("text") - 1, F.lit(self.chunk_bytes)
        )
        chunk = F.substring("text", F.col("offset") + 1, self.chunk_bytes)
        return (
            binary_texts.withColumn("offset", F.explode_outer(offsets))
            .withColumn("chunk", chunk)
            .drop("text")
        )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return each document's `key`, `fingerprint`, `n_bytes` and input row count (`copies`)."""
        texts = select_keyed_texts(docs)
        # Hash first chunks without a shuffle. Rebalance the remaining chunks so large texts don't cause skew.
        head_chunks = texts.selectExpr(
            "key",
            "0 AS offset",
            f"substring(binary(text), 1, {self.chunk_bytes}) AS chunk",
        )
        tail_chunks = self.chunks(texts, first=self.chunk_bytes).hint(
            "rebalance", "key", "offset"
        )
        schema = f"key {KEY_TYPE}, offset int, size bigint, term bigint"
        terms = head_chunks.unionByName(tail_chunks).mapInArrow(
            self._shifted_hashes, schema
        )
        return (
            terms.groupBy(*terms.columns)
            .count()
            .groupBy("key")
            .agg(
                F.expr(
                    f"bigint(sum(cast(term AS decimal(28, 0))) % {self.modulus}) AS fingerprint"
                ),
                F.sum("size").alias("n_bytes"),
                F.max("count").alias("copies"),
            )
        )

    def _shifted_hashes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        limbs = self._power_limbs(0)
        for batch in slice_batches(batches, by="chunk"):
            chunks = batch["chunk"].to_pylist()
            sizes = [len(chunk) for chunk in chunks]
            if max(sizes) > len(limbs):
                limbs = self._power_limbs(min(2 * max(sizes), self.chunk_bytes))
            terms = []
            for chunk, offset in zip(chunks, batch["offset"].to_pylist(), strict=True):
                limb_sums = (
                    np.frombuffer(chunk.lower() if self.fold_case else chunk, np.uint8)
                    @ limbs[: len(chunk)]
                )
                chunk_hash = sum(
                    int(limb_sum) << (_LIMB_BITS * i)
                    for i, limb_sum in enumerate(limb_sums)
                )
                terms.append(
                    chunk_hash * pow(self.base, offset, self.modulus) % self.modulus
                )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "offset": batch["offset"],
                    "size": sizes,
                    "term": terms,
                }
            )

    def _power_limbs(self, count: int) -> np.ndarray:
        powers, power = np.empty((count, 1), np.int64), 1
        for exponent in range(count):
            powers[exponent], power = power, power * self.base % self.modulus
        return ((powers >> np.arange(0, 63, _LIMB_BITS)) % 2**_LIMB_BITS).astype(
            np.float64
        )


def copy_groups(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Group documents by identical text and return each one's `key`, `keeper` and `group_size`.

    `keeper` is the largest key in the group, and so has the largest `doc_id`. Null and empty texts are
    treated as equal. A repeated row is returned once, but every occurrence counts towards `group_size`.
    Other input columns are ignored.
    """
    fingerprints = write_scratch_table(fingerprinter.fingerprints(docs), "fingerprints")
    group_cols = _FINGERPRINT_COLUMNS
    groups = _find_duplicate_groups(fingerprints, _FINGERPRINT_COLUMNS)
    candidates = _join_groups(fingerprints, groups, group_cols, "left_semi").drop(
        "copies"
    )
    texts = distinct_texts(docs).join(candidates, "key")
    chunks = fingerprinter.chunks(
        texts.withColumn("text", ascii_lower("text"))
        if fingerprinter.fold_case
        else texts
    )

    mismatches = _find_mismatched_positions(chunks)
    if not mismatches.isEmpty():
        fingerprints = write_scratch_table(
            fingerprints.join(
                _resolve_hash_collisions(chunks, mismatches), "key", "left"
            ),
            "fingerprints",
        )
        group_cols = [*_FINGERPRINT_COLUMNS, "dissent"]
        groups = _find_duplicate_groups(fingerprints, group_cols)
    return _join_groups(fingerprints, groups, group_cols, "left").selectExpr(
        "key",
        "coalesce(keeper, key) AS keeper",
        "coalesce(group_size, copies) AS group_size",
        *_FINGERPRINT_COLUMNS,
    )


def drop_duplicate_texts(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row with the largest `doc_id`. All columns are preserved."""
    return drop_documents_and_duplicates(
        docs, copy_groups(docs, fingerprinter).where("key != keeper")
    )


def _find_duplicate_groups(fingerprints: DataFrame, group_cols: list[str]) -> DataFrame:
    """Group by `group_cols` and return the groups that contain more than one document."""
    aggregates = (
        row_count("count"),
        F.max("key").alias("keeper"),
        F.sum("copies").alias("group_size"),
    )
    return write_scratch_table(
        fingerprints.groupBy(*group_cols).agg(*aggregates).where("count > 1"),
        "copy-groups",
    )


def _join_groups(
    df: DataFrame, groups: DataFrame, on: list[str], how: str
) -> DataFrame:
    return salted_join(
        df, groups.drop("count"), on, how, counts=groups, spread_by=["key"]
    )


def _find_mismatched_positions(chunks: DataFrame) -> DataFrame:
    """Return the chunk offsets at which texts with the same fingerprint differ."""
    has_mismatch = (F.min("chunk") != F.max("chunk")).alias("differ")
    comparisons = chunks.groupBy(*_FINGERPRINT_COLUMNS, "offset").agg(
        row_count("count"), has_mismatch
    )
    return write_scratch_table(
        comparisons.where("differ").drop("differ"), "disputed-chunks"
    )


def _resolve_hash_collisions(chunks: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Build a secondary grouping key, `dissent`, that separates texts with colliding fingerprints.

    For each mismatched offset, it holds the smallest key among the documents with the same chunk.
    """
    chunk_cols = [*_FINGERPRINT_COLUMNS, "offset", "chunk"]
    mismatched_chunks = write_scratch_table(
        _join_groups(
            chunks, mismatches, [*_FINGERPRINT_COLUMNS, "offset"], "left_semi"
        ),
        "chunks",
    )
    representatives = mismatched_chunks.groupBy(*chunk_cols).agg(
        row_count("count"), F.min("key").alias("witness")
    )
    labelled_chunks = _join_groups(
        mismatched_chunks, representatives, chunk_cols, "inner"
    )
    return labelled_chunks.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("offset", "witness"))).alias("dissent")
    )
