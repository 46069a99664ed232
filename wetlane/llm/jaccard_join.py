"""Near-duplicate detection: a self-join on word n-gram Jaccard similarity, using MinHash LSH.

1. Documents with the same word sequence collapse into one *node*, so exact duplicates are never compared.
2. Nodes are shuffled on the band hashes of their signatures. Nodes that share a bucket are candidates.
3. Candidate pairs are never materialised, since a large near-duplicate cluster has too many. Instead,
   each node is assigned to one small *block*, a partition of its largest bucket, and probes the later
   blocks it shares a bucket with. Every candidate pair is therefore compared exactly once.
4. A task holds one block in memory (the build side), streams a slice of the probe side against it and
   compares their full n-gram sets. It returns link counts and a spanning forest, whose connected
   components are the clusters.

Counting the links in a cluster of distinct near-duplicates takes quadratic time, but that work is
spread over many tasks of bounded size, and no results are truncated.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count
from wetlane.llm.arrays import (
    Texts,
    mix64,
    lengths_to_offsets,
    ranges,
    slice_batches,
    sorted_unique,
)
from wetlane.llm.documents import (
    KEY_TYPE,
    distinct_texts,
    drop_documents_and_duplicates,
    select_keyed_texts,
)
from wetlane.operators.components import connected_components
from wetlane.operators.joins import lookup_join, salted_join
from wetlane.sources.workspace import write_scratch_table

# A document takes one block slot (the `seats` column) per this many n-grams, which bounds a block's memory use.
_NGRAMS_PER_SLOT = 1024


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH (bands, rows) that find a pair at `threshold` with probability at least `recall`.

    Uses as many rows per band as `max_hashes` allows, since more rows mean fewer false positives.
    Recall is higher still for pairs above the threshold.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of `ngram`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    `ngram` words forms a single n-gram, so null, empty and blank texts link only to each other.
    N-grams are compared by their 64-bit hashes.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    most_hashes: int = 192
    block_seats: int = 128

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates and return each row's `key`, `n_links`, best `similarity`, `leader` and `class_size`.

        A cluster (class) is a connected component of linked rows, and `leader` is its smallest key.
        `n_links` counts every other matching row, including repeats of the row itself. Other input
        columns are ignored.
        """
        schema = f"key {KEY_TYPE}, wording binary, seats bigint, buckets array<bigint>"
        signatures = write_scratch_table(
            select_keyed_texts(docs).mapInArrow(self._sign, schema), "signatures"
        )
        shared_cols = (F.first(name).alias(name) for name in ("seats", "buckets"))
        nodes = signatures.groupBy("wording").agg(
            F.min("key").alias("node"), row_count("copies"), *shared_cols
        )
        nodes = write_scratch_table(nodes, "nodes")

        matches = write_scratch_table(
            self._verify(self._seat(self._settle(nodes)), docs), "meetings"
        )
        link_stats = matches.groupBy("node").agg(
            F.sum("links").alias("links"), F.max("similarity").alias("similarity")
        )
        components = connected_components(
            matches.selectExpr("node AS a", "partner AS b")
        )
        clustered_nodes = (
            nodes.join(link_stats, "node", "left")
            .join(components, "node", "left")
            .selectExpr(
                "wording",
                "copies",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "IF(copies > 1, 1D, similarity) AS similarity",
                "coalesce(component, node) AS leader",
            )
        )
        clustered_nodes = write_scratch_table(
            clustered_nodes.where("n_links > 0"), "classes"
        )

        cluster_sizes = clustered_nodes.groupBy("leader").agg(
            row_count("count"), F.sum("copies").alias("class_size")
        )
        nodes_with_sizes = salted_join(
            clustered_nodes,
            cluster_sizes.drop("count"),
            ["leader"],
            counts=cluster_sizes,
            spread_by=["wording"],
        )
        duplicate_counts = clustered_nodes.selectExpr("wording", "copies AS count")
        return salted_join(
            signatures,
            nodes_with_sizes,
            ["wording"],
            counts=duplicate_counts,
            spread_by=["key"],
        ).selectExpr(
            "key",
            "coalesce(n_links, 0) AS n_links",
            "similarity",
            "coalesce(leader, key) AS leader",
            "coalesce(class_size, 1) AS class_size",
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest `doc_id` per cluster. All columns are preserved."""
        return drop_documents_and_duplicates(
            docs, self.classes(docs).where("key != leader")
        )

    def _ngrams(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-gram hashes of all texts and the offsets that delimit each text."""
        texts = Texts.of(pc.ascii_lower(column))
        words = texts.words()
        # Zero padding after each text stops n-grams from spanning two texts and fills out short texts.
        padded = np.zeros(len(words.starts) + self.ngram * len(texts), np.uint64)
        text_starts = words.bounds[:-1] + self.ngram * np.arange(len(texts))
        padded[ranges(text_starts, words.counts)] = texts.hashes(
            words.starts, words.ends
        )
        ngram_hashes = np.zeros(len(padded) - self.ngram + 1, np.uint64)
        for shift in range(self.ngram):
            ngram_hashes = mix64(
                ngram_hashes + padded[shift : shift + len(ngram_hashes)]
            )
        ngram_counts = np.maximum(words.counts - self.ngram + 1, 1)
        return ngram_hashes[ranges(text_starts, ngram_counts)], lengths_to_offsets(
            ngram_counts
        )

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, rows = choose_banding(self.threshold, self.recall, self.most_hashes)
        # The n-gram hashes are already well mixed, so multiplying by an odd number is a good enough permutation.
        multipliers = (
            mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        for batch in slice_batches(batches):
            ngrams, offsets = self._ngrams(batch["text"])
            hashes32 = ngrams.astype(np.uint32)
            permuted = np.empty_like(hashes32)
            minhashes = [
                np.minimum.reduceat(
                    np.multiply(hashes32, factor, out=permuted), offsets[:-1]
                )
                for factor in multipliers
            ]
            buckets = mix64(np.arange(1, bands + 1, dtype=np.uint64))[:, None]
            for row in np.reshape(minhashes, (rows, bands, -1)):
                buckets = mix64(buckets + row)
            bucket_offsets = np.arange(0, buckets.size + 1, bands, dtype=np.int32)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "wording": [
                        xxhash.xxh3_128_digest(ngrams[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "seats": -(-np.diff(offsets) // _NGRAMS_PER_SLOT),
                    "buckets": pa.ListArray.from_arrays(
                        bucket_offsets, buckets.T.ravel().view(np.int64)
                    ),
                }
            )

    def _settle(self, nodes: DataFrame) -> DataFrame:
        """Assign a `block` to each node that has candidates, and list the `buckets` it shares with other nodes."""
        entries = nodes.select(
            "node", "copies", "seats", F.explode("buckets").alias("bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            row_count("count"), F.sum("seats").alias("weight")
        )
        buckets = write_scratch_table(buckets.where("count > 1"), "buckets")
        shared_entries = salted_join(
            entries,
            buckets.drop("count"),
            ["bucket"],
            "inner",
            counts=buckets,
            spread_by=["node"],
        )
        node_buckets = shared_entries.groupBy("node", "copies").agg(
            F.collect_list("bucket").alias("buckets"),
            F.max(F.struct("weight", "bucket")).alias("home"),
        )
        partition_id = F.pmod(
            F.xxhash64("node"), F.ceil(F.col("home.weight") / self.block_seats)
        )
        node_blocks = node_buckets.select(
            "node",
            "copies",
            "buckets",
            F.col("home").withField("part", partition_id).alias("block"),
        )
        return write_scratch_table(node_blocks, "blocks")

    def _seat(self, node_blocks: DataFrame) -> DataFrame:
        """Assign nodes to comparison groups, keyed by `host` block and `slice`.

        Each group gets all of the block's own nodes (the build side) and one slice of the nodes that
        probe it. The `visits` column is true for the probe side.
        """
        entries = node_blocks.select(
            "block",
            F.struct("node", "copies").alias("who"),
            F.explode("buckets").alias("bucket"),
        )
        bucket_members = entries.groupBy("bucket", "block").agg(
            F.collect_list("who").alias("party")
        )
        build_blocks = entries.selectExpr("bucket", "block AS host").distinct()
        block_pairs = lookup_join(
            bucket_members, build_blocks, ["bucket"], "inner"
        ).where("block < host")
        probe_groups = block_pairs.groupBy("block", "host").agg(
            F.expr("array_distinct(flatten(collect_list(party))) AS party")
        )

        n_slices = f"ceil(host.weight / {self.block_seats})"
        probe_side = probe_groups.select("host", F.inline("party")).selectExpr(
            "*", "true AS visits", f"pmod(xxhash64(host, node), {n_slices}) AS slice"
        )
        build_side = node_blocks.selectExpr(
            "block AS host", "node", "copies"
        ).selectExpr(
            "*", "false AS visits", f"explode(sequence(0, {n_slices} - 1)) AS slice"
        )
        return build_side.unionByName(probe_side)

    def _verify(self, assignments: DataFrame, docs: DataFrame) -> DataFrame:
        """Verify candidates against their full n-gram sets.

        For each linked node in a comparison group, returns its number of `links`, their best
        `similarity` and a `partner` node in the same cluster.
        """
        texts = distinct_texts(docs).withColumnRenamed("key", "node")
        partitioned = assignments.join(texts, "node").repartition("host", "slice")
        ordered = partitioned.sortWithinPartitions("host", "slice", "visits", "node")
        return ordered.mapInArrow(
            self._meet,
            f"node {KEY_TYPE}, partner {KEY_TYPE}, links bigint, similarity double",
        )

    def _meet(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = pa.struct({"doc_id": pa.int64(), "variant": pa.int64()})
        schema = pa.schema(
            {
                "node": key_type,
                "partner": key_type,
                "links": pa.int64(),
                "similarity": pa.float64(),
            }
        )
        for rows in batched(self._compare(self._with_ngram_sets(batches)), 4096):
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _with_ngram_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches):
            ngrams, offsets = self._ngrams(batch["text"])
            for row, (start, end) in zip(
                batch.drop_columns("text").to_pylist(), pairwise(offsets), strict=True
            ):
                yield row | {"ngrams": sorted_unique(ngrams[start:end])}

    def _compare(self, rows: Iterable[dict]) -> Iterator[dict]:
        for (_, slice_id), group_rows in groupby(
            rows, lambda row: (row["host"], row["slice"])
        ):
            sides = groupby(group_rows, lambda row: row["visits"])
            block = _Block(list(next(sides)[1]), self.threshold)
            if slice_id == 0:
                for i, build_row in enumerate(block.residents[1:], start=1):
                    yield from block.compare(build_row, first_residents=i)
            for _, probe_rows in sides:
                for probe_row in probe_rows:
                    yield from block.compare(probe_row)
            yield from block.totals()


class _Block:
    """Holds the n-gram sets of a block's build rows as an incidence matrix and accumulates their links."""

    def __init__(self, build_rows: list[dict], threshold: float):
        self.residents = build_rows
        self._threshold = threshold
        self._sizes = np.array([len(row["ngrams"]) for row in build_rows])
        self._copies = np.array([row["copies"] for row in build_rows])
        self._roots = np.arange(len(build_rows))
        self._links = np.zeros(len(build_rows), np.int64)
        self._best = np.zeros(len(build_rows))
        self._ngrams, ngram_indices = np.unique(
            np.concatenate([row["ngrams"] for row in build_rows]), return_inverse=True
        )
        self._holds = np.zeros((len(self._ngrams), len(build_rows)), np.uint8)
        self._holds[ngram_indices, np.repeat(self._roots, self._sizes)] = 1

    def compare(
        self, probe_row: dict, first_residents: float = math.inf
    ) -> Iterator[dict]:
        """Record the links between `probe_row` and the build rows, and yield its result row if there are any.

        Only the first `first_residents` build rows are considered.
        """
        ngram_indices = np.minimum(
            np.searchsorted(self._ngrams, probe_row["ngrams"]), len(self._ngrams) - 1
        )
        overlap = self._holds[
            ngram_indices[self._ngrams[ngram_indices] == probe_row["ngrams"]]
        ].sum(axis=0, dtype=np.int32)
        similarity = overlap / (self._sizes + len(probe_row["ngrams"]) - overlap)
        linked = np.flatnonzero(similarity >= self._threshold)
        linked = linked[linked < first_residents]
        if len(linked):
            self._links[linked] += probe_row["copies"]
            self._best[linked] = np.maximum(self._best[linked], similarity[linked])
            merge_mask = np.zeros(len(self._roots), bool)
            merge_mask[self._roots[linked]] = True
            self._roots[merge_mask[self._roots]] = root = merge_mask.argmax()
            yield self._row(
                probe_row, root, self._copies[linked].sum(), similarity[linked].max()
            )

    def totals(self) -> Iterator[dict]:
        for i in np.flatnonzero(self._links):
            yield self._row(
                self.residents[i], self._roots[i], self._links[i], self._best[i]
            )

    def _row(self, row: dict, root: int, links: int, similarity: float) -> dict:
        return {
            "node": row["node"],
            "partner": self.residents[root]["node"],
            "links": links,
            "similarity": similarity,
        }
