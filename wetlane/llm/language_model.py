"""Score documents with a GRU language model trained on the whole corpus.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
The network predicts *units*. The most frequent words each have their own unit. Every other word
maps to a unit by its spelling code (its first two bytes and last byte) and gets a fraction of that
unit's probability proportional to its smoothed count. Every word in the corpus therefore has its
own probability, regardless of vocabulary size.

Token counts cover all training data and are stored in a table. Only a bounded list of frequent words
is shipped to the tasks. Rare words are looked up with a join, so frequent words are never shuffle keys.
Training runs for one epoch, split into rounds: each task trains on its own partition and the weights
are averaged (McDonald, Hall and Mann, 2010). The weights therefore depend on the partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.llm.arrays import (
    NOT_SPACE,
    Spans,
    Texts,
    lengths_to_offsets,
    slice_batches,
)
from wetlane.llm.documents import select_keyed_texts
from wetlane.llm.gru import Gru, initial_weights
from wetlane.llm.learning import Adam, Weights
from wetlane.operators.columns import create_literal_df
from wetlane.operators.joins import lookup_join
from wetlane.sources.workspace import write_scratch_table

SMOOTHING = 0.5

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = b""
_MAX_LISTED_WORD_LENGTH = 64
_BATCH_BYTES = 2**24
_AVERAGING_TASKS = 8
_UNUSED_UNIT_MASS = 1e-9


def _tokenize(batch: pa.RecordBatch) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the flattened tokens of all texts and the offsets that delimit each text."""
    chunks, counts = [], []
    for sub_batch in slice_batches([batch]):
        texts = Texts.of(pc.ascii_lower(sub_batch["text"]))
        in_word = NOT_SPACE[texts.data]
        words = Spans.where(in_word, texts.offsets)
        lengths = np.insert(
            words.ends - words.starts, words.bounds[1:], len(_END_TOKEN)
        )
        chunks.append(
            Texts(texts.data[in_word], lengths_to_offsets(lengths)).to_arrow()
        )
        counts.append(words.counts + 1)
    return pa.chunked_array(chunks), lengths_to_offsets(np.concatenate(counts))


def _spelling_codes(tokens: pa.Array) -> np.ndarray:
    """Pack each token's first two bytes and last byte into one integer. The end token maps to -1."""
    texts = Texts.of(tokens)
    data = np.append(texts.data, np.uint8(0))
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    first, second, last = (
        data[idx].astype(np.int32)
        for idx in (starts, np.minimum(starts + 1, ends - 1), ends - 1)
    )
    return np.where(starts < ends, first << 16 | second << 8 | last, -1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2 * _BATCH_BYTES):
        tokens, counts = _tokenize(batch)[0].value_counts().flatten()
        yield pa.record_batch(
            {"token": tokens, "spelling": _spelling_codes(tokens), "count": counts}
        )


@dataclass(frozen=True)
class Lexicon:
    """Size-limited vocabulary and token counts that each task holds in memory.

    The first `word_units` tokens in `listed` have their own units, starting with the end token. They are
    followed by one unit per code in `spellings` and a catch-all unit for the remaining words. `masses`
    holds the smoothed count of each unit.
    """

    listed: pa.Array
    listed_counts: np.ndarray
    word_units: int
    spellings: pa.Array
    masses: np.ndarray

    def encode(
        self, tokens: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each token's unit ID, its index in `listed` (-1 if absent), and the unlisted tokens."""
        matches = pc.index_in(tokens, self.listed)
        indices = matches.fill_null(-1).to_numpy()
        unlisted = tokens.filter(matches.is_null()).combine_chunks()
        listed_units = self._spelling_units(self.listed)
        listed_units[: self.word_units] = np.arange(self.word_units)
        units = listed_units[indices]
        units[indices < 0] = self._spelling_units(unlisted)
        return units, indices, unlisted

    def _spelling_units(self, tokens: pa.Array) -> np.ndarray:
        indices = pc.index_in(_spelling_codes(tokens), self.spellings).fill_null(
            len(self.spellings)
        )
        return (self.word_units + indices.to_numpy()).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """Trained language model.

    `counts` holds the `count` of each training `token`. It has `n_types` rows, whose counts sum to `n_tokens`.
    """

    counts: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    network: Gru

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two scores for each row.

        Both scores are log10 probabilities of the whole text: `score` under this model and `base_score`
        under a smoothed unigram baseline. A null or empty text consists of just the end token.
        Duplicate rows are each scored, and extra columns are ignored.
        """
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, count_gain double, context double, unlisted array<binary>"
        scored = select_keyed_texts(docs).mapInArrow(
            partial(_score_texts, self.lexicon, self.network), schema
        )
        scored = write_scratch_table(
            scored.withColumn("row", F.monotonically_increasing_id()), "scores"
        )
        rare = lookup_join(
            scored.select("row", F.explode("unlisted").alias("token")),
            self.counts,
            ["token"],
            "inner",
        )
        rare = rare.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("rare_gain"),
        )
        log_counts = F.expr("count_gain + coalesce(rare_gain, 0)") + F.col(
            "n_tokens"
        ) * math.log10(SMOOTHING)
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_types + 1))
        return scored.join(rare, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + coalesce(rare_known, 0) AS n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("context")).alias("score"),
        )


def _score_texts(
    lexicon: Lexicon, network: Gru, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the components of each text's score that do not require rare-word counts.

    `count_gain` is the log10 gain of the listed words' smoothed counts over those of unseen words.
    `context` is the network's log10 probability of the units minus the log10 of their masses.
    """
    counts = np.append(lexicon.listed_counts, 0)
    gains = np.log10(1 + counts / SMOOTHING)
    log_masses = np.log10(lexicon.masses)
    for batch in slice_batches(batches, _BATCH_BYTES):
        tokens, offsets = _tokenize(batch)
        units, indices, unlisted = lexicon.encode(tokens)
        unlisted_offsets = np.searchsorted(np.flatnonzero(indices < 0), offsets).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat((counts > 0)[indices], offsets[:-1]),
                "count_gain": np.add.reduceat(gains[indices], offsets[:-1]),
                "context": np.add.reduceat(
                    network.log10_probabilities(units) - log_masses[units], offsets[:-1]
                ),
                "unlisted": pa.ListArray.from_arrays(unlisted_offsets, unlisted),
            }
        )


@dataclass(frozen=True)
class LanguageModelTrainer:
    """Trains a `LanguageModel` with `classes ** 2` units, of which up to `word_units` are single words.

    Each task holds at most `listed_words` words in memory.
    """

    hidden: int = 16
    classes: int = 32
    word_units: int = 384
    listed_words: int = 2**18
    window: int = 16
    learning_rates: tuple[float, ...] = (0.02, 0.012, 0.005)

    def __post_init__(self) -> None:
        if not 0 < self.word_units < self.classes**2 <= 2**16:
            raise ValueError(
                "word_units must be positive and below classes ** 2, which must fit 16 bits"
            )

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train on all tokens, with one round per learning rate. Empty input gives a model with no known tokens."""
        texts = select_keyed_texts(docs)
        batch_counts = texts.select("text").mapInArrow(
            _count_tokens, "token binary, spelling int, count bigint"
        )
        counts = write_scratch_table(
            batch_counts.groupBy("token", "spelling").agg(
                F.sum("count").alias("count")
            ),
            "counts",
        )
        bucket = F.floor(16 * F.log2("count")).alias("level")
        histogram = sorted(
            counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect(),
            reverse=True,
        )
        cumulative_types = np.cumsum([types for _, types, _ in histogram])
        cutoff = next(
            (
                row[0]
                for row, n in zip(histogram, cumulative_types, strict=True)
                if n > self.listed_words
            ),
            -1,
        )
        lexicon = self._lexicon(counts, counts.where(bucket > cutoff))

        weights = initial_weights(
            lexicon.masses.reshape(self.classes, self.classes), self.hidden
        )
        hashed = texts.select("text", F.xxhash64("key").alias("lot"))
        encoded = write_scratch_table(
            hashed.mapInArrow(
                partial(_encode_batches, lexicon), "lot bigint, units binary"
            ),
            "units",
        )
        for round_idx, lr in enumerate(self.learning_rates):
            weights = self._train_round(
                encoded.where(F.pmod("lot", len(self.learning_rates)) == round_idx),
                weights,
                lr,
            )
        n_types, n_tokens = (sum(row[column] for row in histogram) for column in (1, 2))
        return LanguageModel(
            counts.select("token", "count"), n_tokens, n_types, lexicon, Gru(weights)
        )

    def _lexicon(self, counts: DataFrame, frequent: DataFrame) -> Lexicon:
        end_count = (
            counts.where(F.length("token") == 0)
            .agg(F.coalesce(F.sum("count"), F.lit(0)))
            .first()[0]
        )
        words = (
            frequent.where(F.length("token").between(1, _MAX_LISTED_WORD_LENGTH))
            .select("token", "count")
            .toArrow()
        )
        words = words.sort_by([("count", "descending"), ("token", "ascending")])
        listed = pa.concat_arrays([pa.array([_END_TOKEN]), *words["token"].chunks])
        listed_counts = np.append(end_count, words["count"].to_numpy())
        word_units = min(self.word_units, len(listed))

        unit_tokens = create_literal_df(
            counts.sparkSession,
            list(zip(listed[:word_units].to_pylist())),
            "token binary",
        )
        remaining_counts = counts.join(F.broadcast(unit_tokens), "token", "left_anti")
        by_spelling = remaining_counts.groupBy("spelling").agg(
            F.sum(F.col("count") + SMOOTHING).alias("mass")
        )
        by_spelling = write_scratch_table(by_spelling, "spellings")
        top_spellings = (
            by_spelling.orderBy(F.desc("mass"), "spelling")
            .limit(self.classes**2 - word_units - 1)
            .toArrow()
        )
        other_mass = (by_spelling.agg(F.sum("mass")).first()[0] or 0) - top_spellings[
            "mass"
        ].to_numpy().sum()
        masses = SMOOTHING + np.concatenate(
            [listed_counts[:word_units], top_spellings["mass"].to_numpy(), [other_mass]]
        )
        masses = np.pad(
            masses,
            (0, self.classes**2 - len(masses)),
            constant_values=_UNUSED_UNIT_MASS,
        )
        return Lexicon(
            listed,
            listed_counts,
            word_units,
            top_spellings["spelling"].combine_chunks(),
            masses,
        )

    def _train_round(self, encoded: DataFrame, weights: Weights, lr: float) -> Weights:
        """Train on each partition and return the token-weighted mean of the weights, aggregated in two stages."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = Gru({name: param.copy() for name, param in weights.items()})
            optimiser, n_tokens = Adam(network.weights), 0
            for batch in slice_batches(batches, _BATCH_BYTES, by="units"):
                units = Texts.of(batch.sort_by("lot")["units"]).data.view(np.uint16)
                network.train(units, optimiser, lr, self.window)
                n_tokens += len(units)
            if n_tokens:
                yield _vector_to_batch(
                    n_tokens
                    * np.concatenate(
                        [[1.0], *(param.ravel() for param in network.weights.values())]
                    )
                )

        updates = encoded.mapInArrow(train_partition, "sums binary").repartition(
            _AVERAGING_TASKS
        )
        for total in _sum_vectors(
            updates.mapInArrow(_sum_vectors, "sums binary").toArrow().to_batches()
        ):
            sums = np.frombuffer(total["sums"][0].as_py())
            mean = (sums[1:] / sums[0]).astype(np.float32)
            params = np.split(
                mean, np.cumsum([param.size for param in weights.values()])
            )
            return {
                name: param.reshape(old.shape)
                for (name, old), param in zip(weights.items(), params, strict=False)
            }
        return weights


def _encode_batches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _BATCH_BYTES):
        tokens, offsets = _tokenize(batch)
        units = lexicon.encode(tokens)[0]
        packed = Texts(units.view(np.uint8), offsets * units.itemsize).to_arrow()
        yield pa.record_batch({"lot": batch["lot"], "units": packed})


def _vector_to_batch(sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"sums": [sums.tobytes()]})


def _sum_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row with the element-wise sum of all vectors, or nothing if the input is empty."""
    total = sum(
        np.frombuffer(row.as_py()) for batch in batches for row in batch["sums"]
    )
    if np.ndim(total):
        yield _vector_to_batch(total)
