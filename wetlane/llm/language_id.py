"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. Every window passes through a byte embedding,
convolutional filters of several widths, max pooling and a softmax over languages. A text's
probabilities are the mean over all its windows, weighted by their length in bytes.

The network is trained in NumPy on a bounded sample of labelled texts. Prediction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.llm.arrays import Texts, lengths_to_offsets, ranges, slice_batches
from wetlane.llm.documents import text_or_empty
from wetlane.llm.learning import (
    Adam,
    Weights,
    collect_excerpts,
    embedding_gradient,
    sample_per_label,
    softmax,
)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PADDING = 256
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN language classifier.

    Filters are stored as the columns of one matrix, zero-padded at the bottom to match the widest filter.
    """

    languages: list[str]
    window: int
    weights: Weights

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, predicted language (`lang_pred`) and its probability (`score`).

        Predictions use the full text, and other input columns are ignored. Texts that are null or
        contain no letters get `und` with score 0, as do all texts if the model has no languages.
        Ties are broken alphabetically.
        """
        text_col = (
            F.when(F.col("text").rlike(_LETTER_PATTERN), text_or_empty())
            .otherwise("")
            .alias("text")
        )
        texts = docs.select(F.col("doc_id").cast("bigint"), text_col)
        return texts.mapInArrow(
            self._predict, "doc_id bigint, lang_pred string, score double"
        )

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Return probabilities shaped (texts, languages). Empty texts get a row of zeros."""
        texts = Texts.of(pc.ascii_lower(column))
        lengths = np.diff(texts.offsets)
        window_counts = -(-lengths // self.window)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = texts.offsets[text_indices] + self.window * ranges(
            np.zeros_like(window_counts), window_counts
        )
        sizes = np.minimum(texts.offsets[text_indices + 1] - starts, self.window)
        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(
            0, len(starts) if self.languages else 0, _WINDOWS_PER_BATCH
        ):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            feature_maps = self._convolve(
                self.byte_groups(texts, starts[batch], sizes[batch])
            )[1]
            np.add.at(
                weighted_sums,
                text_indices[batch],
                self._classify(feature_maps.max(axis=0))[1] * sizes[batch, None],
            )
        return weighted_sums / np.maximum(lengths, 1)[:, None]

    def byte_groups(
        self, texts: Texts, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return byte n-grams shaped (positions, windows, max filter width), padded past the end of each window."""
        max_width = len(self.weights["filters"]) // self.weights["embedding"].shape[1]
        positions = np.arange(self.window + max_width - 1)[:, None]
        padded = np.where(
            positions < sizes,
            texts.data.take(starts + positions, mode="clip"),
            np.intp(_PADDING),
        )
        return sliding_window_view(padded, max_width, axis=0)

    def gradients(self, byte_ngrams: np.ndarray, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy over a batch of windows."""
        inputs, feature_maps = self._convolve(byte_ngrams)
        max_indices = feature_maps.argmax(axis=0)[None]
        pooled, d_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, axis=0)[0]
        )
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.weights["output"].T) * (pooled > 0)
        d_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(d_feature_maps, max_indices, d_pooled[None], axis=0)
        d_feature_maps = d_feature_maps.reshape(len(inputs), -1)
        return {
            "embedding": embedding_gradient(
                self.weights["embedding"],
                byte_ngrams,
                d_feature_maps @ self.weights["filters"].T,
            ),
            "filters": inputs.T @ d_feature_maps,
            "filter_bias": d_pooled.sum(axis=0),
            "output": pooled.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _convolve(self, byte_ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = (
            self.weights["embedding"]
            .take(byte_ngrams, axis=0)
            .reshape(-1, len(self.weights["filters"]))
        )
        return inputs, (inputs @ self.weights["filters"]).reshape(
            *byte_ngrams.shape[:2], -1
        )

    def _classify(self, max_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_features + self.weights["filter_bias"], 0)
        return pooled, softmax(
            pooled @ self.weights["output"] + self.weights["output_bias"], axis=1
        )

    def _predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *self.languages])
        for batch in slice_batches(batches):
            probs = np.insert(self.probabilities(batch["text"]), 0, 0, axis=1)
            best_idx = probs.argmax(axis=1)
            score = np.minimum(probs.max(axis=1), 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(best_idx),
                    "score": score,
                }
            )


@dataclass(frozen=True)
class ByteConvTrainer:
    """Trains a `ByteConvNet` on at most `sample_rows` texts and `sample_bytes` bytes per language."""

    sample_rows: int = 1000
    sample_bytes: int = 2**21
    window: int = 64
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps_per_language: int = 200

    def fit(self, docs: DataFrame, label_col: str = "lang") -> ByteConvNet:
        """Train on rows with a non-null `label_col` and at least one letter in their text. Duplicates count once."""
        labelled = docs.where(F.col("text").rlike(_LETTER_PATTERN)).select(
            F.col(label_col).cast("string").alias("label"), "text"
        )
        sampled = sample_per_label(labelled, "text", self.sample_rows)
        return self.fit_sample(collect_excerpts(sampled, self.sample_bytes))

    def fit_sample(self, sample: pa.Table) -> ByteConvNet:
        """Train with Adam on random windows, sampled uniformly across languages.

        Some windows are truncated to mimic the final, partial window of a text.
        """
        rng = np.random.default_rng(0)
        languages = sorted(set(sample["label"].to_pylist()))
        filter_mask = np.arange(max(self.widths) * self.embedding)[
            :, None
        ] < self.embedding * np.repeat(self.widths, self.filters_per_width)
        weights = {
            "embedding": rng.normal(0, 0.5, (_PADDING + 1, self.embedding)),
            "filters": rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
            "filter_bias": np.zeros(filter_mask.shape[1]),
            "output": rng.normal(0, 0.1, (filter_mask.shape[1], len(languages))),
            "output_bias": np.zeros(len(languages)),
        }
        network = ByteConvNet(
            languages,
            self.window,
            {name: param.astype(np.float32) for name, param in weights.items()},
        )

        texts = Texts.of(pc.ascii_lower(sample["text"].combine_chunks()))
        labels = pc.index_in(
            sample["label"], pa.array(languages, pa.string())
        ).to_numpy()
        label_order = np.argsort(labels, kind="stable")
        label_counts = np.bincount(labels)
        optimiser = Adam(network.weights)
        for learning_rate in np.linspace(
            0.02, 0.001, self.steps_per_language * len(languages)
        ):
            batch_labels = rng.integers(len(languages), size=_WINDOWS_PER_BATCH)
            text_indices = label_order[
                lengths_to_offsets(label_counts)[batch_labels]
                + rng.integers(label_counts[batch_labels])
            ]
            starts = texts.offsets[text_indices]
            ends = texts.offsets[text_indices + 1]
            sizes = np.minimum(
                rng.integers(4, 2 * self.window, len(text_indices)),
                np.minimum(ends - starts, self.window),
            )
            byte_ngrams = network.byte_groups(
                texts, rng.integers(starts, ends - sizes + 1), sizes
            )
            gradients = network.gradients(byte_ngrams, labels[text_indices])
            gradients["filters"] *= filter_mask
            optimiser.step(gradients, learning_rate)
        return network
