"""Shared training utilities: an optimiser, activation functions, and size-limited stratified sampling."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]

_MAX_LABELS = 500
_WINDOW_BYTES = 256


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    probs = np.exp(logits - logits.max(axis=axis, keepdims=True))
    probs /= probs.sum(axis=axis, keepdims=True)
    return probs


def embedding_gradient(
    table: np.ndarray, indices: np.ndarray, row_gradients: np.ndarray
) -> np.ndarray:
    """Return the gradient of an embedding `table`, given the gradients of the rows looked up at `indices`."""
    flat_indices = indices.reshape(-1, 1).astype(np.intp) * table.shape[1] + np.arange(
        table.shape[1]
    )
    return (
        np.bincount(flat_indices.ravel(), row_gradients.ravel(), table.size)
        .reshape(table.shape)
        .astype(table.dtype)
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                float(lr) / (1 - 0.9**self._steps) * first_moment / self._scale(name)
            )

    def shrink(self, name: str, amount: float) -> None:
        """Apply the L1 proximal step (soft thresholding): shrink weights towards zero without crossing it."""
        values = self._weights[name]
        threshold = amount / self._scale(name)
        values -= np.clip(values, -threshold, threshold)

    def _scale(self, name: str) -> np.ndarray:
        return np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-8


def sample_per_label(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows per non-null `label`, adding their sampling key as `lot`.

    The key is a hash of `id_col`, so the sample does not depend on partitioning. Each label's count
    determines a sampling fraction, which filters rows as they are read, before they are ranked.
    """
    labelled = df.where("label IS NOT NULL").withColumn(
        "lot", F.pmod(F.xxhash64(id_col), F.lit(2**52)) / 2**52
    )
    fractions = labelled.groupBy("label").agg(
        (1.25 * max_rows / F.count_distinct("lot")).alias("odds")
    )
    per_label = fractions.limit(_MAX_LABELS + 1).toArrow()
    if per_label.num_rows > _MAX_LABELS:
        raise ValueError(
            f"more than {_MAX_LABELS} distinct labels; is this the right column?"
        )
    with_fractions = labelled.join(
        F.broadcast(df.sparkSession.createDataFrame(per_label, fractions.schema)),
        "label",
    )
    candidates = with_fractions.where("lot < odds").drop("odds").distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("lot", *df.columns))
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= max_rows)
        .drop("rank")
    )


def collect_excerpts(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the `label` and `text` of every sampled row, ordered by `lot`, within `max_bytes` per label.

    A text that exceeds its byte quota is reduced to evenly spaced windows that span its full length.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"], batch["share"].to_pylist(), strict=True)
            texts = pa.array(
                [
                    _sample_evenly_spaced_windows(text.as_py(), quota)
                    for text, quota in pairs
                ],
                pa.string(),
            )
            yield batch.select(["lot", "label"]).append_column("text", texts)

    with_quota = _with_byte_quota(sample, max_bytes).selectExpr(
        "lot", "label", "binary(text) AS text", "share"
    )
    return _collect_in_sample_order(
        with_quota.mapInArrow(
            extract_excerpts, sample.select("lot", "label", "text").schema.toNullable()
        )
    )


def collect_sample(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the `label` and full `text` of sampled rows, ordered by `lot`, up to `max_bytes` of text per label.

    Use this when labels depend on a few words that an excerpt could omit. All texts within their byte quota
    are included. Longer texts fill the remaining budget in order of sample rank times size, skipping any that
    do not fit. If none of a label's texts fits, its shortest is included so that every label is represented.
    """

    def filter_to_budget(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used_bytes = Counter()
        for batch in batches:
            selected = np.zeros(batch.num_rows, bool)
            for row, (label, size) in enumerate(
                zip(batch["label"].tolist(), batch["size"].tolist(), strict=True)
            ):
                if not used_bytes[label] or used_bytes[label] + size <= max_bytes:
                    selected[row] = True
                    used_bytes[label] += size
            yield batch.filter(selected)

    rank = F.row_number().over(Window.partitionBy("label").orderBy("lot", "text"))
    prioritised = _with_byte_quota(sample, max_bytes).withColumn(
        "turn", rank * F.expr("IF(size > share, size, 0)")
    )
    ordered = prioritised.repartition("label").sortWithinPartitions(
        F.greatest("size", F.lit(max_bytes)), "turn", "lot", "text"
    )
    return _collect_in_sample_order(
        ordered.mapInArrow(filter_to_budget, ordered.schema)
    )


def _with_byte_quota(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Add each text's `size` in bytes and its byte quota, `share`.

    Within each label, the part of `max_bytes` that short texts leave unused is split evenly among the long ones.
    """
    label_window = Window.partitionBy("label")
    size_window = label_window.orderBy("size")
    preceding_bytes = F.sum("size").over(
        size_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    remaining_rows = (
        F.count("*").over(label_window) - F.row_number().over(size_window) + 1
    )
    with_size = sample.select(
        "lot", "label", "text", F.octet_length("text").cast("bigint").alias("size")
    )
    with_quota = with_size.withColumn(
        "share", F.floor((max_bytes - preceding_bytes) / remaining_rows)
    )
    return with_quota.withColumn("share", F.max("share").over(label_window))


def _sample_evenly_spaced_windows(data: bytes, max_bytes: int) -> str:
    """Decode `data`, reducing it to evenly spaced windows if it exceeds `max_bytes`.

    Multi-byte characters split by a window boundary are dropped.
    """
    if len(data) > max_bytes:
        count = max(max_bytes // _WINDOW_BYTES, 1)
        size = (max_bytes + 1) // count - 1
        data = b" ".join(
            data[start : start + size]
            for start in np.linspace(0, len(data) - size, count, dtype=int)
        )
    return data.decode(errors="ignore")


def _collect_in_sample_order(sample: DataFrame) -> pa.Table:
    sort_keys = [(name, "ascending") for name in ("lot", "label", "text")]
    return (
        sample.select("lot", "label", "text")
        .toArrow()
        .sort_by(sort_keys)
        .drop_columns("lot")
    )
