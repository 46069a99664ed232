"""Document quality classifier: ordinal regression with a cumulative logit link on hashed text features.

All grades share one weight vector and are separated by ordered thresholds:
`P(grade > k) = sigmoid(dot(weights, features) - threshold[k])`. Each document gets an expected grade
for ranking and a tail probability, the probability of at least a given grade, for filtering.

The model is trained on a bounded sample of the rated documents. Scoring makes a single pass over the
full text of each document and requires no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wetlane.llm.arrays import WORD_BYTES, Texts, mix64, run_start_mask, slice_batches
from wetlane.llm.documents import text_or_empty
from wetlane.llm.learning import Adam, collect_sample, sample_per_label, sigmoid

TOXIC, JUNK, CLEAN = range(3)

_WORD_BUCKETS = 2**22
_STYLE_BUCKETS = 2**16
_TOTAL_BUCKETS = _WORD_BUCKETS + _STYLE_BUCKETS
_STEM_BYTES = (4, 6)
_STYLE_SCALE = 4


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Derive a `grade` per `doc_id` from the 0/1 flags `toxic` and `quality`, or null if a required flag is null."""
    is_toxic = F.col("toxic") == 1
    is_high_quality = F.col("quality") == 1
    grade = (
        F.when(is_toxic, TOXIC)
        .when(~is_toxic & ~is_high_quality, JUNK)
        .when(~is_toxic & is_high_quality, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract sparse hashed features from a text column as (row, bucket, value) arrays.

    Word and stem features are binary, so one slur has the same weight in a long text as in a short one.
    Style features (a word's trailing characters, its case, and whether it repeats) use relative frequency.
    """
    original = Texts.of(column)
    lowercased = Texts.of(pc.ascii_lower(column))
    words = lowercased.words(WORD_BYTES)
    starts = words.starts
    ends = words.ends
    word_rows = words.owners
    word_hashes = lowercased.hashes(starts, ends)
    stem_hashes = (
        lowercased.hashes(starts, np.minimum(ends, starts + size))
        for size in _STEM_BYTES
    )

    next_starts = np.minimum(
        np.append(starts[1:], len(lowercased.data))[: len(starts)],
        lowercased.offsets[word_rows + 1],
    )
    ends_uppercase = original.data[ends - 1] != lowercased.data[ends - 1]
    is_repeated = ~(run_start_mask(word_hashes) | run_start_mask(word_rows))
    style_hashes = mix64(
        lowercased.hashes(ends, np.minimum(next_starts, ends + 3))
        + (2 * ends_uppercase + is_repeated).astype(np.uint64)
    )

    buckets = [
        *(hashes % _WORD_BUCKETS for hashes in (word_hashes, *stem_hashes)),
        _WORD_BUCKETS + style_hashes % _STYLE_BUCKETS,
    ]
    keys = np.sort((word_rows << 32 | np.array(buckets).view(np.int64)).ravel())
    unique_idx = np.flatnonzero(run_start_mask(keys))
    rows = (keys[unique_idx] >> 32).astype(np.int32)
    buckets = keys[unique_idx].astype(np.int32)
    values = np.ones(len(unique_idx), np.float32)
    style_idx = np.flatnonzero(buckets >= _WORD_BUCKETS)
    values[style_idx] = _STYLE_SCALE * np.sqrt(
        np.diff(unique_idx, append=len(keys))[style_idx] / words.counts[rows[style_idx]]
    )
    return rows, buckets, values


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the non-zero `weights`, their hash `buckets`, and the ascending `thresholds` between grades."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def score(
        self, docs: DataFrame, least_grade: int, least_probability: float = 0.5
    ) -> DataFrame:
        """Return `doc_id`, `expected_grade`, `tail_probability` (of `least_grade` or higher) and `keep` per row.

        A null or empty text has no features, so its score depends only on the thresholds and `keep` is
        always false. Duplicate rows get identical scores, and other columns are ignored.
        """
        scored = docs.select(
            "doc_id",
            self._margin().alias("margin"),
            (text_or_empty() != "").alias("has_text"),
        )
        tail_probs = (
            self._tail(F.col("margin"), grade + 1)
            for grade in range(len(self.thresholds))
        )
        tail_prob = self._tail(F.col("margin"), least_grade)
        keep = (F.col("has_text") & (tail_prob >= least_probability)).alias("keep")
        return scored.select(
            "doc_id",
            sum(tail_probs).alias("expected_grade"),
            tail_prob.alias("tail_probability"),
            keep,
        )

    def select(
        self, docs: DataFrame, least_grade: int, least_probability: float = 0.5
    ) -> DataFrame:
        """Filter `docs` to the rows that `score` flags as `keep`, preserving all columns."""
        return docs.where(
            (text_or_empty() != "")
            & (self._tail(self._margin(), least_grade) >= least_probability)
        )

    def margins(self, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the margin of each text: the linear score shared by all grades."""
        dense_weights = np.zeros(_TOTAL_BUCKETS, np.float32)
        dense_weights[self.buckets] = self.weights
        for batch in slice_batches(
            pa.record_batch({"text": column}) for column in columns
        ):
            rows, buckets, values = _extract_features(batch["text"])
            yield pa.array(
                np.bincount(rows, dense_weights[buckets] * values, batch.num_rows),
                pa.float64(),
            )

    def _margin(self) -> Column:
        @F.arrow_udf("double")
        def quality_margin(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.margins(columns)

        return quality_margin(text_or_empty())

    def _tail(self, margin: Column, least_grade: int) -> Column:
        if not 1 <= least_grade <= len(self.thresholds):
            raise ValueError(
                f"least_grade must be between 1 and {len(self.thresholds)}"
            )
        return 1 / (1 + F.exp(float(self.thresholds[least_grade - 1]) - margin))


@dataclass(frozen=True)
class OrdinalTrainer:
    """Trains an `OrdinalModel` on at most `sample_rows` documents and `sample_bytes` of text per grade.

    A feature is selected if its G statistic against the grades is at least `least_evidence`. Word features
    must also reach `least_skew` per document containing them. An L1 `penalty` then zeroes most remaining
    weights. Otherwise noise, and common words that are only a proxy for length, would accumulate in long texts.

    A word exclusive to one grade scores `2 ln(1 / share)` per document, which decreases as that grade's share
    of the sample grows. Reaching the fraction `enough_purity` of this upper bound therefore also suffices,
    so class imbalance cannot exclude such a word.
    """

    grades: int = 3
    sample_rows: int = 3000
    sample_bytes: int = 2**23
    least_evidence: float = 8.0
    least_skew: float = 1.5
    penalty: float = 0.25
    steps: int = 300
    enough_purity: float = 2 / 3

    def fit(self, docs: DataFrame, ratings: DataFrame) -> OrdinalModel:
        """Train on the `doc_id` and `grade` pairs in `ratings`.

        Null ids, null grades and out-of-range grades are skipped. Duplicate ratings count once, while
        conflicting ratings all count. With no valid ratings, the model predicts the top grade for every text.
        """
        valid_ratings = ratings.where(
            F.col("doc_id").isNotNull() & F.col("grade").between(0, self.grades - 1)
        )
        sampled_ratings = sample_per_label(
            valid_ratings.selectExpr("doc_id", "int(grade) AS label"),
            "doc_id",
            self.sample_rows,
        )
        labeled_docs = (
            docs.select("doc_id", text_or_empty())
            .join(F.broadcast(sampled_ratings), "doc_id")
            .distinct()
        )
        grade_counts = dict(
            valid_ratings.groupBy(F.col("grade").cast("int"))
            .agg(F.count_distinct("doc_id"))
            .collect()
        )
        return self.fit_sample(
            collect_sample(labeled_docs, self.sample_bytes), grade_counts
        )

    def fit_sample(
        self, sample: pa.Table, grade_counts: Mapping[int, int]
    ) -> OrdinalModel:
        """Maximise the likelihood of each `label` given its `text`, using Adam with soft thresholding.

        Rows are reweighted to match `grade_counts`, the counts over all ratings, so that the probabilities
        are calibrated for the corpus.
        """
        # Parameterise the thresholds as the first threshold plus log gaps, which keeps them ordered.
        cuts = np.append(-self.grades, np.zeros(self.grades - 2))
        if not sample.num_rows:
            return OrdinalModel(
                np.empty(0, np.int64), np.empty(0), _cuts_to_thresholds(cuts)
            )
        grades = sample["label"].to_numpy()
        sample_weights = (
            np.array([grade_counts[grade] for grade in grades])
            / np.bincount(grades)[grades]
        )
        buckets = self._telling_buckets(sample)
        rows, columns, values = _build_design_matrix(sample, buckets)
        weights = np.zeros(len(buckets))
        optimiser = Adam({"weights": weights, "cuts": cuts})
        for learning_rate in np.linspace(0.3, 0.01, self.steps):
            margins = np.bincount(rows, weights[columns] * values, len(grades))
            margin_grad, cut_grad = _nll_gradients(
                margins, cuts, grades, sample_weights / sample_weights.mean()
            )
            weight_grad = np.bincount(columns, margin_grad[rows] * values, len(weights))
            optimiser.step({"weights": weight_grad, "cuts": cut_grad}, learning_rate)
            optimiser.shrink("weights", learning_rate * self.penalty)
        return OrdinalModel(
            buckets[weights != 0], weights[weights != 0], _cuts_to_thresholds(cuts)
        )

    def _telling_buckets(self, sample: pa.Table) -> np.ndarray:
        """Select the feature buckets that discriminate between grades, using a G-test."""
        counts = np.zeros(
            (self.grades, _TOTAL_BUCKETS), np.min_scalar_type(sample.num_rows)
        )
        for batch in slice_batches(sample.to_batches()):
            rows, buckets, _ = _extract_features(batch["text"])
            np.add.at(counts, (batch["label"].to_numpy()[rows], buckets), 1)
        grade_shares = counts.sum(axis=1, keepdims=True) / max(counts.sum(), 1)
        candidates = np.flatnonzero(counts.sum(axis=0, dtype=counts.dtype) > 1)
        observed = counts[:, candidates].astype(np.float64)
        doc_freq = observed.sum(axis=0)
        g_terms = (
            2
            * observed
            * np.log(
                np.maximum(observed, 1) / np.maximum(grade_shares * doc_freq, 1e-12)
            )
        )
        g_statistic = g_terms.sum(axis=0)
        max_skew = -2 * np.log(np.maximum(grade_shares.ravel(), 1e-12))
        required_skew = np.minimum(self.least_skew, self.enough_purity * max_skew)[
            g_terms.argmax(axis=0)
        ]
        passes_skew = (g_statistic >= required_skew * doc_freq) | (
            candidates >= _WORD_BUCKETS
        )
        return candidates[(g_statistic >= self.least_evidence) & passes_skew]


def _build_design_matrix(
    sample: pa.Table, selected_buckets: np.ndarray
) -> list[np.ndarray]:
    """Return the features in `selected_buckets` as (row, column, value) arrays, filtering per batch to limit memory."""
    entries, row_offset = [], 0
    for batch in slice_batches(sample.to_batches()):
        rows, buckets, values = _extract_features(batch["text"])
        mask = np.isin(buckets, selected_buckets, kind="table")
        entries.append(
            (
                row_offset + rows[mask].astype(np.intp),
                np.searchsorted(selected_buckets, buckets[mask]),
                values[mask],
            )
        )
        row_offset += batch.num_rows
    return [np.concatenate(field) for field in zip(*entries, strict=True)]


def _cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(cuts[0], np.exp(cuts[1:])))


def _nll_gradients(
    margins: np.ndarray,
    cuts: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the weighted negative log-likelihood with respect to `margins` and `cuts`."""
    bounds = np.concatenate([[-np.inf], _cuts_to_thresholds(cuts), [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    p_at_least = sigmoid(margins - lower)
    p_above = sigmoid(margins - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    bound_grad = np.bincount(
        grades, sample_weights * (1 - p_at_least + gap_term), len(bounds)
    )
    bound_grad -= np.bincount(
        grades + 1, sample_weights * (p_above + gap_term), len(bounds)
    )
    suffix_sums = np.cumsum(bound_grad[-2:0:-1])[::-1]
    return sample_weights * (p_at_least + p_above - 1), suffix_sums * np.append(
        1, np.exp(cuts[1:])
    )
