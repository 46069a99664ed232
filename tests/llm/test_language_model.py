import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    ascii_lower,
    edge_case_documents,
    read_documents,
    write_dataset,
)
from tests.llm.gradients import assert_gradients
from wetlane.llm import queries
from wetlane.llm.gru import END_UNIT, Gru, Window, initial_weights
from wetlane.llm.language_model import LanguageModelTrainer
from wetlane.llm.learning import Adam


def random_weights():
    rng = np.random.default_rng(0)
    return {
        name: rng.normal(0, 0.7, param.shape)
        for name, param in initial_weights(np.ones((3, 4)), 5).items()
    }


def test_counts_and_unigram_scores_match_reference_and_model_beats_baseline(
    spark, tiny_dir, tmp_path
):
    rows = read_documents(tiny_dir) + edge_case_documents()
    tokenized_docs = [[*ascii_lower(text).encode().split(), "end"] for _, text in rows]
    held_out_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask, strict=True)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for (doc_id, _), is_held_out, tokens in zip(
            rows, held_out_mask, tokenized_docs, strict=True
        )
    ]
    actual = queries.language_model_scores(
        spark, write_dataset(tmp_path, documents=to_arrow_table(rows))
    ).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)
    held_out_rows = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.2 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_joined_rare_words_score_like_frequent_words_and_unit_probabilities_are_normalized(
    spark,
):
    docs = to_dataframe(
        spark, [(1, "a a a a b b b cat cat cut"), (2, "A cart cot dog"), (3, "b")]
    )
    model = LanguageModelTrainer(
        classes=2, word_units=2, listed_words=3, learning_rates=(0.01,)
    ).fit(docs)
    assert (model.n_tokens, model.n_types, model.lexicon.listed.to_pylist()) == (
        18,
        8,
        [b"", b"a", b"b"],
    )
    # Units: the end token, `a`, the spelling bucket of `b`, and the bucket of all other words.
    # Each spelling bucket also reserves smoothing mass for an out-of-vocabulary word.
    assert model.lexicon.masses.tolist() == [3.5, 5.5, 4.5 + 0.5, 2.5 + 4 * 1.5 + 0.5]

    actual = model.score(to_dataframe(spark, [(7, "cat new b")])).first()
    assert actual.n_known == 3 and actual.base_score == pytest.approx(
        math.log10(2.5 * 0.5 * 4.5 * 3.5 / 22.5**4)
    )
    unit_log_prob = model.network.log10_probabilities(
        np.array([3, 3, 2, END_UNIT], np.uint16)
    ).sum()
    assert actual.score == pytest.approx(
        unit_log_prob + math.log10(2.5 / 9 * 0.5 / 9 * 4.5 / 5)
    )


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    model = LanguageModelTrainer(learning_rates=(0.01,)).fit(to_dataframe(spark, []))
    assert_same_rows(
        model.score(to_dataframe(spark, [(1, "a b")])).select("n_tokens", "n_known"),
        [(3, 0)],
    )
    assert model.score(to_dataframe(spark, [])).isEmpty()


def test_gradients_match_finite_differences():
    weights = random_weights()
    rng = np.random.default_rng(2)
    batch = (
        rng.integers(12, size=(6, 4)),
        rng.integers(12, size=(6, 4)),
        rng.normal(size=(5, 4)),
    )
    gradients = Window(weights, *batch).gradients()
    assert_gradients(
        lambda: -math.log(10) * Window(weights, *batch).log10_probabilities().sum(),
        weights,
        gradients,
    )


def test_next_unit_probabilities_sum_to_one():
    forward_pass = Window(
        random_weights(), np.full((1, 12), 7), np.arange(12)[None], np.ones((5, 12))
    )
    assert (10 ** forward_pass.log10_probabilities()).sum() == pytest.approx(1)


def test_windowed_batched_scoring_matches_per_document_forward_pass():
    weights = random_weights()
    rng = np.random.default_rng(3)
    documents = [
        np.append(rng.integers(1, 12, size), END_UNIT)
        for size in rng.integers(0, 90, 400)
    ]
    per_doc_passes = [
        Window(weights, np.roll(doc, 1)[:, None], doc[:, None], np.zeros((5, 1)))
        for doc in documents
    ]
    expected = np.concatenate(
        [forward_pass.log10_probabilities().ravel() for forward_pass in per_doc_passes]
    )
    np.testing.assert_allclose(
        Gru(weights).log10_probabilities(np.concatenate(documents)), expected
    )


def test_training_learns_dependency_that_requires_hidden_state():
    markers = np.random.default_rng(4).integers(2, 4, 3000)
    network = Gru(initial_weights(np.ones((2, 2)), 8))
    optimizer = Adam(network.weights)
    for _ in range(2):
        network.train(
            np.concatenate([[marker, 1, 1, 1, marker, END_UNIT] for marker in markers]),
            optimizer,
            0.03,
            window=16,
        )
    match_log_prob, mismatch_log_prob = (
        network.log10_probabilities(np.array([2, 1, 1, 1, last, END_UNIT]))[4]
        for last in (2, 3)
    )
    assert match_log_prob > -0.05 and mismatch_log_prob < -1
