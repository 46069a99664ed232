"""All names, addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    edge_case_documents,
    generate_text,
    read_documents,
    write_dataset,
)
from tests.llm.gradients import assert_gradients
from wetlane.llm import queries
from wetlane.llm.pii import PiiTrainer, mask
from wetlane.llm.pii_rules import find_rule_spans
from wetlane.llm.skip_chain import Beliefs, TokenGraph

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn = sum(
            [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] if i % 2 else digit
            for i, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return {
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    patterns = [
        (kind, pattern)
        for kind, pattern in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
    ]
    return [
        (kind, *match.span())
        for kind, pattern in patterns
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def make_text_with_name(seed, name, introduction="Dr. "):
    sentences = [generate_text(10 * seed + i, 8).capitalize() for i in range(4)]
    return f"{sentences[0]} {introduction}{name} so. {sentences[1]}. {sentences[2]} {name} vi. {sentences[3]}."


@pytest.fixture(scope="module")
def tagger():
    names = [
        "".join(random.Random(seed).choices("bcdfgh", k=6)).capitalize()
        for seed in range(300)
    ]
    texts = [
        make_text_with_name(seed, name, "Dr. " if seed % 3 == 0 else "")
        for seed, name in enumerate(names)
    ]
    return PiiTrainer(steps=120).fit_sample(pa.table({"text": texts}))


def test_query_returns_all_regex_spans_and_none_for_plain_text(
    spark, data_dir, tmp_path
):
    pii_text = f"😀é 4111 1111-1111 1111, a@b.co_c@d.ef 1.2.3.256 +12.34.56.78.90 {generate_text(1, 30_000)} z@y.x"
    rows = [*read_documents(data_dir), *edge_case_documents(), (9100, pii_text)]
    result_rows = queries.personal_data(
        spark, write_dataset(tmp_path, documents=to_arrow_table(rows))
    ).collect()
    for (doc_id, text), row in zip(rows, result_rows, strict=True):
        spans = find_reference_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(kind == span[0] for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", text)
        assert ("secret" in row.spans) == ('token = "' in (text or "").lower())


def test_label_propagates_to_distant_and_similar_mentions_only_within_document(tagger):
    cued_text = (
        make_text_with_name(999, "Quenby") + f" {generate_text(5, 3000)} QUENBY ra."
    )
    texts = [cued_text, make_text_with_name(999, "Quenby", introduction="")]
    spans, uncued_spans = tagger.tag(pa.array(texts))
    assert [
        (cued_text[span.start : span.end], span.kind, span.source) for span in spans
    ] == [
        ("Quenby", "name", "cue"),
        ("Quenby", "name", "tagger"),
        ("QUENBY", "name", "tagger"),
    ]
    assert uncued_spans == []


@pytest.mark.parametrize(
    ("cue", "value", "again", "kind"),
    [
        ("Dr. ", "Lee", "Lee", "name"),
        ("Dr. ", "Ann Lee", "Lee", "name"),
        ("Dr. ", "Quenby", "quenby", "name"),
        ("Dr. ", "Élodie", "Élodie", "name"),
        ("Dr. ", "Иванов", "ИВАНОВ", "name"),
        ("password: ", "correcthorse", "correcthorse", "secret"),
        ("password: ", "so!correcthorse", "so!correcthorse", "secret"),
    ],
)
def test_later_mention_of_cued_value_is_tagged_regardless_of_length_or_case(
    tagger, cue, value, again, kind
):
    uncued_text = f"{generate_text(2, 200)} so {again} vi."
    text = f"{generate_text(1, 8)} {cue}{value} so. {uncued_text}"
    spans, uncued_spans = tagger.tag(pa.array([text, uncued_text]))
    assert [
        (text[span.start : span.end], span.kind, span.source) for span in spans
    ] == [
        (value, kind, "cue"),
        (again, kind, "tagger"),
    ]
    assert uncued_spans == []


def test_masking_merges_overlapping_spans(spark, tagger):
    docs_df = to_dataframe(
        spark, [(1, "é ann@example.org, +12.34.56.78.90!"), (2, None)]
    )
    assert_same_rows(
        tagger.find(docs_df, with_masked=True).select("masked"),
        [["é [EMAIL], [PHONE]!"], [""]],
    )
    assert mask("untouched", []) == "untouched"


def test_tagger_fit_on_empty_table_falls_back_to_rules(spark):
    untrained_tagger = PiiTrainer().fit(to_dataframe(spark, []))
    assert untrained_tagger.find(to_dataframe(spark, [])).isEmpty()
    assert untrained_tagger.tag(pa.array(["Ask a@b.c now", ""])) == [
        find_rule_spans("Ask a@b.c now"),
        [],
    ]
    assert untrained_tagger.tag(pa.array(["", "?"])) == [[], []]


@given(
    st.lists(
        st.sampled_from([*"a@._+- (0", "25", "4111", "1111", ".1", "@b.c"]), max_size=30
    ).map("".join)
)
@settings(deadline=None, database=None, max_examples=500)
def test_linear_time_patterns_match_reference_patterns(text):
    assert [span[:3] for span in find_rule_spans(text)] == find_reference_spans(text)


def test_long_character_runs_do_not_hang_or_overflow():
    assert find_rule_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []


def test_belief_propagation_is_exact_on_chain_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 2, 1])
    weights = {
        name: rng.normal(0, 0.6, (n_rows, 3))
        for name, n_rows in {"features": 4, "chain": 3, "skip": 3}.items()
    }
    labellings = np.array(list(product(range(3), repeat=4)))

    def compute_exact_probabilities(skip_edges):
        scores = weights["features"][np.arange(4), labellings].sum(axis=1)
        for name, edges in {"chain": pairwise(range(4)), "skip": skip_edges}.items():
            scores = scores + sum(
                weights[name][labellings[:, a], labellings[:, b]] for a, b in edges
            )
        return np.exp(scores) / np.exp(scores).sum()

    def compute_beliefs(mentions):
        graph = TokenGraph(
            np.arange(4)[None],
            np.zeros(4, int),
            np.array(mentions, int),
            np.zeros(len(mentions), int),
        )
        return Beliefs(weights, graph, np.zeros(4, int))

    for mentions, edges, tolerance in (([], [], 1e-9), ([0, 3], [(0, 3)], 0.02)):
        marginals = [
            compute_exact_probabilities(edges) @ (labellings == label)
            for label in range(3)
        ]
        np.testing.assert_allclose(
            compute_beliefs(mentions).marginals, marginals, atol=tolerance
        )
    assert_gradients(
        lambda: -np.log(
            compute_exact_probabilities([])[(labellings == labels).all(axis=1)][0]
        ),
        weights,
        compute_beliefs([]).gradients(labels),
    )
