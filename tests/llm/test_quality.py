import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.conftest import dataset_path
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    edge_case_documents,
    generate_text,
)
from tests.llm.gradients import assert_gradients
from wetlane.llm import quality, tables
from wetlane.llm.learning import sample_per_label, sigmoid
from wetlane.llm.quality import CLEAN, JUNK, TOXIC, OrdinalTrainer, grades_from_flags
from wetlane.operators.columns import create_literal_df

RATING_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(seed, grade, n_words=60):
    """Generate text for a grade: toxic (ends in the synthetic word `zorgle`), junk (corrupted) or clean."""
    text = generate_text(seed, n_words)
    return {TOXIC: f"{text} Zorgle", JUNK: text.replace(" ", "### "), CLEAN: text}[
        grade
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = to_dataframe(
        spark,
        [
            (doc_id, make_graded_text(doc_id, doc_id % 3, 20 + doc_id))
            for doc_id in range(150)
        ]
        + edge_case_documents(),
    )
    edge_case_ratings = [
        (None, 1),
        (0, 0),
        (9001, None),
        (9002, 7),
        (9008, 2),
        (9009, 2),
        (12345, 0),
    ]
    return OrdinalTrainer().fit(
        docs_df,
        create_literal_df(
            spark,
            [(doc_id, doc_id % 3) for doc_id in range(150)] + edge_case_ratings,
            RATING_SCHEMA,
        ),
    )


def test_held_out_scores_agree_with_labels(spark):
    data_dir = dataset_path("sf0.1")
    docs_df = tables.documents(spark, data_dir)
    grades_df = grades_from_flags(tables.labels(spark, data_dir))
    scored_df = (
        OrdinalTrainer()
        .fit(docs_df, grades_df.where("doc_id % 4 != 0"))
        .score(docs_df, CLEAN)
    )
    held_out_by_grade = scored_df.join(
        grades_df.where("doc_id % 4 = 0"), "doc_id"
    ).groupBy("grade")
    toxic, junk, clean = sorted(
        held_out_by_grade.agg(
            F.avg("expected_grade"), F.expr("avg(int(keep))")
        ).collect()
    )
    assert toxic[1] < junk[1] < clean[1]
    assert toxic[2] < 0.06 and junk[2] < 0.06 and clean[2] > 0.985


def test_detects_single_toxic_word_at_end_of_long_text(spark, model):
    rows = [
        (grade, make_graded_text(1000, grade, 30_000)) for grade in (TOXIC, JUNK, CLEAN)
    ]
    scored_df = model.score(to_dataframe(spark, rows), CLEAN).selectExpr(
        "doc_id", "bigint(round(expected_grade))", "keep"
    )
    assert_same_rows(
        scored_df, [(TOXIC, TOXIC, False), (JUNK, JUNK, False), (CLEAN, CLEAN, True)]
    )


@pytest.mark.parametrize(
    "totals",
    [
        {TOXIC: 200, CLEAN: 200},
        {TOXIC: 200, JUNK: 10, CLEAN: 200},
        {TOXIC: 360, CLEAN: 40},
    ],
)
def test_learns_toxic_word_regardless_of_class_balance(spark, totals):
    grades = [grade for grade, total in totals.items() for _ in range(total)]
    # Lowercase the toxic word and place it between other words so that style features cannot leak the label.
    texts = [
        f"{make_graded_text(seed, grade).lower()} ka"
        for seed, grade in enumerate([*grades, *[TOXIC, CLEAN] * 20])
    ]
    model = OrdinalTrainer().fit_sample(
        pa.table({"label": grades, "text": texts[: len(grades)]}), totals
    )
    scored_df = model.score(
        to_dataframe(spark, list(enumerate(texts[len(grades) :]))), CLEAN
    )
    assert_same_rows(
        scored_df.select("doc_id", "keep"),
        [(doc_id, doc_id % 2 == 1) for doc_id in range(40)],
    )


def test_edge_case_rows_are_scored_and_selection_matches_scores(spark, model):
    rows = edge_case_documents()
    scores = model.score(to_dataframe(spark, rows), CLEAN).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in rows]
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2 for row in scores
    )
    selected_rows = [row for row, score in zip(rows, scores, strict=True) if score.keep]
    assert (
        all(text for _, text in selected_rows)
        and selected_rows.count((9008, generate_text(9008, 40))) == 3
    )
    assert_same_rows(
        model.select(to_dataframe(spark, rows), CLEAN), to_arrow_table(selected_rows)
    )


def test_untrained_model_keeps_all_text_and_handles_empty_input(spark):
    untrained_model = OrdinalTrainer().fit(
        to_dataframe(spark, []), create_literal_df(spark, [], RATING_SCHEMA)
    )
    assert (
        untrained_model.select(to_dataframe(spark, [(1, "any text")]), CLEAN).count()
        == 1
    )
    assert untrained_model.score(to_dataframe(spark, []), CLEAN).isEmpty()


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id % 2000 AS doc_id",
        "CASE WHEN id < 5 THEN 'rare' WHEN id > 9 THEN 'usual' END AS label",
    )
    sample = sample_per_label(df, "doc_id", 200).collect()
    assert sorted(row.label for row in sample) == ["rare"] * 5 + ["usual"] * 200
    assert_same_rows(sample_per_label(df.repartition(5), "doc_id", 200), sample)


def test_likelihood_gradients_match_finite_differences():
    grades = np.arange(12) % 4
    sample_weights = np.linspace(0.5, 2, 12)
    weights = {"margins": np.linspace(-2, 3, 12), "cuts": np.array([-1.0, 0.3, -0.5])}

    def loss():
        margins = weights["margins"]
        bounds = np.array(
            [-np.inf, *quality._cuts_to_thresholds(weights["cuts"]), np.inf]
        )
        return -sample_weights @ np.log(
            sigmoid(margins - bounds[grades]) - sigmoid(margins - bounds[grades + 1])
        )

    gradients = quality._nll_gradients(*weights.values(), grades, sample_weights)
    assert_gradients(loss, weights, dict(zip(weights, gradients, strict=True)))
