from wetlane.llm import learning
from wetlane.operators.columns import create_literal_df


def make_sample_df(spark, **texts_by_label):
    rows = [
        (i / 1000, label, text)
        for label, texts in texts_by_label.items()
        for i, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, "lot double, label string, text string")


def texts_for_label(sample, label):
    return [row["text"] for row in sample.to_pylist() if row["label"] == label]


def test_sample_keeps_every_label_and_long_first_text_does_not_exhaust_budget(spark):
    short_texts = [f"{i:010d}" for i in range(20)]
    medium_texts = [f"{i:0100d}" for i in range(20)]
    df = make_sample_df(
        spark,
        short=["x" * 995, *short_texts],
        middling=["x" * 995, *medium_texts],
        huge=["y" * 3000, "z" * 2000],
    )
    sample = learning.collect_sample(df, 1000)
    assert texts_for_label(sample, "short") == short_texts
    assert texts_for_label(sample, "middling") == medium_texts[:10]
    assert texts_for_label(sample, "huge") == ["z" * 2000]


def test_long_texts_split_remaining_budget_into_excerpts_spanning_full_text(spark):
    long_text = "a" * 9000 + "é" * 9000 + "語" * 9000
    short_texts = [f"{i:010d}" for i in range(20)]
    sample = learning.collect_excerpts(
        make_sample_df(
            spark, mixed=[long_text, long_text + "!", *short_texts], alone=["b" * 5000]
        ),
        5000,
    )
    first, second, *rest = texts_for_label(sample, "mixed")
    assert rest == short_texts and texts_for_label(sample, "alone") == ["b" * 5000]
    assert set(first) == set("aé語 ") and second.endswith("!")
    assert all(2350 < len(text.encode()) <= 2400 for text in (first, second))
