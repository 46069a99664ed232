import random

import pytest

from tests.comparison import to_tuples, assert_same_rows
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    ascii_lower,
    edge_case_documents,
    generate_text,
    read_documents,
    write_dataset,
)
from wetlane.llm import queries
from wetlane.llm.jaccard_join import JaccardJoin, choose_banding


def brute_force_jaccard(rows, n=5, threshold=0.8):
    """Compare all pairs and return each row's `doc_id`, cluster id, neighbor count, cluster size and max similarity."""
    tokenized_docs = [ascii_lower(text).encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        for words in tokenized_docs
    ]
    adjacency = [{} for _ in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if (
                similarity := overlap / (len(left) + len(right) - overlap)
            ) >= threshold:
                adjacency[i][j] = adjacency[j][i] = similarity
                if clusters[i] is not clusters[j]:
                    for member in (merged := clusters[i] | clusters[j]):
                        clusters[member] = merged
    cluster_doc_ids = [[rows[member][0] for member in members] for members in clusters]
    return [
        (
            doc_id,
            None if None in member_ids else min(member_ids),
            len(neighbors),
            len(member_ids),
            max(neighbors.values(), default=None),
        )
        for (doc_id, _), member_ids, neighbors in zip(
            rows, cluster_doc_ids, adjacency, strict=True
        )
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_query_matches_brute_force(spark, tiny_dir, tmp_path):
    words = generate_text(1, 14).split()
    boundary_rows = [
        (9100, " ".join(words[:12])),
        (9101, " ".join(words)),
        (9102, " ".join(words[:10]).upper()),
    ]
    rows = (
        read_documents(tiny_dir)
        + edge_case_documents()
        + boundary_rows
        + [(9103, apply_random_edits(generate_text(9004, 30_000), 1, 99))]
    )
    actual = queries.near_duplicates(
        spark, write_dataset(tmp_path, documents=to_arrow_table(rows))
    )
    assert_same_rows(actual, brute_force_jaccard(rows))


def test_block_splitting_preserves_all_edges_in_large_and_chained_clusters(spark):
    texts = [
        apply_random_edits(generate_text(2, 100), seed, seed % 4) for seed in range(400)
    ]
    texts += [
        " ".join(generate_text(3, 300).split()[shift : shift + 100])
        for shift in range(0, 200, 8)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    clusters = JaccardJoin(block_seats=24).classes(to_dataframe(spark, rows))
    actual = clusters.selectExpr(
        "key.doc_id", "leader.doc_id AS class_id", "n_links", "class_size", "similarity"
    )
    assert sorted(to_tuples(actual)) == brute_force_jaccard(rows)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().drop_near_copies(to_dataframe(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_banding_meets_target_recall_with_fewest_bands(threshold):
    bands, rows_per_band = choose_banding(threshold, 0.999, 128)
    assert bands * rows_per_band <= 128
    assert (
        (1 - threshold**rows_per_band) ** bands
        <= 0.001
        < (1 - threshold**rows_per_band) ** (bands - 1)
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 8)
