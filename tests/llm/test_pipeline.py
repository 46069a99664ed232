import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import to_arrow_table, generate_text, write_dataset
from wetlane.llm import tables
from wetlane.sources.workspace import write_scratch_table

pytestmark = pytest.mark.usefixtures("tokenizer_files")

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK = pa.table({"item_id": [1, 2], "text": [generate_text(500, 12), None]})


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    # `zorgle` is a synthetic toxic word, and the junk rows are deliberately corrupted text.
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 50)} zorgle") for doc_id in range(40)
    ]
    junk_rows = [
        (doc_id, generate_text(doc_id, 50).replace(" ", "$$ "))
        for doc_id in range(40, 80)
    ]
    clean_rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(100, 160)]
    clean_rows += [
        (None, generate_text(200, 60)),
        (201, generate_text(201, 60)),
        (201, generate_text(202, 60)),
        (203, generate_text(203, 20_000)),
    ]
    dropped_by_stage = [
        [*toxic_rows, *junk_rows, (300, None), (301, "")],
        [(90, generate_text(100, 100).replace("k", "K", 1)), clean_rows[1]],
        [(302, generate_text(102, 100) + " ka")],
        [(303, f"{generate_text(303, 40)} {generate_text(500, 12)}")],
    ]
    rows = clean_rows + [
        row for dropped_rows in dropped_by_stage for row in dropped_rows
    ]
    label_rows = [
        (doc_id, int(not 40 <= doc_id < 80), int(doc_id < 40))
        for doc_id in range(160)
        if doc_id % 8
    ] + [(203, None, None)]
    labels = pa.table(list(zip(*label_rows, strict=True)), LABELS_SCHEMA)
    dataset_dir = write_dataset(
        tmp_path, documents=to_arrow_table(rows), labels=labels, benchmark=BENCHMARK
    )

    docs_df = tables.documents(spark, dataset_dir)
    for (name, stage), dropped_rows in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        docs_df = write_scratch_table(stage(spark, docs_df, dataset_dir), name)
        for row in dropped_rows:
            rows.remove(row)
        assert_same_rows(docs_df, to_arrow_table(rows))
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, dataset_dir)
    assert_same_rows(
        pieces_df.where("piece = 0").select("doc_id"), [row[:1] for row in clean_rows]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        documents=to_arrow_table([]),
        labels=LABELS_SCHEMA.empty_table(),
        benchmark=BENCHMARK,
    )
    assert corpus_pipeline.run(spark, dataset_dir).isEmpty()
