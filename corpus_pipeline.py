"""Preprocess raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet in the
shared scratch directory, so losing an executor only recomputes its partitions of a single stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wetlane.llm import tables
from wetlane.llm.decontamination import Decontaminator
from wetlane.llm.exact_dedup import drop_duplicate_texts
from wetlane.llm.jaccard_join import JaccardJoin
from wetlane.llm.packing import create_default_packer
from wetlane.llm.quality import CLEAN, OrdinalTrainer, grades_from_flags
from wetlane.session import build_session
from wetlane.sources.workspace import write_scratch_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and empty documents, using a classifier trained on the labeled ones."""
    return (
        OrdinalTrainer()
        .fit(docs, grades_from_flags(tables.labels(spark, sf_dir)))
        .select(docs, CLEAN)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the document with the largest id. Duplicate rows collapse to one."""
    return drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return JaccardJoin().drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return Decontaminator().drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 1024-token sequences."""
    return create_default_packer().pack(docs)


STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces. Empty input gives empty output."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, de-duplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
