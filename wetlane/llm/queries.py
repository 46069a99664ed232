"""Queries that run the corpus operators on a dataset's full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wetlane.llm import tables
from wetlane.llm.decontamination import Decontaminator
from wetlane.llm.documents import ascii_lower, select_keyed_texts
from wetlane.llm.exact_dedup import copy_groups
from wetlane.llm.jaccard_join import JaccardJoin
from wetlane.llm.language_id import ByteConvTrainer
from wetlane.llm.language_model import LanguageModelTrainer
from wetlane.llm.packing import create_default_packer
from wetlane.llm.pii import PiiTrainer
from wetlane.llm.pii_rules import PATTERN_RULES
from wetlane.llm.quality import CLEAN, OrdinalTrainer, grades_from_flags
from wetlane.llm.repeats import SubstringDeduplicator
from wetlane.operators.joins import lookup_join


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Flag rows whose `doc_id` hashes to the held-out fold. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest id, and the document's link count."""
    clusters = JaccardJoin().classes(tables.documents(spark, data_dir))
    return clusters.selectExpr(
        "key.doc_id", "leader.doc_id AS class_id", "n_links", "class_size", "similarity"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether to keep it."""
    docs = tables.documents(spark, data_dir)
    return (
        OrdinalTrainer()
        .fit(docs, grades_from_flags(tables.labels(spark, data_dir)))
        .score(docs, CLEAN)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    report = Decontaminator().report(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    return report.selectExpr(
        "key.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return removal statistics per document."""
    return (
        SubstringDeduplicator()
        .remove(tables.documents(spark, data_dir))
        .selectExpr(
            "key.doc_id",
            "n_bytes",
            "n_bytes - length(kept) AS n_removed",
            "bigint(size(removed)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models trained on an 80% split."""
    docs = tables.documents(spark, data_dir)
    held_out = _is_held_out(1, 5)
    model = LanguageModelTrainer().fit(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token training sequences and return the position of each piece."""
    return create_default_packer().pack(tables.documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the spans matched by pattern rules."""
    docs = tables.documents(spark, data_dir)
    detections = (
        PiiTrainer()
        .fit(docs)
        .find(docs)
        .withColumn("base", F.expr("filter(spans, s -> s.source = 'pattern')"))
    )
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    count_exprs = (
        f"bigint(size(filter(base, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in PATTERN_RULES
    )
    digest_expr = f"sha2({format_spans('base')}, 256) AS base_sha256"
    return detections.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_spans('spans')} AS spans"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on a 75% split."""
    docs = tables.documents(spark, data_dir)
    held_out = _is_held_out(2, 4)
    return (
        ByteConvTrainer()
        .fit(docs.where(~held_out))
        .predict(docs)
        .select("doc_id", held_out, "lang_pred", "score")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to the document retained from its group of exact duplicates, ignoring ASCII case."""
    docs = tables.documents(spark, data_dir)
    digests = select_keyed_texts(docs).select(
        "key", F.sha2(ascii_lower("text"), 256).alias("text_sha256")
    )
    return lookup_join(digests, copy_groups(docs), ["key"]).selectExpr(
        "key.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "key = keeper AS kept",
        "text_sha256",
    )
