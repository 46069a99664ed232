"""Document keys and helpers for filtering rows by key.

Operators accept any DataFrame with an integer `doc_id` and a string `text`, and follow these rules:

- A null text is treated as an empty string.
- A document is identified by its `key`, a composite of its id and a hash of its text. A null id is
  therefore valid and sorts first; different texts with the same id are distinct documents, ordered by
  that hash; and duplicate rows get the same result.
- Other columns are ignored, whatever their names. Filters pass them through unchanged.
- Empty input produces empty output.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wetlane.operators.joins import lookup_join
from wetlane.operators.ranking import first_per_key

KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build the key with the exact type of a stored key, as an implicit cast in a join would reshuffle the texts."""
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(KEY_TYPE).alias("key")


def select_keyed_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `key`, `text` and any `extra_cols` for every row."""
    return docs_df.select(document_key(), text_or_empty(), *extra_cols)


def distinct_texts(docs_df: DataFrame) -> DataFrame:
    """Return `key` and `text`, deduplicated by key. A subsequent join on the key needs no extra shuffle."""
    return select_keyed_texts(docs_df).dropDuplicates(["key"])


def _wrap_rows_with_key(docs_df: DataFrame) -> DataFrame:
    """Add the key and nest the original row in a struct to avoid column name collisions."""
    return docs_df.select(document_key(), F.struct("*").alias("row"))


def drop_documents(docs_df: DataFrame, excluded_keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df` whose key is not in `excluded_keys_df`."""
    return lookup_join(
        _wrap_rows_with_key(docs_df),
        excluded_keys_df.select("key"),
        ["key"],
        "left_anti",
    ).select("row.*")


def drop_documents_and_duplicates(
    docs_df: DataFrame, excluded_keys_df: DataFrame
) -> DataFrame:
    """Like `drop_documents`, but also deduplicate by key, keeping the first row ordered by its other columns."""
    deduplicated_df = first_per_key(
        _wrap_rows_with_key(docs_df),
        ["key"],
        [F.to_json(F.col("row").dropFields("text"))],
    )
    return deduplicated_df.join(
        excluded_keys_df.select("key").distinct(), "key", "left_anti"
    ).select("row.*")
