"""Detect benchmark contamination in a corpus by winnowing, using only Spark SQL expressions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash of every `w` consecutive
k-grams. Two texts that share `w + k - 1` consecutive words share those `w` k-grams, so both select the
same one: joining on the selected fingerprints finds every such span, with a fraction of the rows needed
to join all windows. Each fingerprint carries a few words of context, which are used to extend a match
word by word. Hash collisions therefore cannot affect the result, and full texts are never shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wetlane.llm.documents import (
    ascii_lower,
    drop_documents,
    select_keyed_texts,
    text_or_empty,
)
from wetlane.operators.joins import lookup_join, salted_join
from wetlane.sources.workspace import write_scratch_table

# ASCII letters and digits, plus all non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class Decontaminator:
    """Flags document words that are part of a match with `window` consecutive words of a benchmark item.

    A shorter item counts as a single window, and an item without words matches nothing. Only ASCII
    letters are lowercased. Benchmark fingerprints are broadcast if they fit in `broadcast_bytes`;
    otherwise they are matched to the document fingerprints with a salted join.
    """

    window: int = 10
    broadcast_bytes: int = 2**26

    def matches(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return `key`, `item_id` and word range (`start`, `end`) per matching span. Spans may overlap or repeat."""
        items_df = benchmark_df.select(
            "item_id", _tokenize_words(text_or_empty())
        ).where("size(words) > 0")
        items_df = items_df.withColumn(
            "needed", F.least(F.size("words"), F.lit(self.window))
        )
        # Short items need a lower guarantee threshold. Round it down to a power of two to limit the number of passes.
        threshold_expr = F.expr(
            f"IF(needed = {self.window}, needed, shiftleft(1, length(bin(needed)) - 1))"
        )
        items_df = write_scratch_table(
            items_df.withColumn("guarantee", threshold_expr), "benchmark-words"
        )
        thresholds = sorted(
            row[0] for row in items_df.select("guarantee").distinct().collect()
        ) or [self.window]

        tokenized_df = select_keyed_texts(docs_df).select(
            "key", _tokenize_words(F.col("text"))
        )
        match_dfs = (
            self._shared_spans(
                tokenized_df, items_df.where(F.col("guarantee") == threshold), threshold
            )
            for threshold in thresholds
        )
        return reduce(DataFrame.unionByName, match_dfs)

    def report(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return each row's `key`, `n_words`, `n_hit` and the sorted `item_ids` of matching benchmark items.

        A null text has no words. Duplicate rows in either table do not affect the counts. An item with a
        null id counts toward `n_hit` but is not listed. Other columns are ignored.
        """
        hit_count_sql = """aggregate(
            sort_array(collect_set(struct(start, end))),
            named_struct('words', 0L, 'reach', 0),
            (so_far, span) -> named_struct(
                'words', so_far.words + greatest(span.end - greatest(span.start, so_far.reach), 0),
                'reach', greatest(so_far.reach, span.end))
        ).words AS n_hit"""
        item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
        hits_df = (
            self.matches(docs_df, benchmark_df)
            .groupBy("key")
            .agg(F.expr(hit_count_sql), item_ids)
        )
        word_counts_df = select_keyed_texts(docs_df).select(
            "key",
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint").alias("n_words"),
        )
        return lookup_join(word_counts_df, hits_df, ["key"]).selectExpr(
            "key",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )

    def drop_contaminated(
        self, docs_df: DataFrame, benchmark_df: DataFrame
    ) -> DataFrame:
        """Drop the rows of `docs_df` that match any benchmark window, preserving all columns."""
        contaminated_keys_df = (
            self.matches(docs_df, benchmark_df).select("key").distinct()
        )
        return drop_documents(
            docs_df, write_scratch_table(contaminated_keys_df, "contaminated")
        )

    def _shared_spans(
        self, tokenized_df: DataFrame, items_df: DataFrame, threshold: int
    ) -> DataFrame:
        doc_fingerprints_df = self._fingerprints(tokenized_df, threshold)
        item_fingerprints_df = self._fingerprints(items_df, threshold).selectExpr(
            "fingerprint",
            "item_id",
            "needed",
            "behind AS item_behind",
            "ahead AS item_ahead",
        )
        if _estimate_size_bytes(item_fingerprints_df) <= self.broadcast_bytes:
            candidates_df = doc_fingerprints_df.join(
                F.broadcast(item_fingerprints_df), "fingerprint"
            )
        else:
            candidates_df = salted_join(
                doc_fingerprints_df,
                item_fingerprints_df,
                ["fingerprint"],
                "inner",
                spread_by=["key"],
            )
        spans_df = candidates_df.select(
            "key",
            "item_id",
            "needed",
            (F.col("position") - _common_prefix_length("behind", "item_behind")).alias(
                "start"
            ),
            (F.col("position") + _common_prefix_length("ahead", "item_ahead")).alias(
                "end"
            ),
        )
        return spans_df.where("end - start >= needed").drop("needed")

    def _fingerprints(self, tokenized_df: DataFrame, threshold: int) -> DataFrame:
        """Replace `words` with one row per fingerprint, covering every span of `threshold` words.

        Each row has its `position` and enough context for any window containing its k-gram: `ahead`
        holds the words from that position on, and `behind` the preceding words in reverse order.
        """
        k = threshold if threshold <= 3 else max(3, threshold // 2)
        lookback = f"least(position, {self.window - k})"
        return _winnow(tokenized_df, k, threshold - k + 1).selectExpr(
            "* EXCEPT (words)",
            f"{_kgram_hash_sql('position', k)} AS fingerprint",
            f"reverse(slice(words, position - {lookback} + 1, {lookback})) AS behind",
            f"slice(words, position + 1, {self.window}) AS ahead",
        )


def _kgram_hash_sql(position: str, k: int) -> str:
    return (
        f"xxhash64({', '.join(f'words[{position} + {offset}]' for offset in range(k))})"
    )


def _winnow(tokenized_df: DataFrame, k: int, window_size: int) -> DataFrame:
    """Return a row with the `position` of each k-gram that has the minimum hash in a window of `window_size` k-grams.

    Windows are exploded into rows because Spark generates code for row expressions but interprets array lambdas.
    """
    # Pack the position into the low bits, so the minimum identifies its k-gram and ties resolve to the leftmost.
    hashes_sql = f"transform(sequence(0, size(words) - {k}), i -> {_kgram_hash_sql('i', k)} & {~_POSITION_MASK}L | i)"
    hashed_df = tokenized_df.where(f"size(words) >= {window_size + k - 1}").withColumn(
        "hashes", _evaluate_once(F.expr(hashes_sql))
    )
    windows_df = hashed_df.withColumn(
        "head", F.explode(F.expr(f"sequence(0, size(hashes) - {window_size})"))
    )
    min_hash = reduce(
        F.least, (F.expr(f"hashes[head + {offset}]") for offset in range(window_size))
    )
    # A minimum is new if it has just entered the window, or a smaller one has just left.
    is_new_minimum = f"head = 0 OR minimum = hashes[head + {window_size - 1}] OR get(hashes, head - 1) < minimum"
    selected_df = windows_df.withColumn("minimum", _evaluate_once(min_hash)).where(
        is_new_minimum
    )
    return selected_df.selectExpr(
        "* EXCEPT (hashes, head, minimum)",
        f"int(minimum & {_POSITION_MASK}) AS position",
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap the expression in a generator so that Catalyst does not inline it at every reference."""
    return F.explode_outer(F.array(value))


def _tokenize_words(text: Column) -> Column:
    return _evaluate_once(
        F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)
    ).alias("words")


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Count the leading words that two arrays have in common."""
    equality_mask = f"zip_with({left_col}, {right_col}, (a, b) -> a <=> b)"
    return F.expr(
        f"int(array_position(array_append({equality_mask}, false), false)) - 1"
    )


def _estimate_size_bytes(fingerprints_df: DataFrame) -> int:
    """Return an upper bound on the size of the benchmark fingerprints as Spark rows."""
    strings_sql = "concat(item_behind, item_ahead, array(string(item_id)))"
    row_bytes = F.expr(
        f"128 + 16 * size({strings_sql}) + octet_length(array_join({strings_sql}, ''))"
    )
    return fingerprints_df.agg(F.sum(row_bytes)).first()[0] or 0
