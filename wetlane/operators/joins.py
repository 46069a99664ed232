"""Skew-resistant joins for tables with hot keys on the large side."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The prefilter bitmap has at most 2**20 64-bit words, which bounds its broadcast size.
_BITMAP_WORD_BITS = 20

_ROWS_PER_SALT = 250
# Salts hash to arbitrary partitions, so many are needed for an even distribution.
_SALTS_PER_PARTITION = 16


def hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns)})"


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if the join key types differ, since equal values would hash differently and silently fail to match."""
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (left, right)
        )
        if left_type != right_type:
            raise TypeError(
                f"join key {key} is {left_type} on one side and {right_type} on the other"
            )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of `rows`, which may have hot keys, to a lookup table with few rows per key.

    Spark broadcasts a side only if it is under the session's size threshold. Otherwise adaptive query
    execution splits the skewed partitions of `rows`. That requires both sides to come directly from
    a shuffle, which is not the case after an aggregation on the join keys. Adding a hash of the keys
    to the join condition guarantees that shuffle.
    """
    _require_same_types(rows, lookup, keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [f"{hash_sql(keys)} = {hash_sql(list(key_aliases.values()))}"]
    conditions += [f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()]
    joined_df = rows.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a `lookup_join` with salted hot keys, independent of the session's skew join settings.

    At most the N most frequent keys are salted, where N is the number of shuffle partitions. This
    bounds the broadcast, and no remaining key can exceed the average partition size. Lookup rows
    are replicated only for salted keys.

    `counts` holds the `keys` and their `count` in `rows`; omitting it costs an extra scan of `rows`.
    The salt is a hash of the `spread_by` columns or, by default, the input partition ID, which can
    separate even identical rows. Both are deterministic across task retries.

    Neither side is ever broadcast. Spark would base that decision on source file size, which is a
    poor estimate of the memory needed by parsed, exploded or checkpointed rows.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.expr(f"{hash_sql(keys)} AS _hot")
    counts = (
        rows.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    # Break ties deterministically, since both sides must see the same hot keys.
    top_keys_df = (
        counts.where(f"count > {_ROWS_PER_SALT}")
        .orderBy(F.desc("count"), "_hot")
        .limit(num_partitions)
    )
    num_salts = F.least(
        F.ceil(F.sum("count") / _ROWS_PER_SALT),
        F.lit(_SALTS_PER_PARTITION * num_partitions),
    )
    hot_keys_df = top_keys_df.groupBy("_hot").agg(num_salts.cast("int").alias("_salts"))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        flagged_df = df.join(
            F.broadcast(hot_keys_df), F.expr(f"{hash_sql(keys)} = _hot"), "left"
        )
        return flagged_df.selectExpr("* EXCEPT (_hot, _salts)", f"{salt_expr} AS _salt")

    salt_source = hash_sql(spread_by) if spread_by else "spark_partition_id()"
    salted_df = with_salt(rows, f"int(pmod({salt_source}, coalesce(_salts, 1)))")
    replicated_df = with_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return lookup_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in `keys_df`, ahead of expensive processing and an exact join.

    The keys are hashed into a bounded-size bitmap, so `rows` is never shuffled. False positives are
    possible: a key that collides with a set bit keeps all of its rows. With hundreds of millions of
    keys the bitmap saturates and the filter has no effect.
    """
    return _bitmap_join(rows, keys_df, keys, "left_semi")


def anti_join_with_prefilter(
    rows: DataFrame,
    excluded_df: DataFrame,
    keys: Sequence[str],
    join_fn: Callable[..., DataFrame] = lookup_join,
) -> DataFrame:
    """Anti-join stored `rows` to a much smaller `excluded_df`, shuffling only rows that pass `prefilter_by_keys`."""
    false_positives_df = join_fn(
        prefilter_by_keys(rows, excluded_df, keys),
        excluded_df.select(*keys).hint("merge"),
        keys,
        "left_anti",
    )
    return _bitmap_join(rows, excluded_df, keys, "left_anti").unionByName(
        false_positives_df
    )


def prefilter_sql(rows: str, keys_table: str, keys: Sequence[str]) -> str:
    """Build the SQL equivalent of `prefilter_by_keys` for two named tables, whose `keys` must have the same types."""
    word, bits, is_set = _bitmap_sql(keys)
    bitmap = f"SELECT {word}, {bits} FROM {keys_table} GROUP BY ALL"
    return f"SELECT /*+ BROADCAST(bitmap) */ * FROM {rows} LEFT SEMI JOIN ({bitmap}) bitmap ON {is_set}"


def _bitmap_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    _require_same_types(rows, keys_df, keys)
    word, bits, is_set = map(F.expr, _bitmap_sql(keys))
    return rows.join(F.broadcast(keys_df.groupBy(word).agg(bits)), is_set, how)


def _bitmap_sql(keys: Sequence[str]) -> tuple[str, str, str]:
    """Return SQL for a key's `_word` index, the per-word `_bits` aggregate and the membership test."""
    word = f"shiftrightunsigned({hash_sql(keys)}, {64 - _BITMAP_WORD_BITS})"
    bit = f"int({hash_sql(keys)} & 63)"
    return (
        f"{word} AS _word",
        f"bit_or(shiftleft(1L, {bit})) AS _bits",
        f"{word} = _word AND getbit(_bits, {bit}) = 1",
    )
