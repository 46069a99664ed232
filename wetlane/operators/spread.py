"""Repartitioning by row count, with skew handling for per-key reductions.

Spark sizes partitions by compressed bytes. Highly compressible data such as weather needs about
fifty times that much memory in a task that sorts or caches it.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wetlane.operators.joins import hash_sql
from wetlane.operators.ranking import first_per_key

# Takes a DataFrame and key columns, and returns one row per key.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]

ROWS_PER_TASK = 1_000_000

# A key group is hot if it exceeds this fraction of ROWS_PER_TASK, estimated from _SAMPLES_PER_TASK rows per task.
_HOT_KEY_THRESHOLD = 0.25
_SAMPLES_PER_TASK = 400


def estimate_num_partitions(df: DataFrame) -> int:
    """Return 1 if `df` fits in one task, else the partitions needed, rounded up to a multiple of the core count."""
    min_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        math.ceil(min_partitions / num_cores) * num_cores if min_partitions > 1 else 1
    )


def repartition_if_needed(
    df: DataFrame, num_partitions: int, *keys: Column | str
) -> DataFrame:
    """Repartition `df` by `keys`, skipping the shuffle if only one partition is needed."""
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df


def _salt_sql(columns: Sequence[str]) -> str:
    """Build a salt expression from `columns` and the input partition ID. It is deterministic across task retries."""
    return f"xxhash64({hash_sql(columns)}, spark_partition_id())"


class ShufflePlan(NamedTuple):
    """Shuffle strategy for reducing a table to one row per key when most keys have few rows.

    Map-side reduction would save little on such data and would hold a whole input split in memory.
    Instead, groups of related keys are repartitioned first, which also co-locates similar rows and
    keeps the shuffle small. A hot key group is too large for one task, as are the hot rows of a single
    split, since duplicates compress so well on disk. These rows are salted across all partitions and
    pre-reduced there.

    `bundle` is the SQL expression for a row's key group ID and must depend only on the row's key.
    `tasks` is the number of partitions, and `hot` lists the IDs of the hot key groups.
    """

    bundle: str
    tasks: int
    hot: Sequence[int] = ()

    @property
    def is_hot(self) -> str:
        return (
            f"{self.bundle} IN ({', '.join(map(str, self.hot))})"
            if self.hot
            else "false"
        )

    def reduce(
        self,
        df: DataFrame,
        keys: Sequence[str],
        reducer: Reducer,
        dealt: Reducer | None = None,
    ) -> DataFrame:
        """Apply `reducer` to `df`. `dealt` is an optional cheaper equivalent for keys co-located in one partition."""
        if self.tasks == 1:
            return reducer(df, keys)
        reduced_df = self._reduce_dealt(
            df.where(f"NOT {self.is_hot}"), keys, dealt or reducer
        )
        return (
            reduced_df.unionByName(self._reduce_hot(df, keys, reducer))
            if self.hot
            else reduced_df
        )

    def first(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        gather: bool = False,
    ) -> DataFrame:
        """Apply `first_per_key` to `df`. Exact duplicates of hot rows are removed by hashing to avoid sorting them.

        With `gather`, which suits groups with few keys, the reduced hot rows are repartitioned along with
        the rest. Each key group then ends up in one partition, so grouping by `bundle` needs no further shuffle.
        """
        select_first = partial(first_per_key, order=order)

        def select_first_distinct(hot_df: DataFrame, keys: Sequence[str]) -> DataFrame:
            return select_first(hot_df.distinct(), keys)

        if gather and self.hot:
            reduced_hot_df = self._reduce_hot(df, keys, select_first_distinct)
            return self._reduce_dealt(
                df.where(f"NOT {self.is_hot}").unionByName(reduced_hot_df),
                keys,
                select_first,
            )
        return self.reduce(
            df,
            keys,
            select_first_distinct if self.hot else select_first,
            dealt=select_first,
        )

    def _reduce_dealt(
        self, df: DataFrame, keys: Sequence[str], reducer: Reducer
    ) -> DataFrame:
        # Partition by an expression over the keys: Spark loses track of partitioning by a column once it is dropped.
        group_id = F.expr(self.bundle)
        return reducer(
            repartition_if_needed(df, self.tasks, group_id).withColumn(
                "_bundle", group_id
            ),
            [*keys, "_bundle"],
        ).drop("_bundle")

    def _reduce_hot(
        self, df: DataFrame, keys: Sequence[str], reducer: Reducer
    ) -> DataFrame:
        salted_df = df.where(self.is_hot).withColumn(
            "_share", F.expr(_salt_sql(df.columns))
        )
        return reducer(
            repartition_if_needed(salted_df, self.tasks, "_share"), keys
        ).drop("_share")

    def aggregate_sql(self, table: str, keys: Sequence[str], aggregates: str) -> str:
        """Build a query that groups `table` by `keys` and computes `aggregates`."""
        key_list = ", ".join(keys)
        select_clause = f"SELECT {key_list}, {aggregates} FROM"
        if self.tasks == 1:
            return f"{select_clause} {table} GROUP BY {key_list}"
        non_hot_sql = f"""
            {select_clause} (
                SELECT /*+ REPARTITION({self.tasks}, _bundle) */ *, {self.bundle} AS _bundle
                FROM {table} WHERE NOT {self.is_hot}
            ) GROUP BY _bundle, {key_list}
        """
        salted_sql = f"""
            SELECT /*+ REPARTITION({self.tasks}, _share) */ *, {_salt_sql(keys)} AS _share
            FROM {table} WHERE {self.is_hot}
        """
        return (
            f"{non_hot_sql} UNION ALL {select_clause} ({salted_sql}) GROUP BY {key_list}"
            if self.hot
            else non_hot_sql
        )


def plan_shuffle(
    df: DataFrame,
    add_keys: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str],
) -> ShufflePlan:
    """Count `df` and detect its hot key groups. `add_keys` adds the `partition_by` columns and runs on a sample only.

    The plan affects where rows are reduced, never the result.
    """
    group_id_sql = hash_sql(partition_by)
    num_partitions = estimate_num_partitions(df)
    if num_partitions == 1:
        return ShufflePlan(group_id_sql, num_partitions)
    fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    sample_counts_df = (
        add_keys(df.sample(fraction, seed=0)).groupBy(F.expr(group_id_sql)).count()
    )
    hot_groups = sample_counts_df.where(
        F.col("count") > _HOT_KEY_THRESHOLD * ROWS_PER_TASK * fraction
    ).collect()
    return ShufflePlan(
        group_id_sql, num_partitions, sorted(group_id for group_id, _ in hot_groups)
    )
