"""Incremental detection of accident bursts per town."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count, sums_or_zero
from wetlane.functions.clock import (
    DAY,
    HOUR,
    seconds_between,
    wall_clock_seconds,
    to_timestamp_ntz,
)
from wetlane.functions.text import all_not_null
from wetlane.plans.staging import parse_accidents
from wetlane.sources.workspace import materialize
from wetlane.streaming.job import StreamJob
from wetlane.streaming.memory import PartitionedTable

TOWN_KEY = ("uf", "municipio")
_BURST_KEY = (*TOWN_KEY, "started_at", "ended_at")
_LONG_BURST_PARTITION = "long"
_SCHEMA = "uf string, municipio string, started_at timestamp_ntz, ended_at timestamp_ntz, accidents bigint, mortos bigint"


def bursts_job(
    raw_accidents: DataFrame,
    folder: str,
    gap_seconds: int = HOUR,
    min_accidents: int = 2,
) -> StreamJob:
    """Sessionize each town's accidents into bursts with no gap above `gap_seconds`. A late report may merge two bursts.

    Spark's session windows either need a watermark or re-emit all results, and they sort all of a
    town's rows in one task. Instead, each batch is pre-aggregated by town and `gap_seconds` time slot.
    Accidents in the same slot always share a burst, so even the busiest town needs only one row per slot.

    Bursts are partitioned by start date, with a separate partition for the few that last more than a
    day. Each batch reads that partition and the date partitions around its own dates.
    """
    is_short = seconds_between(F.col("started_at"), F.col("ended_at")) <= DAY
    partition_expr = F.when(is_short, F.to_date("started_at").cast("string")).otherwise(
        _LONG_BURST_PARTITION
    )
    table = PartitionedTable(
        raw_accidents.sparkSession,
        f"{folder}/bursts",
        _SCHEMA,
        partition_expr,
        _BURST_KEY,
        live="accidents > 0",
    )
    parsed = parse_accidents(
        raw_accidents, [*TOWN_KEY, "data_inversa", "horario", "mortos"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        slot = F.floor(wall_clock_seconds(F.col("happened_at")) / gap_seconds).alias(
            "slot"
        )
        new_intervals = (
            batch.where(all_not_null(*TOWN_KEY, "happened_at"))
            .groupBy(*TOWN_KEY, slot)
            .agg(
                F.min("happened_at").alias("started_at"),
                F.max("happened_at").alias("ended_at"),
                row_count(),
                *sums_or_zero("mortos"),
            )
        )
        new_intervals = materialize(new_intervals.drop("slot"))
        candidate_bursts = table.read(
            batch_id,
            {
                _LONG_BURST_PARTITION,
                *_candidate_start_dates(new_intervals, gap_seconds),
            },
        )
        table.add(
            _compute_burst_changes(
                candidate_bursts.join(new_intervals, list(TOWN_KEY), "left_semi"),
                new_intervals,
                gap_seconds,
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        return table.read().where(F.col("accidents") >= min_accidents)

    return StreamJob(
        parsed.select(*TOWN_KEY, to_timestamp_ntz().alias("happened_at"), "mortos"),
        process_batch,
        read_result,
        folder,
    )


def _candidate_start_dates(new_intervals: DataFrame, gap_seconds: int) -> set[str]:
    """Return the possible start dates of bursts lasting at most a day that could merge with a new interval."""
    earliest_date_sql = f"date(started_at - INTERVAL {DAY + gap_seconds} SECONDS)"
    dates = new_intervals.selectExpr(
        f"explode(sequence({earliest_date_sql}, date(ended_at + INTERVAL {gap_seconds} SECONDS))) AS day"
    )
    return {day for (day,) in dates.distinct().selectExpr("string(day)").collect()}


def _compute_burst_changes(
    existing_bursts: DataFrame, new_intervals: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return new and extended bursts, plus tombstones (0 accidents) for the existing bursts they supersede."""
    intervals = existing_bursts.withColumn("is_new", F.lit(False)).unionByName(
        new_intervals.withColumn("is_new", F.lit(True))
    )
    town_window = Window.partitionBy(*TOWN_KEY).orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        town_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = F.coalesce(
        seconds_between(previous_end, F.col("started_at")) > gap_seconds, F.lit(True)
    )
    sessionized = intervals.withColumn("opens", is_burst_start).withColumn(
        "burst", F.count_if("opens").over(town_window)
    )

    is_changed = F.bool_or("is_new").over(Window.partitionBy(*TOWN_KEY, "burst"))
    affected = sessionized.withColumn("changed", is_changed).where("changed")
    sum_exprs = sums_or_zero("accidents", "mortos")
    merged = affected.groupBy(*TOWN_KEY, "burst").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *sum_exprs,
    )
    superseded_keys = affected.where("NOT is_new").select(*_BURST_KEY)
    return (
        merged.unionByName(superseded_keys, allowMissingColumns=True)
        .groupBy(*_BURST_KEY)
        .agg(*sum_exprs)
    )
