"""Streaming jobs that incrementally maintain aggregate tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count, sums
from wetlane.functions.clock import to_timestamp_ntz
from wetlane.functions.text import all_populated
from wetlane.operators.versions import select_newer_versions
from wetlane.plans.staging import parse_accidents
from wetlane.schemas import CASUALTY_COLUMNS, HIGHWAY_KEY, UPDATE_VERSION_COLUMNS
from wetlane.sources.committed import KeyedTable
from wetlane.sources.workspace import materialize
from wetlane.streaming.job import StreamJob
from wetlane.streaming.memory import PartitionedTable, increment_totals


def daily_totals_job(raw_accidents: DataFrame, folder: str) -> StreamJob:
    """Build a job that totals accidents and casualties by event date, state and reported weather condition."""
    keys = ["data_inversa", "uf", "condicao_metereologica"]
    parsed_df = parse_accidents(raw_accidents, [*keys, *CASUALTY_COLUMNS])
    totals_df = parsed_df.groupBy(*keys).agg(row_count(), *sums(*CASUALTY_COLUMNS))
    table = KeyedTable(
        totals_df.sparkSession, f"{folder}/totals", totals_df.schema, keys
    )
    return StreamJob(totals_df, table.merge, table.read, folder)


def highway_alerts_job(
    raw_accidents: DataFrame, folder: str, hours: int = 3, min_accidents: int = 3
) -> StreamJob:
    """Build a job that raises an alert for each highway and sliding window with at least `min_accidents` accidents.

    Windows are `hours` hours long and start on every full hour. Their counts are persisted in a table
    partitioned by date, so late data is counted no matter how late it arrives.
    """
    parsed_df = parse_accidents(
        raw_accidents, [*HIGHWAY_KEY, "data_inversa", "horario", "mortos"]
    )
    windowed_df = (
        parsed_df.where(all_populated(*HIGHWAY_KEY))
        .withColumn("happened_at", to_timestamp_ntz())
        .withColumn("period", F.window("happened_at", f"{hours} hours", "1 hour"))
        .selectExpr(
            *HIGHWAY_KEY,
            "period.start AS period_start",
            "1L AS accidents",
            "bigint(mortos) AS mortos",
        )
    )
    keys = [*HIGHWAY_KEY, "period_start"]
    table = PartitionedTable(
        windowed_df.sparkSession,
        f"{folder}/periods",
        windowed_df.schema,
        F.to_date("period_start"),
        keys,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increment_totals(table, batch_df, batch_id)

    return StreamJob(
        windowed_df,
        write_batch,
        lambda: table.read().where(F.col("accidents") >= min_accidents),
        folder,
    )


def corrected_totals_job(
    updates: DataFrame, folder: str, buckets: int = 64
) -> StreamJob:
    """Build a job that maintains daily totals per state, counting only the latest version of each report.

    A newer version adds its own values and retracts those of the previous version, even from a different
    group. A group with no reports left is deleted. Reports are hash-partitioned by id into `buckets` buckets.
    Choose that number for the table's eventual size, since it cannot change for an existing `folder`.
    """
    spark = updates.sparkSession
    group_keys = ["uf", "data_inversa"]
    measures = ["accidents", "mortos", "feridos"]
    parsed_df = parse_accidents(
        updates.where(all_populated("id")),
        ["id", *UPDATE_VERSION_COLUMNS, *group_keys, "mortos", "feridos"],
    )
    reports_df = parsed_df.withColumn("accidents", F.lit(1)).withColumns(
        {name: F.col(name).cast("bigint") for name in measures}
    )
    reports_table = PartitionedTable(
        spark,
        f"{folder}/reports",
        reports_df.schema,
        F.pmod(F.xxhash64("id"), buckets),
        ["id"],
    )
    totals_table = PartitionedTable(
        spark,
        f"{folder}/totals",
        reports_df.select(*group_keys, *measures).schema,
        F.col("data_inversa"),
        group_keys,
        "accidents > 0",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = materialize(
            reports_table.read(batch_id, reports_table.parts_of(batch_df)).join(
                batch_df, "id", "left_semi"
            )
        )
        reports_table.add(
            upserts_df := materialize(
                select_newer_versions(
                    batch_df, existing_df, ["id"], UPDATE_VERSION_COLUMNS
                )
            ),
            batch_id,
        )
        retractions_df = existing_df.join(upserts_df, "id", "left_semi").selectExpr(
            *group_keys, *(f"-{name} AS {name}" for name in measures)
        )
        increment_totals(
            totals_table,
            upserts_df.select(*group_keys, *measures).union(retractions_df),
            batch_id,
        )

    return StreamJob(reports_df, write_batch, totals_table.read, folder)
