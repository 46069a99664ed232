"""Health metrics for the weather extraction, computed from its API call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import percent
from wetlane.functions.clock import HOUR, epoch_hour_to_timestamp, wall_clock_seconds
from wetlane.streaming.job import StreamJob
from wetlane.streaming.memory import PartitionedTable, increment_totals, append_new_rows

CALL_COLUMNS = ("request_id", "attempt", "sent_at", "http_status")

_COUNTER_CONDITIONS = {
    "n_calls": "true",
    "n_answered": "http_status = 200",
    "n_throttled": "http_status = 429",
    "n_timeout": "http_status IS NULL",
    "n_refused": "http_status NOT IN (200, 429)",
    "n_retries": "attempt > 1",
}


def fetch_health_job(call_log: DataFrame, folder: str) -> StreamJob:
    """Count successful, throttled, timed-out and failed API calls per clock hour, deduplicating log entries."""
    spark = call_log.sparkSession
    call_stream = call_log.select(*CALL_COLUMNS)
    calls = PartitionedTable(
        spark, f"{folder}/calls", call_stream.schema, F.to_date("sent_at")
    )
    totals = PartitionedTable(
        spark,
        f"{folder}/totals",
        _to_counter_increments(call_stream).schema,
        F.to_date("hour_start"),
        ["hour_start"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increment_totals(
            totals,
            _to_counter_increments(
                append_new_rows(calls, batch.distinct(), CALL_COLUMNS, batch_id)
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        return totals.read().withColumn(
            "throttled_pct", percent("n_throttled", "n_calls")
        )

    return StreamJob(call_stream, process_batch, read_result, folder)


def _to_counter_increments(calls: DataFrame) -> DataFrame:
    hour_start = epoch_hour_to_timestamp(
        F.floor(wall_clock_seconds(F.col("sent_at")) / HOUR)
    ).alias("hour_start")
    return calls.select(
        hour_start,
        *(
            F.expr(f"bigint({condition}) AS {name}")
            for name, condition in _COUNTER_CONDITIONS.items()
        ),
    )
