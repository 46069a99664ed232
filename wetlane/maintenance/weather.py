"""Compact hourly weather table with upserts for refetched hours."""

from pyspark.sql import DataFrame, SparkSession

from wetlane.extraction.replies import flatten_replies
from wetlane.functions.text import all_not_null
from wetlane.operators.versions import select_newer_versions
from wetlane.plans.staging import parse_measures, with_weather_keys
from wetlane.schemas import CELL_HOUR_KEY, MEASURES, typed_schema
from wetlane.sources.committed import KeyedTable

_VERSION_COLUMNS = ("sent_at", "reply_id", "body_position")
_SCHEMA = (
    f"{typed_schema((*CELL_HOUR_KEY, *MEASURES))},"
    " sent_at timestamp_ntz, reply_id bigint, body_position struct<location_no: int, hour_no: int>"
)


class WeatherTable:
    """One row per grid cell and hour. The latest API response overwrites all ten measures, even with nulls."""

    def __init__(self, spark: SparkSession, path: str):
        self._hours = KeyedTable(spark, path, _SCHEMA, CELL_HOUR_KEY)

    def start_from(self, hours_df: DataFrame) -> None:
        self._hours.replace(hours_df)

    def merge_replies(self, call_log_df: DataFrame) -> None:
        """Upsert an API call log, keyed by requested grid cell and hour. Idempotent and independent of batch order."""
        raw_df = flatten_replies(
            call_log_df, ["sent_at", "reply_id"], at_requested_place=True
        )
        parsed_df = (
            with_weather_keys(raw_df)
            .where(all_not_null(*CELL_HOUR_KEY))
            .select(*CELL_HOUR_KEY, *parse_measures(), *_VERSION_COLUMNS)
        )
        self._hours.merge(
            select_newer_versions(
                parsed_df, self._hours.read(), CELL_HOUR_KEY, _VERSION_COLUMNS
            )
        )

    def read(self) -> DataFrame:
        """Return the hourly weather plus `reply_id`, which is null for rows unchanged since the initial load."""
        return self._hours.read().select(*CELL_HOUR_KEY, *MEASURES, "reply_id")
