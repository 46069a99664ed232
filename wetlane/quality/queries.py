"""Entry points that run data quality checks and audits on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from wetlane.functions import parsing
from wetlane.plans.staging import (
    STRICT_ACCIDENT_PARSERS,
    STRICT_WEATHER_PARSERS,
    stage_accidents,
    parse_accidents,
)
from wetlane.quality import consistency, raw_audits, weather_gaps
from wetlane.schemas import HIGHWAY_KEY
from wetlane.sources.dataset import read_raw_accidents, read_raw_weather, read_table


def duplicate_accident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated source ID with its row count, number of distinct versions and date range.

    Exact duplicates are harmless; conflicting versions need review.
    """
    return raw_audits.find_duplicate_ids(read_raw_accidents(spark, data_dir))


def casualty_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports whose casualty counts do not add up or match their severity, per police region and rule.

    A high failure rate suggests a systematic reporting issue in that region.
    """
    return consistency.check_casualty_consistency(
        parse_accidents(read_raw_accidents(spark, data_dir))
    )


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accident to a group of reports linked transitively by source ID or by time and location.

    A group with several rows may be a single accident counted more than once.
    """
    return consistency.group_duplicate_reports(
        stage_accidents(
            read_raw_accidents(spark, data_dir), ["id_origen", *consistency.EVENT_KEY]
        )
    )


def _load_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    accidents = parse_accidents(read_raw_accidents(spark, data_dir))
    ledger = read_table(spark, data_dir, "fetch_ledger")
    return weather_gaps.classify_match_outcomes(
        accidents, read_raw_weather(spark, data_dir), ledger
    )


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by state and weather match outcome: matched, or the first applicable failure reason."""
    return weather_gaps.summarize_match_coverage(_load_match_outcomes(spark, data_dir))


def missing_weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells and hours with no weather on dates that the fetch ledger marks as complete.

    Regular runs skip those dates, so use this list for a backfill.
    """
    return weather_gaps.build_refetch_list(_load_match_outcomes(spark, data_dir))


def grid_rounding_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested locations that differ from their accidents' join cell, with the number of accidents affected.

    These accidents lie exactly on a rounding boundary, so they fail to join to the weather fetched for them.
    """
    return weather_gaps.find_rounding_mismatches(read_raw_accidents(spark, data_dir))


def locate_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a location for accidents with missing or invalid coordinates, so they can be joined to weather.

    The estimate is the median location of the accidents at the same kilometre of the same highway.
    """
    accidents = stage_accidents(
        read_raw_accidents(spark, data_dir),
        [*HIGHWAY_KEY, "km", "latitude", "longitude"],
    )
    return weather_gaps.estimate_coordinates(accidents)
