"""Weather extraction queries that run offline, using recorded responses from a dataset folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wetlane.extraction import lookups, providers
from wetlane.operators.columns import create_literal_df
from wetlane.plans.staging import stage_accidents
from wetlane.schemas import WEATHER_COLUMNS, string_schema
from wetlane.sources.dataset import read_raw_accidents, read_table
from wetlane.sources.filesystem import exists
from wetlane.sources.workspace import materialize, new_scratch_path


def plan_point_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates, date, hour and Unix time of each accident eligible for an individual lookup."""
    return lookups.plan_lookups(
        stage_accidents(
            read_raw_accidents(spark, data_dir), lookups.LOOKUP_INPUT_COLUMNS
        )
    )


def point_weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per replayed point lookup. Failed lookups have a status but null weather columns."""
    return lookups.decode_point(
        lookups.replay_lookups(
            read_table(spark, data_dir, "lookup_replies"), lookups.POINT
        )
    )


def archive_hour_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per replayed archive lookup, with the values for the accident's hour."""
    responses = read_table(spark, data_dir, "lookup_replies")
    return lookups.decode_archive(lookups.replay_lookups(responses, lookups.ARCHIVE))


def provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's non-null rate for 16 variables, to support provider selection."""
    return providers.compute_coverage(read_table(spark, data_dir, "lookup_replies"))


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias and spread between the two providers for seven variables, where both lookups succeeded."""
    return providers.compute_agreement(read_table(spark, data_dir, "lookup_replies"))


def provider_trial_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five accidents per state and reported condition, with sampling weights.

    Rare conditions are included on purpose, since they are the hardest test of a provider.
    """
    columns = (*lookups.LOOKUP_INPUT_COLUMNS, *providers.STRATUM_COLUMNS)
    return providers.draw_stratified_sample(
        stage_accidents(read_raw_accidents(spark, data_dir), columns)
    )
