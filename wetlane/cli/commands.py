"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import logging
import textwrap
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from wetlane.analytics.dashboard import build_panels
from wetlane.analytics.filters import DashboardFilter
from wetlane.catalog import all_queries
from wetlane.extraction.calls import NO_PAUSES, CallPolicy
from wetlane.extraction.job import WeatherExtraction
from wetlane.extraction.ledger import Ledger
from wetlane.extraction.lookups import LOOKUP_INPUT_COLUMNS, look_up_accidents
from wetlane.extraction.offline import recorded_archive
from wetlane.extraction.providers import (
    STRATUM_COLUMNS,
    compute_coverage,
    draw_stratified_sample,
)
from wetlane.extraction.services import HttpService
from wetlane.maintenance.mart import MartTable
from wetlane.operators.columns import create_literal_df
from wetlane.plans.corrections import corrected_accidents, keep_corrections
from wetlane.plans.full_run import RunResult, check_models, run_all, run_update
from wetlane.plans.layers import (
    STAGED_ACCIDENTS,
    STAGED_WEATHER,
    audit_layers,
    publish_models,
)
from wetlane.plans.mart import MART
from wetlane.plans.staging import stage_accidents, stage_weather
from wetlane.plans.weather_hours import weather_hours
from wetlane.quality.suite import Bounds
from wetlane.schemas import ACCIDENT_COLUMNS, UPDATE_SCHEMA, WEATHER_COLUMNS
from wetlane.sources.accident_files import (
    as_raw_accidents,
    convert_sources,
    list_sources,
    load_converted,
    source_records,
)
from wetlane.sources.database import range_shares, read_database
from wetlane.sources.dataset import TABLE_SCHEMAS, read_raw_weather, table_path
from wetlane.sources.raw_tables import (
    RAW_ACCIDENTS,
    RAW_WEATHER,
    arrival_report,
    land,
    sync_tables,
)
from wetlane.sources.warehouse import LAYER_SCHEMAS, Warehouse
from wetlane.sources.weather_files import read_weather_files
from wetlane.sources.workspace import write_scratch_table
from wetlane.streaming import bursts, enrichment, health, ingest, totals
from wetlane.streaming.job import StreamJob

MAX_DISPLAY_ROWS = 200

# Maps each streaming job name to its factory function and streaming source tables.
STREAM_JOBS = {
    "weather-hours": (ingest.weather_hours_job, [RAW_WEATHER]),
    "enriched-updates": (enrichment.enriched_updates_job, ["accident_updates"]),
    "accident-weather": (enrichment.accident_weather_job, [RAW_ACCIDENTS, RAW_WEATHER]),
    "daily-totals": (totals.daily_totals_job, [RAW_ACCIDENTS]),
    "corrected-totals": (totals.corrected_totals_job, ["accident_updates"]),
    "highway-alerts": (totals.highway_alerts_job, [RAW_ACCIDENTS]),
    "bursts": (bursts.bursts_job, [RAW_ACCIDENTS]),
    "fetch-health": (health.fetch_health_job, ["hourly_replies"]),
}

log = logging.getLogger(__name__)


class ChecksFailed(Exception):
    """Raised when at least one data quality check fails."""


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: convert, load, fetch weather, then build and validate the mart."""
    extraction = _create_extraction(spark, args)
    warehouse = _create_warehouse(spark, args)
    bounds = _dataclass_from_args(Bounds, args)
    _report_check_results(
        run_all(
            args.accident_folder,
            args.converted_folder,
            extraction,
            warehouse,
            bounds,
            args.strict,
        )
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new files, corrections and pending weather, then rebuild and validate the mart."""
    extraction = _create_extraction(spark, args)
    warehouse = _create_warehouse(spark, args)
    bounds = _dataclass_from_args(Bounds, args)
    _report_check_results(
        run_update(
            args.accident_folder,
            _read_updates(spark, args),
            extraction,
            warehouse,
            bounds,
            args.strict,
        )
    )


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert a folder of Latin-1 accident files, or one file, to UTF-8."""
    convert_sources(list_sources(spark, args.source), args.converted_folder)


def load_accidents(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the accident landing table with the source files or their UTF-8 conversions."""
    warehouse = _create_warehouse(spark, args)
    if args.converted:
        load_converted(warehouse, args.accident_folder)
    else:
        land(
            warehouse,
            RAW_ACCIDENTS,
            as_raw_accidents(source_records(list_sources(spark, args.accident_folder))),
        )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Fetch weather for the pending dates in the accident landing table."""
    _create_extraction(spark, args).run(
        _create_warehouse(spark, args).read("landing", RAW_ACCIDENTS)
    )


def load_weather(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the weather landing table with the extracted files."""
    warehouse = _create_warehouse(spark, args)
    weather = read_weather_files(spark, args.weather_folder)
    if args.if_empty:
        print(warehouse.load_if_empty("landing", RAW_WEATHER, weather))
    else:
        land(warehouse, RAW_WEATHER, weather)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Copy both raw tables to the raw layer, from the landing layer or from a database."""
    warehouse = _create_warehouse(spark, args)
    table_columns = {RAW_ACCIDENTS: ACCIDENT_COLUMNS, RAW_WEATHER: WEATHER_COLUMNS}

    def read_source(name: str) -> DataFrame:
        if not (url := args.jdbc_url):
            return warehouse.read("landing", name)
        partitions = {
            table: range_shares(url, column, bounds.split(","))
            for table, column, bounds in args.ranges
        }
        return read_database(
            spark,
            url,
            name,
            table_columns[name],
            args.credentials,
            args.connections,
            partitions.get(name),
        )

    _show(
        arrival_report(
            sync_tables(warehouse, {name: read_source(name) for name in table_columns})
        )
    )


def build(spark: SparkSession, args: Namespace) -> None:
    """Publish the views and build the mart from the raw layer and the stored corrections."""
    publish_models(_create_warehouse(spark, args), args.strict)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Show a per-date reconciliation of the mart against the catalog views."""
    _show(audit_layers(spark, _create_warehouse(spark, args)).orderBy("fecha"))


def check(spark: SparkSession, args: Namespace) -> None:
    """Run the 15 data quality checks on the staged raw layer and the stored mart."""
    warehouse = _create_warehouse(spark, args)
    models = {
        STAGED_ACCIDENTS: stage_accidents(
            corrected_accidents(warehouse, warehouse.read("raw", RAW_ACCIDENTS))
        ),
        STAGED_WEATHER: stage_weather(warehouse.read("raw", RAW_WEATHER)),
        MART: _open_mart(warehouse).read(),
    }
    _report_check_results(check_models(models, _dataclass_from_args(Bounds, args)))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the five dashboard panels from the stored mart."""
    panels = build_panels(
        _open_mart(_create_warehouse(spark, args)).read(),
        _dataclass_from_args(DashboardFilter, args),
    )
    _show(panels.orderBy("panel", panels["accidents"].desc()))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Store late-arriving and corrected reports from a Parquet table, and apply them to the stored mart."""
    warehouse = _create_warehouse(spark, args)
    incoming = _read_updates(spark, args)
    updates = keep_corrections(warehouse, incoming).join(incoming, "id", "left_semi")
    log.info(
        "rewrote %d dates",
        len(_open_mart(warehouse).refresh(updates, warehouse.read("raw", RAW_WEATHER))),
    )
    warehouse.rescan("marts", MART)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Append a folder of weather files to the raw layer, and backfill mart rows that are missing weather."""
    warehouse = _create_warehouse(spark, args)
    weather = read_weather_files(spark, args.weather_folder)
    warehouse.append("raw", RAW_WEATHER, weather)
    log.info("filled %d rows", _open_mart(warehouse).backfill(weather).count())
    warehouse.rescan("marts", MART)


def try_provider(spark: SparkSession, args: Namespace) -> None:
    """Query one weather provider for a sample of accidents, store the responses and show their coverage."""
    raw_accidents = _create_warehouse(spark, args).read("raw", RAW_ACCIDENTS)
    accidents = stage_accidents(
        raw_accidents, ["id_origen", *LOOKUP_INPUT_COLUMNS, *STRATUM_COLUMNS]
    )
    sample = accidents.join(
        draw_stratified_sample(accidents, args.per_stratum, args.seed),
        "id_accidente",
        "left_semi",
    )
    service = HttpService(args.service_url, args.credentials)
    responses = look_up_accidents(
        sample, args.provider, service, _dataclass_from_args(CallPolicy, args)
    )
    responses.write.parquet(args.output)
    _show(compute_coverage(responses).where(f"provider = '{args.provider}'"))


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and ingest each new accident file once."""
    _run_stream(
        ingest.build_accident_ingest_job(
            spark, args.accident_folder, args.state_folder
        ),
        args,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a dataset whose tables are folders that receive new Parquet files."""
    job_factory, tables = STREAM_JOBS[args.job]
    inputs = [
        spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(args.data_dir, name)
        )
        for name in tables
    ]
    if job_factory is enrichment.enriched_updates_job:
        inputs.append(
            write_scratch_table(
                weather_hours(read_raw_weather(spark, args.data_dir)), "weather_hours"
            )
        )
    _run_stream(job_factory(*inputs, args.state_folder), args)


def queries(spark: SparkSession, args: Namespace) -> None:
    """List the queries and what each returns."""
    for name, function in all_queries().items():
        print(f"{name}\n{textwrap.indent(inspect.getdoc(function), '    ')}\n")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a dataset folder."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, {**LAYER_SCHEMAS, **dict(args.schema)})


def _read_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.updates is None:
        return create_literal_df(spark, [], UPDATE_SCHEMA)
    return spark.read.schema(UPDATE_SCHEMA).parquet(args.updates)


def _open_mart(warehouse: Warehouse) -> MartTable:
    return MartTable(warehouse.spark, warehouse.path_of("marts", MART))


def _create_extraction(spark: SparkSession, args: Namespace) -> WeatherExtraction:
    if args.recorded:
        service = recorded_archive(spark, args.recorded)
        policy = NO_PAUSES
    else:
        service = HttpService(args.service_url, args.credentials)
        policy = _dataclass_from_args(CallPolicy, args)
    return WeatherExtraction(
        service,
        args.weather_folder,
        Ledger(spark, args.ledger),
        policy,
        args.by_join_cell,
    )


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        _show(job.catch_up())


def _dataclass_from_args(config_cls: type, args: Namespace):
    """Instantiate the dataclass `config_cls` from the parsed arguments that match its field names."""
    return config_cls(
        **{field.name: getattr(args, field.name) for field in fields(config_cls)}
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _report_check_results(result: RunResult) -> None:
    for row in result.checks:
        status = "pass" if row.passed else "FAIL"
        print(
            f"{status}  {row.model}.{row.column_name} {row.check_name}: {row.failures} failures"
        )
    if not result.passed:
        raise ChecksFailed
