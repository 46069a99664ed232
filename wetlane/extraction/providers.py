"""Weather provider evaluation: stratified sampling, variable coverage and agreement between providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.extraction.lookups import (
    ARCHIVE,
    LOOKUP_INPUT_COLUMNS,
    POINT,
    decode_archive,
    decode_point,
)
from wetlane.functions.aggregates import percent, row_count
from wetlane.functions.text import all_not_null
from wetlane.operators.joins import lookup_join
from wetlane.operators.ranking import first_per_key, top_k_per_group

STRATUM_COLUMNS = ("uf", "condicao_metereologica")
COVERAGE_VARIABLES = (
    "precip_mm",
    "nieve_mm",
    "visibility_m",
    "temp_c",
    "sensacion_c",
    "dew_point_c",
    "humedad_pct",
    "presion_hpa",
    "nubes_pct",
    "nubes_bajas_pct",
    "viento_ms",
    "rafaga_ms",
    "viento_dir",
    "uvi",
    "radiacion_wm2",
    "sol_segundos",
)
COMPARED_VARIABLES = (
    "precip_mm",
    "temp_c",
    "dew_point_c",
    "humedad_pct",
    "nubes_pct",
    "viento_ms",
    "rafaga_ms",
)


def draw_stratified_sample(
    accidents: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample staged accidents, stratified by state and reported condition, with sampling weights.

    Rows are ranked by a seeded hash of the key, so the sample is deterministic across row orders and task retries.
    """
    eligible = accidents.where(all_not_null(*LOOKUP_INPUT_COLUMNS)).select(
        *STRATUM_COLUMNS, "id_accidente"
    )
    hash_order = [F.xxhash64(F.lit(seed), "id_accidente"), F.col("id_accidente")]
    sample = top_k_per_group(
        eligible, STRATUM_COLUMNS, hash_order, per_stratum, "draw_no"
    )
    stratum_sizes = eligible.groupBy(*STRATUM_COLUMNS).agg(row_count("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return lookup_join(sample, stratum_sizes, STRATUM_COLUMNS).select(
        *STRATUM_COLUMNS,
        "draw_no",
        "id_accidente",
        "stratum_size",
        weight.alias("weight"),
    )


def compute_coverage(lookups: DataFrame) -> DataFrame:
    """Count successful lookups and compute their non-null rate, per provider and variable."""
    counts = _count_non_null_values(decode_point(lookups), POINT).unionByName(
        _count_non_null_values(decode_archive(lookups), ARCHIVE)
    )
    return counts.select(
        "provider",
        "variable",
        "n_lookups",
        "n_ok",
        "n_filled",
        percent("n_filled", "n_ok").alias("filled_pct"),
    )


def _count_non_null_values(decoded: DataFrame, provider: str) -> DataFrame:
    count_exprs = {
        name: f"count({name})" if name in decoded.columns else "0L"
        for name in COVERAGE_VARIABLES
    }
    totals = decoded.selectExpr(
        f"'{provider}' AS provider",
        "count(*) AS n_lookups",
        "count_if(status = 'OK') AS n_ok",
        *(f"{count_expr} AS {name}" for name, count_expr in count_exprs.items()),
    )
    return totals.unpivot(
        ["provider", "n_lookups", "n_ok"], COVERAGE_VARIABLES, "variable", "n_filled"
    )


def compute_agreement(lookups: DataFrame) -> DataFrame:
    """Summarize the difference (point minus archive) per variable, over cases where both providers succeeded.

    Uses each provider's latest successful lookup per `case_id`.
    """

    def get_latest_ok(decode) -> DataFrame:
        successful = decode(lookups, keep=["case_id", "lookup_id"]).where(
            "status = 'OK'"
        )
        return first_per_key(successful, ["case_id"], [F.desc("lookup_id")])

    pairs = (
        get_latest_ok(decode_point)
        .alias(POINT)
        .join(get_latest_ok(decode_archive).alias(ARCHIVE), "case_id")
    )
    differences = pairs.selectExpr(
        *(
            f"`{POINT}`.{name} - `{ARCHIVE}`.{name} AS {name}"
            for name in COMPARED_VARIABLES
        )
    )
    summaries = (
        F.expr(
            f"struct('{name}' AS variable, count({name}) AS n_pairs, avg({name}) AS mean_difference,"
            f" avg(abs({name})) AS mean_abs_difference, max(abs({name})) AS max_abs_difference)"
        )
        for name in COMPARED_VARIABLES
    )
    return differences.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
