"""Consistency checks and duplicate detection for accident reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import percent, row_count
from wetlane.functions.text import all_not_null, all_populated
from wetlane.operators.components import connected_components
from wetlane.operators.joins import prefilter_by_keys, salted_join
from wetlane.sources.workspace import write_scratch_table

# Each rule evaluates to null if any column it references is null.
CASUALTY_RULES = {
    "injured": "feridos = bigint(feridos_leves) + feridos_graves",
    "people": "pessoas = bigint(mortos) + feridos + ilesos + ignorados",
    "severity": """classificacao_acidente = CASE
        WHEN mortos IS NULL OR feridos IS NULL THEN NULL
        WHEN mortos > 0 THEN 'Com Mortos' WHEN feridos > 0 THEN 'Com Vítimas' ELSE 'Sem Vítimas' END""",
}
EVENT_KEY = ("data_inversa", "horario", "latitude", "longitude")


def check_casualty_consistency(accidents: DataFrame, by: str = "regional") -> DataFrame:
    """Count the typed accidents that pass, fail or cannot be checked because of nulls, per group and rule."""
    results_df = accidents.selectExpr(
        by, *(f"{rule} AS {name}" for name, rule in CASUALTY_RULES.items())
    )
    counts_df = (
        results_df.unpivot(by, list(CASUALTY_RULES), "rule", "kept")
        .groupBy(by, "rule")
        .agg(
            F.expr("count_if(kept) AS n_passed"),
            F.expr("count_if(NOT kept) AS n_failed"),
            F.expr("count_if(kept IS NULL) AS n_unknown"),
        )
    )
    return counts_df.withColumn(
        "failed_pct", percent("n_failed", F.expr("n_passed + n_failed"))
    )


def group_duplicate_reports(accidents: DataFrame) -> DataFrame:
    """Group staged reports that may describe the same accident.

    Reports are linked transitively by a shared source ID or by the same date, time and location.
    Each report is linked only to the lowest `id_accidente` with the same key, so the number of edges
    is linear rather than quadratic in the number of duplicates.
    """
    id_edges = _build_edges_to_min_id(
        accidents.where(all_populated("id_origen")), ["id_origen"]
    )
    event_edges = _build_edges_to_min_id(
        accidents.where(all_not_null(*EVENT_KEY)), EVENT_KEY
    )
    components_df = connected_components(id_edges.union(event_edges)).withColumnRenamed(
        "node", "id_accidente"
    )
    with_size_df = salted_join(
        components_df,
        components_df.groupBy("component").agg(row_count("size")),
        ["component"],
    )
    return accidents.join(
        with_size_df.hint("merge"), "id_accidente", "left"
    ).selectExpr(
        "id_accidente",
        "coalesce(component, id_accidente) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def _build_edges_to_min_id(accidents: DataFrame, keys: Sequence[str]) -> DataFrame:
    min_ids_df = accidents.groupBy(*keys).agg(
        F.min("id_accidente").alias("a"), row_count("count")
    )
    duplicate_keys_df = write_scratch_table(
        min_ids_df.where("count > 1"), "shared_values"
    )
    joined_df = salted_join(
        prefilter_by_keys(accidents, duplicate_keys_df, keys),
        duplicate_keys_df,
        keys,
        "inner",
        counts=duplicate_keys_df,
    )
    return joined_df.selectExpr("a", "id_accidente AS b")
