"""Anomaly detection that ranks reports by how unusual their field combinations are across the dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count
from wetlane.operators.joins import lookup_join
from wetlane.operators.numbering import add_global_row_number
from wetlane.sources.workspace import materialize

# Each aspect is a (given, value) pair of SQL expressions, where `given` normally predicts `value`.
ASPECTS = {
    "place_for_town": (
        "uf || '/' || municipio",
        "round(latitude) || ', ' || round(longitude)",
    ),
    "state_for_region": ("regional", "uf"),
    "weekday_for_date": ("dayname(data_inversa)", "dia_semana"),
    "people_for_vehicles": (
        "veiculos",
        "signum(pessoas) * floor(log2(abs(bigint(pessoas)) + 1))",
    ),
    "counts_add_up": (
        "'all reports'",
        "signum(bigint(pessoas) - mortos - feridos - ilesos - ignorados)",
    ),
    "severity_for_counts": (
        "signum(mortos) || ', ' || signum(feridos)",
        "classificacao_acidente",
    ),
    "condition_for_weather": ("weather_code", "condicao_metereologica"),
    "phase_for_daylight": ("is_day || ', ' || hora", "fase_dia"),
}
_FACT_COLUMNS = ("aspect", "given", "value")


def rank_implausible(accidents_df: DataFrame) -> DataFrame:
    """Rank staged accidents from `with_weather`, most anomalous first, with each one's highest-scoring aspect.

    An aspect's surprisal is log2(count of the most frequent value / count of the reported value) among rows
    with the same `given`. `surprise` is the sum over all aspects, ignoring those with a null `given` or `value`.
    """
    stack_args = ", ".join(
        f"'{name}', string({given}), string({value})"
        for name, (given, value) in ASPECTS.items()
    )
    stack_sql = f"stack({len(ASPECTS)}, {stack_args}) AS (aspect, given, value)"
    facts_df = accidents_df.selectExpr("id_accidente", "id_origen", stack_sql)
    scored_df = (
        lookup_join(facts_df, _compute_surprisal(facts_df), _FACT_COLUMNS)
        .groupBy("id_accidente", "id_origen")
        .agg(
            F.expr("-round(coalesce(sum(bits), 0), 6) AS plausibility"),
            F.expr(
                "max(IF(bits > 0, struct(bits, aspect), NULL)).aspect AS main_aspect"
            ),
        )
    )
    ranked_df = add_global_row_number(
        materialize(scored_df), ["plausibility", "id_accidente"], "rank"
    )
    return ranked_df.selectExpr(
        "rank",
        "id_accidente",
        "id_origen",
        "abs(plausibility) AS surprise",
        "main_aspect",
    )


def _compute_surprisal(facts_df: DataFrame) -> DataFrame:
    counts_df = (
        facts_df.dropna(subset=_FACT_COLUMNS)
        .groupBy(*_FACT_COLUMNS)
        .agg(row_count("n"))
    )
    mode_counts_df = counts_df.groupBy("aspect", "given").agg(
        F.max("n").alias("n_usual")
    )
    return lookup_join(counts_df, mode_counts_df, ["aspect", "given"]).selectExpr(
        *_FACT_COLUMNS, "log2(n_usual / n) AS bits"
    )
