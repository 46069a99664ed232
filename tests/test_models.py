import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import accidents, weather
from tests.comparison import to_tuples, assert_same_rows, run_sql
from tests.conftest import dataset_path
from wetlane.models import odds, plausibility, queries, severity
from wetlane.models.conditions import CONDITIONS
from wetlane.models.forecast import forecast_accidents, evaluate_forecasts
from wetlane.models.queries import CUTOFF
from wetlane.models.regimes import REGIME_MEASURES
from wetlane.operators.columns import create_literal_df
from wetlane.plain_sql import load_sql
from wetlane.plans.staging import stage_accidents, parse_accidents
from wetlane.plans.weather_hours import with_weather
from wetlane.schemas import ACCIDENT_COLUMNS
from wetlane.sources.dataset import read_raw_accidents
from wetlane.sources.workspace import materialize


def test_fatal_accidents_score_higher_in_held_out_period(spark, data_dir):
    scores_pdf = queries.fatal_accident_classifier(spark, data_dir).toPandas()
    assert (
        scores_pdf["id_accidente"].is_unique
        and scores_pdf["probability"].between(0, 1).all()
    )
    labelled_pdf = scores_pdf.dropna().astype({"fatal": bool})
    fatal_scores, nonfatal_scores = (
        labelled_pdf.loc[labelled_pdf["fatal"] == is_fatal, "probability"].to_numpy()
        for is_fatal in (True, False)
    )
    assert (fatal_scores[:, None] > nonfatal_scores).mean() >= 0.68
    assert labelled_pdf["probability"].mean() == pytest.approx(
        labelled_pdf["fatal"].mean(), abs=0.03
    )


def test_model_has_no_future_label_leakage_and_scores_edge_cases(spark, tmp_path):
    train_rows = [{"tipo_acidente": "Frontal", "mortos": "1"}] * 10 + [{}] * 30
    null_row = dict.fromkeys(ACCIDENT_COLUMNS)
    held_out_rows = [
        null_row,
        {"tipo_acidente": "never seen", "veiculos": "2147483647"},
        {"tipo_acidente": "Frontal"},
    ]

    def train_and_score(deaths):
        raw_df = accidents(
            spark,
            *train_rows,
            *(
                row | {"data_inversa": str(CUTOFF), "mortos": deaths}
                for row in held_out_rows
            ),
        )
        examples_df = materialize(
            with_weather(stage_accidents(raw_df), weather(spark, {}))
        )
        severity.train_fatality_model(examples_df, CUTOFF, str(tmp_path / deaths))
        scores_df = severity.score_fatality(
            examples_df, str(tmp_path / deaths)
        ).orderBy("id_accidente")
        return [row.probability for row in scores_df.collect()]

    baseline_scores = train_and_score("0")
    assert len(baseline_scores) == 43 and all(
        0 < score < 1 for score in baseline_scores
    )
    assert train_and_score("5") == pytest.approx(baseline_scores)


def test_injury_model_beats_training_mean_baseline(spark, data_dir):
    sql = f"SELECT avg(feridos) FROM ({load_sql('stage_accidents')}) WHERE feridos >= 0 AND data_inversa < '{CUTOFF}'"
    [(train_mean,)] = to_tuples(run_sql(data_dir, sql))
    scores_pdf = queries.injury_count_model(spark, data_dir).toPandas()
    labelled_pdf = scores_pdf[scores_pdf["feridos"] >= 0]
    assert (scores_pdf["predicted"] >= 0).all()
    assert (
        (labelled_pdf["feridos"] - labelled_pdf["predicted"]) ** 2
    ).mean() <= 0.95 * ((labelled_pdf["feridos"] - train_mean) ** 2).mean()


def test_condition_model_beats_majority_class_baseline(spark, data_dir):
    result_pdf = queries.impute_officer_condition(spark, data_dir).toPandas()
    majority_class = result_pdf.loc[result_pdf["role"] == "train", "reported"].mode()[0]
    held_out_pdf = result_pdf[result_pdf["role"] == "test"]
    assert result_pdf["predicted"].isin(CONDITIONS).all() and result_pdf[
        "reported"
    ].isna().equals(result_pdf["role"] == "unknown")
    assert (held_out_pdf["predicted"] == held_out_pdf["reported"]).mean() >= (
        held_out_pdf["reported"] == majority_class
    ).mean() + 0.03


def fit(spark, contingency_table, terms=("one", "x")):
    rows = [
        (1.0, x, 2 * x, label)
        for (x, label), count in contingency_table.items()
        for _ in range(count)
    ]
    return odds.fit_logistic(
        create_literal_df(
            spark, rows, "one double, x double, twice double, label double"
        ).coalesce(1),
        terms,
    )


def test_two_by_two_table_matches_closed_form_odds_ratio(spark):
    result = fit(spark, {(0, 0): 40, (0, 1): 5, (1, 0): 20, (1, 1): 10})
    assert np.exp(result.coefficients) == pytest.approx([5 / 40, 4])
    assert result.std_errors[1] == pytest.approx(
        math.sqrt(1 / 40 + 1 / 5 + 1 / 20 + 1 / 10)
    )


def test_fit_returns_none_for_separated_or_collinear_data(spark):
    assert fit(spark, {(0, 0): 40, (0, 1): 5, (1, 1): 10}) is None
    assert fit(spark, {(0, 0): 4, (1, 0): 4}) is None
    assert fit(spark, {(0, 0): 4, (0, 1): 4}) is None
    assert (
        fit(spark, {(0, 0): 4, (0, 1): 5, (1, 0): 2, (1, 1): 1}, ("one", "x", "twice"))
        is None
    )


def test_fitted_odds_ratios_satisfy_likelihood_equations(spark, data_dir):
    terms = ", ".join(f"({expr})::DOUBLE" for expr in odds.TERMS.values())
    sql = f"SELECT (mortos > 0)::DOUBLE, {terms} FROM ({load_sql('accidents_with_weather')})"
    rows = to_tuples(
        run_sql(
            data_dir, f"{sql} WHERE mortos >= 0 AND uso_solo IN ('Rural', 'Urbano')"
        )
    )
    labels, design = np.hsplit(np.array([row for row in rows if None not in row]), [1])
    result_pdf = queries.weather_fatality_odds(spark, data_dir).toPandas()
    fitted = 1 / (1 + np.exp(-design @ np.log(result_pdf[["odds_ratio"]].to_numpy())))
    assert (
        set(result_pdf["n_accidents"]) == {len(labels)}
        and np.abs(design.T @ (labels - fitted)).max() < 1e-6
    )
    covariance = np.linalg.inv(design.T @ (design * fitted * (1 - fitted)))
    assert result_pdf["std_error"].to_numpy() == pytest.approx(
        np.sqrt(np.diag(covariance))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    errors = evaluate_forecasts(
        forecast_accidents(
            parse_accidents(read_raw_accidents(spark, dataset_path(scale))), CUTOFF
        )
    )
    assert errors.model < errors.baseline


def test_forecast_ignores_outlier_day_and_data_on_or_after_cutoff(spark):
    saturday_rows = [
        {"data_inversa": str(date(2026, 3, 28) - timedelta(weeks=weeks_ago))}
        for weeks_ago in range(8)
    ]
    edge_case_rows = [{"data_inversa": "2026-03-17"}] * 50 + [
        {"uf": None},
        {"data_inversa": None},
    ]
    future_rows = [{"data_inversa": str(CUTOFF)}] * 9 + [
        {"data_inversa": str(CUTOFF), "uf": "SP"}
    ]
    result_df = forecast_accidents(
        parse_accidents(
            accidents(spark, *saturday_rows * 3, *edge_case_rows, *future_rows)
        ),
        CUTOFF,
    )
    days = [CUTOFF + timedelta(days=offset) for offset in range(14)]
    assert_same_rows(
        result_df.drop("last_week"),
        [("RJ", day, 9 * (day == CUTOFF), 3.0 * (day.weekday() == 5)) for day in days],
    )


def test_forecast_includes_state_with_no_recent_accidents(spark):
    daily_rows = [
        {"data_inversa": str(CUTOFF - timedelta(days_ago))} for days_ago in range(1, 91)
    ]
    parsed_df = parse_accidents(
        accidents(spark, *daily_rows, {"data_inversa": "2026-01-02", "uf": "AC"})
    )
    forecasts = [
        row.forecast
        for row in forecast_accidents(parsed_df, CUTOFF).where("uf = 'AC'").collect()
    ]
    assert len(forecasts) == 14 and all(0 < forecast < 1 / 90 for forecast in forecasts)


def test_injected_anomalies_rank_as_least_plausible(spark):
    # Synthetic reports with deliberately corrupted fields.
    anomalies = {
        "place_for_town": {"latitude": "-48,29", "longitude": "-7,3"},
        "weekday_for_date": {"dia_semana": "domingo"},
        "counts_add_up": {"ilesos": "9"},
        "severity_for_counts": {"classificacao_acidente": "Com Mortos"},
        "condition_for_weather": {"condicao_metereologica": "Céu Claro"},
    }
    raw_df = accidents(
        spark,
        *[{}] * 50,
        dict.fromkeys(ACCIDENT_COLUMNS),
        *({"id": name} | overrides for name, overrides in anomalies.items()),
    )
    ranked_df = plausibility.rank_implausible(
        materialize(with_weather(stage_accidents(raw_df), weather(spark, {})))
    )
    assert_same_rows(
        ranked_df.where("rank <= 5").select("id_origen", "main_aspect"),
        [(name, name) for name in anomalies],
    )
    assert ranked_df.where("surprise = 0 AND main_aspect IS NULL").count() == 51
