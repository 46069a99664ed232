"""Estimate the effect of weather on the odds of a fatal accident, controlling for other factors.

MLlib returns a fit even for collinear or perfectly separated data, where odds ratios are
meaningless. This module runs Newton's method instead, with one Spark aggregation per iteration,
so it can detect when no unique finite solution exists.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.operators.columns import create_literal_df
from wetlane.sources.workspace import materialize

TERMS = {
    "intercept": "1",
    "precipitation": "precipitation",
    "temperature_2m": "temperature_2m",
    "wind_gusts_10m": "wind_gusts_10m",
    "cloud_cover_low": "cloud_cover_low",
    "night": "NOT is_day",
    "rural": "uso_solo = 'Rural'",
}
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-7
_SINGULARITY_THRESHOLD = 1e-11


class LogisticFit(NamedTuple):
    coefficients: np.ndarray
    std_errors: np.ndarray


def estimate_fatality_odds(accidents_df: DataFrame) -> DataFrame:
    """Return each term's odds ratio and standard error from `with_weather` output; null without a unique finite fit."""
    valid_df = accidents_df.where("mortos >= 0 AND uso_solo IN ('Rural', 'Urbano')")
    term_exprs = (f"double({expr}) AS {name}" for name, expr in TERMS.items())
    train_df = materialize(
        valid_df.selectExpr("double(mortos > 0) AS label", *term_exprs).dropna()
    )
    n_accidents = train_df.count()
    fit = fit_logistic(train_df, list(TERMS)) if n_accidents else None
    estimates = (
        zip(np.exp(fit.coefficients), fit.std_errors, strict=True)
        if fit
        else [(None, None)] * len(TERMS)
    )
    rows = [
        (term, *estimate, n_accidents)
        for term, estimate in zip(TERMS, estimates, strict=True)
    ]
    schema = "term string, odds_ratio double, std_error double, n_accidents bigint"
    return create_literal_df(accidents_df.sparkSession, rows, schema)


def fit_logistic(train_df: DataFrame, terms: Sequence[str]) -> LogisticFit | None:
    """Fit a maximum-likelihood logistic regression of `label` on `terms`. Return None if there is no unique fit."""
    coefficients = np.zeros(len(terms))
    log_likelihood, gradient, information = _log_likelihood_derivatives(
        train_df, terms, coefficients
    )
    # Normalize each term so the singularity and convergence checks are scale-invariant.
    scale = np.sqrt(np.diag(information))
    if not (np.isfinite(scale).all() and scale.all()):
        return None

    damping = 1.0
    for _ in range(_MAX_ITERATIONS):
        if (
            np.linalg.eigvalsh(information / np.outer(scale, scale))[0]
            < _SINGULARITY_THRESHOLD
        ):
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step * scale).max() < _TOLERANCE * scale[0]:
            return LogisticFit(
                coefficients + step, np.sqrt(np.diag(np.linalg.inv(information)))
            )
        candidate = _log_likelihood_derivatives(
            train_df, terms, coefficients + damping * step
        )
        if candidate[0] >= log_likelihood or np.isclose(
            candidate[0], log_likelihood, rtol=1e-10
        ):
            coefficients = coefficients + damping * step
            damping = 1.0
            log_likelihood, gradient, information = candidate
        else:
            damping /= 2
    return None


def _log_likelihood_derivatives(
    train_df: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log-likelihood, its gradient and the Fisher information matrix."""
    log_odds_sql = " + ".join(
        f"coefficients[{index}] * `{term}`" for index, term in enumerate(terms)
    )
    fitted_df = (
        train_df.withColumn("coefficients", F.lit(coefficients))
        .selectExpr("*", f"{log_odds_sql} AS log_odds")
        .selectExpr("*", "1 / (1 + exp(-log_odds)) AS p")
    )
    gradient_sql = ", ".join(f"sum((label - p) * `{term}`)" for term in terms)
    upper_triangle_sql = ", ".join(
        f"sum(p * (1 - p) * `{a}` * `{b}`)"
        for a, b in combinations_with_replacement(terms, 2)
    )
    totals = fitted_df.selectExpr(
        "sum(label * log_odds - greatest(log_odds, 0) - log1p(exp(-abs(log_odds)))) AS likelihood",
        f"array({gradient_sql}) AS gradient",
        f"array({upper_triangle_sql}) AS upper_half",
    ).first()
    information = np.empty((len(terms), len(terms)))
    upper_indices = np.triu_indices(len(terms))
    information[upper_indices] = information.T[upper_indices] = totals.upper_half
    return totals.likelihood, np.array(totals.gradient), information
