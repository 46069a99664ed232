"""Predict fatalities and injuries from road, time and weather. Inputs are staged accidents from `with_weather`."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wetlane.models.training import (
    LINEAR_MODEL_PARAMS,
    min_max_scale_sql,
    train,
    with_features,
)

CATEGORICAL_COLUMNS = (
    "uf",
    "causa_acidente",
    "tipo_acidente",
    "fase_dia",
    "dia_semana",
    "tipo_pista",
    "uso_solo",
)
ACCIDENT_INPUTS = (*CATEGORICAL_COLUMNS, "tracado_via", "veiculos")
WEATHER_INPUTS = ("precipitation", "weather_code", "temperature_2m", "wind_gusts_10m")

# Ids, person counts and the severity label are excluded to prevent target leakage.
FEATURES = {
    **{name: name for name in CATEGORICAL_COLUMNS},
    "curve": "string(contains(tracado_via, 'Curva'))",
    "vehicles": min_max_scale_sql("veiculos", 0, 6, usual=2),
    "kind_and_vehicles": "tipo_acidente || ':' || least(coalesce(veiculos, 2), 4)",
    "weather_code": "string(weather_code)",
    "wet": "string(precipitation > 0)",
    "rain": min_max_scale_sql("precipitation", 0, 10, usual=0),
    "temperature": min_max_scale_sql("temperature_2m", 0, 40, usual=24),
    "gusts": min_max_scale_sql("wind_gusts_10m", 0, 80, usual=20),
}


def train_fatality_model(accidents_df: DataFrame, cutoff: date, path: str) -> None:
    """Fit and save a logistic regression that predicts whether an accident is fatal."""
    train_df = accidents_df.where(
        (F.col("data_inversa") < cutoff) & (F.col("mortos") >= 0)
    )
    estimator = LogisticRegression(family="binomial", **LINEAR_MODEL_PARAMS)
    train(
        train_df.withColumn("label", F.expr("double(mortos > 0)")),
        FEATURES,
        estimator,
        [0, 1],
        path,
    )


def score_fatality(accidents_df: DataFrame, path: str) -> DataFrame:
    """Score accidents with the saved model, returning the fatality `probability` and the actual outcome."""
    return (
        LogisticRegressionModel.load(path)
        .transform(with_features(accidents_df, FEATURES))
        .select(
            "id_accidente",
            F.expr("IF(mortos >= 0, mortos > 0, NULL) AS fatal"),
            vector_to_array("probability")[1].alias("probability"),
        )
    )


def area_under_roc(scores_df: DataFrame) -> float:
    labelled_df = scores_df.dropna(subset="fatal").selectExpr(
        "double(fatal) AS label", "probability"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )


def _build_injury_examples(accidents_df: DataFrame, cutoff: date) -> DataFrame:
    train_df = accidents_df.where(
        (F.col("data_inversa") < cutoff) & (F.col("feridos") >= 0)
    )
    return train_df.withColumn("label", F.col("feridos").cast("double"))


def train_injury_model(accidents_df: DataFrame, cutoff: date, path: str) -> None:
    """Fit and save a linear regression that predicts the number of people injured."""
    train(
        _build_injury_examples(accidents_df, cutoff),
        FEATURES,
        LinearRegression(**LINEAR_MODEL_PARAMS),
        [0, 1],
        path,
    )


def score_injuries(accidents_df: DataFrame, path: str) -> DataFrame:
    """Score accidents with the saved model, returning the `predicted` and reported injury counts."""
    scored_df = LinearRegressionModel.load(path).transform(
        with_features(accidents_df, FEATURES)
    )
    return scored_df.selectExpr(
        "id_accidente", "feridos", "greatest(prediction, 0) AS predicted"
    )


def evaluate_injury_model(
    scores_df: DataFrame, accidents_df: DataFrame, cutoff: date
) -> Row:
    """Return the mean squared error of the `model` and of a `baseline` that always predicts the training mean."""
    training_mean = (
        _build_injury_examples(accidents_df, cutoff).agg(F.avg("label")).scalar()
    )
    labelled_df = scores_df.where("feridos >= 0").withColumn("usual", training_mean)
    errors_df = labelled_df.selectExpr(
        "avg(pow(feridos - predicted, 2)) AS model",
        "avg(pow(feridos - usual, 2)) AS baseline",
    )
    return errors_df.first()
