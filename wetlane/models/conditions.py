"""Classify the officer-reported condition from measured weather. Inputs are staged accidents from `with_weather`."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.models.training import (
    LINEAR_MODEL_PARAMS,
    min_max_scale_sql,
    train,
    with_features,
)

# Weather conditions an officer can report, in descending order of frequency.
CONDITIONS = ["Céu Claro", "Nublado", "Chuva", "Garoa", "Nevoeiro/Neblina", "Vento"]

FEATURES = {
    "weather_code": "string(weather_code)",
    "wet": "string(precipitation > 0)",
    "daylight": "string(is_day)",
    "quarter_of_day": "string(hora div 6)",
    "rain": min_max_scale_sql("precipitation", 0, 3, usual=0),
    "low_cloud": min_max_scale_sql("cloud_cover_low", 0, 100, usual=25),
    "humidity": min_max_scale_sql("relative_humidity_2m", 40, 100, usual=80),
    "dew_point_gap": min_max_scale_sql("temperature_2m - dew_point_2m", 0, 10, usual=4),
    "wind": min_max_scale_sql("wind_speed_10m", 0, 40, usual=10),
    "gusts": min_max_scale_sql("wind_gusts_10m", 0, 80, usual=20),
    "sunlight": min_max_scale_sql("shortwave_radiation", 0, 1000, usual=200),
}


def assign_split_roles(accidents_df: DataFrame, cutoff: date) -> DataFrame:
    """Filter to accidents with weather and add the `reported` condition and split `role` (train, test or unknown)."""
    condition = F.col("condicao_metereologica")
    labelled_df = accidents_df.where("has_weather").withColumn(
        "reported", F.when(condition.isin(CONDITIONS), condition)
    )
    role = (
        F.when(F.isnull("reported"), "unknown")
        .when(F.col("data_inversa") < cutoff, "train")
        .otherwise("test")
    )
    return labelled_df.withColumn("role", role)


def train_condition_model(accidents_df: DataFrame, path: str) -> None:
    """Fit and save a multinomial logistic regression on the train split from `assign_split_roles`."""
    label = F.array_position(F.lit(CONDITIONS), F.col("reported")) - 1.0
    train_df = accidents_df.where("role = 'train'").withColumn("label", label)
    train(
        train_df,
        FEATURES,
        LogisticRegression(family="multinomial", **LINEAR_MODEL_PARAMS),
        range(len(CONDITIONS)),
        path,
    )


def predict_conditions(accidents_df: DataFrame, path: str) -> DataFrame:
    scored_df = LogisticRegressionModel.load(path).transform(
        with_features(accidents_df, FEATURES)
    )
    predicted = F.get(F.lit(CONDITIONS), F.col("prediction").cast("int"))
    return scored_df.select(
        "id_accidente", "role", "reported", predicted.alias("predicted")
    )


def held_out_accuracy(predictions_df: DataFrame) -> float | None:
    return (
        predictions_df.where("role = 'test'")
        .selectExpr("avg(double(predicted = reported))")
        .first()[0]
    )
