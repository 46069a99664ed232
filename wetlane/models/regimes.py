"""Cluster hourly weather into regimes using k-means on standardized measures."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from wetlane.operators.columns import create_literal_df
from wetlane.operators.spread import repartition_if_needed, estimate_num_partitions
from wetlane.schemas import CELL_DAY_KEY, CELL_HOUR_KEY

REGIME_MEASURES = [
    "precipitation",
    "temperature_2m",
    "relative_humidity_2m",
    "cloud_cover_low",
    "wind_gusts_10m",
    "shortwave_radiation",
]


def fit_regimes(
    hours_df: DataFrame, output_dir: str, n_regimes: int = 6, seed: int = 0
) -> PipelineModel:
    """Fit k-means and save the `model` and a human-readable `centres` table to the new directory `output_dir`.

    The table holds each measure's mean and standard deviation, and each centroid in scaled and original units.
    """
    stages = [
        VectorAssembler(inputCols=REGIME_MEASURES, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
    ]
    complete_df = hours_df.dropna(subset=REGIME_MEASURES)
    preprocessor = Pipeline(stages=stages).fit(complete_df)
    # K-means caches each partition and scans it on every iteration. The block solver makes those scans cheaper.
    k_means = KMeans(k=n_regimes, seed=seed, tol=0.01, solver="block")
    train_df = (
        repartition_if_needed(
            complete_df, estimate_num_partitions(complete_df), *CELL_DAY_KEY
        )
        .select(*REGIME_MEASURES)
        .persist()
    )
    try:
        model = PipelineModel(
            [*preprocessor.stages, k_means.fit(preprocessor.transform(train_df))]
        )
    finally:
        train_df.unpersist()
    model.save(f"{output_dir}/model")

    _, scaler, k_means_model = model.stages
    centroid_rows = [
        (regime, measure, mean, std, scaled_value, mean + scaled_value * std)
        for regime, centroid in enumerate(k_means_model.clusterCenters(), 1)
        for measure, mean, std, scaled_value in zip(
            REGIME_MEASURES, scaler.mean, scaler.std, centroid, strict=True
        )
    ]
    schema = "regime int, measure string, mean double, deviation double, scaled_centre double, centre double"
    create_literal_df(hours_df.sparkSession, centroid_rows, schema).coalesce(
        1
    ).write.parquet(f"{output_dir}/centres")
    return model


def assign_regimes(hours_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each hour that has all six measures to its nearest centroid, numbered from 1."""
    return model.transform(hours_df.dropna(subset=REGIME_MEASURES)).selectExpr(
        *CELL_HOUR_KEY, "prediction + 1 AS regime"
    )
