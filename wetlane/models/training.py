"""Shared feature hashing and training helpers for the linear models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.operators.columns import create_literal_df

# Maps feature names to SQL expressions. Strings are treated as categorical; numeric values are used as is.
FeatureExprs = Mapping[str, str]

# Standardization is disabled so that regularization shrinks rare categories toward the mean.
LINEAR_MODEL_PARAMS = {
    "regParam": 1e-3,
    "standardization": False,
    "maxIter": 25,
    "tol": 1e-4,
}
_HASH_BUCKETS = 2**14


def min_max_scale_sql(expr: str, low: float, high: float, usual: float) -> str:
    """Return SQL that min-max scales `expr` to [0, 1], clipping outliers and imputing nulls with `usual`."""
    return f"(least(greatest(double(coalesce({expr}, {usual})), {low}), {high}) - ({low})) / {high - low}"


def with_features(df: DataFrame, features: FeatureExprs) -> DataFrame:
    """Add the `features` vector column. Feature hashing needs no vocabulary and handles null or unseen categories."""
    feature_columns = {
        f"feature_{name}": F.expr(expr) for name, expr in features.items()
    }
    hasher = FeatureHasher(
        inputCols=list(feature_columns), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(df.withColumns(feature_columns))


def train(
    train_df: DataFrame,
    features: FeatureExprs,
    estimator: Estimator,
    prior_labels: Sequence[float],
    path: str,
) -> None:
    """Fit `estimator` on the `label` column and save the model to the new directory `path`.

    Adds one pseudo-example with null inputs per label in `prior_labels`, so unseen classes get nonzero probability.
    """
    pseudo_examples_df = create_literal_df(
        train_df.sparkSession, [[label] for label in prior_labels], "label double"
    ).coalesce(1)
    estimator.fit(
        with_features(
            train_df.unionByName(pseudo_examples_df, allowMissingColumns=True), features
        )
    ).save(path)
