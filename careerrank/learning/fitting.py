"""Fit regression models on rows whose ``split`` is ``train``, then score all rows."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from careerrank.functions.literals import literal
from careerrank.functions.scores import z_score
from careerrank.operators.standardize import moments

# Feature scaling is roughly linear up to this many standard deviations and logarithmic beyond.
LINEAR_RANGE = 3


def with_probability(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Add a boolean label's ``probability`` by logistic regression; 0.5 unless the training set has both classes."""
    train_stats = _training_summary(examples, features, label)
    if not train_stats.label_sd:
        return examples.withColumn("probability", lit(0.5))
    return _fit_predict(
        examples, features, label, train_stats, "binomial", "probability"
    )


def with_estimate(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Add an ``estimate`` of a numeric label by ridge regression; NULL if the training set is empty."""
    train_stats = _training_summary(examples, features, label)
    if not train_stats.label_sd:
        return examples.withColumn(
            "estimate", lit(train_stats.label_mean).cast("double")
        )
    return _fit_predict(examples, features, label, train_stats, "gaussian", "estimate")


def compute_test_error(scored: DataFrame, prediction_col: str, label: str) -> Row:
    """Return the number of test ``rows`` and their ``mean_squared_error``."""
    mse_expr = f"avg(pow({prediction_col} - double({label}), 2)) AS mean_squared_error"
    return (
        scored.where("split = 'test'").selectExpr("count(*) AS rows", mse_expr).first()
    )


def _training_summary(examples: DataFrame, features: Sequence[str], label: str) -> Row:
    columns = {"label": label} | {feature: feature for feature in features}
    return moments(examples.where("split = 'train'"), columns, size="count(*)").first()


def _fit_predict(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    train_stats: Row,
    family: str,
    prediction_col: str,
) -> DataFrame:
    """Fit a generalised linear model on the training set and add predictions for all rows.

    Features are standardised with training statistics, mean-imputed and compressed with asinh. The ridge penalty
    shrinks with the row count, so it stabilises a fit on a few dozen manual labels and is negligible on large data.
    """

    def scale_feature(feature: str) -> str:
        score = z_score(
            feature,
            literal(train_stats[f"{feature}_mean"]),
            literal(train_stats[f"{feature}_sd"]),
        )
        return f"{LINEAR_RANGE} * asinh(coalesce({score}, 0) / {LINEAR_RANGE})"

    feature_vector = array_to_vector(
        expr(f"array({', '.join(map(scale_feature, features))})")
    )
    prepared = examples.withColumns(
        {"_features": feature_vector, "_label": expr(f"double({label})")}
    )
    estimator = GeneralizedLinearRegression(
        family=family,
        featuresCol="_features",
        labelCol="_label",
        predictionCol=prediction_col,
        regParam=1 / train_stats.size,
        tol=1e-4,
    )
    return (
        estimator.fit(prepared.where("split = 'train'"))
        .transform(prepared)
        .drop("_features", "_label")
    )
