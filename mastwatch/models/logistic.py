"""Logistic regression with a fallback for empty or single-class training data."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import named_columns


def fit_probability_model(
    train_df: DataFrame, label_col: str, penalty: float, weight: str = "1"
) -> Callable[[DataFrame], DataFrame]:
    """Fit a binary classifier on ``features`` and return a function that adds a ``chance`` column.

    ``chance`` is the positive-class probability. If the training data doesn't contain both classes,
    every row gets the Laplace-smoothed positive rate.
    """
    labelled = train_df.select(
        "features", *named_columns(label=f"double({label_col})", weight=weight)
    )
    total_weight, positive_weight = (
        labelled.selectExpr("sum(weight)", "sum(weight * label)").fillna(0).first()
    )
    if positive_weight in (0, total_weight):
        return lambda df: df.withColumn(
            "chance", F.lit((positive_weight + 1) / (total_weight + 2))
        )
    model = LogisticRegression(regParam=penalty, tol=1e-4, weightCol="weight").fit(
        labelled
    )
    probability = vector_to_array("probability")[1]
    return lambda df: model.transform(df).withColumn("chance", probability)
