"""Predict service quality from signal strength, technology, location and time only.

Both models have two stages. A regression captures network-wide effects. It is fitted to one
weighted row per combination of conditions, with hashed features, so its cost and size don't grow
with the event count. A correction table then captures each tower's peak and off-peak deviation;
corrections shrink towards zero when there are few events.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastwatch.files import Folder
from mastwatch.functions import named_columns
from mastwatch.functions.features import IS_POOR
from mastwatch.models.logistic import fit_probability_model
from mastwatch.operators.events import deduplicate_messages
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.periods import split_holdout
from mastwatch.session import checkpoint_df, materialize_as_parquet

_CONDITION_COLUMNS = ["technology", "province", "hour", "whole_dbm"]
_SITE_COLUMNS = ["tower_id", "is_peak_hour"]
_PRIOR_EVENTS = 10
_FEATURES = {
    "signal": "(whole_dbm + 80) / 10",
    "signal_squared": "pow((whole_dbm + 80) / 10, 2)",
    "band": "concat(technology, ' at ', floor(whole_dbm / 5))",
    "hour_of_day": "string(hour)",
}


@dataclass(frozen=True)
class DownloadModel:
    """Predicts typical ``download_mb``. With no training data it has no regression and predicts 0."""

    regression: LinearRegressionModel | None
    corrections: DataFrame

    @classmethod
    def fit(cls, events: DataFrame) -> "DownloadModel":
        """Fit the model on a log scale. Residuals are clipped to limit the influence of outages."""
        examples = _build_training_examples(events, label="avg(log1p(download_mb))")
        estimator = LinearRegression(
            regParam=0.001, solver="normal", weightCol="weight"
        )
        regression = None if examples.isEmpty() else estimator.fit(examples)
        clipped_residual = "least(greatest(log1p(download_mb) - prediction, -0.4), 0.4)"
        corrections = (
            _with_score(events, partial(_fit_predict, regression), "prediction")
            .groupBy(*_SITE_COLUMNS)
            .agg(
                *named_columns(
                    correction=f"sum({clipped_residual}) / (count(*) + {_PRIOR_EVENTS})"
                )
            )
        )
        return cls(regression, corrections)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DownloadModel":
        """Load a saved model."""
        is_trained = Folder(spark, path).exists("regression")
        regression = (
            LinearRegressionModel.load(f"{path}/regression") if is_trained else None
        )
        return cls(regression, spark.read.parquet(f"{path}/corrections"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.corrections.write.parquet(f"{path}/corrections")
        if self.regression:
            self.regression.save(f"{path}/regression")

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``predicted_download_mb``. A tower not seen in training gets no correction."""
        scored = _with_score(
            events, partial(_fit_predict, self.regression), "prediction"
        )
        prediction_expr = (
            "least(greatest(expm1(prediction + coalesce(correction, 0)), 0), 1e15)"
        )
        corrected = LookupTable(self.corrections, _SITE_COLUMNS).attach(scored, "left")
        return corrected.select(
            *events.columns, *named_columns(predicted_download_mb=prediction_expr)
        )


def score_download_holdout(events: DataFrame, model_path: str) -> DataFrame:
    """Train and save a download model, then score the latest seven publish dates with it."""
    train_df, test_df = _train_test_split(events, "download_mb")
    DownloadModel.fit(train_df).save(model_path)
    scored = DownloadModel.load(events.sparkSession, model_path).predict(test_df)
    return scored.select("message_id", "download_mb", "predicted_download_mb")


def score_poor_quality_holdout(events: DataFrame) -> DataFrame:
    """Predict the probability of Poor service for each event in the latest seven publish dates."""
    train_df, test_df = _train_test_split(
        events.select("*", *named_columns(is_poor=IS_POOR)), "is_poor"
    )
    predict_proba = fit_probability_model(
        _build_training_examples(train_df, "is_poor"), "is_poor", 0.001, weight="weight"
    )
    # One damped Newton step on each tower's log odds. Each prior event adds p * (1 - p) = 1/4 at p = 0.5.
    newton_step = f"sum(int(is_poor) - chance) / (sum(chance * (1 - chance)) + {_PRIOR_EVENTS / 4})"
    corrections = (
        _with_score(train_df, predict_proba, "chance")
        .groupBy(*_SITE_COLUMNS)
        .agg(*named_columns(odds=f"exp(2 * tanh({newton_step} / 2))"))
    )
    corrected_probability = (
        "coalesce(chance * odds / (chance * odds + (1 - chance)), chance)"
    )
    return (
        LookupTable(corrections, _SITE_COLUMNS)
        .attach(_with_score(test_df, predict_proba, "chance"), "left")
        .select(
            "message_id",
            "is_poor",
            *named_columns(poor_probability=corrected_probability),
        )
    )


def _train_test_split(events: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    input_cols = (
        "publish_ts",
        "technology",
        "province",
        "hour",
        "signal_strength_dbm",
        *_SITE_COLUMNS,
    )
    return split_holdout(
        materialize_as_parquet(deduplicate_messages(events, *input_cols, label_col))
    )


def _with_conditions(events: DataFrame) -> DataFrame:
    return events.withColumn("whole_dbm", F.rint("signal_strength_dbm"))


def _build_training_examples(
    events: DataFrame, *keys: str, **aggregates: str
) -> DataFrame:
    grouped = _with_conditions(events).groupBy(*_CONDITION_COLUMNS, *keys)
    return checkpoint_df(
        _with_features(grouped.agg(*named_columns(weight="count(*)", **aggregates)))
    )


def _with_score(
    events: DataFrame, score_fn: Callable[[DataFrame], DataFrame], score_col: str
) -> DataFrame:
    """Score each distinct combination of conditions once and join the scores back to the events."""
    events = _with_conditions(events)
    scores = score_fn(_with_features(events.select(*_CONDITION_COLUMNS).distinct()))
    return LookupTable(
        scores.select(*_CONDITION_COLUMNS, score_col), _CONDITION_COLUMNS
    ).attach(events)


def _with_features(conditions: DataFrame) -> DataFrame:
    input_cols = [*_FEATURES, "technology", "province"]
    hasher = FeatureHasher(numFeatures=512, inputCols=input_cols, outputCol="features")
    return hasher.transform(conditions.select("*", *named_columns(**_FEATURES)))


def _fit_predict(
    regression: LinearRegressionModel | None, examples: DataFrame
) -> DataFrame:
    if regression is None:
        return examples.withColumn("prediction", F.lit(0.0))
    return regression.transform(examples)
