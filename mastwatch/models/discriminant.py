"""Gaussian naive Bayes with class parameters stored in a DataFrame, to scale to any class count."""

from pyspark.sql import DataFrame

from mastwatch.functions import named_columns
from mastwatch.operators.joins import LookupTable
from mastwatch.session import checkpoint_df

_CLASSES_PER_ROW = 256
# Pseudo-count used to shrink each class's variance toward the pooled variance.
_PRIOR_EXAMPLES = 100


def predict_classes(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add the most likely ``label`` to each distinct test row, based on its ``features`` array.

    Each class has one Gaussian per feature and a prior proportional to its training row count. Ties
    go to the smallest label, and the label is null if there is no training data. Classes are hashed
    into buckets of a few hundred; the best class is selected per bucket, then across buckets.
    """
    moments = checkpoint_df(
        train_df.selectExpr("label", "posexplode(features) AS (feature, value)")
        .groupBy("label", "feature")
        .agg(
            *named_columns(
                size="count(*)", mean="avg(value)", scatter="count(*) * var_pop(value)"
            )
        )
    )
    num_buckets = moments.filter("feature = 0").count() // _CLASSES_PER_ROW + 1
    pooled_variances = moments.groupBy("feature").agg(
        *named_columns(pooled="sum(scatter) / sum(size) + 1e-6")
    )
    variance = f"(scatter + {_PRIOR_EXAMPLES} * pooled) / (size + {_PRIOR_EXAMPLES})"
    class_buckets = (
        moments.join(pooled_variances, "feature")
        .groupBy("label", "size")
        .agg(
            *named_columns(
                bells=f"sort_array(collect_list(struct(feature, mean, {variance} AS spread)))"
            )
        )
        .groupBy(*named_columns(part=f"pmod(hash(label), {num_buckets})"))
        .agg(*named_columns(classes="collect_list(struct(label, size, bells))"))
    )

    feature_cost = (
        "(value, bell) -> pow(value - bell.mean, 2) / bell.spread + ln(bell.spread)"
    )
    class_cost = f"aggregate(zip_with(features, c.bells, {feature_cost}), -2 * ln(c.size), (a, b) -> a + b)"
    best_class = f"array_min(transform(classes, c -> struct({class_cost} AS cost, c.label AS label)))"
    replicated = test_df.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS part"
    )
    candidates = (
        LookupTable(class_buckets, ["part"])
        .attach(replicated, "left")
        .select("*", *named_columns(best=best_class))
    )
    return candidates.groupBy(*test_df.columns).agg(
        *named_columns(label="min(best).label")
    )
