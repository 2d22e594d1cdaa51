"""Detect multivariate outliers: events whose measures are individually valid but jointly unusual."""

from pyspark.sql import DataFrame

from mastwatch.functions import named_columns
from mastwatch.operators.events import deduplicate_messages
from mastwatch.operators.joins import LookupTable
from mastwatch.schemas import MEASURES
from mastwatch.session import checkpoint_df

_FEATURE_EXPRS = (
    "log1p(download_mb)",
    "log1p(upload_mb)",
    "log1p(latency_ms)",
    "log1p(packet_loss)",
    "signal_strength_dbm",
)
_FEATURE_INDICES = range(len(_FEATURE_EXPRS))
# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
_CHI_SQUARED_LIMIT = 20.515


def outlier_scores(events: DataFrame, min_events: int = 100) -> DataFrame:
    """Compute each message's squared Mahalanobis distance from the mean for its technology.

    The score is null if the technology has too few events or a singular covariance matrix.
    """
    features = checkpoint_df(
        deduplicate_messages(events, "technology", *MEASURES).selectExpr(
            "message_id",
            "technology",
            *[f"{_FEATURE_EXPRS[i]} AS x{i}" for i in _FEATURE_INDICES],
        )
    )
    moments = features.groupBy("technology").agg(
        *named_columns(
            events="count(*)", **{f"mean{i}": f"avg(x{i})" for i in _FEATURE_INDICES}
        ),
        *named_columns(
            **{
                f"c{i}{j}": f"covar_samp(x{i}, x{j})"
                for i in _FEATURE_INDICES
                for j in range(i + 1)
            }
        ),
    )
    cholesky_factors = _with_cholesky_factor(moments.filter(f"events >= {min_events}"))
    scored = LookupTable(cholesky_factors, ["technology"]).attach(features, "left")
    for i in _FEATURE_INDICES:
        substitution_terms = "".join(f" - l{i}{j} * z{j}" for j in range(i))
        scored = scored.selectExpr(
            "*", f"(x{i} - mean{i}{substitution_terms}) / l{i}{i} AS z{i}"
        )
    score = " + ".join(f"z{i} * z{i}" for i in _FEATURE_INDICES)
    return scored.select(
        "message_id",
        "technology",
        *named_columns(
            score=score, is_outlier=f"coalesce({score} > {_CHI_SQUARED_LIMIT}, false)"
        ),
    )


def fit_download_regressions(history: DataFrame, min_events: int = 100) -> DataFrame:
    """Regress ``ln(1 + download)`` on signal per technology (OLS); ``scatter`` is the RMSE."""
    regr_args = "log1p(download_mb), signal_strength_dbm"
    residual_variance = f"var_pop(log1p(download_mb)) - regr_slope({regr_args}) * covar_pop({regr_args})"
    has_signal_variance = "min(signal_strength_dbm) < max(signal_strength_dbm)"
    return (
        history.groupBy("technology")
        .agg(
            *named_columns(
                intercept=f"regr_intercept({regr_args})",
                slope=f"regr_slope({regr_args})",
                scatter=f"sqrt(greatest({residual_variance}, 0))",
                is_usable=f"count(*) >= {min_events} AND {has_signal_variance}",
            )
        )
        .filter("is_usable")
        .drop("is_usable")
    )


def score_downloads(
    events: DataFrame, regressions: DataFrame, sigmas: float = 3
) -> DataFrame:
    """Flag deliveries whose download is far below the prediction for their signal (batch or stream)."""
    fitted = "intercept + slope * signal_strength_dbm"
    return (
        LookupTable(regressions, ["technology"])
        .attach(events, "left")
        .select(
            "delivery_id",
            "tower_id",
            "download_mb",
            *named_columns(
                typical_download_mb=f"expm1({fitted})",
                is_underperforming=f"log1p(download_mb) < {fitted} - {sigmas} * scatter",
            ),
        )
    )


def _with_cholesky_factor(moments: DataFrame) -> DataFrame:
    """Add the covariance's lower Cholesky factor as ``l<i><j>`` columns. Near-zero pivots give null."""
    for j in _FEATURE_INDICES:
        residual_cov = {
            i: f"(c{i}{j}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j)) + ")"
            for i in _FEATURE_INDICES[j:]
        }
        tolerance = f"1e-12 * c{j}{j} + 1e-24 * mean{j} * mean{j}"
        pivot = f"if({residual_cov[j]} > {tolerance}, sqrt({residual_cov[j]}), NULL)"
        moments = moments.selectExpr(
            "*", *[f"{residual_cov[i]} / {pivot} AS l{i}{j}" for i in residual_cov]
        )
    return moments
