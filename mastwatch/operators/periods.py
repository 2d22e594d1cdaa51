"""Split a dataset by date into an earlier period and a recent holdout period."""

from pyspark.sql import DataFrame

from mastwatch.functions.clocks import DAY, period_number

PUBLISH_DAY = period_number("publish_ts", DAY)


def latest_day(df: DataFrame, day_expr: str = PUBLISH_DAY) -> int:
    """Return the maximum of ``day_expr``, in days since the epoch, or 0 if there are no rows."""
    return df.selectExpr(f"coalesce(max({day_expr}), 0)").first()[0]


def split_holdout(
    df: DataFrame, day_expr: str = PUBLISH_DAY, days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Return ``(earlier, holdout)``, where the holdout covers the latest ``days`` calendar dates."""
    cutoff_day = latest_day(df, day_expr) - days
    return df.filter(f"{day_expr} <= {cutoff_day}"), df.filter(
        f"{day_expr} > {cutoff_day}"
    )
