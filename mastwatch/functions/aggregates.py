"""Aggregate expressions for KPIs.

KPIs are stored as partial aggregates: a count and exact sums. These merge losslessly across
windows, loads and subtotals, and are converted to rounded means only in the final step.
"""

from collections.abc import Sequence

from mastwatch.config import THRESHOLDS
from mastwatch.functions.features import IS_POOR
from mastwatch.functions.numeric import EXACT_SUM_TYPE, exact_sum
from mastwatch.schemas import KPI_MEASURES, LONG

EXACT_SUMS = {f"sum_{name}": EXACT_SUM_TYPE for name in KPI_MEASURES}
KPI_SUM_COLUMNS = {"event_count": LONG, **EXACT_SUMS}

POOR_COUNT = f"count_if({IS_POOR})"
POOR_SHARE = f"{POOR_COUNT} / count(*)"

# A tower is degraded for a minute, hour or day when its mean latency or mean packet loss is High.
HEALTH_MEASURES = ("latency_ms", "packet_loss")
IS_DEGRADED = (
    f"(avg_latency_ms >= {THRESHOLDS.high_latency_ms}"
    f" OR avg_packet_loss >= {THRESHOLDS.high_packet_loss})"
)


def kpi_sum_exprs(measures: Sequence[str] = KPI_MEASURES) -> dict[str, str]:
    """Return expressions that aggregate events into ``event_count`` and each ``sum_<measure>``."""
    return {
        "event_count": "count(*)",
        **{f"sum_{name}": exact_sum(name) for name in measures},
    }


def rollup_sum_exprs(*columns: str) -> dict[str, str]:
    """Return expressions that roll up finer-grained counts or sums, keeping their column names."""
    return {name: f"sum({name})" for name in columns}


def distinct_sketch(value: str) -> str:
    """Aggregate distinct values into a mergeable Theta sketch of at most 4,096 hashes.

    The sketch is exact below that size and has a standard error of 1.6% above it. Row order and
    duplicates do not affect it. Values are hashed first so that empty strings are counted too.
    """
    return f"theta_sketch_agg(if(({value}) IS NULL, NULL, xxhash64({value})), 12)"


def distinct_estimate(value: str) -> str:
    """Aggregate non-null values into an approximate distinct count, using bounded memory."""
    return f"theta_sketch_estimate({distinct_sketch(value)})"
