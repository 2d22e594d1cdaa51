"""Trouble ticket models: next-day incident risk per tower and root cause classification."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import clocks, named_columns
from mastwatch.models.discriminant import predict_classes
from mastwatch.models.logistic import fit_probability_model
from mastwatch.operators.intervals import interval_totals
from mastwatch.operators.periods import PUBLISH_DAY, split_holdout, latest_day
from mastwatch.reports.incidents import ticket_intervals
from mastwatch.session import checkpoint_df

# Log transforms keep a few extreme readings from dominating a tower's average.
_FEATURE_EXPRESSIONS = {
    "latency": "log1p(latency_ms)",
    "loss": "log1p(packet_loss)",
    "download": "log1p(download_mb)",
    "signal": "signal_strength_dbm",
}
_OPENED_DAY = clocks.period_number("opened_ts", clocks.DAY)


def predict_tower_risk(
    events: DataFrame, tickets: DataFrame, held_out_days: int = 7
) -> DataFrame:
    """Predict each tower's probability of a next-day ticket for the latest complete dates.

    The model is trained on earlier dates. The most recent date is incomplete and is excluded.
    """
    examples = checkpoint_df(build_risk_features(events, tickets))
    max_day = latest_day(examples, "day")
    holdout_start = max_day - held_out_days
    predict_proba = fit_probability_model(
        examples.filter(f"day < {holdout_start}"), "has_incident", penalty=0.003
    )
    return predict_proba(
        examples.filter(f"day >= {holdout_start} AND day < {max_day}")
    ).selectExpr(
        "tower_id",
        "date_from_unix_date(int(day)) AS score_date",
        "has_incident",
        "chance AS risk_score",
    )


def build_risk_features(events: DataFrame, tickets: DataFrame) -> DataFrame:
    """Build features per tower and publish day, using only data available at the end of that day.

    The features measure how far the day, its evening and the previous day deviate from the tower's
    trailing four-week baseline, and whether a ticket was opened recently.
    """
    evening_weight = f"({clocks.utc_hour('publish_ts')} + 1) / 24"
    metric_exprs = {"events": "1", **_FEATURE_EXPRESSIONS}
    daily_totals = events.groupBy("tower_id", *named_columns(day=PUBLISH_DAY)).agg(
        *named_columns(**{name: f"sum({expr})" for name, expr in metric_exprs.items()}),
        *named_columns(
            **{
                f"evening_{name}": f"sum({evening_weight} * {expr})"
                for name, expr in metric_exprs.items()
            }
        ),
    )
    ticket_counts = tickets.groupBy("tower_id", *named_columns(day=_OPENED_DAY)).agg(
        *named_columns(opened="count(*)")
    )

    def rolling_sum(column: str, start_offset: int, end_offset: int) -> str:
        frame = f"RANGE BETWEEN {start_offset} FOLLOWING AND {end_offset} FOLLOWING"
        return f"coalesce(sum({column}) OVER (PARTITION BY tower_id ORDER BY day {frame}), 0)"

    baseline_count = f"try_divide({rolling_sum('events', -28, 0)}, {rolling_sum('sign(events)', -28, 0)})"
    features = {
        "volume": f"log1p(events) - log1p({baseline_count})",
        "ticket_today": f"sign({rolling_sum('opened', 0, 0)})",
        "ticket_lately": f"sign({rolling_sum('opened', -2, -1)})",
        "past_tickets": f"log1p({rolling_sum('opened', -28, -3)})",
    }
    for name in _FEATURE_EXPRESSIONS:
        baseline = f"try_divide({rolling_sum(name, -28, -1)}, {rolling_sum('events', -28, -1)})"
        for period, metric_sum, event_count in (
            ("today", name, "events"),
            ("evening", f"evening_{name}", "evening_events"),
            ("yesterday", rolling_sum(name, -1, -1), rolling_sum("events", -1, -1)),
        ):
            features[f"{name}_{period}"] = (
                f"({metric_sum} - {event_count} * {baseline}) / ({event_count} + 1)"
            )
    return (
        daily_totals.join(ticket_counts, ["tower_id", "day"], "full")
        .select(
            "*",
            *named_columns(has_incident=f"{rolling_sum('opened', 1, 1)} > 0"),
            _feature_vector(features),
        )
        .filter("events > 0")
        .select("tower_id", "day", "has_incident", "features")
    )


def predict_incident_causes(events: DataFrame, tickets: DataFrame) -> DataFrame:
    """Predict the cause of closed tickets from the latest seven dates, training on earlier tickets.

    Features compare the tower's traffic and measures during the incident with the preceding week.
    """
    labelled = tickets.filter(
        "tower_id IS NOT NULL AND cause IS NOT NULL AND closed_ts > opened_ts"
    )
    examples = checkpoint_df(
        labelled.drop("note").join(
            _build_incident_features(events, labelled), "incident_id"
        )
    )
    train_df, test_df = split_holdout(examples, _OPENED_DAY)
    predictions = predict_classes(
        train_df.selectExpr("cause AS label", "features"), test_df
    )
    return predictions.select(
        "incident_id", "cause", *named_columns(predicted_cause="label")
    )


def _build_incident_features(events: DataFrame, tickets: DataFrame) -> DataFrame:
    interval_sums = interval_totals(
        events,
        ticket_intervals(tickets),
        "tower_id",
        {"events": "1", **_FEATURE_EXPRESSIONS},
    )
    duration_hours = f"(unix_micros(end) - unix_micros(start)) / {clocks.HOUR * clocks.MICROS_PER_SECOND}"
    totals_struct = (
        f"struct({duration_hours} AS hours, events, {', '.join(_FEATURE_EXPRESSIONS)})"
    )
    incident_totals = interval_sums.groupBy("incident_id").agg(
        *named_columns(
            now=f"first({totals_struct}) FILTER (WHERE during)",
            usual=f"first({totals_struct}) FILTER (WHERE NOT during)",
        )
    )
    expected_events = "usual.events * now.hours / usual.hours"
    features = {
        "traffic_drop": f"least(log1p(now.events) - log1p({expected_events}), 0)",
        "silence": "1 / (now.events + 1)",
    }
    for name in _FEATURE_EXPRESSIONS:
        baseline = f"try_divide(usual.{name}, usual.events)"
        features[name] = f"(now.{name} - now.events * {baseline}) / (now.events + 1)"
    return incident_totals.select(
        "incident_id", *named_columns(features=_feature_array_sql(features))
    )


def _feature_array_sql(features: Mapping[str, str]) -> str:
    """Build a SQL array of the features. Nulls are imputed as 0, meaning no deviation from baseline."""
    elements = ", ".join(f"coalesce(double({expr}), 0)" for expr in features.values())
    return f"array({elements})"


def _feature_vector(features: Mapping[str, str]) -> Column:
    return array_to_vector(F.expr(_feature_array_sql(features))).alias("features")
