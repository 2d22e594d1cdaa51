"""Network load models: hourly traffic forecasting and tower clustering by daily load profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import clocks, named_columns
from mastwatch.operators.periods import PUBLISH_DAY, latest_day
from mastwatch.session import run_concurrently, checkpoint_df

_HOURS = range(24)
_PUBLISH_HOUR = clocks.utc_hour("publish_ts")
_WEEKDAY = "weekday(date_from_unix_date(int(day)))"
_PRIOR_EVENTS = 200
_TREND_DAYS = 56
_USUAL_DAILY_GROWTH = 0.003
_K_MEANS_RESTARTS = 4


def traffic_forecast(
    events: DataFrame, min_events: int = 100, half_life_days: float = 21
) -> DataFrame:
    """Forecast hourly events per province for the latest seven complete dates from earlier data.

    The baseline is the exponentially weighted mean of the same hour over past working days or
    weekends. As the event count grows, the forecast shifts toward the mean for that specific day of
    the week. Historical counts are adjusted for network growth. Dates with no events anywhere in
    the network are treated as missing data and excluded from training.
    """
    hourly_counts = checkpoint_df(
        events.groupBy(
            "province", *named_columns(day=PUBLISH_DAY, hour=_PUBLISH_HOUR)
        ).agg(*named_columns(events="count(*)"))
    )
    forecast_start = latest_day(hourly_counts, "day") - 7
    decay_weight = f"pow(0.5, ({forecast_start} - day) / {half_life_days})"
    train_df = hourly_counts.filter(f"day < {forecast_start}")
    history = _replace_load_spikes(train_df).select(
        "*", *named_columns(weekday=_WEEKDAY, weight=decay_weight)
    )
    exposure = (
        history.select("day", "weekday", "weight")
        .distinct()
        .groupBy("weekday")
        .agg(*named_columns(days="sum(weight)"))
    )
    growth_rate = _estimate_daily_growth(
        history.filter(f"day >= {forecast_start - _TREND_DAYS}")
    )
    adjusted_count = (
        f"events * exp({growth_rate:e} * least({forecast_start} - day, {_TREND_DAYS}))"
    )
    weighted_counts = history.groupBy("province", "weekday", "hour").agg(
        *named_columns(seen=f"sum({adjusted_count} * weight)")
    )

    day_type_window = "OVER (PARTITION BY province, hour, weekday >= 5)"
    all_days_window = "OVER (PARTITION BY province, hour)"
    baseline = f"""coalesce(
        try_divide(sum(seen) {day_type_window}, sum(days) {day_type_window}),
        try_divide(sum(seen) {all_days_window}, sum(days) {all_days_window}), 0)"""
    forecast = f"usual * (seen + {_PRIOR_EVENTS}) / (usual * days + {_PRIOR_EVENTS})"
    return (
        train_df.groupBy("province")
        .agg(*named_columns(known="sum(events)"))
        .filter(f"known >= {min_events}")
        .selectExpr(
            "province",
            f"explode(sequence({forecast_start}L, {forecast_start + 6}L)) AS day",
        )
        .selectExpr("*", f"{_WEEKDAY} AS weekday", "explode(sequence(0L, 23L)) AS hour")
        .join(exposure, "weekday", "left")
        .join(weighted_counts, ["province", "weekday", "hour"], "left")
        .join(hourly_counts, ["province", "day", "hour"], "left")
        .fillna(0)
        .select("*", *named_columns(usual=baseline))
        .selectExpr(
            "province",
            f"timestamp_seconds(day * {clocks.DAY} + hour * {clocks.HOUR}) AS hour_start",
            "events AS actual_count",
            f"{forecast} * exp({growth_rate:e} * (day - {forecast_start})) AS forecast_count",
        )
    )


def cluster_towers_by_load(
    events: DataFrame, num_clusters: int = 4, min_events: int = 24
) -> DataFrame:
    """Cluster towers by their share of events per UTC hour, using the best of several k-means runs.

    Clusters are numbered in order of their smallest ``tower_id``; ``distance`` is to the centroid.
    """
    hourly_shares = ", ".join(
        f"count_if(utc_hour = {hour}) / count(*)" for hour in _HOURS
    )
    towers = checkpoint_df(
        events.select("tower_id", *named_columns(utc_hour=_PUBLISH_HOUR))
        .groupBy("tower_id")
        .agg(*named_columns(event_count="count(*)", profile=f"array({hourly_shares})"))
        .filter(f"event_count >= {min_events}")
    ).withColumn("features", array_to_vector("profile"))

    clustered, num_nonempty = _fit_k_means(towers, num_clusters)
    # k-means can leave a cluster empty. Reseed it with the profile farthest from its centroid.
    for cluster_index in range(num_nonempty, num_clusters):
        candidates = _with_distance(clustered).filter("distance > 1e-12")
        if farthest := candidates.orderBy(F.desc("distance")).first():
            is_same_profile = F.col("profile") == F.lit(farthest.profile)
            clustered = clustered.withColumn(
                "group",
                F.when(is_same_profile, -cluster_index).otherwise(clustered.group),
            )
    return _with_distance(clustered).select(
        "tower_id", "event_count", "cluster_no", "distance"
    )


def _replace_load_spikes(hourly_counts: DataFrame) -> DataFrame:
    """Replace spikes in the hourly counts with the median, so retry storms don't skew the forecast."""
    median = (
        f"percentile(events, 0.5) OVER (PARTITION BY province, hour, {_WEEKDAY} >= 5)"
    )
    return hourly_counts.withColumn(
        "events", F.expr(f"if(events > 4 * {median} + 10, {median}, events)")
    )


def _estimate_daily_growth(hourly_counts: DataFrame) -> float:
    """Estimate the slope of log network load, controlling for weekday and shrinking it when noisy."""
    demean_template = "{0} - avg({0}) OVER (PARTITION BY weekday)"
    slope = (
        f"try_divide(sum(x * y), sum(x * x) + avg(y * y) / {_USUAL_DAILY_GROWTH**2:e})"
    )
    return (
        hourly_counts.groupBy("day", "weekday")
        .agg(*named_columns(level="ln(sum(events))"))
        .select(
            *named_columns(
                x=demean_template.format("day"), y=demean_template.format("level")
            )
        )
        .selectExpr(f"coalesce({slope}, 0)")
        .first()[0]
    )


def _fit_k_means(towers: DataFrame, num_clusters: int) -> tuple[DataFrame, int]:
    """Return the towers with their cluster in ``group``, and the number of non-empty clusters."""
    if towers.isEmpty():
        return towers.withColumn("group", F.lit(0)), num_clusters

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-6, predictionCol="group"
        )
        return estimator.fit(towers)

    models = run_concurrently(towers.sparkSession, fit, range(_K_MEANS_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(towers), sum(
        size > 0 for size in best_model.summary.clusterSizes
    )


def _with_distance(clustered: DataFrame) -> DataFrame:
    hourly_means = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = (
        clustered.groupBy("group")
        .agg(*named_columns(centre=f"array({hourly_means})", least_id="min(tower_id)"))
        .select(
            "*",
            *named_columns(cluster_no="bigint(row_number() OVER (ORDER BY least_id))"),
        )
    )
    squared_distance = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    return clustered.join(F.broadcast(centroids), "group").select(
        "*", *named_columns(distance=f"sqrt({squared_distance})")
    )
