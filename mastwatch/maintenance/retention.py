"""Rolls up expired events into daily summaries that preserve exact long-term KPIs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame

from mastwatch.functions import named_columns
from mastwatch.functions.aggregates import (
    KPI_SUM_COLUMNS,
    POOR_COUNT,
    kpi_sum_exprs,
    rollup_sum_exprs,
)
from mastwatch.operators.kpi import with_averages
from mastwatch.schemas import DATE, LONG, STRING
from mastwatch.session import from_records
from mastwatch.sinks.lake import Lake
from mastwatch.sinks.merge import merge
from mastwatch.sinks.table import DatePartition, Table, parse_partition_date

_WRITER = "retention"
_EXPIRY_MANIFEST_SCHEMA = {"folder": STRING}
_TOTALS = {**KPI_SUM_COLUMNS, "poor_count": LONG}


class Retention:
    """Manages the retention of a lake's Gold events and the summaries of expired events.

    A run records the expiring folders in a manifest, writes their summaries and then retires them.
    An interrupted run is completed by the next one, which must happen before any other job
    rewrites those partitions.
    """

    def __init__(self, lake: Lake):
        schema = {"day": DATE, "tower_id": STRING, **_TOTALS}
        partition = DatePartition("publish_date", "day")
        self.events = lake["gold_events"]
        self.summaries = Table(
            lake.spark, f"{lake.root}/gold_summaries", schema, partition
        )
        self._expiring = Table(
            lake.spark, f"{lake.root}/expiring", _EXPIRY_MANIFEST_SCHEMA
        )

    def expire(self, retention_days: int = 7) -> None:
        """Expire all but the ``retention_days`` calendar days ending on the latest publish date."""
        if retention_days < 1:
            raise ValueError("at least one date must be kept")
        version = self.events.version()
        load = version.next_load(_WRITER)
        if not self._expiring.version().has(load):
            dates = {
                name: date.fromisoformat(parse_partition_date(name))
                for name in version.folders
            }
            latest = max(dates.values(), default=None)
            expired = [
                name
                for name, day in dates.items()
                if latest - day >= timedelta(retention_days)
            ]
            if not expired:
                return
            manifest = from_records(
                self.events.spark,
                [{"folder": name} for name in expired],
                _EXPIRY_MANIFEST_SCHEMA,
            )
            self._expiring.replace(self._expiring.folders(), manifest, load)

        folders = self._expiring_folders()
        summaries = _aggregate_totals(
            self.events.scan(folders), *named_columns(day="publish_date"), "tower_id"
        )
        merge(self.summaries, summaries, rollup_sum_exprs(*_TOTALS), load)
        self.events.commit([], folders, load)

    def scorecard(self) -> DataFrame:
        """Return per-tower KPIs over retained and expired events, with the count of each."""
        summaries_version = self.summaries.version()
        events_version = self.events.version()
        was_interrupted = summaries_version.has(events_version.next_load(_WRITER))
        summarised = set(self._expiring_folders() if was_interrupted else ())
        retained = self.events.scan(
            [name for name in events_version.folders if name not in summarised]
        )
        partial_totals = _aggregate_totals(retained, "tower_id").unionByName(
            self.summaries.scan(summaries_version.folders), allowMissingColumns=True
        )
        agg_exprs = named_columns(
            kept_count="sum(if(day IS NULL, event_count, 0))",
            expired_count="sum(if(day IS NULL, 0, event_count))",
            summary_days="count(day)",
            **rollup_sum_exprs(*KPI_SUM_COLUMNS),
            poor_share="sum(poor_count) / sum(event_count)",
        )
        return with_averages(partial_totals.groupBy("tower_id").agg(*agg_exprs)).drop(
            "event_count"
        )

    def _expiring_folders(self) -> list[str]:
        return [row.folder for row in self._expiring.read().collect()]


def _aggregate_totals(events: DataFrame, *keys: str | Column) -> DataFrame:
    return events.groupBy(*keys).agg(
        *named_columns(**kpi_sum_exprs(), poor_count=POOR_COUNT)
    )
