"""A Gold table with one row per ``event_id``: the event's latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.operators.joins import LookupTable, DuplicateKeyFilter
from mastwatch.operators.ordering import top_n
from mastwatch.schemas import GOLD_EVENTS, LONG, STRING, TIMESTAMP
from mastwatch.session import checkpoint_df
from mastwatch.sinks.lake import BY_PUBLISH_DATE
from mastwatch.sinks.table import Table

CURRENT_EVENTS_SCHEMA = {
    **GOLD_EVENTS,
    "publish_ts": TIMESTAMP,
    "origin": STRING,
    "message_id": LONG,
    "delivery_id": LONG,
}

# The highest key is the latest version. On equal publish times, a bus delivery takes precedence
# over stored history.
_VERSION_KEY = "struct(publish_ts, delivery_id IS NOT NULL AS is_delivery, message_id, delivery_id)"


def current_events_table(spark: SparkSession, path: str) -> Table:
    """Return the table, partitioned by the publish date of each event's latest version."""
    return Table(spark, path, CURRENT_EVENTS_SCHEMA, BY_PUBLISH_DATE)


def get_latest_versions(events: DataFrame, origin: str) -> DataFrame:
    """Return the latest version of each ``event_id``, in the table's schema.

    Only events whose ID may be duplicated are shuffled and ranked. The input is read several times,
    so materialise it first if it is expensive to compute.
    """
    if "delivery_id" not in events.columns:
        events = events.select("*", *named_columns(delivery_id="bigint(NULL)"))
    versions = events.withColumn("origin", F.lit(origin)).select(*CURRENT_EVENTS_SCHEMA)
    unique, possible_duplicates = DuplicateKeyFilter(versions, "event_id").split(
        versions
    )
    latest = top_n(
        possible_duplicates, ["event_id"], [F.expr(_VERSION_KEY).desc()], 1
    ).drop("place")
    return unique.unionByName(latest)


def upsert_events(table: Table, source: DataFrame) -> None:
    """Upsert the output of :func:`get_latest_versions`: insert new IDs and replace older versions.

    Versions are compared only for IDs that may be on both sides, and only partitions with a
    superseded row are rewritten. Upserting the same rows again writes nothing. ``source`` is read
    several times.
    """
    folders = table.folders()
    if not folders:
        table.append(table.gathered(source))
        return

    target = table.scan(folders)
    key_filter = DuplicateKeyFilter(
        target.select("event_id").union(source.select("event_id")), "event_id"
    )
    inserts, source_candidates = key_filter.split(source)
    _, target_candidates = key_filter.split(target)
    target_versions = target_candidates.select(
        "event_id", "publish_date", *named_columns(stored=_VERSION_KEY)
    )
    upsert_keys = checkpoint_df(
        source_candidates.select("event_id", *named_columns(offered=_VERSION_KEY))
        .join(target_versions, "event_id", "left")
        .filter("stored IS NULL OR offered > stored")
        .select("event_id", "publish_date")
    )
    if upsert_keys.isEmpty() and inserts.isEmpty():
        return
    superseded = upsert_keys.filter("publish_date IS NOT NULL")
    affected_folders = table.folders_for(superseded)
    unmatched, possible_matches = key_filter.split(
        table.scan(affected_folders).select(*CURRENT_EVENTS_SCHEMA)
    )
    unchanged = LookupTable(superseded.select("event_id"), ["event_id"]).attach(
        possible_matches, "left_anti"
    )
    retained = unmatched.unionByName(unchanged)
    upserts = inserts.unionByName(
        source_candidates.join(upsert_keys, "event_id", "left_semi")
    )
    table.replace(affected_folders, table.gathered(retained.unionByName(upserts)))
