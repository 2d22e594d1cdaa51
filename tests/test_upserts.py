"""Tests that upserts limit shuffling and keep the latest version of each duplicated event ID."""

import random

import pytest

from mastwatch.maintenance.current_events import (
    current_events_table,
    get_latest_versions,
    upsert_events,
)
from mastwatch.operators.joins import BROADCAST_LIMIT_KEY
from mastwatch.session import materialize_as_parquet
from tests.builders import DAY, make_enriched_df, make_event_row
from tests.checks import finished_stages, group_records


def upsert_batch(table, events: list[dict]) -> None:
    upsert_events(
        table,
        get_latest_versions(
            materialize_as_parquet(make_enriched_df(table.spark, events)), "history"
        ),
    )


def test_events_with_unique_ids_are_shuffled_only_once(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    num_events = 300
    id_length = 4000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = current_events_table(session, str(tmp_path))
    for day in (0, 1):
        long_subscriber_ids = [
            rng.randbytes(id_length // 2).hex() for _ in range(num_events)
        ]
        with finished_stages(session) as stages:
            upsert_batch(
                table,
                [
                    make_event_row(day * DAY, subscriber_id=subscriber_id)
                    for subscriber_id in long_subscriber_ids
                ],
            )
        assert (
            0.5
            < sum(stage.shuffleWriteBytes() for stage in stages)
            / (num_events * id_length)
            < 1.3
        )
    assert table.read().count() == 2 * num_events


@pytest.mark.parametrize("bitmap_bytes", [0, 128, 2**20])
def test_upsert_keeps_latest_version_regardless_of_bitmap_saturation(
    spark, tmp_path, bitmap_bytes
):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(BROADCAST_LIMIT_KEY, str(bitmap_bytes))
    table = current_events_table(session, str(tmp_path))
    event_ids = [f"event-{rng.randrange(500) if n % 5 else 0}" for n in range(800)]
    events = [
        make_event_row(rng.randrange(4) * DAY, event_id=event_id)
        for event_id in event_ids
    ]
    upsert_batch(table, events[:400] + events[:20])
    upsert_batch(table, events[400:])
    version = table.version()
    upsert_batch(table, events[400:])
    expected = [
        (event_id, max((row["publish_ts"], row["message_id"]) for row in versions)[1])
        for (event_id,), versions in group_records(events, "event_id").items()
    ]
    assert sorted(table.read().select("event_id", "message_id").collect()) == sorted(
        expected
    )
    assert table.version() == version
