"""Bursts and silences of message sources, from a stream with a restart in between."""

from __future__ import annotations

import datetime as dt

from cohortkit import schemas
from cohortkit.sources import VersionedTable
from cohortkit.streaming import feed
from cohortkit.streaming import jobs as J

T0 = dt.datetime(2014, 1, 1, 0, 10)


def test_bursts_and_silences_follow_the_feed(spark, scratch):
    def message(source: str, minutes: float) -> tuple:
        return (1, "p", "HGB", 0, "6.0", T0 + dt.timedelta(minutes=minutes), source)

    waves = [
        # Exactly 30 minutes apart is one burst; "b" is silent while "a" still sends.
        [message("a", m) for m in (0, 30, 30, 61, 240)] + [message("b", 5)],
        [message("a", 420), message("b", 300), message("a", 421), message("c", 421), message("b", 240.5)],
    ]
    table = feed.activity_table(spark, f"{scratch}/activity")
    alerts = VersionedTable(spark, f"{scratch}/alerts")

    def at(minutes: float | None) -> dt.datetime | None:
        return None if minutes is None else T0 + dt.timedelta(minutes=minutes)

    seen = []
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schemas.LAB_FEED).coalesce(1).write.parquet(f"{scratch}/in/wave-{i}")
        stream = feed.activity_stream(J.file_stream(spark, f"{scratch}/in/wave-*", schemas.LAB_FEED, 1))
        query = J.run_into(stream, table, f"{scratch}/checkpoint", then=lambda activity: alerts.publish(feed.silences(activity)))
        query.awaitTermination()
        seen.append(sorted(map(tuple, alerts.read().collect())))
    # 61 to 240 minutes is one minute short of three hours, and 240 to 420 is exactly that.
    assert seen == [[("b", at(5), None)], [("b", at(5), at(240.5))]]
    got = sorted(map(tuple, feed.bursts(table.read()).collect()))
    assert got == [
        ("a", at(0), at(30), 3),
        ("a", at(61), at(61), 1),
        ("a", at(240), at(240), 1),
        ("a", at(420), at(421), 2),
        ("b", at(5), at(5), 1),
        ("b", at(240.5), at(240.5), 1),
        ("b", at(300), at(300), 1),
        ("c", at(421), at(421), 1),
    ]
