"""Dedup and shard rebuilds, against a per-day reading in plain Python."""

import datetime as dt

from pyspark.sql import Row

from mailflow.config import RefreshConfig
from mailflow.operators.dedup import dedup_events
from mailflow.operators.parse import parse_elements
from mailflow.operators.shards import daily_lastday, daily_today, rebuild_days
from mailflow.plans import jobs
from mailflow.schemas import DAILY_COLUMNS, EVENT_COLUMNS, LANDING_SCHEMA
from mailflow.sources.daily import read_daily, replace_shards
from mailflow.sources.landing import read_landing
from tests.rows import assert_same_rows

NOW = dt.datetime(2026, 12, 31, 8, 0)


def python_shard(elements, day, ingest_days, deadline=None):
    """Shard ``day`` from parsed elements: scan, earliest copy per id, then the date filter."""
    scan = [
        e
        for e in elements
        if (e["ingest_date"] is None or e["ingest_date"] in ingest_days)
        and (deadline is None or e["publish_time"] <= deadline)
    ]
    best = {}
    for e in scan:
        k = e["sg_event_id"]
        rank = (e["publish_time"], e["message_id"], e["element_pos"])
        if k not in best or rank < best[k][0]:
            best[k] = (rank, e)
    return [
        tuple(e[c] for c in EVENT_COLUMNS) + (day,)
        for _, e in best.values()
        if e["timestamp"] is not None and e["timestamp"].date() == day
    ]


def _elements(spark, sf001):
    landing = read_landing(spark, f"{sf001}/mail_landing.parquet")
    return landing, parse_elements(landing).collect()


def test_today_and_lastday_shards(spark, sf001):
    landing, elements = _elements(spark, sf001)
    today, yesterday = NOW.date(), NOW.date() - dt.timedelta(days=1)
    assert_same_rows(daily_today(landing, NOW).collect(), python_shard(elements, today, {today}))
    assert_same_rows(
        daily_lastday(landing, NOW).collect(), python_shard(elements, yesterday, {yesterday, today})
    )


def test_rebuild_days_equals_each_days_own_run(spark, sf001):
    landing, elements = _elements(spark, sf001)
    first, last = dt.date(2026, 12, 1), dt.date(2026, 12, 30)
    want = []
    d = first
    while d <= last:
        deadline = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(8, 0))
        want += python_shard(elements, d, {d, d + dt.timedelta(days=1)}, deadline)
        d += dt.timedelta(days=1)
    got = rebuild_days(landing, first, last, RefreshConfig()).collect()
    assert len(got) > 1000
    assert_same_rows(got, want)


def _landing(spark, events):
    # Made-up events for the test: (id, event time, publish time, ingest day, message id).
    rows = []
    for sg_id, ts, pub, day, mid in events:
        body = ('[{"sg_event_id":%s,"timestamp":%d,"event":"open"}]' % (
            "null" if sg_id is None else f'"{sg_id}"', int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
        )).encode()
        rows.append(Row(subscription_name="s", data=bytearray(body), message_id=mid, publish_time=pub,
                        attributes=None, ingest_date=day))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_dedup_rules(spark):
    t = dt.datetime(2026, 12, 5, 10, 0)
    landing = _landing(spark, [
        ("a", t, t + dt.timedelta(hours=2), t.date(), "20"),
        ("a", t + dt.timedelta(minutes=1), t + dt.timedelta(hours=1), t.date(), "30"),
        ("b", t, t, t.date(), "20"),
        ("b", t + dt.timedelta(minutes=5), t, t.date(), "10"),
        (None, t, t, t.date(), "1"),
        (None, t, t, t.date(), "2"),
    ])
    rows = {r["sg_event_id"]: r for r in dedup_events(parse_elements(landing)).collect()}
    assert len(rows) == 3
    assert rows["a"]["timestamp"] == t + dt.timedelta(minutes=1)
    assert rows["b"]["timestamp"] == t + dt.timedelta(minutes=5)
    assert rows[None]["publish_time"] == t


def test_redelivery_changes_nothing(spark, sf001):
    landing = read_landing(spark, f"{sf001}/mail_landing.parquet")
    from pyspark.sql import functions as F
    again = landing.withColumn("publish_time", F.col("publish_time") + F.expr("INTERVAL 1 HOUR")).withColumn(
        "message_id", F.concat(F.lit("9"), F.col("message_id"))
    )
    once = dedup_events(parse_elements(landing)).collect()
    twice = dedup_events(parse_elements(landing.unionByName(again))).collect()
    assert_same_rows(twice, once)


def test_deadline_decides_the_shard(spark):
    d = dt.date(2026, 12, 10)
    ts = dt.datetime(2026, 12, 10, 23, 0)
    landing = _landing(spark, [
        ("on-time", ts, dt.datetime(2026, 12, 11, 7, 0), dt.date(2026, 12, 11), "1"),
        ("late", ts, dt.datetime(2026, 12, 11, 9, 0), dt.date(2026, 12, 11), "2"),
    ])
    got = [r["sg_event_id"] for r in rebuild_days(landing, d, dt.date(2026, 12, 11)).collect()]
    assert got == ["on-time"]


def test_replace_shards_clears_empty_days_and_keeps_others(spark, work):
    d1, d2, d3 = dt.date(2026, 12, 1), dt.date(2026, 12, 2), dt.date(2026, 12, 3)
    t = dt.datetime(2026, 12, 1, 10, 0)
    landing = _landing(spark, [
        ("x", t, t, d1, "1"),
        ("y", t + dt.timedelta(days=1), t + dt.timedelta(days=1), d2, "2"),
        ("z", t + dt.timedelta(days=2), t + dt.timedelta(days=2), d3, "3"),
    ])
    path = f"{work}/daily"
    replace_shards(spark, rebuild_days(landing, d1, d3), path, [d1, d2, d3])
    assert read_daily(spark, path).count() == 3
    only_d1 = landing.where("message_id = '1'")
    empty = replace_shards(spark, rebuild_days(only_d1, d2, d2), path, [d2])
    assert empty == [d2]
    days = sorted(r["event_date"] for r in read_daily(spark, path).collect())
    assert days == [d1, d3]
    before = read_daily(spark, path).collect()
    replace_shards(spark, rebuild_days(landing, d1, d1), path, [d1])
    assert_same_rows(read_daily(spark, path).collect(), before)


def test_merge_keeps_other_shards(spark, sf001):
    merged = jobs.merge_landing_into_daily(spark, sf001)
    daily = spark.read.parquet(f"{sf001}/mail_events_daily.parquet")
    outside = daily.where("event_date < DATE'2026-12-01' OR event_date > DATE'2026-12-30'")
    got = merged.where("event_date < DATE'2026-12-01' OR event_date > DATE'2026-12-30'")
    assert_same_rows(got.select(*DAILY_COLUMNS).collect(), outside.select(*DAILY_COLUMNS).collect())
    rebuilt = jobs.rebuild_daily_range(spark, sf001)
    inside = merged.where("event_date BETWEEN DATE'2026-12-01' AND DATE'2026-12-30'")
    assert_same_rows(inside.collect(), rebuilt.collect())
