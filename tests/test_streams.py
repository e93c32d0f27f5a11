"""Streams against batch, across a stop and a restart from the checkpoint."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from mailflow.operators.campaigns import report_scan
from mailflow.operators.parse import parse_events
from mailflow.operators.shards import daily_today, rebuild_days
from mailflow.operators.verify import land_batches, verify_requests
from mailflow.plans.jobs import public_keys
from mailflow.plans.report import ReportRun
from mailflow.schemas import DAILY_SCHEMA, EVENT_SCHEMA, LANDING_SCHEMA
from mailflow.sources.daily import read_daily
from mailflow.sources.landing import read_landing
from mailflow.sources.requests import read_requests_table
from mailflow.streaming.events import dedup_stream, parse_stream, refresh_days_stream
from mailflow.streaming.ingest import ingest_stream
from mailflow.streaming.reports import campaign_summary_stream, read_revisions, record_revisions
from mailflow.streaming.sources import daily_stream, landing_stream, requests_stream
from tests.rows import assert_same_rows

NOW = dt.datetime(2026, 12, 31, 8, 0, tzinfo=dt.timezone.utc)
SUMMARY_NOW = dt.datetime(2026, 12, 1, 8, 0, tzinfo=dt.timezone.utc)


def halves(df, key):
    return df.where(F.pmod(F.hash(key), F.lit(2)) == 0), df.where(F.pmod(F.hash(key), F.lit(2)) == 1)


def run_twice(first_part, second_part, src, start):
    """Land the first part, run the stream, land the rest, restart it from its checkpoint."""
    first_part.write.mode("append").parquet(src)
    for q in start():
        q.awaitTermination()
    second_part.write.mode("append").parquet(src)
    for q in start():
        q.awaitTermination()


def test_parse_stream_equals_batch_after_restart(spark, sf001, work):
    landing = read_landing(spark, f"{sf001}/mail_landing.parquet")
    a, b = halves(landing, "message_id")
    src = f"{work}/landing"
    run_twice(a, b, src, lambda: [parse_stream(landing_stream(spark, src), f"{work}/out", f"{work}/cp")])
    got = spark.read.schema(EVENT_SCHEMA).parquet(f"{work}/out").collect()
    assert_same_rows(got, parse_events(landing).collect())


def test_dedup_stream_keeps_each_id_once_within_horizon(spark, sf001, work):
    landing = read_landing(spark, f"{sf001}/mail_landing.parquet")
    src = f"{work}/landing"
    landing.write.parquet(src)
    dedup_stream(landing_stream(spark, src), f"{work}/out", f"{work}/cp").awaitTermination()
    out = spark.read.schema(EVENT_SCHEMA).parquet(f"{work}/out")
    parsed = parse_events(landing)
    assert out.where("sg_event_id IS NOT NULL").groupBy("sg_event_id").count().where("count > 1").count() == 0
    assert out.select("sg_event_id").distinct().count() == parsed.select("sg_event_id").distinct().count()


def test_refresh_stream_equals_rebuilt_shards(spark, sf001, work):
    landing = read_landing(spark, f"{sf001}/mail_landing.parquet")
    a, b = halves(landing, "message_id")
    src = f"{work}/landing"
    first = dt.date(2026, 12, 1)

    def start():
        table = spark.read.schema(LANDING_SCHEMA).parquet(src)
        return [refresh_days_stream(spark, landing_stream(spark, src, max_files=2), lambda: table, f"{work}/daily", f"{work}/cp", first, lambda: NOW)]

    run_twice(a, b, src, start)
    got = read_daily(spark, f"{work}/daily").collect()
    want = rebuild_days(landing, first, dt.date(2026, 12, 30)).unionByName(daily_today(landing, NOW))
    assert_same_rows(got, want.collect())


def test_summary_stream_equals_batch_after_restart(spark, sf001, work):
    daily = spark.read.schema(DAILY_SCHEMA).parquet(f"{sf001}/mail_events_daily.parquet")
    a, b = halves(daily, "sg_event_id")
    src = f"{work}/daily"
    run_twice(a, b, src, lambda: [campaign_summary_stream(spark, daily_stream(spark, src), f"{work}/out", f"{work}/cp", SUMMARY_NOW)])
    got = spark.read.parquet(f"{work}/out").collect()
    assert_same_rows(got, ReportRun(report_scan(daily, SUMMARY_NOW)).summary.collect())


def test_ingest_stream_writes_each_request_once(spark, sf001, work):
    requests = read_requests_table(spark, f"{sf001}/webhook_requests.parquet")
    keys = public_keys(spark, sf001)
    a, b = halves(requests, "request_id")
    src = f"{work}/requests"
    run_twice(a, b, src, lambda: [ingest_stream(requests_stream(spark, src), keys, f"{work}/landing", f"{work}/quarantine", f"{work}/cp")])
    landed = spark.read.schema(LANDING_SCHEMA).parquet(f"{work}/landing")
    assert landed.groupBy("message_id").count().where("count > 1").count() == 0
    want = land_batches(verify_requests(requests, keys))
    assert_same_rows(landed.select("message_id", "data", "ingest_date").collect(), want.select("message_id", "data", "ingest_date").collect())
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.count() + landed.count() == requests.count()


def _daily_rows(spark, events):
    """Daily rows from (id, name, kind, address, event time, arrival time); made up for the test."""
    rows = [
        Row(sg_event_id=f"ev{i}", sg_message_id=f"m{i}", timestamp=ts, event=kind, email=email, useragent=None,
            url=None, reason=None, status=None, attempt=None, category=None, marketing_campaign_id=cid,
            marketing_campaign_name=name, marketing_campaign_version=None, marketing_campaign_split_id=None,
            sg_user_id=None, publish_time=arrived, pt=None, event_date=ts.date())
        for i, (cid, name, kind, email, ts, arrived) in enumerate(events)
    ]
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_summary_stream_records_moved_issue_dates(spark, work):
    def t(day, hour=3):
        return dt.datetime(2026, 11, day, hour)

    arrivals = [
        [(1, "A", "processed", "a", t(10), t(10)), (None, "N", "processed", "a", t(12), t(12)),
         (3, "C", "processed", "a", t(14), t(14))],
        # a processed event of A from the 9th arrives late; N gets one from the 11th;
        # a redelivered copy of C's changes nothing; B is new
        [(1, "A", "processed", "b", t(9), t(15)), (None, "N", "processed", "b", t(11), t(15)),
         (3, "C", "processed", "a", t(14), t(15)), (2, "B", "processed", "a", t(15), t(15))],
        [(1, "A", "open", "a", t(16), t(16)), (2, "B", "processed", "b", t(16), t(16))],
        [(2, "B", "processed", "c", t(14), t(20))],
    ]
    src, live = f"{work}/daily", f"{work}/live"
    for part in arrivals:
        _daily_rows(spark, part).write.mode("append").parquet(src)
        campaign_summary_stream(
            spark, daily_stream(spark, src), f"{live}/summary", f"{live}/cp", SUMMARY_NOW, revisions=f"{live}/rev"
        ).awaitTermination()
    got = read_revisions(spark, f"{live}/rev").collect()

    # Brute force: batch summaries over each arrival prefix, compared pairwise.
    want, before = [], None
    for n in range(1, len(arrivals) + 1):
        rows = [e for part in arrivals[:n] for e in part]
        summary = ReportRun(report_scan(_daily_rows(spark, rows), SUMMARY_NOW)).summary.collect()
        now = {(r.marketing_campaign_id, r.marketing_campaign_name): r.issue_date for r in summary}
        if before is not None:
            want += [(*k, before[k], d, n - 1) for k, d in now.items() if k in before and before[k] != d]
        before = now
    assert_same_rows(got, want)
    assert {(r.marketing_campaign_name, r.batch_id) for r in got} == {("A", 1), ("N", 1), ("B", 3)}


def test_replayed_batch_writes_the_same_revisions(spark, work):
    """Issue dates per batch are made up for the test; batch 1 runs twice, as after a failure."""
    d = dt.date
    schema = "marketing_campaign_id long, marketing_campaign_name string, issue_date date"
    batches = [
        [(1, "A", d(2026, 11, 10)), (None, "N", None)],
        [(1, "A", d(2026, 11, 9)), (None, "N", d(2026, 11, 12)), (2, "B", d(2026, 11, 15))],
        [(1, "A", d(2026, 11, 9)), (None, "N", d(2026, 11, 12)), (2, "B", d(2026, 11, 15))],
    ]
    rev = f"{work}/rev"
    assert read_revisions(spark, rev).count() == 0
    for batch_id in (0, 1, 1, 2):
        record_revisions(spark, spark.createDataFrame(batches[batch_id], schema), rev, batch_id)
    got = read_revisions(spark, rev).collect()
    assert_same_rows(got, [(1, "A", d(2026, 11, 10), d(2026, 11, 9), 1), (None, "N", None, d(2026, 11, 12), 1)])
