"""The daily run, repeated and over altered requests, and the live delivery figures."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mailflow.config import SignatureHeaders
from mailflow.functions.json import PAYLOAD_KEYS
from mailflow.operators.verify import verify_requests
from mailflow.plans import jobs
from mailflow.schemas import DELIVERY_KINDS
from mailflow.sources.daily import write_daily
from mailflow.streaming.monitor import monitor_deliveries, read_monitor
from mailflow.streaming.sources import landing_stream
from tests.rows import assert_same_rows
from tests.test_parse import python_parse
from tests.test_plans import formatted, whole_plan


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_second_run_changes_nothing_and_other_shards_keep_their_files(spark, sf0001, work):
    for name in ("webhook_keys", "webhook_requests", "mail_landing"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{work}/{name}.parquet")
    daily = f"{work}/mail_events_daily.parquet"
    write_daily(jobs.daily_of(spark, sf0001), daily)
    before = files(daily)
    paths = {"landing_path": f"{work}/landed", "daily_path": daily, "quarantine_path": f"{work}/quarantine"}
    first = jobs.morning_run(spark, work, **paths).collect()
    landed = spark.read.parquet(f"{work}/landed").count()
    after = files(daily)
    assert before.items() <= after.items()
    assert {p.split("event_date=")[1][:7] for p in after.keys() - before.keys()} == {"2026-12"}
    assert jobs.morning_run(spark, work, **paths).collect() == first
    assert spark.read.parquet(f"{work}/landed").count() == landed > 0
    assert spark.read.parquet(f"{work}/quarantine").count() + landed == jobs.requests_of(spark, work).count()
    assert jobs.morning_run(spark, sf0001).collect() == first


def test_rejected_and_repeated_requests_change_nothing(spark, sf0001, work):
    for name in ("webhook_keys", "mail_landing", "mail_events_daily"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{work}/{name}.parquet")
    verified = verify_requests(jobs.requests_of(spark, sf0001), jobs.public_keys(spark, sf0001))
    accepted = verified.where("verdict = 'accepted'").select("request_id", "received_at", "headers", "raw_body")
    again = accepted.withColumn("request_id", F.concat("request_id", F.lit("-again"))).withColumn("received_at", F.expr("received_at + INTERVAL 5 MINUTES"))
    accepted.unionByName(again.where("received_at < '2027-01-01 08:00:00'")).write.parquet(f"{work}/webhook_requests.parquet")
    assert jobs.morning_run(spark, work).collect() == jobs.morning_run(spark, sf0001).collect()


def test_header_names_can_be_set(spark, sf0001):
    requests, keys = jobs.requests_of(spark, sf0001), jobs.public_keys(spark, sf0001)
    renamed = F.transform("headers", lambda h: F.struct(F.regexp_replace(F.lower(h["name"]), "^x-event-webhook", "other").alias("name"), h["value"].alias("value")))
    names = SignatureHeaders("Other-Signature", "OTHER-timestamp")
    verdicts = verify_requests(requests.withColumn("headers", renamed), keys, names).select("request_id", "verdict")
    assert_same_rows(verdicts.collect(), verify_requests(requests, keys).select("request_id", "verdict").collect())
    assert verify_requests(requests.withColumn("headers", renamed), keys).where("verdict <> 'missing_field'").isEmpty()


def test_each_signature_is_checked_once(spark, sf0001):
    from mailflow.operators.verify import quarantine

    verified = verify_requests(jobs.requests_of(spark, sf0001), jobs.public_keys(spark, sf0001))
    assert formatted(quarantine(verified)).count(") ArrowEvalPython") == 1


@pytest.mark.parametrize("job, scans", [(jobs.campaign_summary_report, 1), (jobs.engagement_totals_report, 1), (jobs.event_detail_report, 2), (jobs.daily_engagement, 2)])
def test_reports_read_the_window_at_most_twice(spark, sf0001, monkeypatch, job, scans):
    assert whole_plan(monkeypatch, job, spark, sf0001).count("mail_events_daily.parquet") == scans


def test_live_figures_match_plain_counts_in_any_order(spark, sf0001, work):
    landing = jobs.landing_of(spark, sf0001)
    seen = defaultdict(lambda: {kind: set() for kind in DELIVERY_KINDS})
    at = {name: i for i, name in enumerate(PAYLOAD_KEYS)}
    for row in landing.collect():
        for e in python_parse(row):
            kind, time, event_id, email = (e[at[c]] for c in ("event", "timestamp", "sg_event_id", "email"))
            if kind in DELIVERY_KINDS and time and event_id is not None:
                domain = email.split("@")[1].strip(" ").lower() if email and "@" in email else None
                seen[time.replace(minute=0, second=0), domain][kind].add(event_id)
    want = []
    for key, ids in seen.items():
        n = {kind: len(ids[kind]) for kind in DELIVERY_KINDS}
        failed, ended = n["bounce"] + n["dropped"], n["bounce"] + n["dropped"] + n["delivered"]
        want.append((*key, *[n[k] for k in ("processed", "delivered", "deferred", "bounce", "dropped")], failed / ended if ended else None))
    late = F.col("publish_time") > F.lit(dt.datetime(2026, 12, 20))
    for order, parts in {"forth": (~late, late), "back": (late, ~late)}.items():
        source, output = f"{work}/{order}/landing", f"{work}/{order}/figures"
        for part in parts:  # stopped and started again in between
            landing.where(part).write.mode("append").parquet(source)
            monitor_deliveries(landing_stream(spark, source), output, f"{work}/{order}/checkpoint").awaitTermination()
        assert_same_rows(read_monitor(spark, output).collect(), want)
