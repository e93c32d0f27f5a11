"""Data checks against plain-Python counts over the sf0.01 tables."""

import collections
import datetime as dt
import json
from mailflow.operators.parse import parse_elements
from mailflow.plans import jobs
from mailflow.sources.landing import read_landing
from tests.rows import assert_same_rows
from tests.test_parse import INTEGER


def _landing(spark, sf001):
    return read_landing(spark, f"{sf001}/mail_landing.parquet")


def test_late_arrivals(spark, sf001):
    elements = parse_elements(_landing(spark, sf001)).collect()
    first = {}
    for e in elements:
        if e["sg_event_id"] is None or e["timestamp"] is None:
            continue
        k = (e["sg_event_id"], e["timestamp"].date())
        first[k] = min(first.get(k, e["publish_time"]), e["publish_time"])
    per_day = collections.defaultdict(lambda: [0, 0])
    for (_, day), pub in first.items():
        if dt.date(2026, 12, 1) <= day <= dt.date(2026, 12, 30):
            deadline = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(8))
            per_day[day][0 if pub <= deadline else 1] += 1
    want = [(d, a, b, b / (a + b)) for d, (a, b) in per_day.items()]
    assert_same_rows(jobs.late_arrivals(spark, sf001).collect(), want)


def test_redeliveries(spark, sf001):
    elements = parse_elements(_landing(spark, sf001)).collect()
    per_day = collections.defaultdict(list)
    for e in elements:
        if e["timestamp"] is not None:
            per_day[e["timestamp"].date()].append(e["sg_event_id"])
    want = []
    for d, ids in per_day.items():
        nulls = sum(1 for i in ids if i is None)
        distinct = len({i for i in ids if i is not None})
        want.append((d, len(ids), nulls, distinct, len(ids) - nulls - distinct))
    assert_same_rows(jobs.redeliveries(spark, sf001).collect(), want)


def _integer(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    return isinstance(v, str) and bool(INTEGER.match(v))


def test_merge_review_counts_rebuilt_ids(spark, sf001):
    review = {r.event_date: r for r in jobs.merge_review(spark, sf001).collect()}
    rebuilt = jobs.rebuild_daily_range(spark, sf001).collect()
    per_day = collections.Counter(r.event_date for r in rebuilt)
    assert {d: r.rebuilt_rows for d, r in review.items()} == dict(per_day)
    for d, r in review.items():
        assert r.kept_ids + r.new_ids == len({x.sg_event_id for x in rebuilt if x.event_date == d and x.sg_event_id})


def test_verdicts_by_day_add_up(spark, sf001):
    verdicts = jobs.request_verdicts(spark, sf001).collect()
    per_day = collections.Counter((v.received_at.date(), v.verdict) for v in verdicts)
    for r in jobs.request_verdicts_by_day(spark, sf001).collect():
        assert r.requests == r.accepted + r.missing_field + r.bad_signature
        assert r.accepted == per_day[(r.received_date, "accepted")]
        assert r.bad_signature == per_day[(r.received_date, "bad_signature")]
