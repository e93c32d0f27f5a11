"""Reports on random small daily tables against a direct Python reading of their definitions."""

import collections
import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from mailflow.config import report_window
from mailflow.operators.campaigns import report_scan
from mailflow.operators.engagement import kind_series, link_series
from mailflow.plans.report import ReportRun
from mailflow.schemas import DAILY_SCHEMA
from tests.rows import assert_same_rows

NOW = dt.datetime(2024, 1, 12, 3, 0, tzinfo=dt.timezone.utc)
TOKYO = ZoneInfo("Asia/Tokyo")
KINDS = ["processed", "delivered", "deferred", "dropped", "bounce", "open", "click"]

# Made-up events: campaign id, name, kind, address, minutes after 2023-12-28, URL.
event = st.tuples(
    st.sampled_from([1, 2, None]),
    st.sampled_from(["A", "B", "A ", None]),
    st.sampled_from(KINDS),
    st.sampled_from(["a", "b", "A", None]),
    st.integers(min_value=0, max_value=60 * 24 * 16),
    st.sampled_from([None, "/p", "/p?x=1", "/q?y?z", "/p?"]),
)


def to_rows(events):
    start = dt.datetime(2023, 12, 28)
    rows = []
    for i, (cid, name, kind, email, minutes, url) in enumerate(events):
        ts = start + dt.timedelta(minutes=minutes)
        rows.append(Row(
            sg_event_id=f"e{i}", sg_message_id="m", timestamp=ts, event=kind, email=email, useragent=None,
            url=url, reason=None, status=None, attempt=None, category=None, marketing_campaign_id=cid,
            marketing_campaign_name=name, marketing_campaign_version=None, marketing_campaign_split_id=None,
            sg_user_id=None, publish_time=ts, pt=None, event_date=ts.date(),
        ))
    return rows


def python_reports(rows):
    first, cutoff = report_window(NOW)
    scan = []
    for r in rows:
        if first <= r.event_date <= cutoff:
            local = r.timestamp.replace(tzinfo=dt.timezone.utc).astimezone(TOKYO).date()
            scan.append((r, local))
    kinds = {}
    for r, d in scan:
        if r.marketing_campaign_name is None:
            continue
        k = (r.marketing_campaign_id, r.marketing_campaign_name, r.event)
        fd, n = kinds.get(k, (d, 0))
        kinds[k] = (min(fd, d), n + 1)
    campaigns = []
    for (cid, name, kind), (issue, n) in kinds.items():
        if kind != "processed":
            continue

        def raw(k):
            v = kinds.get((cid, name, k))
            return v[1] if v and v[0] == issue else None

        received = None if raw("delivered") is None else raw("delivered") - (raw("dropped") or 0)
        campaigns.append((cid, name, issue, n, [raw(k) or 0 for k in ("delivered", "deferred", "dropped", "bounce")], received))
    pairs = []
    for r, d in scan:
        if r.event in ("open", "click") and r.marketing_campaign_id is not None:
            for cid, name, issue, *_ in campaigns:
                if cid == r.marketing_campaign_id and (d - issue).days <= 7:
                    url = r.url
                    path = None if url is None else url.split("?")[0]
                    query = None if url is None or "?" not in url else url.split("?")[1]
                    pairs.append((cid, r.event, d, (d - issue).days, r.email, path, query))
    totals = collections.defaultdict(list)
    for p in pairs:
        totals[(p[0], p[1])].append(p)
    summary = []
    for cid, name, issue, n, counts, received in campaigns:
        period = issue + dt.timedelta(days=7)
        last = min(cutoff, period)
        figures = []
        for kind in ("open", "click"):
            ps = totals.get((cid, kind))
            figures.append((len(ps), len({p[4] for p in ps if p[4] is not None})) if ps else (None, None))
        summary.append((issue, last, (last - issue).days, period, cid, name, n, *counts, received,
                        figures[0][0], figures[1][0], figures[0][1], figures[1][1]))
    series = []
    for (cid, kind, d, days) in {(p[0], p[1], p[2], p[3]) for p in pairs}:
        day = [p for p in pairs if (p[0], p[1], p[2], p[3]) == (cid, kind, d, days)]
        upto = [p for p in pairs if (p[0], p[1]) == (cid, kind) and p[2] <= d]
        series.append((cid, kind, "", "", d, days, len(day), len({p[4] for p in day} - {None}),
                       len(upto), len({p[4] for p in upto} - {None})))
    links = []
    clicks = [p for p in pairs if p[1] == "click"]
    for (cid, path, d, days) in {(p[0], p[5], p[2], p[3]) for p in clicks}:
        day = [p for p in clicks if (p[0], p[5], p[2], p[3]) == (cid, path, d, days)]
        upto = [p for p in clicks if p[0] == cid and p[5] == path and p[2] <= d]
        queries = [p[6] for p in day if p[6] is not None]
        links.append((cid, "click_detail", path, min(queries) if queries else None, d, days, len(day),
                      len({p[4] for p in day} - {None}), len(upto), len({p[4] for p in upto} - {None})))
    return summary, series, links


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40))
def test_reports_match_their_definitions(spark, events):
    rows = to_rows(events)
    summary, series, links = python_reports(rows)
    assume(summary)
    run = ReportRun(report_scan(spark.createDataFrame(rows, DAILY_SCHEMA), NOW))
    assert_same_rows(run.summary.collect(), summary)
    assert_same_rows(kind_series(run.base).drop("cutoff").collect(), series)
    assert_same_rows(link_series(run.base).drop("cutoff").collect(), links)
