"""Campaign reports on small made-up daily tables with hand-derived results."""

import datetime as dt

import pytest
from pyspark.sql import Row

from mailflow.config import ReportConfig, report_window, shard_date
from mailflow.operators.campaigns import report_scan
from mailflow.operators.engagement import click_ranking, event_detail
from mailflow.plans.report import ReportRun
from mailflow.schemas import DAILY_SCHEMA

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 1, 12, 3, 0, tzinfo=UTC)


def J(day, h=0, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s)


def daily(spark, events):
    """Daily rows from (campaign id, kind, address, UTC time, url[, name]); made up for the test."""
    names = {1: "A", 2: "B"}
    rows = []
    for i, e in enumerate(events):
        cid, kind, email, ts, url = e[:5]
        name = e[5] if len(e) > 5 else names.get(cid)
        rows.append(Row(
            sg_event_id=f"ev{i}", sg_message_id=f"m{i}", timestamp=ts, event=kind, email=email,
            useragent=None, url=url, reason=None, status=None, attempt=None, category=None,
            marketing_campaign_id=cid, marketing_campaign_name=name, marketing_campaign_version=None,
            marketing_campaign_split_id=None, sg_user_id=None, publish_time=ts, pt=None, event_date=ts.date(),
        ))
    return spark.createDataFrame(rows, DAILY_SCHEMA)


WORKED = [
    (1, "processed", "a", J(1, 1), None),
    (1, "processed", "b", J(1, 1), None),
    (1, "delivered", "a", J(1, 1, 1), None),
    (1, "delivered", "b", J(2, 1), None),
    (1, "bounce", "c", J(1, 15), None),
    (1, "open", "a", J(1, 2), None),
    (1, "open", "a", J(2, 2), None),
    (1, "open", "b", J(8, 14, 59, 59), None),
    (1, "open", "c", J(8, 15), None),
    (1, "click", "a", J(1, 3), "/p?a=1"),
    (1, "click", "b", J(1, 4), "/p?b=2?c"),
    (1, "click", "a", J(3, 3), "/p"),
    (1, "click", "a", J(3, 4), None),
    (2, "processed", "a", J(10, 1), None),
    (2, "dropped", "a", J(10, 1), None),
]


def D(day):
    return dt.date(2024, 1, day)


@pytest.fixture()
def worked(spark):
    return ReportRun(report_scan(daily(spark, WORKED), NOW))


def test_cutoff_is_the_utc_day_before_tokyo_midnight():
    assert shard_date(dt.datetime(2024, 1, 11, 14, 59, 59, tzinfo=UTC), 0) == D(10)
    assert shard_date(dt.datetime(2024, 1, 11, 15, 0, 0, tzinfo=UTC), 0) == D(11)
    assert report_window(dt.datetime(2026, 12, 1, 8, tzinfo=UTC)) == (dt.date(2025, 12, 29), dt.date(2026, 11, 30))
    utc = ReportConfig(time_zone="UTC", period_days=14)
    assert report_window(dt.datetime(2026, 12, 1, 8, tzinfo=UTC), utc) == (dt.date(2025, 12, 30), dt.date(2026, 12, 1))


def test_worked_summary(worked):
    rows = [tuple(r) for r in worked.summary.orderBy("marketing_campaign_id").collect()]
    assert rows == [
        (D(1), D(8), 7, D(8), 1, "A", 2, 2, 0, 0, 0, 2, 3, 4, 2, 2),
        (D(10), D(11), 1, D(17), 2, "B", 1, 0, 0, 1, 0, None, None, None, None, None),
    ]


def test_worked_ranking(worked):
    rows = [(r.url_path, r.url_query, r["count"], r.uu) for r in click_ranking(worked.base, worked.labels).collect()]
    assert sorted(rows, key=lambda r: -r[2]) == [("/p", "b=2", 3, 2), (None, None, 1, 1)]


def test_worked_detail(worked):
    from mailflow.operators.engagement import detail_order

    rows = event_detail(worked.base, worked.labels).orderBy(*detail_order()).collect()
    got = [(r.event, r.url_path, r.url_query, r.date.day, r.days, r["count"], r.uu, r.total_count, r.total_uu) for r in rows]
    assert got == [
        ("open", "", "", 1, 0, 1, 1, 1, 1),
        ("open", "", "", 2, 1, 1, 1, 2, 1),
        ("open", "", "", 8, 7, 1, 1, 3, 2),
        ("click_detail", None, None, 3, 2, 1, 1, 1, 1),
        ("click_detail", "/p", "a=1", 1, 0, 2, 2, 2, 2),
        ("click_detail", "/p", None, 3, 2, 1, 1, 3, 2),
        ("click", "", "", 1, 0, 2, 2, 2, 2),
        ("click", "", "", 3, 2, 2, 1, 4, 2),
    ]


def test_session_time_zone_does_not_change_results(spark, worked):
    before = worked.summary.collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = ReportRun(report_scan(daily(spark, WORKED), NOW)).summary.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, after)) == sorted(map(tuple, before))


def test_received_can_be_negative(spark):
    run = ReportRun(report_scan(daily(spark, [
        (1, "processed", "a", J(5, 1), None),
        (1, "delivered", "a", J(5, 2), None),
        (1, "dropped", "b", J(5, 2), None),
        (1, "dropped", "c", J(5, 3), None),
    ]), NOW))
    assert run.summary.first()["received"] == -1


def test_two_names_double_counts_but_not_recipients(spark):
    run = ReportRun(report_scan(daily(spark, [
        (1, "processed", "a", J(5, 1), None, "A"),
        (1, "processed", "a", J(5, 1), None, "[TEST] A"),
        (1, "open", "a", J(5, 2), None, None),
    ]), NOW))
    rows = run.summary.collect()
    assert len(rows) == 2
    assert {(r.open_count, r.open_uu) for r in rows} == {(2, 1)}


def test_late_first_processed_gives_minus_one_day(spark):
    run = ReportRun(report_scan(daily(spark, [(1, "processed", "a", J(11, 16), None)]), NOW))
    row = run.summary.first()
    assert (row.issue_date, row.target_last_date, row.days) == (D(12), D(11), -1)


def test_open_before_issue_counts_and_null_address_counts_once(spark):
    run = ReportRun(report_scan(daily(spark, [
        (1, "processed", "a", J(5, 1), None),
        (1, "open", "a", J(3, 1), None),
        (1, "open", None, J(5, 2), None),
    ]), NOW))
    ages = sorted(r.days for r in run.pairs.collect())
    assert ages == [-2, 0]
    row = run.summary.first()
    assert (row.open_count, row.open_uu) == (2, 1)


def test_lookback_reads_shard_336_days_back_only(spark):
    first, cutoff = report_window(NOW)
    inside = dt.datetime.combine(first, dt.time(12))
    outside = inside - dt.timedelta(days=1)
    scan = report_scan(daily(spark, [(1, "processed", "a", inside, None), (1, "processed", "b", outside, None)]), NOW)
    assert [r.email for r in scan.collect()] == ["a"]
    assert (cutoff - first).days == 336


def test_series_laws(spark, sf001):
    from mailflow.plans import jobs

    rows = jobs.daily_engagement(spark, sf001).collect()
    assert rows
    by_group = {}
    for r in rows:
        assert r.uu <= r["count"]
        assert r.total_uu <= r.total_count
        by_group.setdefault((r.marketing_campaign_id, r.event), []).append(r)
    for group in by_group.values():
        group.sort(key=lambda r: r.date)
        for a, b in zip(group, group[1:]):
            assert b.total_count >= a.total_count and b.total_uu >= a.total_uu


def test_approximate_reach_is_close(spark, sf001):
    from mailflow.plans import jobs

    exact = {(r.marketing_campaign_id, r.marketing_campaign_name): r for r in jobs.engagement_totals_report(spark, sf001).collect()}
    approx = jobs.approx_campaign_reach(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.marketing_campaign_id, r.marketing_campaign_name)]
        for a, x in ((r.open_uu_approx, e.open_uu), (r.click_uu_approx, e.click_uu)):
            if x is None:
                assert a is None
            else:
                assert abs(a - x) <= 0.05 * x


def test_approximate_series_is_close(spark, sf001):
    from mailflow.plans import jobs

    exact = {(r.marketing_campaign_id, r.event, r.date, r.days): r for r in jobs.daily_engagement(spark, sf001).collect()}
    approx = jobs.approx_daily_engagement(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.marketing_campaign_id, r.event, r.date, r.days)]
        assert (r["count"], r.total_count) == (e["count"], e.total_count)
        assert abs(r.uu_approx - e.uu) <= 0.05 * e.uu
        assert abs(r.total_uu_approx - e.total_uu) <= 0.05 * e.total_uu


def test_backfill_equals_each_runs_own_summary(spark, sf001):
    from mailflow.plans import jobs

    first, last = dt.date(2026, 9, 20), dt.date(2026, 11, 30)
    backfill = jobs.campaign_summary_backfill(spark, sf001, first=first, last=last)
    for day in (first, dt.date(2026, 10, 31), last):
        now = dt.datetime(day.year, day.month, day.day, 8, tzinfo=UTC)
        own = jobs.campaign_summary_report(spark, sf001, now=now).collect()
        runs = backfill.where(backfill.run_date == day).drop("run_date").collect()
        assert own and sorted(map(tuple, runs), key=str) == sorted(map(tuple, own), key=str)
