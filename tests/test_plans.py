"""Plan shapes: pruning, join strategies and where Python runs."""

import datetime as dt

import pytest

from mailflow.operators.shards import rebuild_days
from mailflow.plans import jobs, report


def formatted(df) -> str:
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def whole_plan(monkeypatch, job, *args) -> str:
    """The plan of a report and of all that it keeps on the way."""
    plans, keep = [], report.kept
    monkeypatch.setattr(report, "kept", lambda df, name: plans.append(formatted(df)) or keep(df, name))
    return "\n".join([formatted(job(*args)), *plans])


REPORTS = [
    jobs.campaign_summary_report,
    jobs.click_ranking_report,
    jobs.event_detail_report,
    jobs.daily_engagement,
    jobs.campaign_summary_backfill,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_reports_prune_shards_and_avoid_slow_joins(spark, sf001, monkeypatch, job):
    text = whole_plan(monkeypatch, job, spark, sf001)
    assert "GreaterThanOrEqual(event_date," in text
    assert "LessThanOrEqual(event_date," in text
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "ArrowEvalPython", "BatchEvalPython"):
        assert bad not in text


def test_report_scans_read_only_needed_columns(spark, sf001, monkeypatch):
    text = whole_plan(monkeypatch, jobs.campaign_summary_report, spark, sf001)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("useragent" not in s and "reason" not in s for s in schemas)


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    text = formatted(jobs.unique_landing_events(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_landing_scan_prunes_ingest_days(spark, sf001):
    shards = rebuild_days(jobs.landing_of(spark, sf001), dt.date(2026, 12, 1), dt.date(2026, 12, 30))
    text = formatted(shards)
    assert "In(ingest_date," in text and "IsNull(ingest_date)" in text


def test_python_runs_only_in_verification(spark, sf001):
    assert "ArrowEvalPython" in formatted(jobs.request_verdicts(spark, sf001))
    for job in (jobs.landing_events, jobs.unique_landing_events, jobs.late_arrivals, jobs.payload_quality_report):
        assert "EvalPython" not in formatted(job(spark, sf001))
