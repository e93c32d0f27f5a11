"""Report jobs return their rows in the order each report defines."""

import pytest

from mailflow.plans import jobs

# (column, ascending, nulls first) per report, as the reports define them.
SUMMARY = [("issue_date", True, True), ("marketing_campaign_name", True, True)]
RANKING = SUMMARY + [("count", False, False), ("uu", False, False)]
DETAIL = SUMMARY + [("event", False, False), ("url_path", True, True), ("date", True, True)]
LISTING = [("event", True, True), ("timestamp", True, True)]

ORDERED = {
    "campaign_summary": (jobs.campaign_summary_report, SUMMARY),
    "click_ranking": (jobs.click_ranking_report, RANKING),
    "event_detail": (jobs.event_detail_report, DETAIL),
    "event_listing_today": (jobs.event_listing_today, LISTING),
    "event_listing_history": (jobs.event_listing_history, LISTING),
}


def _compare(a, b, ascending: bool, nulls_first: bool) -> int:
    """-1, 0 or 1 as ``a`` sorts before, with or after ``b`` under one sort key."""
    if a is None or b is None:
        if a is None and b is None:
            return 0
        return (-1 if a is None else 1) * (1 if nulls_first else -1)
    if a == b:
        return 0
    return (-1 if a < b else 1) * (1 if ascending else -1)


def _first_disorder(rows, spec):
    for i in range(1, len(rows)):
        for col, ascending, nulls_first in spec:
            c = _compare(rows[i - 1][col], rows[i][col], ascending, nulls_first)
            if c < 0:
                break
            if c > 0:
                return i
    return None


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_report_order(spark, sf001, name):
    job, spec = ORDERED[name]
    rows = job(spark, sf001).collect()
    assert len(rows) > 1
    assert _first_disorder(rows, spec) is None


def test_disorder_is_detected():
    rows = [{"a": 1, "b": None}, {"a": 1, "b": 2}, {"a": None, "b": 0}]
    assert _first_disorder(rows[:2], [("a", True, True), ("b", True, True)]) is None
    assert _first_disorder(rows, [("a", True, True)]) == 2
    assert _first_disorder(rows[:2], [("a", True, True), ("b", False, False)]) == 1
