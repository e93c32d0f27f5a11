"""Building daily shards from landing rows.

A shard D holds the events whose UTC date is D, one row per event id,
taken from the landing rows that the run building D could see. Dedup runs
on the whole scan before the date filter, so a copy of an id that belongs
to another day can still decide which copy wins.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.config import RefreshConfig, as_utc, utc_day
from mailflow.functions.time import utc_date, utc_midnight
from mailflow.operators.dedup import first_copies
from mailflow.operators.parse import parse_elements
from mailflow.schemas import DAILY_COLUMNS
from mailflow.sources.landing import landing_scan


def _one_day(landing: DataFrame, ingest_days: list[date], day: date) -> DataFrame:
    scan = landing_scan(landing, ingest_days)
    kept = first_copies(parse_elements(scan))
    return kept.where(utc_date("timestamp") == F.lit(day)).withColumn("event_date", F.lit(day)).select(
        *DAILY_COLUMNS
    )


def daily_today(landing: DataFrame, now: datetime) -> DataFrame:
    """Today's shard: events of today's UTC date from today's and buffered landing rows."""
    today = utc_day(now)
    return _one_day(landing, [today], today)


def daily_lastday(landing: DataFrame, now: datetime) -> DataFrame:
    """Yesterday's shard, including events that arrived today up to the run."""
    today = utc_day(now)
    yesterday = today - timedelta(days=1)
    return _one_day(landing, [yesterday, today], yesterday)


def _candidate_shards(first: date, last: date, deadline_micros: int):
    """Shards whose scan may contain a landing row: its ingest day and the day
    before; for a buffered row (NULL ingest day) every day from the one whose
    deadline its publish time can still meet. Bounded by ``first``..``last``."""
    lo, hi = F.lit(first), F.lit(last)
    shifted = utc_date(F.timestamp_micros(F.unix_micros("publish_time") - F.lit(deadline_micros)))
    buffered_from = F.greatest(lo, F.date_sub(shifted, 1))
    days = F.when(
        F.col("ingest_date").isNull(),
        F.when(buffered_from <= hi, F.sequence(buffered_from, hi)).otherwise(F.array().cast("array<date>")),
    ).otherwise(F.array(F.date_sub("ingest_date", 1), F.col("ingest_date")))
    return F.filter(days, lambda d: (d >= lo) & (d <= hi))


def rebuild_days(
    landing: DataFrame,
    first: date,
    last: date,
    refresh: RefreshConfig = RefreshConfig(),
    now: datetime | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Shards ``first`` to ``last``, or only ``days`` of them, as each day's next-morning run would have written them.

    Shard D reads landing rows of ingest days D and D+1 and buffered rows,
    published at or before D+1 at the deadline (or ``now``, if earlier). One
    job builds all days: each parsed event is tagged with the (at most two,
    plus buffered) shards whose scan contains its landing row, dedup runs per
    (shard, id), and the date filter runs last.
    """
    days = days or [first + timedelta(days=i) for i in range((last - first).days + 1)]
    deadline_micros = (refresh.deadline.hour * 3600 + refresh.deadline.minute * 60) * 1_000_000
    ingest_days = sorted({day + timedelta(days=i) for day in days for i in (0, 1)})
    elements = parse_elements(landing_scan(landing, ingest_days))
    tagged = elements.withColumn("event_date", F.explode(_candidate_shards(first, last, deadline_micros)))
    tagged = tagged.where(F.col("event_date").isin(*days))
    deadline = F.timestamp_micros(
        F.unix_micros(utc_midnight(F.date_add("event_date", 1))) + F.lit(deadline_micros)
    )
    if now is not None:
        deadline = F.least(deadline, F.lit(as_utc(now)))
    visible = tagged.where(F.col("publish_time") <= deadline)
    kept = first_copies(visible, extra_keys=["event_date"])
    return kept.where(utc_date("timestamp") == F.col("event_date")).select(*DAILY_COLUMNS)


def touched_shards(landing_rows: DataFrame, first: date, last: date, refresh: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Distinct shards in ``first``..``last`` whose scan contains any of ``landing_rows``."""
    deadline_micros = (refresh.deadline.hour * 3600 + refresh.deadline.minute * 60) * 1_000_000
    return landing_rows.select(F.explode(_candidate_shards(first, last, deadline_micros)).alias("event_date")).distinct()
