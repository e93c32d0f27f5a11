"""Streaming jobs run to completion over the tables present now.

Each job starts its streaming queries with an ``availableNow`` trigger,
waits for them to finish, and returns the output read back. Checkpoints and
outputs go to a fresh folder under the shared folder unless given.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from mailflow.config import RefreshConfig, ReportConfig, utc_day
from mailflow.plans.jobs import DAILY_RUN, LANDING_RUN, REBUILD_FIRST, landing_of, public_keys, table
from mailflow.schemas import EVENT_SCHEMA, LANDING_SCHEMA
from mailflow.sources.daily import read_daily
from mailflow.sources.workspace import new_work_dir
from mailflow.streaming.events import dedup_stream, parse_stream, refresh_days_stream as refresh_days
from mailflow.streaming.ingest import ingest_stream
from mailflow.streaming.monitor import monitor_deliveries, read_monitor
from mailflow.streaming.reports import campaign_summary_stream as summary_stream
from mailflow.streaming.reports import read_revisions
from mailflow.streaming.sources import daily_stream, landing_stream, requests_stream


def landing_events_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Parse landing rows as a stream into an append-only event table."""
    work = work or new_work_dir(spark, "parse-stream")
    q = parse_stream(landing_stream(spark, table(tables_dir, "mail_landing")), f"{work}/events", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{work}/events")


def unique_events_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Parse landing rows as a stream, dropping repeated event ids within a 32-hour watermark."""
    work = work or new_work_dir(spark, "dedup-stream")
    q = dedup_stream(landing_stream(spark, table(tables_dir, "mail_landing")), f"{work}/events", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{work}/events")


def refresh_days_stream(
    spark: SparkSession,
    tables_dir: str,
    first: date = REBUILD_FIRST,
    now: datetime = LANDING_RUN,
    refresh: RefreshConfig = RefreshConfig(),
    work: str | None = None,
) -> DataFrame:
    """Keep daily shards from ``first`` to today current from a landing stream."""
    work = work or new_work_dir(spark, "refresh-stream")
    path = table(tables_dir, "mail_landing")
    q = refresh_days(
        spark,
        landing_stream(spark, path),
        lambda: landing_of(spark, tables_dir),
        f"{work}/daily",
        f"{work}/checkpoint",
        first,
        lambda: now,
        refresh,
    )
    q.awaitTermination()
    return read_daily(spark, f"{work}/daily", first, utc_day(now))


def campaign_summary_stream(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = DAILY_RUN,
    cfg: ReportConfig = ReportConfig(),
    work: str | None = None,
) -> DataFrame:
    """Campaign summary kept current from a stream of daily rows."""
    work = work or new_work_dir(spark, "summary-stream")
    q = summary_stream(
        spark, daily_stream(spark, table(tables_dir, "mail_events_daily")), f"{work}/summary", f"{work}/checkpoint", now, cfg
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/summary")


def summary_revisions_pass(
    spark: SparkSession,
    daily_path: str,
    work: str,
    now: datetime = DAILY_RUN,
    cfg: ReportConfig = ReportConfig(),
) -> DataFrame:
    """Bring the live summary up to date with the rows now in ``daily_path``; return all revisions.

    ``daily_path`` is a folder that receives daily rows as they arrive and
    ``work`` holds the summary, its checkpoint and the revision log, kept
    across passes: each pass processes only files new since the last one.
    The result has one row per (micro-batch, campaign row whose issue date
    that batch moved), with the previous and the new issue date.
    """
    q = summary_stream(
        spark,
        daily_stream(spark, daily_path),
        f"{work}/summary",
        f"{work}/checkpoint",
        now,
        cfg,
        revisions=f"{work}/revisions",
    )
    q.awaitTermination()
    return read_revisions(spark, f"{work}/revisions")


def delivery_monitor_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Mails sent, delivered, deferred and refused per hour and recipient domain, from a stream of landing rows."""
    work = work or new_work_dir(spark, "monitor-stream")
    landing = landing_stream(spark, table(tables_dir, "mail_landing"))
    monitor_deliveries(landing, f"{work}/figures", f"{work}/checkpoint").awaitTermination()
    return read_monitor(spark, f"{work}/figures")


def ingest_requests_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Streaming ingest of captured requests; returns the landing rows written."""
    work = work or new_work_dir(spark, "ingest-stream")
    query = ingest_stream(
        requests_stream(spark, table(tables_dir, "webhook_requests")),
        public_keys(spark, tables_dir),
        f"{work}/landing",
        f"{work}/quarantine",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{work}/landing")
