"""The pipeline's jobs, each a function of (spark, tables_dir).

``tables_dir`` holds one Parquet table per name: ``webhook_keys``,
``webhook_requests``, ``mail_landing`` and ``mail_events_daily``. Jobs that
write tables write them under a fresh folder in the cluster's shared folder
(``spark.checkpoint.dir``) unless an output path is given, and return what
they wrote, read back.

Default run times: reports over the daily table run as the 08:00 UTC run of
``DAILY_RUN``; landing jobs run at ``LANDING_RUN`` and rebuild the shards
``REBUILD_FIRST`` to ``REBUILD_LAST``. Pass ``now`` and the other keyword
arguments for any other run.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.config import RefreshConfig, ReportConfig, SignatureHeaders, report_window, utc_day
from mailflow.operators.campaigns import ID, NAME, campaign_delivery, campaign_rows, report_scan, run_shards
from mailflow.operators.checks import (
    campaign_name_conflicts,
    shard_changes,
    verdicts_by_day,
    late_arrivals_by_day,
    payload_quality,
    redelivery_report,
)
from mailflow.operators.dedup import dedup_events, missing_events
from mailflow.operators.engagement import (
    approx_kind_series,
    approx_reach,
    campaign_summary,
    click_ranking,
    detail_order,
    engagement_totals,
    event_detail,
    kind_series,
    link_series,
    merge_state,
    ranking_order,
    run_recipients,
    summary_order,
    summary_state,
    window_profile,
)
from mailflow.operators.listing import LISTING_COLUMNS, TEST_ADDRESS, event_listing
from mailflow.operators.parse import parse_elements, parse_events
from mailflow.operators.shards import daily_lastday, daily_today, rebuild_days
from mailflow.operators.verify import land_batches, quarantine, request_fields, verify_requests
from mailflow.plans.report import ReportRun
from mailflow.schemas import DAILY_COLUMNS, DAILY_SCHEMA, QUARANTINE_SCHEMA
from mailflow.functions.time import local_date
from mailflow.sources.daily import other_shards, read_daily, replace_shards, shard_range as read_range, write_daily
from mailflow.sources.landing import read_landing, with_partition_time
from mailflow.sources.requests import read_keys, read_requests_table, write_quarantine
from mailflow.sources.workspace import kept, new_work_dir
from mailflow.streaming.ingest import store_requests

UTC = timezone.utc
DAILY_RUN = datetime(2026, 12, 1, 8, 0, tzinfo=UTC)
LANDING_RUN = datetime(2026, 12, 31, 8, 0, tzinfo=UTC)
MORNING_RUN = datetime(2027, 1, 1, 8, 0, tzinfo=UTC)
REBUILD_FIRST = date(2026, 12, 1)
REBUILD_LAST = date(2026, 12, 30)
BACKFILL_FIRST = date(2026, 11, 1)
BACKFILL_LAST = date(2026, 11, 30)


def table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landing_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing(spark, table(tables_dir, "mail_landing"))


def daily_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(table(tables_dir, "mail_events_daily"))


def public_keys(spark: SparkSession, tables_dir: str) -> list[str]:
    """All published verification keys. The key table does not grow with the requests."""
    rows = read_keys(spark, table(tables_dir, "webhook_keys")).select("public_key").distinct().collect()
    return [r["public_key"] for r in rows if r["public_key"]]


# ---------------------------------------------------------------- landing


def landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows unchanged, with ``pt`` for each row's ingest partition."""
    return with_partition_time(landing_of(spark, tables_dir))


def landing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every landing batch as an 18-column event row, copies kept."""
    return parse_events(landing_of(spark, tables_dir))


def landing_events_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``landing_events``, failing on a non-integer timestamp or id or an address without '@'."""
    return parse_events(landing_of(spark, tables_dir), strict=True)


def unique_landing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest-published copy of each event id over all landing rows."""
    return dedup_events(parse_elements(landing_of(spark, tables_dir)))


def _write_shard(spark, shard: DataFrame, day: date, output: str | None, name: str) -> DataFrame:
    path = output or new_work_dir(spark, name)
    replace_shards(spark, shard, path, [day])
    return read_daily(spark, path, day, day)


def refresh_today_shard(
    spark: SparkSession, tables_dir: str, now: datetime = LANDING_RUN, output: str | None = None
) -> DataFrame:
    """Rebuild and replace today's shard from today's and buffered landing rows."""
    shard = daily_today(landing_of(spark, tables_dir), now)
    return _write_shard(spark, shard, utc_day(now), output, "daily")


def refresh_lastday_shard(
    spark: SparkSession, tables_dir: str, now: datetime = LANDING_RUN, output: str | None = None
) -> DataFrame:
    """Rebuild and replace yesterday's shard, including today's arrivals."""
    shard = daily_lastday(landing_of(spark, tables_dir), now)
    return _write_shard(spark, shard, utc_day(now) - timedelta(days=1), output, "daily")


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def rebuild_daily_range(
    spark: SparkSession,
    tables_dir: str,
    first: date = REBUILD_FIRST,
    last: date = REBUILD_LAST,
    output: str | None = None,
    refresh: RefreshConfig = RefreshConfig(),
) -> DataFrame:
    """Rebuild shards ``first``..``last`` in one job, each as its next-morning run saw it."""
    path = output or new_work_dir(spark, "daily")
    shards = rebuild_days(landing_of(spark, tables_dir), first, last, refresh)
    replace_shards(spark, shards, path, _days(first, last))
    return read_daily(spark, path, first, last)


def merge_landing_into_daily(
    spark: SparkSession,
    tables_dir: str,
    first: date = REBUILD_FIRST,
    last: date = REBUILD_LAST,
    output: str | None = None,
    refresh: RefreshConfig = RefreshConfig(),
) -> DataFrame:
    """Upsert landing into the daily table: rebuilt shards replace theirs, others stay.

    With ``output`` naming an existing daily table partitioned by
    ``event_date``, only the shards ``first``..``last`` are replaced there.
    Without it, the other shards are first copied to a fresh folder.
    """
    shards = rebuild_days(landing_of(spark, tables_dir), first, last, refresh)
    if output is not None:
        replace_shards(spark, shards, output, _days(first, last))
        return read_daily(spark, output)
    path = new_work_dir(spark, "daily")
    write_daily(other_shards(daily_of(spark, tables_dir), first, last), path)
    replace_shards(spark, shards, path, _days(first, last))
    return read_daily(spark, path)


def recover_late_events(
    spark: SparkSession,
    tables_dir: str,
    first: date = REBUILD_FIRST,
    last: date = REBUILD_LAST,
    output: str | None = None,
) -> DataFrame:
    """Merge landing into the daily table, then add the events that came too late for their shard.

    Returns the rows added. With ``output`` naming an existing daily table, they are added there;
    without it, to a copy in a fresh folder. Rows of other events stay, and as an id that any shard
    holds is not added, a second run leaves the same table.
    """
    path = output or new_work_dir(spark, "daily")
    if output is None:
        write_daily(other_shards(daily_of(spark, tables_dir), first, last), path)
    merged = merge_landing_into_daily(spark, tables_dir, first, last, output=path)
    late = kept(missing_events(parse_elements(landing_of(spark, tables_dir)), merged, last), "late-events")
    late.write.mode("append").partitionBy("event_date").parquet(path)
    return late


def refreshed_daily(
    spark: SparkSession, tables_dir: str, landing: DataFrame, first: date, last: date, path: str | None = None
) -> DataFrame:
    """The daily table with shards ``first`` to ``last`` rebuilt from ``landing``.

    Only these shards are written. At ``path`` they replace those of earlier
    runs; if that is the daily table itself, they replace its own. All others
    are read where they are.
    """
    stored, path = table(tables_dir, "mail_events_daily"), path or new_work_dir(spark, "daily")
    replace_shards(spark, rebuild_days(landing, first, last), path, _days(first, last))
    if path.rstrip("/") == stored:
        return read_daily(spark, path)
    return other_shards(daily_of(spark, tables_dir), first, last).unionByName(read_daily(spark, path, first, last))


def merge_review(
    spark: SparkSession,
    tables_dir: str,
    first: date = REBUILD_FIRST,
    last: date = REBUILD_LAST,
    refresh: RefreshConfig = RefreshConfig(),
) -> DataFrame:
    """Per shard ``first``..``last``: rows and ids a merge from landing would keep, drop or add."""
    stored = read_range(daily_of(spark, tables_dir), first, last)
    rebuilt = rebuild_days(landing_of(spark, tables_dir), first, last, refresh)
    return shard_changes(stored, rebuilt)


def _merged_report(spark: SparkSession, tables_dir: str, now: datetime, cfg: ReportConfig) -> ReportRun:
    merged = refreshed_daily(spark, tables_dir, landing_of(spark, tables_dir), REBUILD_FIRST, REBUILD_LAST)
    return ReportRun(report_scan(merged, now, cfg), cfg)


def campaign_summary_from_landing(
    spark: SparkSession, tables_dir: str, now: datetime = LANDING_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Rebuild December shards from landing, merge them, and report the campaign summary."""
    return _merged_report(spark, tables_dir, now, cfg).summary.orderBy(*summary_order())


def click_ranking_from_landing(
    spark: SparkSession, tables_dir: str, now: datetime = LANDING_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Rebuild December shards from landing, merge them, and rank clicked links."""
    run = _merged_report(spark, tables_dir, now, cfg)
    return click_ranking(run.base, run.labels).orderBy(*ranking_order())


def event_detail_from_landing(
    spark: SparkSession, tables_dir: str, now: datetime = LANDING_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Rebuild December shards from landing, merge them, and build the daily event detail."""
    run = _merged_report(spark, tables_dir, now, cfg)
    return event_detail(run.base, run.labels).orderBy(*detail_order())


def event_listing_today(
    spark: SparkSession, tables_dir: str, now: datetime = LANDING_RUN, exclude_email: str = TEST_ADDRESS
) -> DataFrame:
    """Today's events for review, ``exclude_email`` left out, address hashed, sorted."""
    events = daily_today(landing_of(spark, tables_dir), now)
    return event_listing(events, exclude_email).orderBy("event", "timestamp")


def event_listing_history(
    spark: SparkSession, tables_dir: str, output: str | None = None, exclude_email: str = TEST_ADDRESS
) -> DataFrame:
    """Listing of every stored event, written partitioned by ``event_date``, sorted."""
    path = output or new_work_dir(spark, "listing")
    listing = event_listing(daily_of(spark, tables_dir), exclude_email, keep=("event_date",))
    listing.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*LISTING_COLUMNS, "event_date").orderBy("event", "timestamp")


def late_arrivals(
    spark: SparkSession, tables_dir: str, first: date = REBUILD_FIRST, last: date = REBUILD_LAST
) -> DataFrame:
    """Per event day: events that met the next-morning deadline and those too late."""
    return late_arrivals_by_day(parse_elements(landing_of(spark, tables_dir)), first, last)


def redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: parsed copies, NULL ids, distinct ids and redelivered extra copies."""
    return redelivery_report(parse_events(landing_of(spark, tables_dir)))


def payload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest day: landing rows and elements that parsing cannot read fully."""
    return payload_quality(landing_of(spark, tables_dir))


# ---------------------------------------------------------------- reports


def _run(spark: SparkSession, tables_dir: str, now: datetime, cfg: ReportConfig) -> ReportRun:
    return ReportRun(report_scan(daily_of(spark, tables_dir), now, cfg), cfg)


def report_window_events(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Daily rows of the report look-back window with their report date."""
    return report_scan(daily_of(spark, tables_dir), now, cfg).select(*DAILY_COLUMNS, "date")


def campaign_delivery_report(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Campaign rows: issue date, window end and delivery counts (first-date rule)."""
    return _run(spark, tables_dir, now, cfg).campaigns.drop("cutoff")


def campaign_delivery_totals(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Campaign rows with true delivery totals over the whole look-back."""
    scan = report_scan(daily_of(spark, tables_dir), now, cfg)
    return campaign_delivery(scan, cfg, delivery_counts="all").drop("cutoff")


def engagement_events(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Opens and clicks paired with campaign rows of their id, age at most the period."""
    return _run(spark, tables_dir, now, cfg).pairs.drop("cutoff")


def engagement_totals_report(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Campaign rows with open and click totals and distinct recipients."""
    return _run(spark, tables_dir, now, cfg).totals.drop("cutoff")


def campaign_summary_report(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """The campaign summary report, sorted by issue date and name."""
    return _run(spark, tables_dir, now, cfg).summary.orderBy(*summary_order())


def campaign_summary_utc_14_days(spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN) -> DataFrame:
    """The campaign summary with UTC report dates and a 14-day engagement window."""
    return campaign_summary_report(spark, tables_dir, now, ReportConfig(time_zone="UTC", period_days=14))


def campaign_summary_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
    run_time: tuple[int, int] = (8, 0),
    cfg: ReportConfig = ReportConfig(),
) -> DataFrame:
    """The campaign summary of every daily run from ``first`` to ``last``, in one job.

    Each run sees only its own look-back window; rows carry ``run_date``.
    The summary's inputs are aggregated once per shard, then each run merges
    the shard states of its window: raw events are read once, and only the
    compact per-shard state is repeated for the runs sharing a shard.
    """
    runs = [
        datetime(d.year, d.month, d.day, run_time[0], run_time[1], tzinfo=UTC) for d in _days(first, last)
    ]
    windows = [(now.date(), *report_window(now, cfg)) for now in runs]
    keys = ("run_date", "cutoff")
    lo = min(w[1] for w in windows)
    hi = max(w[2] for w in windows)
    rows = read_range(daily_of(spark, tables_dir), lo, hi).withColumn("date", local_date("timestamp", cfg.time_zone))
    per_shard = summary_state(rows, keys=("event_date",))
    small = per_shard.where(F.col("part").isin("k", "e")).join(F.broadcast(run_shards(spark, runs, cfg)), "event_date")
    state = merge_state(small, keys)
    stats = state.where(F.col("part") == "k").select(*keys, ID, F.col("name").alias(NAME), "event", "first_date", "n")
    counts = state.where(F.col("part") == "e").select(*keys, ID, "event", F.col("day").alias("date"), "n")
    campaigns = campaign_rows(stats, cfg, keys)
    seen = per_shard.where(F.col("part") == "u").select("event_date", ID, "event", "email", "first_date")
    recipients = run_recipients(seen, campaigns, windows, cfg)
    totals = engagement_totals(campaigns, counts, None, cfg, keys, recipients=recipients)
    return campaign_summary(totals, keys)


def click_ranking_report(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Clicks and distinct clickers per campaign and URL path, sorted by clicks."""
    run = _run(spark, tables_dir, now, cfg)
    return click_ranking(run.base, run.labels).orderBy(*ranking_order())


def daily_engagement(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Per campaign id, kind and report day: count, distinct recipients and running totals."""
    return kind_series(_run(spark, tables_dir, now, cfg).base).drop("cutoff")


def daily_url_engagement(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Per campaign id, clicked URL path and report day: the same figures."""
    return link_series(_run(spark, tables_dir, now, cfg).base).drop("cutoff")


def event_detail_report(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """The daily event detail report, sorted."""
    run = _run(spark, tables_dir, now, cfg)
    return event_detail(run.base, run.labels).orderBy(*detail_order())


def campaign_name_conflict_check(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Campaign ids with more than one name in the report window."""
    scan = report_scan(daily_of(spark, tables_dir), now, cfg)
    return campaign_name_conflicts(scan).drop("cutoff")


def engagement_window_profile(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Per campaign row and kind: opens or clicks before issue, in the window and after."""
    run = _run(spark, tables_dir, now, cfg)
    return window_profile(run.scan, run.campaigns, cfg).drop("cutoff")


def approx_campaign_reach(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Campaign rows with exact counts and approximate distinct openers and clickers."""
    run = _run(spark, tables_dir, now, cfg)
    return approx_reach(run.base, run.campaigns).drop("cutoff")


def approx_daily_engagement(
    spark: SparkSession, tables_dir: str, now: datetime = DAILY_RUN, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """Daily and running opens and clicks with approximate distinct recipients."""
    return approx_kind_series(_run(spark, tables_dir, now, cfg).base).drop("cutoff")


# ---------------------------------------------------------------- ingest


def requests_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests_table(spark, table(tables_dir, "webhook_requests"))


def request_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with signature, signing timestamp, body and body length pulled out."""
    return request_fields(requests_of(spark, tables_dir)).drop("headers")


def request_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured request labelled accepted, missing_field or bad_signature."""
    keys = public_keys(spark, tables_dir)
    return verify_requests(requests_of(spark, tables_dir), keys).select("request_id", "received_at", "verdict")


def landed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows made from the accepted requests."""
    keys = public_keys(spark, tables_dir)
    return land_batches(verify_requests(requests_of(spark, tables_dir), keys))


def quarantined_requests(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Append rejected requests to a quarantine table and return them."""
    path = output or new_work_dir(spark, "quarantine")
    keys = public_keys(spark, tables_dir)
    rejected = kept(quarantine(verify_requests(requests_of(spark, tables_dir), keys)), "rejected")
    write_quarantine(rejected, path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_SCHEMA.fieldNames())


def ingest_requests(
    spark: SparkSession,
    tables_dir: str,
    landing_path: str | None = None,
    quarantine_path: str | None = None,
    names: SignatureHeaders = SignatureHeaders(),
) -> DataFrame:
    """Batch ingest: verify every request, then append accepted bodies to landing and
    rejected requests to quarantine. Returns the landing rows of the accepted requests.

    Each signature is checked once; the verdicts are kept for all that
    follows. A run repeated after a failure adds only what is missing. A
    failed landing write raises and fails the run.
    """
    work = new_work_dir(spark, "ingest")
    verified = kept(verify_requests(requests_of(spark, tables_dir), public_keys(spark, tables_dir), names), "verified")
    store_requests(verified, landing_path or f"{work}/landing", quarantine_path or f"{work}/quarantine")
    return land_batches(verified)


def morning_run(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = MORNING_RUN,
    first: date = REBUILD_FIRST,
    names: SignatureHeaders = SignatureHeaders(),
    cfg: ReportConfig = ReportConfig(),
    landing_path: str | None = None,
    daily_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """The whole daily run: land captured requests, refresh the shards, report the campaigns.

    Accepted requests are added to the landing table at ``landing_path``,
    which is read together with ``mail_landing``. From both, the shards from
    ``first`` to the day before ``now`` are rebuilt at ``daily_path``, and the
    report reads them beside all other shards. Each path may also name the
    table itself, if it is partitioned. A second run over the same requests
    lands nothing, writes the same shards and gives the same report.
    """
    work = new_work_dir(spark, "morning")
    landing_path = (landing_path or f"{work}/landing").rstrip("/")
    ingest_requests(spark, tables_dir, landing_path, quarantine_path or f"{work}/quarantine", names)
    landing = read_landing(spark, landing_path)
    if landing_path != table(tables_dir, "mail_landing"):
        landing = landing_of(spark, tables_dir).unionByName(landing)
    daily = refreshed_daily(spark, tables_dir, landing, first, utc_day(now) - timedelta(days=1), daily_path)
    return ReportRun(report_scan(daily, now, cfg), cfg).summary.orderBy(*summary_order())


def request_verdicts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival: captured requests by verdict and accepted bytes."""
    keys = public_keys(spark, tables_dir)
    return verdicts_by_day(verify_requests(requests_of(spark, tables_dir), keys))
