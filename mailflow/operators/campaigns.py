"""Campaign rows and their delivery counts.

A report run reads the daily shards of its look-back window and gives each
event a report date in the report time zone. Every function here groups by
the run's key columns first (``RUN_KEYS``; ``cutoff`` for one run, plus
``run_date`` when many runs are computed in one job), so one plan can build
one run or a whole backfill.

A campaign row is one (id, name) pair with a non-NULL name that has
``processed`` events. Its issue date is the first report date of those
events. Delivery counts follow the pivot rule of the original report: a kind
counts only when its own first date equals the issue date, otherwise it
shows 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailflow.config import ReportConfig, report_window
from mailflow.functions.time import local_date
from mailflow.schemas import DELIVERY_KINDS
from mailflow.sources.daily import shard_range

RUN_KEYS = ("cutoff",)
ID = "marketing_campaign_id"
NAME = "marketing_campaign_name"


def report_scan(daily: DataFrame, now: datetime, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Shards of the look-back window of the run at ``now``, with report date and cutoff.

    Adds ``date`` (report-zone date of ``timestamp``) and ``cutoff`` (last
    shard read), keeping all daily columns and repeated ids.
    """
    first, cutoff = report_window(now, cfg)
    return (
        shard_range(daily, first, cutoff)
        .withColumn("date", local_date("timestamp", cfg.time_zone))
        .withColumn("cutoff", F.lit(cutoff))
    )


def run_shards(spark: SparkSession, runs: Sequence[datetime], cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Table of (event_date, run_date, cutoff): every shard each run reads.

    Its size is fixed by the parameters (runs x window length), not by the data.
    """
    pairs = []
    for now in runs:
        first, cutoff = report_window(now, cfg)
        run_day = now.date()
        pairs.extend((first + timedelta(days=i), run_day, cutoff) for i in range((cutoff - first).days + 1))
    schema = T.StructType(
        [
            T.StructField("event_date", T.DateType()),
            T.StructField("run_date", T.DateType()),
            T.StructField("cutoff", T.DateType()),
        ]
    )
    return spark.createDataFrame(pairs, schema)


def kind_stats(scan: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Per (keys, id, name, kind) over rows with a name: first report date and count."""
    return (
        scan.where(F.col(NAME).isNotNull())
        .groupBy(*keys, ID, NAME, "event")
        .agg(F.min("date").alias("first_date"), F.count(F.lit(1)).alias("n"))
    )


def campaign_rows(
    stats: DataFrame,
    cfg: ReportConfig = ReportConfig(),
    keys: Sequence[str] = RUN_KEYS,
    delivery_counts: str = "first_date",
) -> DataFrame:
    """Campaign rows from ``kind_stats``.

    ``delivery_counts="first_date"`` keeps the original report's rule: a
    kind counts only if first seen on the issue date. ``"all"`` gives true
    totals over the window. ``received`` is delivered less dropped, taken
    before zero-filling, so under the first-date rule it is NULL when
    delivered was first seen on another day.
    """
    aggs = []
    for k in DELIVERY_KINDS:
        is_k = F.col("event") == F.lit(k)
        aggs.append(F.min(F.when(is_k, F.col("first_date"))).alias(f"_{k}_first"))
        aggs.append(F.sum(F.when(is_k, F.col("n"))).alias(f"_{k}_n"))
    rows = stats.groupBy(*keys, ID, NAME).agg(*aggs).where(F.col("_processed_n").isNotNull())
    issue = F.col("_processed_first")

    def raw(k: str):
        if delivery_counts == "first_date":
            return F.when(F.col(f"_{k}_first") == issue, F.col(f"_{k}_n"))
        if delivery_counts == "all":
            return F.coalesce(F.col(f"_{k}_n"), F.lit(0))
        raise ValueError(f"unknown delivery_counts: {delivery_counts}")

    zero = F.lit(0).cast("long")
    return rows.select(
        *keys,
        issue.alias("issue_date"),
        F.date_add(issue, cfg.period_days).alias("period_date"),
        ID,
        NAME,
        *[F.coalesce(raw(k), zero).cast("long").alias(k) for k in DELIVERY_KINDS],
        (raw("delivered") - F.coalesce(raw("dropped"), zero)).cast("long").alias("received"),
    )


def campaign_delivery(
    scan: DataFrame,
    cfg: ReportConfig = ReportConfig(),
    keys: Sequence[str] = RUN_KEYS,
    delivery_counts: str = "first_date",
) -> DataFrame:
    """Campaign rows with issue date, window end and delivery counts."""
    return campaign_rows(kind_stats(scan, keys), cfg, keys, delivery_counts)


def with_window_end(rows: DataFrame) -> DataFrame:
    """Add ``target_last_date`` (earlier of cutoff and window end) and ``days`` since issue."""
    last = F.least(F.col("cutoff"), F.col("period_date"))
    return rows.withColumn("target_last_date", last).withColumn(
        "days", F.datediff(last, F.col("issue_date")).cast("long")
    )
