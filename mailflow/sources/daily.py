"""The daily event table: one Parquet table partitioned by ``event_date``.

A shard is one ``event_date`` partition. Refresh jobs replace whole shards:
partitions with rebuilt rows are overwritten dynamically, and a shard whose
rebuild is empty is overwritten with an empty file, so old rows never
survive a rerun.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mailflow.schemas import DAILY_COLUMNS, DAILY_SCHEMA, EVENT_SCHEMA


def read_daily(spark: SparkSession, path: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Daily rows, optionally only shards ``first`` to ``last`` inclusive.

    The bounds are literals on the partition column, so shard folders outside
    the range are never listed for reading.
    """
    df = spark.read.schema(DAILY_SCHEMA).parquet(path)
    return shard_range(df, first, last)


def shard_range(daily: DataFrame, first: date | None, last: date | None) -> DataFrame:
    """Rows of shards ``first`` to ``last``, both included."""
    if first is not None:
        daily = daily.where(F.col("event_date") >= F.lit(first))
    if last is not None:
        daily = daily.where(F.col("event_date") <= F.lit(last))
    return daily


def other_shards(daily: DataFrame, first: date, last: date) -> DataFrame:
    """All rows but those of shards ``first`` to ``last``."""
    outside = (F.col("event_date") < F.lit(first)) | (F.col("event_date") > F.lit(last)) | F.col("event_date").isNull()
    return daily.where(outside).select(*DAILY_COLUMNS)


def _by_shard(rows: DataFrame) -> DataFrame:
    """Group rows by shard before a partitioned write, so each shard gets few files.

    A rebalance lets adaptive execution split an oversized shard across
    tasks and merge small ones, instead of one task per shard.
    """
    return rows.hint("rebalance", "event_date")


def write_daily(daily: DataFrame, path: str) -> None:
    """Write a whole daily table, one folder per shard (replacing ``path``)."""
    _by_shard(daily.select(*DAILY_COLUMNS)).write.mode("overwrite").partitionBy("event_date").parquet(path)


def replace_shards(spark: SparkSession, shards: DataFrame, path: str, days: Iterable[date]) -> list[date]:
    """Replace shards ``days`` of the table at ``path`` with the rows of ``shards``.

    Rows of ``shards`` must fall on ``days``. Shards outside ``days`` keep
    their files. One write job replaces every shard that has rows; the days
    that came out empty are then overwritten with an empty file each. The
    written days are observed during the write itself, so the rebuild runs
    once. Returns the days written empty.
    """
    wanted = sorted(set(days))
    observed = Observation("written_shards")
    rows = shards.select(*DAILY_COLUMNS).where(F.col("event_date").isin(*wanted))
    rows = _by_shard(rows.observe(observed, F.collect_set("event_date").alias("days")))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
    written = set(observed.get.get("days") or [])
    empty = [d for d in wanted if d not in written]
    for day in empty:
        (
            spark.createDataFrame([], EVENT_SCHEMA)
            .write.mode("overwrite")
            .parquet(f"{path.rstrip('/')}/event_date={day.isoformat()}")
        )
    return empty
