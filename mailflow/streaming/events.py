"""Streaming parse, dedup and shard refresh of landing rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailflow.config import RefreshConfig, utc_day
from mailflow.operators.parse import parse_events
from mailflow.operators.shards import rebuild_days, touched_shards
from mailflow.sources.daily import replace_shards


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def parse_stream(landing: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append parsed event rows of new landing rows to Parquet at ``output``.

    The file sink and its checkpoint make the output exactly-once across
    stops and restarts.
    """
    writer = (
        parse_events(landing)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start(output)


def dedup_stream(
    landing: DataFrame, output: str, checkpoint: str, horizon: str = "32 hours", available_now: bool = True
) -> StreamingQuery:
    """Append parsed events, dropping repeats of an ``sg_event_id`` within the watermark.

    State keeps ids for ``horizon`` of publish time. The first copy
    processed wins, so this matches batch dedup only when copies arrive in
    publish order; the shard refresh is the exact path.
    """
    deduped = (
        parse_events(landing)
        .withWatermark("publish_time", horizon)
        .dropDuplicatesWithinWatermark(["sg_event_id"])
    )
    writer = deduped.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(output)


def refresh_days_stream(
    spark: SparkSession,
    landing_stream: DataFrame,
    landing_table: Callable[[], DataFrame],
    daily_path: str,
    checkpoint: str,
    first: date,
    clock: Callable[[], datetime],
    refresh: RefreshConfig = RefreshConfig(),
    available_now: bool = True,
) -> StreamingQuery:
    """Keep shards ``first``..today current as landing rows arrive.

    Each micro-batch finds the shards its rows can reach and rebuilds just
    those from their own ingest days of the landing table with the deadline rule (today's shard is
    provisional: arrivals so far), replacing them whole. The table's files and
    the time are read anew for each micro-batch, so a stream may keep running. Rebuilds are
    deterministic, so a batch replayed after a restart writes the same shards.
    """

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        now = clock()
        today = utc_day(now)
        days = sorted(r["event_date"] for r in touched_shards(batch, first, today, refresh).collect())
        if not days:
            return
        shards = rebuild_days(landing_table(), days[0], days[-1], refresh, now, days)
        replace_shards(spark, shards, daily_path, days)

    writer = landing_stream.writeStream.foreachBatch(rebuild).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
