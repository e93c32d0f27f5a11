"""Live delivery figures per hour and recipient domain.

The stream keeps two keyed states: the event ids seen per hour, domain and
kind, and the counts per hour and domain. Neither has an end, so an event
that arrives days late still corrects its hour, and a redelivered one
changes nothing. Each micro-batch writes the new figures of the hours and
domains it touched; the latest ones of each are the table.

Use the RocksDB state store for a stream that runs for long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailflow.functions.text import email_domain
from mailflow.operators.parse import parse_events
from mailflow.schemas import DELIVERY_KINDS

KEYS = ("hour", "email_domain")
SCHEMA = ", ".join(["hour timestamp", "email_domain string", *[f"{kind} bigint" for kind in DELIVERY_KINDS], "batch_id bigint"])

MICROS_PER_HOUR = 3_600_000_000


def delivery_figures(landing: DataFrame) -> DataFrame:
    """Distinct events of each delivery kind per UTC hour and recipient domain, for a stream or a table."""
    micros = F.unix_micros("timestamp")
    events = parse_events(landing).where(
        F.col("event").isin(*DELIVERY_KINDS) & F.col("timestamp").isNotNull() & F.col("sg_event_id").isNotNull()
    )
    events = events.select(
        F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))).alias("hour"),
        F.lower(F.trim(email_domain("email"))).alias("email_domain"),
        "event",
        "sg_event_id",
    )
    once = events.dropDuplicates([*KEYS, "event", "sg_event_id"])
    return once.groupBy(*KEYS).agg(*[F.count_if(F.col("event") == kind).alias(kind) for kind in DELIVERY_KINDS])


def monitor_deliveries(landing: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the figures at ``output`` current. A micro-batch repeated after a failure rewrites its own folder."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = delivery_figures(landing).writeStream.outputMode("update").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_monitor(spark: SparkSession, output: str) -> DataFrame:
    """The latest figures of every hour and domain, with the share of mails that failed."""
    latest = F.max_by(F.struct(*DELIVERY_KINDS), "batch_id").alias("latest")
    rows = spark.read.schema(SCHEMA).parquet(output).groupBy(*KEYS).agg(latest)
    failed = F.col("latest.bounce") + F.col("latest.dropped")
    return rows.select(
        *KEYS,
        *[F.col(f"latest.{kind}") for kind in ("processed", "delivered", "deferred", "bounce", "dropped")],
        F.try_divide(failed, F.col("latest.delivered") + failed).alias("failed_share"),
    )
