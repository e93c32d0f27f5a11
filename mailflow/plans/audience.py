"""Jobs about mails and their recipients, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.functions.text import address
from mailflow.operators import mails, recipients
from mailflow.operators.parse import parse_elements, parse_events
from mailflow.plans.jobs import daily_of, landing_of
from mailflow.sources.daily import write_daily
from mailflow.sources.workspace import kept, new_work_dir


def message_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sent mail: what became of it, and when."""
    return mails.message_journeys(daily_of(spark, tables_dir))


def send_frequency_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, click and opt-out rates by the mails that a recipient got in the seven days before."""
    return mails.send_frequency_effect(daily_of(spark, tables_dir))


def ab_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of each campaign that has several, compared."""
    return mails.ab_test_results(daily_of(spark, tables_dir))


def domain_refusals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mails refused per day and recipient domain, compared with the four weeks before."""
    return mails.domain_refusals(daily_of(spark, tables_dir))


def human_open_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rates per campaign with and without opens by mail programs, over landed events."""
    return mails.human_open_rates(parse_elements(landing_of(spark, tables_dir), more=["sg_machine_open"]))


def group_opt_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who must get no more mail of which group, over landed events."""
    return recipients.group_opt_outs(parse_elements(landing_of(spark, tables_dir), more=["asm_group_id"]))


def recipient_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per recipient, to tell readers from those who ignore all mail."""
    return recipients.recipient_profiles(daily_of(spark, tables_dir))


def suppression_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that bounced, unsubscribed or reported spam, over stored and landed events."""
    columns = ["email", "sg_message_id", "event", "status", "timestamp"]
    stored, landed = daily_of(spark, tables_dir), parse_events(landing_of(spark, tables_dir))
    return recipients.suppression_list(stored.select(columns).unionByName(landed.select(columns)))


def erase_recipients(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Remove all events of people who unsubscribed or reported spam from landing and the daily table.

    Writes both tables without them below ``output``, and the batches that
    can't be read, and so may hold such events, for a review by hand. Returns
    the landing table with the elements left in each batch and those removed.
    """
    output = output or new_work_dir(spark, "erasure")
    landing, daily = landing_of(spark, tables_dir), daily_of(spark, tables_dir)
    found = kept(recipients.batch_addresses(landing), "batch-addresses")
    requests = recipients.erasure_requests(found, daily.select(address("email").alias("address"), "event"))
    requests = kept(requests, "erasure-requests")
    rows = recipients.erased_landing(landing, found, requests)
    rows.write.partitionBy("ingest_date").parquet(f"{output}/mail_landing")
    write_daily(recipients.erased_daily(daily, requests), f"{output}/mail_events_daily")
    written = spark.read.schema(rows.schema).parquet(f"{output}/mail_landing")
    written.where(F.col("events").isNull() & F.col("data").isNotNull()).write.parquet(f"{output}/unreadable_batches")
    return written.select(*rows.columns)
