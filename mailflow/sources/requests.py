"""Captured webhook requests, signing keys and the quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailflow.functions.time import utc_date
from mailflow.schemas import KEYS_SCHEMA, QUARANTINE_SCHEMA, REQUESTS_SCHEMA
from mailflow.sources.workspace import append_new


def read_requests_table(spark: SparkSession, path: str) -> DataFrame:
    """Captured requests with the fixed schema."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """Published verification keys with the fixed schema."""
    return spark.read.schema(KEYS_SCHEMA).parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append the rejected requests that are not there yet, with their verdict, headers and body."""
    rows = rejected.select(*QUARANTINE_SCHEMA.fieldNames(), utc_date("received_at").alias("received_date"))
    append_new(rows, path, "received_date", "request_id")
