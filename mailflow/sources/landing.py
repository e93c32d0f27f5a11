"""The landing table: one row per published batch, partitioned by ingest day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.functions.time import utc_midnight
from mailflow.schemas import LANDING_COLUMNS, LANDING_SCHEMA
from mailflow.sources.workspace import append_new


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Scan landing rows with the fixed schema; ``ingest_date`` may be NULL (buffered rows)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def with_partition_time(landing: DataFrame) -> DataFrame:
    """Add ``pt``, the UTC midnight starting ``ingest_date``; NULL for buffered rows."""
    return landing.withColumn("pt", utc_midnight("ingest_date"))


def write_landing(batches: DataFrame, path: str) -> None:
    """Append the landing rows that are not there yet, one folder per ingest day. A failed write raises."""
    append_new(batches.select(*LANDING_COLUMNS), path, "ingest_date", "message_id")


def landing_scan(landing: DataFrame, days: list, include_buffered: bool = True) -> DataFrame:
    """Landing rows of the given ingest days, plus buffered rows (NULL day) if asked.

    The predicate is on the partition column itself, so a partitioned table
    reads only those folders.
    """
    cond = F.col("ingest_date").isin(*days)
    if include_buffered:
        cond = cond | F.col("ingest_date").isNull()
    return landing.where(cond)
