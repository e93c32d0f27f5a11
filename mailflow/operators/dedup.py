"""Removing redelivered copies of events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.functions.time import utc_date
from mailflow.functions.windows import keep_first
from mailflow.schemas import DAILY_COLUMNS, EVENT_COLUMNS

# Copies of an event are ranked by publish time, then queue message id,
# then position in the batch.
COPY_ORDER = ("publish_time", "message_id", "element_pos")


def first_copies(elements: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Keep the earliest copy per ``sg_event_id`` (and ``extra_keys``).

    Input rows come from ``parse_elements``. All rows with a NULL id form one
    group and yield one row. The kept row is returned whole, with the
    ordering columns.
    """
    order = [F.col(c).asc() for c in COPY_ORDER]
    return keep_first(elements, [*extra_keys, "sg_event_id"], order)


def dedup_events(elements: DataFrame) -> DataFrame:
    """One row per event id: the earliest-published copy, 18 event columns."""
    return first_copies(elements).select(*EVENT_COLUMNS)


def missing_events(elements: DataFrame, daily: DataFrame, last: date) -> DataFrame:
    """Daily rows for events up to day ``last`` whose id no shard holds: the earliest copy of each, whole.

    Input rows come from ``parse_elements``. Events without an id or a readable timestamp are left out.
    """
    dated = elements.withColumn("event_date", utc_date("timestamp"))
    dated = dated.where(F.col("sg_event_id").isNotNull() & (F.col("event_date") <= F.lit(last)))
    held = daily.select("sg_event_id").where(F.col("sg_event_id").isNotNull())
    return first_copies(dated).join(held, "sg_event_id", "left_anti").select(*DAILY_COLUMNS)
