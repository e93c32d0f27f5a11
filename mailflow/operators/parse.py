"""Landing batches to typed event rows.

Every landing row is decoded, split into array elements and flattened into
one row per element with the 18 event columns. This is a narrow
transformation: no shuffle, one JSON parse per element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailflow.functions.json import (
    INTEGER_KEYS,
    PAYLOAD_KEYS,
    body_text,
    event_fields,
    json_elements,
    scalar_integer,
    scalar_text,
)
from mailflow.functions.time import utc_midnight
from mailflow.schemas import EVENT_COLUMNS

# Columns kept next to the event columns to order copies of an event.
ORDER_COLUMNS = ("message_id", "element_pos", "ingest_date")


def _checked(fields: Column) -> Column:
    """True, or an error when an id or timestamp isn't an integer or an address has no '@'."""
    wrong = F.when(~scalar_text(fields["email"]).contains("@"), F.raise_error(F.lit("address without '@'")))
    for key in INTEGER_KEYS:
        text = scalar_text(fields[key])
        bad = text.isNotNull() & scalar_integer(fields[key]).isNull()
        wrong = wrong.when(bad, F.raise_error(F.concat(F.lit(f"non-integer {key}: "), text)))
    return wrong.cast("boolean").isNull()


def parse_elements(landing: DataFrame, strict: bool = False, more: Sequence[str] = ()) -> DataFrame:
    """One row per array element of each landing row, with ordering columns.

    Output: the 18 event columns, then ``message_id``, ``element_pos`` (0-based
    position in the array) and ``ingest_date`` of the landing row. Copies are
    kept. With ``strict`` the job fails on a non-integer timestamp or id, or
    an address without '@', whichever columns are read; otherwise those
    values become NULL. ``more`` names further payload keys to add as text.
    """
    elements = landing.select(
        F.posexplode(json_elements(body_text("data"))).alias("element_pos", "element"),
        "message_id",
        "publish_time",
        "ingest_date",
    )
    parsed = elements.select(event_fields(F.col("element"), more).alias("f"), *ORDER_COLUMNS, "publish_time")
    if strict:
        parsed = parsed.where(_checked(F.col("f")))

    def value(key: str) -> Column:
        v = F.col("f")[key]
        if key in INTEGER_KEYS:
            out = scalar_integer(v)
            if key == "timestamp":
                out = F.timestamp_micros(F.try_multiply(out, F.lit(1_000_000)))  # NULL beyond the range
            return out.alias(key)
        return scalar_text(v).alias(key)

    cols = [value(k) for k in PAYLOAD_KEYS]
    return parsed.select(
        *cols,
        F.col("publish_time"),
        utc_midnight("ingest_date").alias("pt"),
        *ORDER_COLUMNS,
        *[scalar_text(F.col("f")[k]).alias(k) for k in more],
    )


def parse_events(landing: DataFrame, strict: bool = False) -> DataFrame:
    """The 18 event columns of every element of every landing row, copies kept."""
    return parse_elements(landing, strict).select(*EVENT_COLUMNS)
