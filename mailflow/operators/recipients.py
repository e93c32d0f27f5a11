"""Recipients over their whole history: profiles, suppression and erasure.

A recipient is an address without its outer spaces and in lower case. Both
reports shuffle events once, by address. A person's events then lie in one
task, sorted, and spill to disk if there are very many.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailflow.functions.json import body_text, event_fields, json_elements, scalar_text
from mailflow.functions.text import address

# Strings, and what opens, closes or separates values outside of them.
_TOKEN = re.compile(rb'"(?:[^"\\]|\\.)*"|[\[\]{},]', re.DOTALL)

ERASURE_KINDS = ("unsubscribe", "spamreport")


def _by_mail(events: DataFrame, wanted: Column | None = None) -> DataFrame:
    """(address, mail, event, status, timestamp) rows with an address, gathered by address."""
    rows = events.select(
        address("email").alias("address"), F.col("sg_message_id").alias("mail"), "event", "status", "timestamp"
    ).where(F.col("address").isNotNull())
    return (rows if wanted is None else rows.where(wanted)).repartition("address")


def _had(*kinds: str) -> Column:
    return F.coalesce(F.max(F.col("event").isin(*kinds)), F.lit(False))


def recipient_profiles(events: DataFrame) -> DataFrame:
    """One row per address: mails delivered, opened and clicked, last activity and mails ignored since."""
    delivery = F.when(F.col("event") == "delivered", F.col("timestamp"))
    mails = (
        _by_mail(events)
        .groupBy("address", "mail")
        .agg(
            _had("delivered").alias("delivered"),
            _had("open").alias("opened"),
            _had("click").alias("clicked"),
            F.min(delivery).alias("first_delivered_at"),
            F.max(delivery).alias("last_delivered_at"),
            F.max(F.when(F.col("event").isin("open", "click"), F.col("timestamp"))).alias("engaged_at"),
        )
        .withColumn("last_engaged_at", F.max("engaged_at").over(Window.partitionBy("address")))
    )
    later = F.col("last_engaged_at").isNull() | (F.col("last_delivered_at") > F.col("last_engaged_at"))
    named = F.col("mail").isNotNull()
    return mails.groupBy("address").agg(
        *[F.count_if(named & F.col(c)).alias(c) for c in ("delivered", "opened", "clicked")],
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.max("last_delivered_at").alias("last_delivered_at"),
        F.max("last_engaged_at").alias("last_engaged_at"),
        F.count_if(named & F.col("delivered") & later).alias("silent_mails"),
    )


def suppression_list(events: DataFrame) -> DataFrame:
    """Addresses that must get no more mail, why, since when, and the mails sent to them since.

    A bounce suppresses unless its status begins with 4, a temporary failure.
    Opting out of one mail group does not.
    """
    hard = ~F.coalesce(F.col("status").startswith("4"), F.lit(False))
    suppresses = F.col("event").isin("spamreport", "unsubscribe") | ((F.col("event") == "bounce") & hard)
    reasons = ("bounce", "spamreport", "unsubscribe")
    mails = (
        _by_mail(events, suppresses | (F.col("event") == "processed"))
        .groupBy("address", "mail")
        .agg(
            *[_had(kind).alias(kind) for kind in reasons],
            F.min(F.when(F.col("event") != "processed", F.col("timestamp"))).alias("suppressed_at"),
            F.max(F.when(F.col("event") == "processed", F.col("timestamp"))).alias("last_sent_at"),
        )
        .withColumn("since", F.min("suppressed_at").over(Window.partitionBy("address")))
    )
    people = mails.groupBy("address").agg(
        F.array_compact(F.array(*[F.when(F.max(kind), kind) for kind in reasons])).alias("reasons"),
        F.min("since").alias("since"),
        F.count_if(F.col("mail").isNotNull() & (F.col("last_sent_at") > F.col("since"))).alias("mails_since"),
    )
    return people.where(F.size("reasons") > 0)


def group_opt_outs(events: DataFrame) -> DataFrame:
    """(address, group_id, opted_out_at) of the opt-outs from single mail groups that are in force.

    ``events`` have the text of ``asm_group_id``. A person's latest choice for a group counts, in
    whatever order events arrive; of two choices in one second, the opt-out.
    """
    out, back = "group_unsubscribe", "group_resubscribe"
    choices = events.where(F.col("event").isin(out, back) & F.col("timestamp").isNotNull())
    choices = choices.select(address("email").alias("address"), F.col("asm_group_id").alias("group_id"), "event", "timestamp")
    choices = choices.where(F.col("address").isNotNull() & F.col("group_id").isNotNull())
    at = lambda kind: F.when(F.col("event") == kind, F.col("timestamp"))
    choices = choices.distinct().withColumn("back_at", F.max(at(back)).over(Window.partitionBy("address", "group_id")))
    in_force = (F.col("event") == out) & (F.col("back_at").isNull() | (F.col("timestamp") >= F.col("back_at")))
    return choices.where(in_force).groupBy("address", "group_id").agg(F.min("timestamp").alias("opted_out_at"))


# ---------------------------------------------------------------- erasure


def without_elements(body: bytes, places: set[int]) -> bytes:
    """A JSON array's bytes without the elements at some places; all other bytes stay."""
    depth, edges = 0, []
    for token in _TOKEN.finditer(body):
        kind = token[0]
        if kind in b"[{":
            depth += 1
            if depth == 1:
                edges.append(token.start())
        elif kind in b"]}":
            depth -= 1
            if depth == 0:
                edges.append(token.start())
                break
        elif kind == b"," and depth == 1:
            edges.append(token.start())
    kept = [body[a + 1 : b] for i, (a, b) in enumerate(zip(edges, edges[1:])) if i not in places]
    return body[: edges[0] + 1] + b",".join(kept) + body[edges[-1] :]


# The function below runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.BinaryType())
def _cut(body: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([None if b is None else without_elements(bytes(b), set(p.tolist())) for b, p in zip(body, places)], dtype=object)


def batch_addresses(landing: DataFrame) -> DataFrame:
    """(body, place, address, event) of every event in landing batches; ``body`` is a digest of the batch's bytes.

    Equal batches share their rows, so redeliveries don't add any.
    """
    elements = landing.select(F.sha2("data", 256).alias("body"), F.posexplode(json_elements(body_text("data"))).alias("place", "element"))
    fields = elements.select("body", "place", event_fields(F.col("element")).alias("f"))
    email, event = scalar_text(F.col("f")["email"]), scalar_text(F.col("f")["event"])
    return fields.select("body", "place", address(email).alias("address"), event.alias("event")).where(F.col("address").isNotNull())


def erasure_requests(*events: DataFrame) -> DataFrame:
    """Distinct addresses that unsubscribed or reported spam in any of the tables of (address, event)."""
    asked = [e.where(F.col("event").isin(*ERASURE_KINDS) & F.col("address").isNotNull()).select("address") for e in events]
    found = asked[0]
    for more in asked[1:]:
        found = found.unionByName(more)
    return found.distinct()


def erased_landing(landing: DataFrame, addresses: DataFrame, requests: DataFrame) -> DataFrame:
    """Landing rows without the events of the requested addresses.

    ``addresses`` comes from ``batch_addresses``. Adds ``events``, the elements
    left, and ``removed``; both are NULL for a body that is not one JSON array.
    Bodies without such events are passed on as they are.
    """
    places = addresses.join(requests, "address", "left_semi").groupBy("body").agg(F.collect_set("place").alias("places"))
    rows = landing.withColumn("body", F.sha2("data", 256)).join(places, "body", "left")
    size = F.array_size(json_elements(body_text("data"))).cast("long")
    removed = F.when(size.isNotNull(), F.coalesce(F.array_size("places"), F.lit(0)).cast("long"))
    rows = rows.withColumn("events", size - removed).withColumn("removed", removed)
    cut = _cut(F.when(F.col("places").isNotNull(), F.col("data")), "places")
    return rows.withColumn("data", F.when(F.col("places").isNull(), F.col("data")).otherwise(cut)).select(*landing.columns, "events", "removed")


def erased_daily(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Daily rows but those of the requested addresses; rows without an address stay."""
    return daily.join(requests.withColumnRenamed("address", "_asked"), address("email") == F.col("_asked"), "left_anti")
