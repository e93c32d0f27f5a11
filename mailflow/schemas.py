"""Fixed table schemas. Every read names its schema; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Event kinds sent by the mail provider.
EVENT_KINDS = (
    "processed",
    "deferred",
    "delivered",
    "open",
    "click",
    "bounce",
    "dropped",
    "spamreport",
    "unsubscribe",
    "group_unsubscribe",
    "group_resubscribe",
)

# Delivery kinds reported per campaign, in report column order.
DELIVERY_KINDS = ("processed", "delivered", "deferred", "dropped", "bounce")

# Engagement kinds.
ENGAGEMENT_KINDS = ("open", "click")

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("subscription_name", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)

LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

# The 18 parsed event columns, in table order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("sg_event_id", T.StringType()),
        T.StructField("sg_message_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("useragent", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("marketing_campaign_id", T.LongType()),
        T.StructField("marketing_campaign_name", T.StringType()),
        T.StructField("marketing_campaign_version", T.StringType()),
        T.StructField("marketing_campaign_split_id", T.StringType()),
        T.StructField("sg_user_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("pt", T.TimestampType()),
    ]
)

EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

# The daily table: the event columns plus the shard column.
DAILY_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])

DAILY_COLUMNS = tuple(f.name for f in DAILY_SCHEMA.fields)

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("headers", HEADER_TYPE),
        T.StructField("raw_body", T.BinaryType()),
    ]
)

KEYS_SCHEMA = T.StructType(
    [
        T.StructField("key_id", T.StringType()),
        T.StructField("public_key", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("headers", HEADER_TYPE),
        T.StructField("raw_body", T.BinaryType()),
    ]
)

# One campaign row whose issue date moved in one micro-batch of the live summary.
REVISION_SCHEMA = T.StructType(
    [
        T.StructField("marketing_campaign_id", T.LongType()),
        T.StructField("marketing_campaign_name", T.StringType()),
        T.StructField("previous_issue_date", T.DateType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
