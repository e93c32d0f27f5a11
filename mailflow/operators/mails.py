"""What became of each sent mail, and figures over mails.

A mail is one ``sg_message_id``. Its events can lie in several daily shards,
and the same event in two of them, so events are counted by their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.functions.text import address, email_domain
from mailflow.operators.campaigns import ID

VERSION = "marketing_campaign_version"

# What happened to a mail is the first of these kinds among its events.
OUTCOMES = ("bounce", "dropped", "delivered", "deferred", "processed")

OPT_OUT_KINDS = ("unsubscribe", "group_unsubscribe", "spamreport")

SECONDS_BEFORE = 7 * 24 * 3600


def mail_histories(daily: DataFrame) -> DataFrame:
    """One row per mail, folded from all its events.

    The columns are those of ``message_journeys`` and ``opted_out``. Rows are
    shuffled once, by mail; repeated events then meet in the first grouping.
    """
    mail = "sg_message_id"
    events = daily.where(F.col(mail).isNotNull()).select(
        mail, "event", "sg_event_id", "timestamp", address("email").alias("address"), ID
    )
    once = events.repartition(mail).groupBy(mail, "event", "sg_event_id")
    once = once.agg(F.min("timestamp").alias("at"), F.min("address").alias("address"), F.min(ID).alias(ID))

    def had(*kinds: str) -> Column:
        return F.max(F.col("event").isin(*kinds))

    def first(kind: str) -> Column:
        return F.min(F.when(F.col("event") == kind, F.col("at")))

    def ids(kind: str) -> Column:
        return F.count(F.when(F.col("event") == kind, F.col("sg_event_id")))

    folded = once.groupBy(mail).agg(
        F.min("address").alias("address"),
        F.min(ID).alias(ID),
        F.coalesce(*[F.when(had(kind), kind) for kind in OUTCOMES]).alias("outcome"),
        first("processed").alias("processed_at"),
        first("delivered").alias("delivered_at"),
        first("open").alias("opened_at"),
        first("click").alias("clicked_at"),
        ids("deferred").alias("deferrals"),
        ids("open").alias("opens"),
        ids("click").alias("clicks"),
        F.coalesce(had(*OPT_OUT_KINDS), F.lit(False)).alias("opted_out"),
    )
    return folded.withColumn("seconds_to_deliver", F.unix_seconds("delivered_at") - F.unix_seconds("processed_at"))


def message_journeys(daily: DataFrame) -> DataFrame:
    """One row per mail with its way from processing to delivery, opens and clicks."""
    return mail_histories(daily).select(
        "sg_message_id",
        "address",
        ID,
        "outcome",
        "processed_at",
        "delivered_at",
        "opened_at",
        "clicked_at",
        "seconds_to_deliver",
        "deferrals",
        "opens",
        "clicks",
    )


def send_frequency_effect(daily: DataFrame) -> DataFrame:
    """Rates of opens, clicks and opt-outs by the mails that the recipient got in the seven days before.

    Mails delivered in the same second don't count for each other. The mails
    of a span of time are those up to its end less those up to its start:
    both are running counts, so a recipient with very many mails costs no more per mail.
    """
    mails = mail_histories(daily).where(F.col("delivered_at").isNotNull() & F.col("address").isNotNull())
    by_time = Window.partitionBy("address").orderBy(F.unix_seconds("delivered_at"))
    upto = lambda seconds: F.count(F.lit(1)).over(by_time.rangeBetween(Window.unboundedPreceding, -seconds))
    flags = mails.select(
        (upto(1) - upto(SECONDS_BEFORE + 1)).alias("mails_before"),
        F.col("opened_at").isNotNull().alias("opened"),
        F.col("clicked_at").isNotNull().alias("clicked"),
        "opted_out",
    )
    counted = flags.groupBy("mails_before").agg(
        F.count(F.lit(1)).alias("mails"), *[F.count_if(c).alias(c) for c in ("opened", "clicked", "opted_out")]
    )
    rates = {"open_rate": "opened", "click_rate": "clicked", "opt_out_rate": "opted_out"}
    return counted.select("*", *[(F.col(c) / F.col("mails")).alias(rate) for rate, c in rates.items()])


def compared_shares(k: Column, n: Column, j: Column, m: Column) -> Column:
    """Two-proportion z score of k of n against j of m; NULL where it would divide by zero."""
    share = F.try_divide(k + j, n + m)
    spread = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), m)))
    return F.round(F.try_divide(F.try_divide(k, n) - F.try_divide(j, m), spread), 6)


def ab_test_results(daily: DataFrame) -> DataFrame:
    """Per campaign with several versions, and version: mails delivered, opened and clicked, and how they compare.

    ``click_z`` compares the click rate of a version with that of the others
    together, as a two-proportion z score.
    """
    rows = daily.where(F.col(ID).isNotNull() & F.col(VERSION).isNotNull())
    kinds = {"delivered": "delivered", "opened": "open", "clicked": "click"}
    mails = rows.groupBy(ID, VERSION, "sg_message_id").agg(
        *[F.coalesce(F.max(F.col("event") == kind), F.lit(False)).alias(name) for name, kind in kinds.items()]
    )
    delivered = F.col("sg_message_id").isNotNull() & F.col("delivered")
    counted = mails.groupBy(ID, VERSION).agg(*[F.count_if(delivered & F.col(name)).alias(name) for name in kinds])
    campaign = Window.partitionBy(ID)
    n, clicks = F.col("delivered"), F.col("clicked")
    everyone, all_clicks = F.sum(n).over(campaign), F.sum(clicks).over(campaign)
    compared = counted.select(
        "*", F.count(F.lit(1)).over(campaign).alias("versions"), (everyone - n).alias("m"), (all_clicks - clicks).alias("other_clicks")
    )
    return compared.where(F.col("versions") >= 2).select(
        ID,
        VERSION,
        *kinds,
        F.try_divide("opened", "delivered").alias("open_rate"),
        F.try_divide("clicked", "delivered").alias("click_rate"),
        compared_shares(clicks, n, F.col("other_clicks"), F.col("m")).alias("click_z"),
    )


def domain_refusals(daily: DataFrame, days_before: int = 28) -> DataFrame:
    """Per day and recipient domain: mails delivered and refused, compared with the domain's days before.

    Addresses without '@' form one group, whose domain is NULL. ``refusal_z`` is high where far
    more mails are refused than usual. The window runs over a domain's daily counts, so it
    holds one row per day however much mail the domain gets.
    """
    events = daily.where(F.col("event").isin("delivered", "bounce") & F.col("sg_event_id").isNotNull())
    domain = F.lower(F.trim(email_domain("email"))).alias("email_domain")
    once = events.select("event_date", domain, "event", "sg_event_id").distinct()
    counted = once.groupBy("event_date", "email_domain").agg(
        F.count_if(F.col("event") == "delivered").alias("delivered"), F.count_if(F.col("event") == "bounce").alias("refused")
    )
    before = Window.partitionBy("email_domain").orderBy(F.unix_date("event_date")).rangeBetween(-days_before, -1)
    names = ("delivered", "refused")
    rows = counted.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in names])
    refused, refused_before = F.col("refused"), F.col("refused_before")
    n, m = F.col("delivered") + refused, F.col("delivered_before") + refused_before
    return rows.select(
        "*",
        F.try_divide(refused, n).alias("refused_share"),
        F.try_divide(refused_before, m).alias("usual_share"),
        compared_shares(refused, n, refused_before, m).alias("refusal_z"),
    )


def human_open_rates(events: DataFrame) -> DataFrame:
    """Per campaign: delivered mails, those opened, and those that a person opened.

    ``events`` have the text of ``sg_machine_open``, which is 'true' if a mail program loaded the
    mail by itself. Mails without a campaign are one row.
    """
    opened = F.col("event") == "open"
    by_machine = F.coalesce(F.col("sg_machine_open") == "true", F.lit(False))
    kinds = {"delivered": F.col("event") == "delivered", "opened": opened, "opened_by_people": opened & ~by_machine}
    mails = events.where(F.col("sg_message_id").isNotNull()).groupBy("sg_message_id")
    mails = mails.agg(F.min(ID).alias(ID), *[F.coalesce(F.max(c), F.lit(False)).alias(name) for name, c in kinds.items()])
    counted = mails.where("delivered").groupBy(ID).agg(*[F.count_if(name).alias(name) for name in kinds])
    return counted.select(
        "*",
        (F.col("opened") / F.col("delivered")).alias("open_rate"),
        (F.col("opened_by_people") / F.col("delivered")).alias("human_open_rate"),
    )
