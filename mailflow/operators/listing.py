"""Event listings for review, with the recipient address replaced by its hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.functions.text import email_domain

# Address of the provider's sample events, left out of listings.
TEST_ADDRESS = "example@test.com"

LISTING_COLUMNS = (
    "timestamp",
    "event",
    "mail_hashed",
    "email_domain",
    "sg_message_id",
    "marketing_campaign_id",
    "marketing_campaign_name",
    "url",
    "useragent",
    "reason",
    "status",
)


def event_listing(events: DataFrame, exclude_email: str = TEST_ADDRESS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events without NULL or excluded addresses; address as hex MD5 and domain.

    The hash is of the address exactly as stored (no trimming or case
    folding). ``keep`` names extra columns to carry, such as ``event_date``.
    Not sorted; callers sort by event and timestamp where order matters.
    """
    return events.where(F.col("email") != F.lit(exclude_email)).select(
        "timestamp",
        "event",
        F.md5("email").alias("mail_hashed"),
        email_domain("email").alias("email_domain"),
        "sg_message_id",
        "marketing_campaign_id",
        "marketing_campaign_name",
        "url",
        "useragent",
        "reason",
        "status",
        *keep,
    )
