"""Spark jobs for e-mail delivery and engagement events.

The package turns signed webhook calls from a mail provider into a landing
table of raw JSON batches, parses and deduplicates those batches into daily
event shards, and builds campaign reports (delivery summary, link click
ranking, daily and cumulative engagement) from the shards.

Every operator takes and returns a DataFrame; nothing collects event data on
the Spark driver.
"""

from mailflow.config import RefreshConfig, ReportConfig, report_window, shard_date

__all__ = ["RefreshConfig", "ReportConfig", "report_window", "shard_date"]
