"""Streaming ingest of captured webhook requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mailflow.config import SignatureHeaders
from mailflow.operators.verify import land_batches, quarantine, verify_requests
from mailflow.sources.landing import write_landing
from mailflow.sources.requests import write_quarantine
from mailflow.sources.workspace import kept


def ingest_stream(
    requests: DataFrame,
    public_keys: Sequence[str],
    landing_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    names: SignatureHeaders = SignatureHeaders(),
) -> StreamingQuery:
    """Verify requests as they arrive; append accepted bodies to landing, the rest to quarantine.

    Each micro-batch checks its signatures once and keeps the verdicts for
    both writes. These add only requests that are not there yet, so a
    micro-batch repeated after a failure neither loses nor doubles any.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        store_requests(kept(verify_requests(batch, public_keys, names), "verified"), landing_path, quarantine_path)

    writer = requests.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def store_requests(verified: DataFrame, landing_path: str, quarantine_path: str) -> None:
    """Append accepted requests to landing and rejected ones to quarantine."""
    write_landing(land_batches(verified), landing_path)
    write_quarantine(quarantine(verified), quarantine_path)
