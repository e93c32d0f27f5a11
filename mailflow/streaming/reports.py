"""Live campaign summary over a stream of daily rows.

One stateful aggregation keeps three small tables as Spark state, all keyed
so that late rows only update them:

- ``k``: per (id, name, kind) first report date and count (campaign rows);
- ``e``: per (id, kind, report date) opens and clicks;
- ``u``: per (id, kind, address) first report date.

After each micro-batch the summary is recomputed from the state with the
same operators as the batch report and the output is replaced, so a late
``processed`` event can move an issue date and revise earlier output.

When asked, each micro-batch also records which campaign rows had their
issue date moved by it. The issue dates of every batch are kept as a
snapshot in one of two alternating slots; a batch compares its own with the
previous batch's slot and overwrites its own revisions folder, so a batch
replayed after a failure writes the same rows again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailflow.config import ReportConfig
from mailflow.operators.campaigns import ID, NAME, report_scan
from mailflow.operators.engagement import summary_from_state, summary_state
from mailflow.schemas import REVISION_SCHEMA


def campaign_summary_stream(
    spark: SparkSession,
    daily: DataFrame,
    output: str,
    checkpoint: str,
    now: datetime,
    cfg: ReportConfig = ReportConfig(),
    available_now: bool = True,
    revisions: str | None = None,
) -> StreamingQuery:
    """Keep the campaign summary at ``output`` current as daily rows stream in.

    With ``revisions``, the campaign rows whose issue date a micro-batch
    moved are written to ``{revisions}/batch_id=N`` (see ``issue_revisions``)
    and issue-date snapshots kept under ``{revisions}/_snapshots``.
    """

    def publish(state: DataFrame, batch_id: int) -> None:
        state = state.persist()
        summary = summary_from_state(state, cfg).persist()
        try:
            summary.write.mode("overwrite").parquet(output)
            if revisions is not None:
                record_revisions(spark, summary, revisions, batch_id)
        finally:
            summary.unpersist()
            state.unpersist()

    writer = (
        summary_state(report_scan(daily, now, cfg))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def issue_revisions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Campaign rows present in both snapshots whose issue date differs.

    Both hold (id, name, issue_date), one row per campaign row. Ids and names
    match NULL to NULL; a NULL issue date becoming a date counts as a move.
    Rows new in ``current`` are not revisions: nothing was reported for them.
    """
    p, c = previous.alias("p"), current.alias("c")
    same_row = F.col(f"p.{ID}").eqNullSafe(F.col(f"c.{ID}")) & F.col(f"p.{NAME}").eqNullSafe(F.col(f"c.{NAME}"))
    return (
        c.join(p, same_row)
        .where(~F.col("p.issue_date").eqNullSafe(F.col("c.issue_date")))
        .select(
            F.col(f"c.{ID}").alias(ID),
            F.col(f"c.{NAME}").alias(NAME),
            F.col("p.issue_date").alias("previous_issue_date"),
            F.col("c.issue_date").alias("issue_date"),
        )
    )


def _snapshot(spark: SparkSession, revisions: str, batch_id: int) -> DataFrame | None:
    """Issue dates written by micro-batch ``batch_id``, or None if it wrote none."""
    if batch_id < 0:
        return None
    try:
        snap = spark.read.parquet(f"{revisions}/_snapshots/slot={batch_id % 2}")
    except AnalysisException:
        return None
    return snap.where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")


def record_revisions(spark: SparkSession, summary: DataFrame, revisions: str, batch_id: int) -> None:
    """Write micro-batch ``batch_id``'s revisions and its issue-date snapshot under ``revisions``.

    ``summary`` holds the campaign rows after the batch. Running it again for
    the same batch (a replay after a failure) rewrites the same folders.
    """
    current = summary.select(ID, NAME, "issue_date")
    previous = _snapshot(spark, revisions, batch_id - 1)
    moved = (
        issue_revisions(previous, current)
        if previous is not None
        else spark.createDataFrame([], REVISION_SCHEMA).drop("batch_id")
    )
    moved.write.mode("overwrite").parquet(f"{revisions}/batch_id={batch_id}")
    current.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{revisions}/_snapshots/slot={batch_id % 2}"
    )


def read_revisions(spark: SparkSession, revisions: str) -> DataFrame:
    """All recorded revisions, one row per moved campaign row and micro-batch."""
    try:
        return spark.read.schema(REVISION_SCHEMA).parquet(revisions)
    except AnalysisException:
        return spark.createDataFrame([], REVISION_SCHEMA)
