"""One report run over the daily table, sharing intermediate results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from mailflow.config import ReportConfig
from mailflow.operators.campaigns import RUN_KEYS, campaign_delivery, with_window_end
from mailflow.operators.engagement import (
    campaign_summary,
    engagement_base,
    engagement_pairs,
    summary_state,
    totals_from_state,
)
from mailflow.sources.workspace import kept


@dataclass
class ReportRun:
    """Intermediate results of one report run (or of many runs keyed by ``run_date``).

    ``scan`` comes from ``report_scan``. What several parts of a report read
    is computed once and kept in the shared folder: campaign rows, the state
    behind the totals, and the reduced engagement pairs. The summary so reads
    the daily table once, reports over single days or links twice.
    """

    scan: DataFrame
    cfg: ReportConfig = field(default_factory=ReportConfig)
    keys: Sequence[str] = RUN_KEYS

    @cached_property
    def campaigns(self) -> DataFrame:
        return kept(campaign_delivery(self.scan, self.cfg, self.keys), "campaigns")

    @cached_property
    def labels(self) -> DataFrame:
        """Campaign rows with ``target_last_date`` and ``days``."""
        return with_window_end(self.campaigns)

    @cached_property
    def totals(self) -> DataFrame:
        return totals_from_state(kept(summary_state(self.scan, self.keys), "summary-state"), self.cfg, self.keys)

    @cached_property
    def summary(self) -> DataFrame:
        return campaign_summary(self.totals, self.keys)

    @cached_property
    def pairs(self) -> DataFrame:
        return engagement_pairs(self.scan, self.campaigns, self.cfg, self.keys)

    @cached_property
    def base(self) -> DataFrame:
        """Pairs reduced by ``engagement_base``."""
        return kept(engagement_base(self.pairs, self.keys), "engagement")
