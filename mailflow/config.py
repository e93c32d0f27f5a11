"""Report and refresh settings, and the shard dates they imply.

Dates derived here are plain Python values computed from the run time
``now``; they enter plans as literals, so Catalyst can fold them and prune
partitions with them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class ReportConfig:
    """Settings of the campaign reports.

    time_zone: zone of report dates (issue date, campaign age, daily series).
    period_days: last campaign age, in days, that counts as engagement.
    lookback_days: how many daily shards before the cutoff a report reads;
        7 * 4 * 12 = 336, so 337 shards including the cutoff.
    """

    time_zone: str = "Asia/Tokyo"
    period_days: int = 7
    lookback_days: int = 336


@dataclass(frozen=True)
class RefreshConfig:
    """Settings of the daily shard refresh.

    deadline: UTC time of day on D+1 of the run that finalises shard D.
        Arrivals published later never reach shard D.
    """

    deadline: time = time(8, 0)


@dataclass(frozen=True)
class SignatureHeaders:
    """Names, in any letter case, of the headers that carry a request's signature and its timestamp."""

    signature: str = "X-Event-Webhook-Signature"
    timestamp: str = "X-Event-Webhook-Timestamp"


def as_utc(now: datetime) -> datetime:
    """The instant ``now`` as an aware UTC datetime; naive values are read as UTC."""
    if now.tzinfo is None:
        return now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc)


def utc_day(now: datetime) -> date:
    """UTC calendar date of the instant ``now``."""
    return as_utc(now).date()


def shard_date(now: datetime, days_back: int, cfg: ReportConfig = ReportConfig()) -> date:
    """UTC date of the local midnight that starts today in ``cfg.time_zone``, moved back.

    With a zone east of UTC the local midnight falls on the previous UTC day,
    so ``shard_date(now, 0)`` for Asia/Tokyo is the UTC day before the Tokyo
    date of ``now``: the last shard that a report run at ``now`` covers.
    """
    zone = ZoneInfo(cfg.time_zone)
    local_today = as_utc(now).astimezone(zone).date()
    local_midnight = datetime.combine(local_today, time(0), tzinfo=zone)
    return (local_midnight.astimezone(timezone.utc) - timedelta(days=days_back)).date()


def report_window(now: datetime, cfg: ReportConfig = ReportConfig()) -> tuple[date, date]:
    """First and last daily shard (inclusive) read by a report run at ``now``."""
    return shard_date(now, cfg.lookback_days, cfg), shard_date(now, 0, cfg)
