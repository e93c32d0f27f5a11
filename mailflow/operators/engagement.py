"""Opens and clicks attributed to campaigns.

An engagement pair matches an open or click (of any name) with a campaign
row of the same id when the event's age, report date minus issue date, is at
most the period; there is no lower bound. An id with two campaign rows pairs
each event twice, as the original report does.

Totals per campaign row do not need the pairs themselves: the number of
pairs follows from event counts per (id, kind, date), and the distinct
recipients from each recipient's first date per (id, kind). Both inputs are
small aggregates that a streaming job can also keep as state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.config import ReportConfig
from mailflow.functions.text import url_path, url_query
from mailflow.operators.campaigns import ID, NAME, RUN_KEYS, campaign_rows, with_window_end
from mailflow.schemas import DELIVERY_KINDS, ENGAGEMENT_KINDS

SUMMARY_COLUMNS = (
    "issue_date",
    "target_last_date",
    "days",
    "period_date",
    ID,
    NAME,
    *DELIVERY_KINDS,
    "received",
    "open_count",
    "click_count",
    "open_uu",
    "click_uu",
)

CAMPAIGN_COLUMNS = ("issue_date", "period_date", ID, NAME, *DELIVERY_KINDS, "received")

TOTAL_COLUMNS = (*CAMPAIGN_COLUMNS, "open_count", "click_count", "open_uu", "click_uu")


def engagement_rows(scan: DataFrame) -> DataFrame:
    """Opens and clicks with a campaign id."""
    return scan.where(F.col("event").isin(*ENGAGEMENT_KINDS) & F.col(ID).isNotNull())


def engagement_totals(
    campaigns: DataFrame,
    counts: DataFrame,
    seen: DataFrame | None,
    cfg: ReportConfig = ReportConfig(),
    keys: Sequence[str] = RUN_KEYS,
    recipients: DataFrame | None = None,
) -> DataFrame:
    """Campaign rows with open and click totals and distinct recipients.

    ``counts`` has the opens or clicks per (keys, id, kind, report date) and
    ``seen`` each address's first date per (keys, id, kind) (or pass ``recipients``: distinct recipients per keys, id and kind).
    Pairs of every campaign row of an id count (so two names double the
    counts); recipients are distinct over all of them. Totals are NULL, not
    0, when the id has no pair of that kind.
    """
    windows = campaigns.select(*keys, ID, F.date_add("issue_date", cfg.period_days).alias("_until"))
    windows = windows.where(F.col(ID).isNotNull())
    pair_counts = (
        counts.join(windows, [*keys, ID])
        .where(F.col("date") <= F.col("_until"))
        .groupBy(*keys, ID, "event")
        .agg(F.sum("n").alias("count"))
    )
    if recipients is None:
        latest = windows.groupBy(*keys, ID).agg(F.max("_until").alias("_until"))
        by_first_date = seen.groupBy(*keys, ID, "event", "first_date").agg(F.count(F.lit(1)).alias("n"))
        recipients = (
            by_first_date.join(latest, [*keys, ID])
            .where(F.col("first_date") <= F.col("_until"))
            .groupBy(*keys, ID, "event")
            .agg(F.sum("n").alias("uu"))
        )
    per_kind = pair_counts.join(recipients, [*keys, ID, "event"], "left").withColumn(
        "uu", F.coalesce("uu", F.lit(0).cast("long"))
    )
    wide = per_kind.groupBy(*keys, ID).agg(
        *[F.max(F.when(F.col("event") == k, F.col("count"))).alias(f"{k}_count") for k in ENGAGEMENT_KINDS],
        *[F.max(F.when(F.col("event") == k, F.col("uu"))).alias(f"{k}_uu") for k in ENGAGEMENT_KINDS],
    )
    out = campaigns.join(wide, [*keys, ID], "left")
    return out.select(
        *keys, *CAMPAIGN_COLUMNS, *[F.col(c).cast("long").alias(c) for c in TOTAL_COLUMNS[len(CAMPAIGN_COLUMNS):]]
    )


def campaign_summary(totals: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Summary rows: totals plus the last day covered and the days it spans."""
    extra = [k for k in keys if k != "cutoff"]
    return with_window_end(totals).select(*extra, *SUMMARY_COLUMNS)


def engagement_pairs(
    scan: DataFrame,
    campaigns: DataFrame,
    cfg: ReportConfig = ReportConfig(),
    keys: Sequence[str] = RUN_KEYS,
) -> DataFrame:
    """One row per (open or click, campaign row of its id) with age at most the period.

    Columns: keys, id and name of the event, issue date of the campaign row,
    email, days (age), date, timestamp, event, url, url_path, url_query.
    Adaptive execution picks the join from the size of the campaign rows.
    """
    issues = campaigns.select(*keys, ID, "issue_date").where(F.col(ID).isNotNull())
    events = engagement_rows(scan).select(*keys, ID, NAME, "email", "timestamp", "event", "url", "date")
    pairs = events.join(issues, [*keys, ID]).withColumn(
        "days", F.datediff("date", "issue_date").cast("long")
    )
    return pairs.where(F.col("days") <= F.lit(cfg.period_days)).select(
        *keys,
        ID,
        NAME,
        "issue_date",
        "email",
        "days",
        "date",
        "timestamp",
        "event",
        "url",
        url_path("url").alias("url_path"),
        url_query("url").alias("url_query"),
    )


BASE_KEYS = ("event", "date", "days", "url_path", "email")


def engagement_base(pairs: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Pairs reduced to one row per (keys, id, kind, date, age, URL path, address).

    ``n`` counts the pairs; ``query_min`` and ``query_max`` bound their URL
    queries. Every series and the link ranking are functions of these rows,
    so a report computes them once (one scan, one shuffle) and reads them
    for each figure.
    """
    return pairs.groupBy(*keys, ID, *BASE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("url_query").alias("query_min"),
        F.max("url_query").alias("query_max"),
    )


def click_ranking(base: DataFrame, summary: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Clicks and distinct clickers per campaign and URL path, from ``engagement_base`` rows.

    A NULL path is its own group; ``url_query`` is the greatest query of the
    group. Every summary row of the id labels the group. Not sorted.
    """
    extra = [k for k in keys if k != "cutoff"]
    links = (
        base.where(F.col("event") == F.lit("click"))
        .groupBy(*keys, ID, "url_path")
        .agg(
            F.max("query_max").alias("url_query"),
            F.sum("n").alias("count"),
            F.count_distinct("email").alias("uu"),
        )
    )
    labels = summary.select(*extra, "issue_date", "target_last_date", "days", ID, NAME)
    return links.drop("cutoff").join(labels, [*extra, ID]).select(
        *extra,
        "issue_date",
        "target_last_date",
        "days",
        ID,
        NAME,
        "url_path",
        "url_query",
        "count",
        "uu",
    )


def ranking_order() -> list:
    """Issue date, name, clicks descending, clickers descending; NULLs first when ascending."""
    return [
        F.col("issue_date").asc_nulls_first(),
        F.col(NAME).asc_nulls_first(),
        F.col("count").desc_nulls_last(),
        F.col("uu").desc_nulls_last(),
    ]


def summary_order() -> list:
    """Issue date, then name; NULLs first."""
    return [F.col("issue_date").asc_nulls_first(), F.col(NAME).asc_nulls_first()]


def window_profile(
    scan: DataFrame,
    campaigns: DataFrame,
    cfg: ReportConfig = ReportConfig(),
    keys: Sequence[str] = RUN_KEYS,
) -> DataFrame:
    """Per campaign row and kind: opens or clicks before issue, within the period and after."""
    issues = campaigns.select(*keys, ID, NAME, "issue_date").where(F.col(ID).isNotNull())
    events = engagement_rows(scan).select(*keys, ID, "event", "date")
    age = F.datediff("date", "issue_date")
    return (
        events.join(issues, [*keys, ID])
        .groupBy(*keys, ID, NAME, "issue_date", "event")
        .agg(
            F.count(F.when(age < 0, 1)).alias("before"),
            F.count(F.when((age >= 0) & (age <= cfg.period_days), 1)).alias("inside"),
            F.count(F.when(age > cfg.period_days, 1)).alias("after"),
        )
    )


def approx_reach(
    base: DataFrame, campaigns: DataFrame, keys: Sequence[str] = RUN_KEYS, rsd: float = 0.01
) -> DataFrame:
    """Campaign rows with exact open and click counts and approximate distinct recipients.

    Uses HyperLogLog++ (``approx_count_distinct``), whose partial aggregates
    have a fixed size per group however large the audience.
    """
    per_kind = base.groupBy(*keys, ID, "event").agg(
        F.sum("n").alias("count"), F.approx_count_distinct("email", rsd).alias("uu")
    )
    wide = per_kind.groupBy(*keys, ID).agg(
        *[F.max(F.when(F.col("event") == k, F.col("count"))).alias(f"{k}_count") for k in ENGAGEMENT_KINDS],
        *[
            F.max(F.when(F.col("event") == k, F.col("uu"))).cast("double").alias(f"{k}_uu_approx")
            for k in ENGAGEMENT_KINDS
        ],
    )
    return campaigns.join(wide, [*keys, ID], "left").select(
        *keys, ID, NAME, "issue_date", "open_count", "click_count", "open_uu_approx", "click_uu_approx"
    )


def _running(rows: DataFrame, groups: Sequence[str], firsts: DataFrame) -> DataFrame:
    """Add ``total_count`` and ``total_uu``: figures of all rows of the group on or before each date.

    ``firsts`` holds (groups, date, new_uu): recipients first seen that
    date. It is stacked with ``rows`` and one RANGE-framed window sums both,
    so rows sharing a date (different ages of the same day) see the same
    totals. The window runs on per-day aggregates, never on raw events.
    """
    marked = rows.withColumn("new_uu", F.lit(0).cast("long")).withColumn("_row", F.lit(True))
    extra = firsts.withColumn("_row", F.lit(False)).withColumn("count", F.lit(0).cast("long"))
    stacked = marked.unionByName(extra, allowMissingColumns=True)
    w = Window.partitionBy(*groups).orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        stacked.withColumn("total_count", F.sum("count").over(w))
        .withColumn("total_uu", F.sum("new_uu").over(w))
        .where(F.col("_row"))
        .drop("_row", "new_uu")
    )


SERIES_COLUMNS = ("event", "url_path", "url_query", "date", "days", "count", "uu", "total_count", "total_uu")


def kind_series(base: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Per (id, kind, report date, age): count, distinct recipients and running totals.

    Input rows come from ``engagement_base``.

    Totals are over all pairs of the id and kind dated on or before the row's
    date, whatever their age. ``url_path`` and ``url_query`` are ''.
    """
    groups = [*keys, ID, "event"]
    daily = base.groupBy(*groups, "date", "days").agg(
        F.sum("n").alias("count"), F.count_distinct("email").alias("uu")
    )
    firsts = (
        base.where(F.col("email").isNotNull())
        .groupBy(*groups, "email")
        .agg(F.min("date").alias("date"))
        .groupBy(*groups, "date")
        .agg(F.count(F.lit(1)).alias("new_uu"))
    )
    out = _running(daily, groups, firsts)
    return out.select(*keys, ID, "event", F.lit("").alias("url_path"), F.lit("").alias("url_query"), *SERIES_COLUMNS[3:])


def link_series(base: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Per (id, clicked URL path, report date, age): the same figures, labelled 'click_detail'.

    A NULL path is its own group; ``url_query`` is the least query of the row.
    """
    clicks = base.where(F.col("event") == F.lit("click"))
    groups = [*keys, ID, "url_path"]
    # Base rows are unique per address within (id, path, date, age), so
    # counting non-NULL addresses counts distinct clickers.
    daily = clicks.groupBy(*groups, "date", "days").agg(
        F.min("query_min").alias("url_query"),
        F.sum("n").alias("count"),
        F.count("email").alias("uu"),
    )
    firsts = (
        clicks.where(F.col("email").isNotNull())
        .groupBy(*groups, "email")
        .agg(F.min("date").alias("date"))
        .groupBy(*groups, "date")
        .agg(F.count(F.lit(1)).alias("new_uu"))
    )
    out = _running(daily, groups, firsts)
    return out.select(*keys, ID, F.lit("click_detail").alias("event"), *SERIES_COLUMNS[1:])


def event_detail(base: DataFrame, summary: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Per-kind and per-link series stacked and labelled by every summary row of the id."""
    extra = [k for k in keys if k != "cutoff"]
    series = kind_series(base, keys).unionByName(link_series(base, keys)).drop("cutoff")
    labels = summary.select(*extra, "issue_date", ID, NAME)
    return series.join(labels, [*extra, ID]).select(*extra, "issue_date", ID, NAME, *SERIES_COLUMNS)


def detail_order() -> list:
    """Issue date, name, kind descending (open, click_detail, click), path, date; NULLs first."""
    return [
        F.col("issue_date").asc_nulls_first(),
        F.col(NAME).asc_nulls_first(),
        F.col("event").desc_nulls_last(),
        F.col("url_path").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
    ]


def approx_kind_series(base: DataFrame, keys: Sequence[str] = RUN_KEYS, lg_k: int = 14) -> DataFrame:
    """``kind_series`` with approximate distinct recipients, daily and running.

    Each (id, kind, date, age) row keeps an HLL sketch of its recipients;
    running totals merge sketches over a RANGE-framed window, so memory per
    row stays fixed however large the audience.
    """
    groups = [*keys, ID, "event"]
    daily = base.groupBy(*groups, "date", "days").agg(
        F.sum("n").alias("count"), F.hll_sketch_agg("email", lg_k).alias("_sketch")
    )
    w = Window.partitionBy(*groups).orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.withColumn("total_count", F.sum("count").over(w)).withColumn(
        "_running", F.hll_union_agg("_sketch").over(w)
    )
    return out.select(
        *keys,
        ID,
        "event",
        F.lit("").alias("url_path"),
        F.lit("").alias("url_query"),
        "date",
        "days",
        "count",
        F.hll_sketch_estimate("_sketch").cast("double").alias("uu_approx"),
        "total_count",
        F.hll_sketch_estimate("_running").cast("double").alias("total_uu_approx"),
    )


def summary_state(scan: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """The inputs of the campaign summary as one aggregate, tagged by ``part``.

    - ``k``: per (keys, id, name, kind), rows with a name: first date, count;
    - ``e``: per (keys, id, kind, date), opens and clicks: count;
    - ``u``: per (keys, id, kind, address), opens and clicks: first date.

    All three are mergeable (min of dates, sum of counts), so state built
    per shard can be combined into any window of shards, and a streaming
    aggregation can keep it up to date.
    """
    engaged = F.col("event").isin(*ENGAGEMENT_KINDS) & F.col(ID).isNotNull()
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("date")
    parts = F.array(
        F.when(
            F.col(NAME).isNotNull(),
            F.struct(F.lit("k").alias("part"), F.col(NAME).alias("name"), null_s.alias("email"), null_d.alias("day")),
        ),
        F.when(
            engaged,
            F.struct(F.lit("e").alias("part"), null_s.alias("name"), null_s.alias("email"), F.col("date").alias("day")),
        ),
        F.when(
            engaged & F.col("email").isNotNull(),
            F.struct(F.lit("u").alias("part"), null_s.alias("name"), F.col("email").alias("email"), null_d.alias("day")),
        ),
    )
    tagged = scan.select(*keys, ID, "event", "date", F.explode(F.filter(parts, lambda p: p.isNotNull())).alias("p"))
    return tagged.groupBy("p.part", *keys, ID, "p.name", "event", "p.email", "p.day").agg(
        F.min("date").alias("first_date"), F.count(F.lit(1)).alias("n")
    )


STATE_KEYS = ("part", ID, "name", "event", "email", "day")


def merge_state(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine ``summary_state`` rows that share ``keys`` and state keys."""
    return state.groupBy(*keys, *STATE_KEYS).agg(F.min("first_date").alias("first_date"), F.sum("n").alias("n"))


def totals_from_state(state: DataFrame, cfg: ReportConfig = ReportConfig(), keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Campaign rows with open and click totals, computed from ``summary_state`` rows."""
    k = state.where(F.col("part") == "k").select(*keys, ID, F.col("name").alias(NAME), "event", "first_date", "n")
    e = state.where(F.col("part") == "e").select(*keys, ID, "event", F.col("day").alias("date"), "n")
    u = state.where(F.col("part") == "u").select(*keys, ID, "event", "email", "first_date")
    return engagement_totals(campaign_rows(k, cfg, keys), e, u, cfg, keys)


def summary_from_state(state: DataFrame, cfg: ReportConfig = ReportConfig(), keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """The campaign summary computed from ``summary_state`` rows."""
    return campaign_summary(totals_from_state(state, cfg, keys), keys)


def run_recipients(
    seen_by_shard: DataFrame,
    campaigns: DataFrame,
    runs: Sequence[tuple],
    cfg: ReportConfig = ReportConfig(),
) -> DataFrame:
    """Distinct recipients per (run, id, kind) for many report runs at once.

    ``seen_by_shard`` holds (event_date, id, event, email, first_date): each
    address's first report date within one shard. ``campaigns`` holds the
    campaign rows of every run (``run_date``, ``cutoff``, id, issue_date).
    ``runs`` lists (run_date, first shard, cutoff) per run.

    An address counts for a run when one of the run's shards saw it on or
    before the run's last engagement day for that id. Each row gets a
    bitmask of the runs it counts for; masks are OR-ed per address (one
    shuffle of the address rows, not one per run) and the set bits are
    counted per run. Runs are taken 63 at a time.
    """
    out = None
    for start in range(0, len(runs), 63):
        chunk = runs[start:start + 63]
        part = _recipients_chunk(seen_by_shard, campaigns, chunk, cfg)
        out = part if out is None else out.unionByName(part)
    return out


def _bit(i):
    """The long with only bit ``i`` set (powers of two up to 2**62 are exact)."""
    return F.pow(F.lit(2), i).cast("long")


def _recipients_chunk(seen_by_shard: DataFrame, campaigns: DataFrame, runs: Sequence[tuple], cfg: ReportConfig) -> DataFrame:
    n = len(runs)
    run_dates = [r[0] for r in runs]
    until = campaigns.where(F.col("run_date").isin(*run_dates) & F.col(ID).isNotNull()).groupBy("run_date", ID).agg(
        F.date_add(F.max("issue_date"), cfg.period_days).alias("_until")
    )
    per_id = until.groupBy(ID).agg(
        F.array(*[F.max(F.when(F.col("run_date") == F.lit(d), F.col("_until"))) for d in run_dates]).alias("_untils")
    )
    firsts = F.array(*[F.lit(r[1]) for r in runs])
    lasts = F.array(*[F.lit(r[2]) for r in runs])

    def counts_for(acc, i):
        u = F.element_at(F.col("_untils"), i + 1)
        hit = (
            (F.col("event_date") >= F.element_at(firsts, i + 1))
            & (F.col("event_date") <= F.element_at(lasts, i + 1))
            & u.isNotNull()
            & (F.col("first_date") <= u)
        )
        return F.when(hit, acc.bitwiseOR(_bit(i))).otherwise(acc)

    indexes = F.sequence(F.lit(0), F.lit(n - 1))
    masked = seen_by_shard.join(per_id, ID).select(
        ID, "event", "email", F.aggregate(indexes, F.lit(0).cast("long"), counts_for).alias("_mask")
    )
    masks = masked.where(F.col("_mask") != 0).groupBy(ID, "event", "email").agg(F.bit_or("_mask").alias("_mask"))
    hits = masks.select(
        ID,
        "event",
        F.explode(F.filter(indexes, lambda i: F.col("_mask").bitwiseAND(_bit(i)) != 0)).alias("_run"),
    )
    per_run = hits.groupBy("_run", ID, "event").agg(F.count(F.lit(1)).alias("uu"))
    run_of = F.array(*[F.struct(F.lit(r[0]).alias("run_date"), F.lit(r[2]).alias("cutoff")) for r in runs])
    return per_run.select(
        F.element_at(run_of, F.col("_run") + 1)["run_date"].alias("run_date"),
        F.element_at(run_of, F.col("_run") + 1)["cutoff"].alias("cutoff"),
        ID,
        "event",
        "uu",
    )
