"""Jobs about mails and recipients, against a plain-Python reading of the same tables."""

import datetime as dt
import math
from bisect import bisect_left
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mailflow.functions.json import PAYLOAD_KEYS
from mailflow.operators.recipients import without_elements
from mailflow.plans import audience, jobs
from mailflow.schemas import DAILY_SCHEMA, LANDING_SCHEMA
from mailflow.sources.daily import write_daily
from tests.rows import assert_same_rows
from tests.test_parse import python_parse

CAMPAIGN, VERSION = "marketing_campaign_id", "marketing_campaign_version"


def address_of(email):
    return (email or "").strip(" ").lower() or None


@pytest.fixture(scope="module")
def stored(spark, sf001):
    rows = [r.asDict() for r in jobs.daily_of(spark, sf001).collect()]
    for r in rows:
        r["address"] = address_of(r["email"])
    return rows


@pytest.fixture(scope="module")
def landed(spark, sf001):
    keys = [*PAYLOAD_KEYS, "sg_machine_open", "asm_group_id"]
    names = [*keys, "publish_time", "pt", "message_id", "element_pos"]
    rows = [
        dict(zip(names, (*e, r["message_id"], i)))
        for r in jobs.landing_of(spark, sf001).collect()
        for i, e in enumerate(python_parse(r, keys))
    ]
    for r in rows:
        r["address"] = address_of(r["email"])
    return rows


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        if all(r[k] is not None for k in keys):
            groups[tuple(r[k] for k in keys)].append(r)
    return groups


def journeys(rows):
    found = {}
    for (mail,), events in grouped(rows, "sg_message_id").items():
        times = lambda kind: min((e["timestamp"] for e in events if e["event"] == kind), default=None)
        ids = lambda kind: len({e["sg_event_id"] for e in events if e["event"] == kind} - {None})
        least = lambda c: min((e[c] for e in events if e[c] is not None), default=None)
        kinds = {e["event"] for e in events}
        outcome = next((k for k in ("bounce", "dropped", "delivered", "deferred", "processed") if k in kinds), None)
        sent, got = times("processed"), times("delivered")
        took = int((got - sent).total_seconds()) if sent and got else None
        found[mail] = (
            mail, least("address"), least(CAMPAIGN), outcome, sent, got, times("open"), times("click"), took,
            ids("deferred"), ids("open"), ids("click"),
        )
    return found


def test_journeys_fold_all_events_of_a_mail(spark, sf001, stored):
    assert_same_rows(audience.message_journeys(spark, sf001).collect(), journeys(stored).values())


def test_event_stored_in_two_shards_counts_once(spark):
    # Made-up rows: one open stored on two days, the later one with another time.
    at = dt.datetime(2026, 11, 1, 12)
    row = dict.fromkeys(DAILY_SCHEMA.fieldNames()) | {"sg_event_id": "e", "sg_message_id": "m", "event": "open", "email": " A@x ", "publish_time": at}
    rows = [row | {"timestamp": t, "event_date": t.date()} for t in (at + dt.timedelta(days=1), at)]
    from mailflow.operators.mails import message_journeys

    found = message_journeys(spark.createDataFrame(rows, DAILY_SCHEMA)).first()
    assert (found.opens, found.opened_at, found.outcome, found.address) == (1, at, None, "a@x")


def test_frequency_counts_mails_of_the_week_before(spark, sf001, stored):
    events = grouped(stored, "sg_message_id")
    times, mails = defaultdict(list), []
    for j in journeys(stored).values():
        if j[5] and j[1]:
            mails.append(j)
            times[j[1]].append(j[5])
    for t in times.values():
        t.sort()
    want = defaultdict(lambda: [0, 0, 0, 0])
    for j in mails:
        t = times[j[1]]
        before = bisect_left(t, j[5]) - bisect_left(t, j[5] - dt.timedelta(days=7))
        kinds = {e["event"] for e in events[(j[0],)]}
        flags = (True, "open" in kinds, "click" in kinds, bool(kinds & {"unsubscribe", "group_unsubscribe", "spamreport"}))
        want[before] = [n + f for n, f in zip(want[before], flags)]
    got = audience.send_frequency_effect(spark, sf001).collect()
    assert_same_rows(got, [(k, *v, *[n / v[0] for n in v[1:]]) for k, v in want.items()])
    assert sum(r.mails for r in got) == len(mails)


def test_versions_are_compared_with_their_siblings(spark, sf001, stored):
    counts = defaultdict(dict)
    rows = [r for r in stored if r[CAMPAIGN] is not None]
    for (campaign, version), events in grouped(rows, CAMPAIGN, VERSION).items():
        having = lambda kind: {e["sg_message_id"] for e in events if e["event"] == kind} - {None}
        got = having("delivered")
        counts[campaign][version] = (len(got), len(got & having("open")), len(got & having("click")))
    want = []
    for campaign, versions in counts.items():
        for version, (n, opened, clicked) in versions.items():
            m, _, others = (sum(v) - own for v, own in zip(zip(*versions.values()), (n, opened, clicked)))
            z = None
            if n and m and 0 < clicked + others < n + m:
                r = (clicked + others) / (n + m)
                z = round((clicked / n - others / m) / math.sqrt(r * (1 - r) * (1 / n + 1 / m)), 6)
            if len(versions) > 1:
                want.append((campaign, version, n, opened, clicked, opened / n if n else None, clicked / n if n else None, z))
    assert want
    assert_same_rows(audience.ab_test_results(spark, sf001).collect(), want)


def z_score(k, n, j, m):
    if not n or not m or not 0 < k + j < n + m:
        return None
    r = (k + j) / (n + m)
    return round((k / n - j / m) / math.sqrt(r * (1 - r) * (1 / n + 1 / m)), 6)


def test_refusals_are_compared_with_the_domains_last_weeks(spark, sf001, stored):
    ids = defaultdict(lambda: {"delivered": set(), "bounce": set()})
    for r in stored:
        if r["event"] in ("delivered", "bounce") and r["sg_event_id"] is not None:
            parts = (r["email"] or "").split("@")
            domain = parts[1].strip(" ").lower() if len(parts) > 1 else None
            ids[r["event_date"], domain][r["event"]].add(r["sg_event_id"])
    days = defaultdict(dict)
    for (day, domain), found in ids.items():
        days[domain][day] = (len(found["delivered"]), len(found["bounce"]))
    want = []
    for domain, counts in days.items():
        for day, (got, refused) in counts.items():
            before = [counts.get(day - dt.timedelta(days=i), (0, 0)) for i in range(1, 29)]
            d, b = (sum(c) for c in zip(*before))
            usual = b / (d + b) if d + b else None
            want.append((day, domain, got, refused, d, b, refused / (got + refused), usual, z_score(refused, got + refused, b, d + b)))
    assert_same_rows(audience.domain_refusals(spark, sf001).collect(), want)


def test_opens_by_mail_programs_are_left_out(spark, sf001, landed):
    campaigns = defaultdict(lambda: [0, 0, 0])
    for events in grouped(landed, "sg_message_id").values():
        opens = [e for e in events if e["event"] == "open"]
        if any(e["event"] == "delivered" for e in events):
            counts = campaigns[min((e[CAMPAIGN] for e in events if e[CAMPAIGN] is not None), default=None)]
            for i, found in enumerate((True, bool(opens), any(e["sg_machine_open"] != "true" for e in opens))):
                counts[i] += found
    want = [(c, n, o, p, o / n, p / n) for c, (n, o, p) in campaigns.items()]
    assert any(o > p for _, _, o, p, *_ in want)
    assert_same_rows(audience.human_open_rates(spark, sf001).collect(), want)


def test_latest_choice_for_a_mail_group_counts(spark, sf001, landed):
    want = []
    for (who, group, _), events in grouped([r | {"one": 1} for r in landed], "address", "asm_group_id", "one").items():
        times = lambda kind: [e["timestamp"] for e in events if e["event"] == kind and e["timestamp"]]
        back = max(times("group_resubscribe"), default=dt.datetime.min)
        out = [t for t in times("group_unsubscribe") if t >= back]
        if out:
            want.append((who, group, min(out)))
    assert want
    assert_same_rows(audience.group_opt_outs(spark, sf001).collect(), want)


def test_opting_out_again_and_in_the_same_second(spark):
    # Made-up choices: (address, group, kind, second).
    from mailflow.operators.recipients import group_opt_outs

    out, back, at = "group_unsubscribe", "group_resubscribe", dt.datetime(2026, 12, 1)
    rows = [(" A@x", "1", out, 1), ("a@x", "1", back, 5), ("a@X ", "1", out, 5), ("a@x", "1", out, 9), ("a@x", "2", out, 1), ("a@x", "2", back, 2), (" ", "1", out, 1), ("b@x", None, out, 1)]
    rows = [(e, g, k, at + dt.timedelta(seconds=s)) for e, g, k, s in rows]
    found = group_opt_outs(spark.createDataFrame(rows, "email string, asm_group_id string, event string, timestamp timestamp")).collect()
    assert [tuple(r) for r in found] == [("a@x", "1", at + dt.timedelta(seconds=5))]


def test_late_events_are_added_once(spark, sf001, work, landed):
    path, last = f"{work}/daily", jobs.REBUILD_LAST
    write_daily(jobs.daily_of(spark, sf001), path)
    merged = jobs.merge_landing_into_daily(spark, sf001, output=path)
    before = merged.collect()
    held = {r.sg_event_id for r in before}
    first = {}
    for e in sorted(landed, key=lambda e: (e["publish_time"], e["message_id"], e["element_pos"])):
        if e["sg_event_id"] is not None and e["timestamp"] and e["timestamp"].date() <= last:
            first.setdefault(e["sg_event_id"], e)
    want = [(*[e[c] for c in DAILY_SCHEMA.fieldNames()[:-1]], e["timestamp"].date()) for i, e in first.items() if i not in held]
    assert want
    assert_same_rows(jobs.recover_late_events(spark, sf001, output=path).collect(), want)
    table = spark.read.schema(DAILY_SCHEMA).parquet(path)
    assert_same_rows(table.collect(), [*map(tuple, before), *want])
    jobs.recover_late_events(spark, sf001, output=path)
    assert_same_rows(spark.read.schema(DAILY_SCHEMA).parquet(path).collect(), [*map(tuple, before), *want])


def test_profiles(spark, sf001, stored):
    want = []
    for (who,), events in grouped(stored, "address").items():
        mails = lambda *kinds: {e["sg_message_id"] for e in events if e["event"] in kinds} - {None}
        times = lambda *kinds: [e["timestamp"] for e in events if e["event"] in kinds] or [None]
        engaged = max(times("open", "click"))
        silent = {e["sg_message_id"] for e in events if e["event"] == "delivered" and (engaged is None or e["timestamp"] > engaged)} - {None}
        want.append((who, len(mails("delivered")), len(mails("open")), len(mails("click")), min(times("delivered")), max(times("delivered")), engaged, len(silent)))
    assert_same_rows(audience.recipient_profiles(spark, sf001).collect(), want)


def suppressing(event):
    kind = event["event"]
    return kind in ("spamreport", "unsubscribe") or kind == "bounce" and not (event["status"] or "").startswith("4")


def test_suppression_covers_stored_and_landed_events(spark, sf001, stored, landed):
    want = []
    for (who,), events in grouped(stored + landed, "address").items():
        why = [e for e in events if suppressing(e)]
        if why:
            since = min((e["timestamp"] for e in why if e["timestamp"]), default=None)
            sent = {e["sg_message_id"] for e in events if e["event"] == "processed" and since and e["timestamp"] and e["timestamp"] > since}
            want.append((who, sorted({e["event"] for e in why}), since, len(sent - {None})))
    assert_same_rows(audience.suppression_list(spark, sf001).collect(), want)


@pytest.mark.parametrize(
    "body, places, left",
    [
        (b'[1, {"a":"],\\"{"} ,\r\n[2,3]]', {1}, b"[1,\r\n[2,3]]"),
        (b' [ "x\xff" , 2 ] ', {0}, b" [ 2 ] "),
        (b'[{"a":[1,{"b":2}]}]', {0}, b"[]"),
        (b'[{"a":"\\\\"},7,8]', {0, 2}, b"[7]"),
    ],
)
def test_elements_are_cut_out_of_their_bytes(body, places, left):
    assert without_elements(body, places) == left


def test_erasure_removes_only_the_events_asked_for(spark, sf001, work, stored, landed):
    asked = {r["address"] for r in stored + landed if r["event"] in ("unsubscribe", "spamreport")} - {None}
    before = jobs.landing_of(spark, sf001)
    after = audience.erase_recipients(spark, sf001, work)
    key = lambda r: (r["message_id"], r["publish_time"], str(r["ingest_date"]), r["subscription_name"], r["events"] if "events" in r else 0)
    old, new = (sorted((r.asDict() for r in df.collect()), key=lambda r: key(r)[:4]) for df in (before, after))
    assert len(old) == len(new) and sum(r["removed"] or 0 for r in new) > 0
    for a, b in zip(old, new):
        assert key(a)[:4] == key(b)[:4] and a["attributes"] == b["attributes"]
        events = python_parse(a)
        left = [e for e in events if address_of(e[PAYLOAD_KEYS.index("email")]) not in asked]
        assert python_parse(b) == left
        if b["removed"]:
            assert (b["events"], b["removed"]) == (len(left), len(events) - len(left))
        else:
            assert a["data"] == b["data"]
    days = spark.read.schema(DAILY_SCHEMA).parquet(f"{work}/mail_events_daily")
    assert days.count() == sum(r["address"] not in asked for r in stored)
    unreadable = spark.read.schema(LANDING_SCHEMA).parquet(f"{work}/unreadable_batches").collect()
    assert len(unreadable) == sum(r["events"] is None and r["data"] is not None for r in new) > 0

    # A second run over the erased tables finds nobody left to erase.
    from mailflow.operators.recipients import batch_addresses, erased_landing, erasure_requests

    clean = spark.read.schema(LANDING_SCHEMA).parquet(f"{work}/mail_landing")
    found = batch_addresses(clean)
    again = erased_landing(clean, found, erasure_requests(found))
    assert again.agg(F.sum("removed")).first()[0] == 0
