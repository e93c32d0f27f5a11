"""Parsing landing batches, against a plain-Python reading of the same bytes."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import Row

from mailflow.functions.json import PAYLOAD_KEYS
from mailflow.operators.parse import parse_elements, parse_events
from mailflow.schemas import EVENT_COLUMNS, LANDING_SCHEMA
from mailflow.sources.landing import read_landing
from tests.rows import assert_same_rows

INTEGER = re.compile(r"^[+-]?[0-9]+$")
INTEGER_KEYS = {"timestamp", "marketing_campaign_id", "sg_user_id"}


class Number(str):
    """A JSON number, as it was sent."""


def _text(v):
    if v is None or isinstance(v, (list, dict)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _integer(v):
    if isinstance(v, str) and INTEGER.fullmatch(v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def python_parse(row, keys=PAYLOAD_KEYS):
    """Event rows of one landing row, read with the standard json module."""
    if row["data"] is None:
        return []
    text = bytes(row["data"]).decode("utf-8", errors="replace")
    try:
        elements = json.loads(text, parse_float=Number, parse_int=Number)
    except ValueError:
        return []
    if not isinstance(elements, list):
        return []
    pt = None
    if row["ingest_date"] is not None:
        pt = dt.datetime.combine(row["ingest_date"], dt.time(0))
    out = []
    for el in elements:
        obj = el if isinstance(el, dict) else {}
        values = []
        for k in keys:
            v = obj.get(k)
            if k in INTEGER_KEYS:
                n = _integer(v)
                if k == "timestamp" and n is not None:
                    n = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)
                values.append(n)
            else:
                values.append(_text(v))
        out.append(tuple(values) + (row["publish_time"], pt))
    return out


def test_whole_landing_table_matches_python_reading(spark, sf001):
    landing = read_landing(spark, f"{sf001}/mail_landing.parquet")
    want = [e for r in landing.collect() for e in python_parse(r)]
    got = parse_events(landing).collect()
    assert len(got) > 1000
    assert_same_rows(got, want)


def _landing(spark, bodies, day=dt.date(2026, 12, 1)):
    rows = [
        Row(
            subscription_name="sub",
            data=None if b is None else bytearray(b),
            message_id=str(1000 + i),
            publish_time=dt.datetime(2026, 12, 1, 10, 0) + dt.timedelta(minutes=i),
            attributes="{}",
            ingest_date=day,
        )
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_bodies_that_are_not_one_array_give_no_events(spark):
    bodies = [None, b"", b"[]", b'{"sg_event_id":"a","event":"open"}', b'[{"sg_event_id":"a","event":"op']
    assert parse_events(_landing(spark, bodies)).count() == 0


def test_corner_values(spark):
    # Made-up payloads for the test: odd types and invalid bytes.
    body = (
        b'[{"sg_event_id":"e1","event":"open","email":" Mixed@Case.example","timestamp":"1796089068",'
        b'"category":["a","b"],"marketing_campaign_id":"x121","sg_user_id":7,"reason":{"code":5},'
        b'"url":"https://s.example/caf\xff?q=1"},\r\n'
        b'{"sg_event_id":"e2","timestamp":1796089068.5,"category":"[x]","marketing_campaign_id":10000001006,'
        b'"Event":"click","event":"click","event":"bounce","attempt":"5"}, 5, "text", null]'
    )
    rows = parse_elements(_landing(spark, [body])).orderBy("element_pos").collect()
    assert len(rows) == 5
    first, second = rows[0], rows[1]
    assert first["email"] == " Mixed@Case.example"
    assert first["timestamp"] == dt.datetime(2026, 12, 1, 1, 37, 48)
    assert first["category"] is None
    assert first["marketing_campaign_id"] is None
    assert first["sg_user_id"] == 7
    assert first["reason"] is None
    assert first["url"] == "https://s.example/caf�?q=1"
    assert second["timestamp"] is None
    assert second["category"] == "[x]"
    assert second["marketing_campaign_id"] == 10000001006
    assert second["event"] == "bounce"
    assert second["attempt"] == "5"
    for r in rows[2:]:
        assert all(r[c] is None for c in EVENT_COLUMNS if c not in ("publish_time", "pt"))
    assert [r["element_pos"] for r in rows] == [0, 1, 2, 3, 4]
    assert all(r["pt"] == dt.datetime(2026, 12, 1) for r in rows)


def test_scalars_keep_their_text_and_containers_are_told_apart(spark):
    # Made-up payloads for the test: strings that look like arrays and objects, and unusual numbers.
    bodies = [
        r'["{\"sg_event_id\":\"a\"}", {"sg_event_id":5.0,"attempt":1.50,"status":1e3,"reason":-0,"url":-12.5E-2}]',
        r'[{"sg_event_id":"{\"a\":1.50}","attempt":"[1","status":"\u005b2","reason":"\\","url":"a \"{b\" 1.50,","category":[1.5]}]',
        r'[{"sg_event_id":true,"attempt":"","timestamp":1e3,"marketing_campaign_id":"+5","event":{"x":"{"}}, [{"event":"open"}], 2.50]',
        r'[{"event":1.5 2}]',
        r'[{"event":01.5}]',
        "[{\"event\":\"\uFDD0x\", \"url\": \"1.5\" , \"reason\": 12345678901234567890123 }]",
    ]
    landing = _landing(spark, [b.encode() for b in bodies])
    want = [e for r in landing.collect() for e in python_parse(r)]
    assert len(want) == 7
    assert_same_rows(parse_events(landing).collect(), want)
    values = {r["sg_event_id"]: r for r in parse_events(landing).collect() if r["attempt"]}
    assert [values["5.0"][c] for c in ("attempt", "status", "reason", "url")] == ["1.50", "1e3", "-0", "-12.5E-2"]


def test_buffered_rows_have_no_partition_time(spark):
    df = _landing(spark, [b'[{"sg_event_id":"a"}]'], day=None)
    assert parse_events(df).collect()[0]["pt"] is None


def test_strict_mode_fails_on_bad_values(spark):
    # Made-up payloads for the test.
    good = _landing(spark, [b'[{"sg_event_id":"a","timestamp":"17","email":"a@b","marketing_campaign_id":3}]'])
    assert parse_events(good, strict=True).count() == 1
    for bad in (
        b'[{"sg_event_id":"a","timestamp":"x"}]',
        b'[{"sg_event_id":"a","marketing_campaign_id":"x1"}]',
        b'[{"sg_event_id":"a","email":"no-at-sign"}]',
        b'[{"sg_event_id":"a","timestamp":1.5}]',
    ):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            parse_events(_landing(spark, [bad]), strict=True).count()
