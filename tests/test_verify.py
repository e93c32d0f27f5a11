"""Request verification with a key pair made up for the test."""

import base64
import datetime as dt
import subprocess

import pytest
from pyspark.sql import Row

from mailflow.operators.verify import land_batches, quarantine, request_fields, verify_requests
from mailflow.schemas import REQUESTS_SCHEMA

SIG = "X-Event-Webhook-Signature"
TS = "X-Event-Webhook-Timestamp"


@pytest.fixture(scope="module")
def keypair(tmp_path_factory):
    """A throwaway P-256 key pair, made up for the test."""
    d = tmp_path_factory.mktemp("key")
    subprocess.run(["openssl", "ecparam", "-name", "prime256v1", "-genkey", "-noout", "-out", str(d / "k.pem")], check=True)
    subprocess.run(["openssl", "ec", "-in", str(d / "k.pem"), "-pubout", "-outform", "DER", "-out", str(d / "pub.der")],
                   check=True, capture_output=True)
    public = base64.b64encode((d / "pub.der").read_bytes()).decode()

    def sign(message: bytes) -> str:
        (d / "m").write_bytes(message)
        out = subprocess.run(["openssl", "dgst", "-sha256", "-sign", str(d / "k.pem"), str(d / "m")],
                             check=True, capture_output=True).stdout
        return base64.b64encode(out).decode()

    return public, sign


def _requests(spark, cases):
    rows = [
        Row(request_id=rid, received_at=dt.datetime(2026, 12, 31, 9, i), headers=h, raw_body=None if b is None else bytearray(b))
        for i, (rid, h, b) in enumerate(cases)
    ]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def test_verdicts(spark, keypair):
    public, sign = keypair
    # Made-up request bodies for the test.
    body = b'[{"email":"a@b.example","event":"open"},\r\n{"email":"c@d.example","event":"click"}]'
    ts = "1798711641"
    good = sign(ts.encode() + body)
    empty_sig = sign(ts.encode())
    cases = [
        ("valid", [Row(name=SIG, value=good), Row(name=TS, value=ts)], body),
        ("lower-case names", [Row(name=SIG.lower(), value=good), Row(name=TS.upper(), value=ts)], body),
        ("retry", [Row(name="Host", value="x"), Row(name=SIG, value=good), Row(name=TS, value=ts)], body),
        ("crlf changed", [Row(name=SIG, value=good), Row(name=TS, value=ts)], body.replace(b"\r\n", b"\n")),
        ("other timestamp", [Row(name=SIG, value=good), Row(name=TS, value="1798711642")], body),
        ("malformed", [Row(name=SIG, value="ab"), Row(name=TS, value=ts)], body),
        ("not base64", [Row(name=SIG, value="%%%"), Row(name=TS, value=ts)], body),
        ("empty signature", [Row(name=SIG, value=""), Row(name=TS, value=ts)], body),
        ("no headers", [], body),
        ("null body", [Row(name=SIG, value=good), Row(name=TS, value=ts)], None),
        ("empty body", [Row(name=SIG, value=empty_sig), Row(name=TS, value=ts)], b""),
    ]
    verified = verify_requests(_requests(spark, cases), [public])
    got = {r.request_id: r.verdict for r in verified.collect()}
    assert got == {
        "valid": "accepted",
        "lower-case names": "accepted",
        "retry": "accepted",
        "crlf changed": "bad_signature",
        "other timestamp": "bad_signature",
        "malformed": "bad_signature",
        "not base64": "bad_signature",
        "empty signature": "missing_field",
        "no headers": "missing_field",
        "null body": "missing_field",
        "empty body": "accepted",
    }
    landed = land_batches(verified).collect()
    assert {r.message_id for r in landed} == {"valid", "lower-case names", "retry", "empty body"}
    assert all(bytes(r.data) == (b"" if r.message_id == "empty body" else body) for r in landed)
    rejected = quarantine(verified).collect()
    assert len(rejected) == 7
    assert {r.request_id: r.headers for r in rejected}["no headers"] == []


def test_unknown_key_is_rejected(spark, keypair, tmp_path):
    public, sign = keypair
    other = tmp_path / "o.pem"
    subprocess.run(["openssl", "ecparam", "-name", "prime256v1", "-genkey", "-noout", "-out", str(other)], check=True)
    der = subprocess.run(["openssl", "ec", "-in", str(other), "-pubout", "-outform", "DER"], check=True, capture_output=True).stdout
    body, ts = b"[]", "1"
    df = _requests(spark, [("r", [Row(name=SIG, value=sign(ts.encode() + body)), Row(name=TS, value=ts)], body)])
    assert verify_requests(df, [base64.b64encode(der).decode()]).first().verdict == "bad_signature"
    assert verify_requests(df, [base64.b64encode(der).decode(), public]).first().verdict == "accepted"


def test_fields_are_kept_byte_for_byte(spark):
    df = _requests(spark, [("r", [Row(name="x-EVENT-webhook-signature", value=" sig "), Row(name=TS, value="")], b"ab")])
    r = request_fields(df).first()
    assert (r.signature, r.signed_at, r.body_bytes) == (" sig ", "", 2)


def test_given_requests_retries_share_verdicts(spark, sf001):
    from mailflow.plans import jobs

    verdicts = jobs.request_verdicts(spark, sf001)
    fields = jobs.request_signatures(spark, sf001)
    rows = verdicts.join(fields, ["request_id", "received_at"]).collect()
    by_content = {}
    for r in rows:
        if r.signature and r.signed_at and r.raw_body is not None:
            by_content.setdefault((r.signature, r.signed_at, bytes(r.raw_body)), set()).add(r.verdict)
    assert all(len(v) == 1 for v in by_content.values())
    assert {r.verdict for r in rows} == {"accepted", "missing_field", "bad_signature"}
