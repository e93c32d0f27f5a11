"""Verifying signed webhook requests.

The mail provider signs each request with ECDSA over P-256 and SHA-256. The
signed bytes are the text of the timestamp header immediately followed by
the raw body; the signature header holds base64 of the DER-encoded
signature. Verification runs in an Arrow-batched iterator UDF that loads the
published keys once per task and calls the system OpenSSL library.

Verdicts:

- ``missing_field``: signature or timestamp header absent or empty, or no body
  (an empty body is not missing);
- ``accepted``: the signature verifies under one of the published keys;
- ``bad_signature``: anything else, undecodable signatures included.
"""

from __future__ import annotations

import base64
import binascii
import ctypes
import ctypes.util
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailflow.config import SignatureHeaders
from mailflow.functions.text import header_value
from mailflow.functions.time import utc_date

# The checker below runs in Python workers, which need not have this package
# installed; its code travels with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCEPTED = "accepted"
MISSING_FIELD = "missing_field"
BAD_SIGNATURE = "bad_signature"


class _OpenSSL:
    """Minimal binding of OpenSSL's EVP verification calls."""

    def __init__(self) -> None:
        name = ctypes.util.find_library("crypto") or "libcrypto.so.3"
        lib = ctypes.CDLL(name)
        lib.d2i_PUBKEY.restype = ctypes.c_void_p
        lib.d2i_PUBKEY.argtypes = [ctypes.c_void_p, ctypes.POINTER(ctypes.c_char_p), ctypes.c_long]
        lib.EVP_PKEY_free.argtypes = [ctypes.c_void_p]
        lib.EVP_MD_CTX_new.restype = ctypes.c_void_p
        lib.EVP_MD_CTX_free.argtypes = [ctypes.c_void_p]
        lib.EVP_sha256.restype = ctypes.c_void_p
        lib.EVP_DigestVerifyInit.argtypes = [
            ctypes.c_void_p,
            ctypes.c_void_p,
            ctypes.c_void_p,
            ctypes.c_void_p,
            ctypes.c_void_p,
        ]
        lib.EVP_DigestVerify.argtypes = [
            ctypes.c_void_p,
            ctypes.c_char_p,
            ctypes.c_size_t,
            ctypes.c_char_p,
            ctypes.c_size_t,
        ]
        self.lib = lib

    def load_key(self, der: bytes) -> int | None:
        buf = ctypes.c_char_p(der)
        key = self.lib.d2i_PUBKEY(None, ctypes.byref(buf), len(der))
        return key or None

    def verify(self, key: int, signature: bytes, message: bytes) -> bool:
        ctx = self.lib.EVP_MD_CTX_new()
        try:
            if self.lib.EVP_DigestVerifyInit(ctx, None, self.lib.EVP_sha256(), None, key) != 1:
                return False
            return self.lib.EVP_DigestVerify(ctx, signature, len(signature), message, len(message)) == 1
        finally:
            self.lib.EVP_MD_CTX_free(ctx)


def _decode_signature(text: str) -> bytes | None:
    try:
        return base64.b64decode(text.encode("ascii"), validate=True)
    except (binascii.Error, UnicodeEncodeError, ValueError):
        return None


def signature_checker(public_keys: Sequence[str]):
    """A pandas iterator UDF returning True where a signature verifies under any key.

    ``public_keys`` are base64 DER SubjectPublicKeyInfo texts; they are
    shipped with the function and decoded once per task. Spark may repeat a
    deterministic function in filters on its result; this one is declared
    otherwise, so each signature is checked once.
    """
    keys_b64 = list(public_keys)

    def check(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        ssl = _OpenSSL()
        keys = []
        for k in keys_b64:
            der = _decode_signature(k)
            handle = ssl.load_key(der) if der else None
            if handle:
                keys.append(handle)
        try:
            for signature, signed_at, body in batches:
                out = []
                for sig, ts, raw in zip(signature, signed_at, body):
                    if sig is None or ts is None or raw is None:
                        out.append(False)
                        continue
                    der = _decode_signature(sig)
                    if der is None:
                        out.append(False)
                        continue
                    message = ts.encode("utf-8") + bytes(raw)
                    out.append(any(ssl.verify(k, der, message) for k in keys))
                yield pd.Series(out, dtype=bool)
        finally:
            for k in keys:
                ssl.lib.EVP_PKEY_free(k)

    return F.pandas_udf(check, T.BooleanType()).asNondeterministic()


def request_fields(requests: DataFrame, names: SignatureHeaders = SignatureHeaders()) -> DataFrame:
    """Requests with ``signature``, ``signed_at`` and ``body_bytes`` pulled out."""
    return requests.select(
        "request_id",
        "received_at",
        header_value("headers", names.signature).alias("signature"),
        header_value("headers", names.timestamp).alias("signed_at"),
        "raw_body",
        F.octet_length("raw_body").cast("int").alias("body_bytes"),
        "headers",
    )


def verdict(signature: Column, signed_at: Column, body: Column, public_keys: Sequence[str]) -> Column:
    """Verdict of one request; the signature check runs only for complete requests."""
    missing = (
        signature.isNull()
        | (signature == F.lit(""))
        | signed_at.isNull()
        | (signed_at == F.lit(""))
        | body.isNull()
    )
    checker = signature_checker(public_keys)
    return F.when(missing, F.lit(MISSING_FIELD)).otherwise(
        F.when(checker(signature, signed_at, body), F.lit(ACCEPTED)).otherwise(F.lit(BAD_SIGNATURE))
    )


def verify_requests(
    requests: DataFrame, public_keys: Sequence[str], names: SignatureHeaders = SignatureHeaders()
) -> DataFrame:
    """Every request with its verdict, fields and headers.

    Columns: request_id, received_at, verdict, signature, signed_at,
    raw_body, body_bytes, headers.
    """
    fields = request_fields(requests, names)
    return fields.select(
        "request_id",
        "received_at",
        verdict(F.col("signature"), F.col("signed_at"), F.col("raw_body"), public_keys).alias("verdict"),
        "signature",
        "signed_at",
        "raw_body",
        "body_bytes",
        "headers",
    )


def land_batches(verified: DataFrame, subscription: str = "webhook-ingest") -> DataFrame:
    """Accepted requests as landing rows: body unchanged, request id as message id."""
    return verified.where(F.col("verdict") == F.lit(ACCEPTED)).select(
        F.lit(subscription).alias("subscription_name"),
        F.col("raw_body").alias("data"),
        F.col("request_id").alias("message_id"),
        F.col("received_at").alias("publish_time"),
        F.lit("{}").alias("attributes"),
        utc_date("received_at").alias("ingest_date"),
    )


def quarantine(verified: DataFrame) -> DataFrame:
    """Rejected requests with verdict, headers and body, kept instead of only logged."""
    return verified.where(F.col("verdict") != F.lit(ACCEPTED)).select(
        "request_id", "received_at", "verdict", "headers", "raw_body"
    )
