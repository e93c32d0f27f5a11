"""Text helpers: URL parts, address domain and HTTP header lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_path(url: Column | str) -> Column:
    """URL text before the first '?'; the whole URL when it has none."""
    return F.get(F.split(_col(url), "[?]"), 0)


def url_query(url: Column | str) -> Column:
    """Text between the first and second '?'; NULL without '?'. Fragments stay."""
    return F.get(F.split(_col(url), "[?]"), 1)


def email_domain(email: Column | str) -> Column:
    """Text after the first '@' up to any second '@'; NULL without '@'."""
    return F.get(F.split(_col(email), "@"), 1)


def address(email: Column | str) -> Column:
    """The address that identifies a recipient: no outer spaces, lower case; NULL if empty."""
    return F.nullif(F.lower(F.trim(_col(email))), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; other characters are kept as they are."""
    return F.translate(text, _UPPER, _LOWER)


def header_value(headers: Column | str, name: str) -> Column:
    """Value of the first header whose name equals ``name`` ignoring ASCII case.

    NULL when the header is absent; values are returned unchanged.
    """
    wanted = name.lower()
    matches = F.filter(_col(headers), lambda h: ascii_lower(h["name"]) == F.lit(wanted))
    return F.get(matches, 0)["value"]
