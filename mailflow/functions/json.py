"""Reading webhook event batches.

A landing body is the UTF-8 text of one JSON array of event objects whose
keys vary by kind. Parsing takes two steps:

1. ``json_elements`` splits the array into element texts. A body that is
   not a JSON array (NULL, empty, cut short, a bare object) gives NULL and so
   no events; one odd element does not lose the batch.
2. ``event_fields`` parses each object element once into a struct of texts,
   one per known key. Keys are matched case sensitively; when a key repeats,
   the last occurrence wins.

``scalar_text`` and ``scalar_integer`` then give the text of a JSON scalar,
or an integer, with NULL for missing keys, JSON null, arrays and objects.

Spark's JSON reader gives strings without their quotes and writes numbers
anew, so the string "[x]" and an array look alike, and 1.50 turns into 1.5.
Before the first step such strings and numbers therefore get a mark that
``scalar_text`` takes off again.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level payload keys read into event columns.
PAYLOAD_KEYS = (
    "sg_event_id",
    "sg_message_id",
    "timestamp",
    "event",
    "email",
    "useragent",
    "url",
    "reason",
    "status",
    "attempt",
    "category",
    "marketing_campaign_id",
    "marketing_campaign_name",
    "marketing_campaign_version",
    "marketing_campaign_split_id",
    "sg_user_id",
)

# Keys whose value must be an integer.
INTEGER_KEYS = ("timestamp", "marketing_campaign_id", "sg_user_id")

ELEMENT_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in PAYLOAD_KEYS])

# Stands before marked texts. Unicode sets this code point aside for use within a program.
MARK = "\uFDD0"

# The opening quote of a string that begins like an array or object, or with the mark. No
# closing quote stands before a bracket or backslash, and every quote within a string follows one.
_LOOKALIKE = r'(?<!\\)"(?=[{\[\x{FDD0}]|\\u(?:00[57][bB]|[fF][dD][dD]0))'

# A number whose text a reader may change, and the next number outside of strings.
_REWRITTEN = r"[:,\[]\s*+(?:-?[0-9]++[.eE][0-9.eE+-]*+|-0)\s*+[,\]}]"
_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)

END_OF_BODY = "end-of-body"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Text of a JSON integer, as the payload sends it when it quotes a number.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def body_text(data: Column | str) -> Column:
    """Decode body bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    col = F.col(data) if isinstance(data, str) else data
    return F.make_valid_utf8(col.cast("string"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def marked_text(text: Column) -> Column:
    """JSON text whose scalars can be told from arrays and objects and keep their digits."""
    some = functools.reduce(operator.or_, [text.contains(start) for start in ('"{', '"[', '"\\u', f'"{MARK}')])
    strings = F.when(some, F.regexp_replace(text, _LOOKALIKE, f'"{MARK}')).otherwise(text)
    return F.when(text.rlike(_REWRITTEN), F.regexp_replace(strings, _NUMBER, f'$1"{MARK}$2"')).otherwise(strings)


def json_elements(text: Column) -> Column:
    """Element texts, marked, of a JSON array; NULL unless the text is exactly one JSON array.

    The text is parsed in one pass as the first part of an array of arrays
    whose second part is an end mark. A bare object, text after the array or
    a second value leave the mark out of its place.
    """
    ended = F.concat(F.lit("["), _with(text, marked_text), F.lit(f',["{END_OF_BODY}"]]'))
    parts = F.from_json(ended, T.ArrayType(T.ArrayType(T.StringType())), STRICT_JSON)
    whole = lambda p: (F.size(p) == 2) & (F.get(F.get(p, 1), 0) == END_OF_BODY)
    return _with(parts, lambda p: F.when(whole(p), F.get(p, 0)))


def is_object(element: Column) -> Column:
    """Whether an element is a JSON object; false for a JSON null."""
    return F.coalesce(element.startswith("{"), F.lit(False))


def event_fields(element: Column, more: Sequence[str] = ()) -> Column:
    """Struct of the marked texts of the payload keys and ``more`` keys; NULL for a non-object element."""
    schema = T.StructType([*ELEMENT_SCHEMA, *[T.StructField(k, T.StringType()) for k in more]])
    return F.when(is_object(element), F.from_json(element, schema))


def scalar_text(value: Column) -> Column:
    """Text of a JSON scalar: strings unescaped, numbers and booleans as they were sent."""
    plain = F.when(value.startswith(MARK), F.substring(value, 2, 2**31 - 1)).otherwise(value)
    return F.when(~(value.startswith("{") | value.startswith("[")), plain)


def scalar_integer(value: Column) -> Column:
    """A JSON integer, or a string holding only an integer; NULL otherwise.

    Fractions, exponents, overflowing values and other text give NULL.
    """
    text = scalar_text(value)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))
