"""Fingerprints of texts that keep every shingle hash below a fixed threshold.

Because the threshold doesn't depend on the text, the fingerprint of a collection is the
union of its texts' fingerprints, and the share of a small text contained in a very large
one can be read off the two fingerprints.

A shingle is five consecutive words in lower case; a text of fewer words is one shingle.
About one hash in `KEPT_PART` is kept. If none of a text's hashes is below the threshold,
its smallest one is kept, so only texts without words (null and empty ones too) have empty
fingerprints. Two empty fingerprints are alike (1), an empty one and another aren't (0).
Equal texts have equal fingerprints, repeated words and rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_PART = 8


def with_fingerprint(df: DataFrame, text: str, name: str, size: int = SHINGLE_WORDS, part: int = KEPT_PART) -> DataFrame:
    """Add the sorted array of kept hashes of a text column."""
    highest = -(1 << 63) + (1 << 64) // part - 1
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rolled = F.transform(name, lambda h, i: F.xxhash64(h, *[F.get(name, i + k) for k in range(1, size)]))
    whole = F.slice(rolled, 1, F.greatest(F.lit(1), F.size(name) - (size - 1)))  # beyond it words are missing
    kept = F.array_sort(F.array_distinct(F.filter(name, lambda h: h <= highest)))
    for step in (F.transform(words, lambda w: F.xxhash64(w)), whole, F.when(F.size(name) > 0, F.struct(kept.alias("kept"), F.array(F.array_min(name)).alias("least")))):
        df = df.withColumn(name, step)
    kept, least = F.col(name)["kept"], F.col(name)["least"]
    return df.withColumn(name, F.when(F.size(kept) > 0, kept).otherwise(F.coalesce(least, F.array().cast("array<bigint>"))))


def merged(fingerprints: Column) -> Column:
    """The fingerprint of a group's texts taken together, as an aggregate."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(fingerprints))))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second text has."""
    return F.when(F.size(part) > 0, F.size(F.array_intersect(part, whole)) / F.size(part)).otherwise(F.lit(1.0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either > 0, shared / either).otherwise(F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    """The kept hashes in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def compared_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint the `edited` text of each row and compare `own`, the text's fingerprint, with it and with `following`."""
    return with_fingerprint(texts, "edited", "changed").select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
