"""Scan texts for license phrases and notices by voting on diagonals.

Every pair of neighbouring words of every text is joined to the places where the templates
have the same pair. Matches of one template whose distance between text and template is the
same lie on a diagonal. A phrase stands where one diagonal has all of its pairs. A notice may
have words added or dropped, so its neighbouring diagonals are merged first; the span then
counts if enough of the notice's pairs are in it and it is about as long as the notice.

Words are runs of letters and digits, lower-cased from A to Z; characters beyond ASCII
count as letters. Null and empty texts have no words and no labels. Each row is scanned on
its own, so repeated rows have equal results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailflow.llm.license_notices import MORE_PHRASES, NOTICES, PHRASES
from mailflow.llm.words import LETTERS, mixed, words_of

#: Diagonals of a notice at most so many words apart belong to one span.
DRIFT = 8
#: Share of a notice's pairs that a span must have, and how much longer it may be.
COVERED, LONGEST = 0.6, 1.5


def word_pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one."""
    return mixed(hashes[:-1] + mixed(hashes[1:] + np.uint64(1))).view(np.int64)


def templates() -> list[tuple]:
    """(pair, template, place, pairs in the template, label, kind) of every place of every template.

    Pairs that notices have in more than one place, such as "of the", don't vote for notices.
    """
    texts = [(t, label, "base") for t, label in PHRASES.items()]
    texts += [(t, label, "phrase") for t, label in MORE_PHRASES.items()]
    texts += [(t, label, "notice") for label, t in NOTICES.items()]
    pairs = [word_pairs(next(words_of(pa.array([t]), LETTERS)).hashes()).tolist() for t, _, _ in texts]
    common = Counter(p for found, (_, _, kind) in zip(pairs, texts, strict=True) if kind == "notice" for p in found)
    rows = []
    for number, (found, (_, label, kind)) in enumerate(zip(pairs, texts, strict=True)):
        places = [(p, k) for k, p in enumerate(found) if kind != "notice" or common[p] == 1]
        rows += [(p, number, k, len(places), label, kind) for p, k in places]
    return rows


def _text_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for words in words_of(batch.column("text"), LETTERS):
            counts, pairs = words.counts, word_pairs(words.hashes()) if len(words.starts) else np.empty(0, np.int64)
            last = np.zeros(len(words.starts), dtype=bool)
            last[words.bounds[1:][counts > 0] - 1] = True
            places = np.concatenate([[0], np.cumsum(np.maximum(counts - 1, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(len(counts))),
                    batch.column("doc_id").slice(words.first, len(counts)),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(places), pa.array(pairs[~last[:-1]])),
                ],
                names=["row", "doc_id", "n_words", "pairs"],
            )
            row += len(counts)


def license_spans(docs: DataFrame) -> DataFrame:
    """One row for each span of each text, and for each text one row without a label.

    Takes (doc_id, text); `row` tells texts apart. `first` is the span's first word, `covered` the
    share of the template's pairs that it has.
    """
    places = docs.sparkSession.createDataFrame(
        templates(), "pair bigint, template int, place int, n_pairs int, label string, kind string"
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _text_pairs, "row bigint, doc_id bigint, n_words bigint, pairs array<bigint>"
    )
    votes = (
        texts.select("row", "doc_id", "n_words", F.posexplode_outer("pairs").alias("at", "pair"))
        .join(F.broadcast(places), "pair", "left")
        .filter(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
    )
    text = ["row", "doc_id", "n_words"]
    template = ["template", "n_pairs", "label", "kind"]
    diagonals = votes.groupBy(*text, *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = (F.col("kind") != "notice") | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*text, *template, "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("covered", F.least(F.lit(1.0), F.col("votes") / F.col("n_pairs")))
    )
    stands = F.when(
        F.col("kind") == "notice",
        (F.col("covered") >= COVERED) & (F.col("last") - F.col("first") < LONGEST * F.col("n_pairs") / COVERED),
    ).otherwise(F.col("votes") == F.col("n_pairs"))
    return spans.select(*text, "first", "covered", F.when(stands, F.col("label")).alias("label"), F.when(stands, F.col("kind")).alias("kind"))


def license_labels(docs: DataFrame) -> DataFrame:
    """Per text: its words, the places of the base phrases, and all labels found.

    `score` is the largest share of a template that one span has.
    """
    base = F.col("kind") == "base"
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return (
        license_spans(docs)
        .groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first"))).cast("bigint").alias("first_word"),
            F.max(F.when(base, F.col("first"))).cast("bigint").alias("last_word"),
            joined(F.when(base, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("covered"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of all documents."""
    return license_labels(spark.read.parquet(f"{tables_dir}/documents.parquet"))
