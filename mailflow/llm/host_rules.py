"""Filter documents by quality rules whose limits depend on how a host does as a whole.

Each document is measured once. Some rules reject by themselves: too few words, or too many
words in passages that the text repeats. The others (symbols, capitals, repeated lines, length
of words) have a plain and a strict limit. How often a host's documents break a strict limit
is compared over all hosts: the rates of hosts with few documents are drawn towards the
overall rate, by a beta prior fitted to the spread between the hosts.

A host that breaks a rule more often than `WATCHED` is held to the strict limit of that rule,
every other host to the plain one. A host that breaks rules in more than `REFUSED` of its
documents loses all of them.

Words are runs of characters other than the space and tab to carriage return. Null and empty
texts have none and are rejected. Documents without a host count as one more host. Repeated
rows count each time. An empty table gives an empty result. Texts are measured whole; passages
and lines are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.storage import written
from mailflow.llm.words import SPACED, Words, mixed, word_hashes, words_of

LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
PASSAGE_WORDS = 8
WATCHED, REFUSED = 0.3, 0.8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_letters", "n_lines", "n_dup_lines", "n_repeat_words")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LETTERS = _CAPITALS | np.isin(np.arange(256), np.arange(0x61, 0x7B))
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80


def rules(strict: bool) -> dict[str, Column]:
    """Whether a measured document breaks each rule whose limit depends on the host."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    length = share("word_chars", "n_words")
    return {
        "symbols": share("n_symbols", "n_words") > (0.1 if strict else 0.3),
        "capitals": share("n_capitals", "n_letters") > (0.3 if strict else 0.5),
        "lines": share("n_dup_lines", "n_lines") > (0.2 if strict else 0.4),
        "lengths": ~length.between(3, 12) if strict else ~length.between(2, 20),
    }


def _again(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once, and whether it did before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return np.stack([several, later])


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text in passages that it has at least twice."""
    owner, size = words.text_of_word(), 1
    rolled = mixed(words.hashes() + mixed(owner.astype(np.uint64) + np.uint64(1)))
    while size < PASSAGE_WORDS:
        rolled = mixed(rolled[:-size] + mixed(rolled[size:] + np.uint64(size))) if len(rolled) > size else rolled[:0]
        size *= 2
    first = np.flatnonzero(owner[: len(rolled)] == owner[len(owner) - len(rolled) :])
    first = first[_again(rolled[first])[0]]
    edges = np.zeros(len(owner) + 1, np.int64)
    edges[first] += 1
    edges[first + PASSAGE_WORDS] -= 1
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=words.last - words.first)


def _lines(words: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text that have a word, and those of them that equal an earlier one."""
    ends = np.flatnonzero(words.data == 0x0A)
    starts = np.union1d(ends + 1, offsets[:-1])
    ends = np.union1d(ends, offsets[1:])
    starts = starts[np.searchsorted(starts, words.starts, "right") - 1]  # of each word's line
    starts = starts[np.diff(starts, prepend=-1) > 0]
    ends = ends[np.searchsorted(ends, starts, "right")]
    owner = np.searchsorted(offsets, starts, "right") - 1
    again = _again(word_hashes(words.data, starts, ends) + mixed(owner.astype(np.uint64)))[1]
    count = lambda of: np.bincount(of, minlength=words.last - words.first)
    return count(owner), count(owner[again])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), SPACED, lower=False):
            offsets = words.offsets
            within = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[words.data])])[offsets])
            lines, repeated = _lines(words, offsets)
            figures = {
                "n_words": words.counts,
                "word_chars": within(_CHARACTERS & SPACED),
                "n_symbols": within(_SYMBOLS),
                "n_capitals": within(_CAPITALS),
                "n_letters": within(_LETTERS),
                "n_lines": lines,
                "n_dup_lines": repeated,
                "n_repeat_words": _repeated_words(words),
            }
            own = batch.slice(words.first, words.last - words.first)
            yield pa.RecordBatch.from_arrays([own.column("row"), *[pa.array(figures[m], pa.int64()) for m in MEASURES]], names=["row", *MEASURES])


def measured(docs: DataFrame) -> DataFrame:
    """The figures that rules look at, beside `row`, for each row of (row, text)."""
    kind = docs.schema["row"].dataType.simpleString()
    return docs.select("row", "text").mapInArrow(_measured, f"row {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))


def fails_alone() -> Column:
    """Whether a measured document is rejected whatever its host."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def beta_prior(hosts: DataFrame, failures: str) -> tuple[float, float]:
    """The beta distribution of the hosts' failure rates, from (n, failures) of each, by moments.

    What the rates differ by chance alone is taken off their spread first.
    """
    n, failed = F.col("n"), F.col(failures)
    total, wrong, squares, rates, count = hosts.agg(F.sum("n"), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n), F.count("*")).first()
    if not total:
        return 1.0, 1.0
    mean = (wrong + 0.5) / (total + 1)
    spread = (rates - wrong * wrong / total) / (mean * (1 - mean))
    room = total - squares / total - (count - 1)
    alike = min(max((spread - (count - 1)) / room if room > 0 else 0.0, 1e-4), 0.99)  # within hosts
    return mean * (1 / alike - 1), (1 - mean) * (1 / alike - 1)


def host_verdicts(figures: DataFrame) -> DataFrame:
    """(host, refused, and for each rule whether the host is watched), from measured documents with their host."""
    broken = rules(strict=True)
    names = ["any", *broken]
    any_broken = fails_alone()
    for rule in broken.values():
        any_broken = any_broken | rule
    counts = [F.count_if(c).cast("double").alias(name) for name, c in zip(names, [any_broken, *broken.values()], strict=True)]
    hosts = written(figures.groupBy("host").agg(F.count("*").cast("double").alias("n"), *counts), "hosts")
    rates = {}
    for name in names:
        a, b = beta_prior(hosts, name)
        rates[name] = (F.col(name) + a) / (F.col("n") + (a + b))
    return hosts.select("host", (rates["any"] > REFUSED).alias("refused"), *[(rates[name] > WATCHED).alias(f"watched_{name}") for name in broken])


def judged(docs: DataFrame) -> DataFrame:
    """Each row of (row, host, text): `row`, its measures, `base_failed`, `host_refused` and `kept`."""
    docs = docs.select(F.struct("row", "host").alias("row"), "text")
    figures = written(measured(docs).select("row.*", *MEASURES), "document-figures")
    verdicts = host_verdicts(figures).withColumnRenamed("host", "of_host")
    joined = figures.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")), "left")
    plain, strict = rules(strict=False), rules(strict=True)
    breaks = F.col("refused")
    for name in plain:
        breaks = breaks | plain[name] | (F.col(f"watched_{name}") & strict[name])
    return joined.select(
        "row", *MEASURES, fails_alone().alias("base_failed"), F.col("refused").alias("host_refused"), (~fails_alone() & ~breaks).alias("kept")
    )


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    verdicts = judged(docs.select(F.col("doc_id").alias("row"), F.col("source").alias("host"), "text"))
    return verdicts.select(
        F.col("row").alias("doc_id"),
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_refused"],
    )
