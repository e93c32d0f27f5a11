"""Find passages of benchmark items in documents with Wu-Manber search over words.

A window is `window` consecutive words of an item; a shorter item is one window.
All windows of a length are searched at once. A table maps each block of words to
the number of words that can be skipped safely, because no window has that block
nearer to its end. Where nothing can be skipped, the hash of the last block names
the few windows to compare word by word.

Words are runs of letters and digits, lower-cased from A to Z; characters beyond
ASCII count as letters. Each row is searched on its own: repeated rows give
repeated results, null and empty texts have no words and no hits, and other
columns pass through. Items without words have no windows; an item without an id
marks words as hit but isn't listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.storage import written
from mailflow.llm.words import LETTERS, mixed, words_of

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass over the documents. A larger benchmark takes more passes.
PASS_BYTES = 32 << 20
LANE_WORDS = 512
HITS = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"
HITS_ARROW = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()})),
        "items": pa.list_(pa.string()),
    }
)


class WindowSearch:
    """Shift table and suffix buckets of windows of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(self.length, 2 if len(windows) < 100_000 else 3)
        suffix = self._blocks(windows, np.full(len(windows), self.length - 1), np.arange(len(windows)))
        order = np.argsort(suffix, kind="stable")
        self.windows, self.items, self.suffix = windows[order], items[order], suffix[order]
        self.mask = np.uint64((1 << max(16, int(len(windows) * self.length * 8).bit_length())) - 1)
        self.shift = np.full(int(self.mask) + 1, self.length - self.block + 1, dtype=np.int64)
        for end in range(self.block - 1, self.length):  # the nearest to the end comes last and stays
            blocks = self._blocks(windows, np.full(len(windows), end), np.arange(len(windows)))
            self.shift[blocks & self.mask] = self.length - 1 - end

    def _blocks(self, words: np.ndarray, ends: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the blocks that end at the given words."""
        out = np.zeros(len(ends), dtype=np.uint64)
        for k in range(self.block):
            out = mixed(out + (words[ends - k] if row is None else words[row, ends - k]))
        return out

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word of each occurrence and the window's row; many lanes of the text advance together."""
        at = np.arange(self.length - 1, len(words), LANE_WORDS)
        stop = np.minimum(at + LANE_WORDS, len(words))
        found = [np.empty(0, dtype=np.int64)]
        while len(at):
            shift = self.shift[self._blocks(words, at) & self.mask]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        ends = np.concatenate(found)
        suffix = self._blocks(words, ends)
        low, high = np.searchsorted(self.suffix, suffix, "left"), np.searchsorted(self.suffix, suffix, "right")
        ends = np.repeat(ends, high - low)
        rows = np.arange(len(ends)) + np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)
        for k in range(self.length):
            same = self.windows[rows, self.length - 1 - k] == words[ends - k]
            ends, rows = ends[same], rows[same]
        return ends, rows


def searches(items: pa.Table, window: int) -> list[WindowSearch]:
    """One search for each length of window that the items have."""
    by_length = defaultdict(list)
    for words in words_of(items["text"], LETTERS):
        hashes = words.hashes()
        for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            if high > low:
                size = min(window, int(high - low))
                rows = np.lib.stride_tricks.sliding_window_view(hashes[low:high], size)
                by_length[size].append((rows, np.full(len(rows), words.first + i)))
    return [WindowSearch(*map(np.concatenate, zip(*found, strict=True))) for found in by_length.values()]


def _spans(covered: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last words of the runs of covered words that lie within one text."""
    edge = np.zeros(len(covered) + 1, dtype=bool)
    edge[bounds] = True
    inside = np.concatenate([[False], covered, [False]])
    first = np.flatnonzero(covered & (~inside[:-2] | edge[:-1]))
    last = np.flatnonzero(covered & (~inside[2:] | edge[1:]))
    return first, last


def benchmark_hits(text: Column, items: pa.Table, window: int = WINDOW_WORDS) -> Column:
    """Number of words, spans of hit words and ids of occurring items of each text."""
    tables, ids = searches(items, window), items["item_id"].to_pylist()

    @F.arrow_udf(HITS)
    def hits(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for words in words_of(column, LETTERS):
                hashes, owner = words.hashes(), words.text_of_word()
                marks, occurring = np.zeros(len(hashes) + 1, dtype=np.int64), []
                for table in tables:
                    ends, rows = table.find(hashes)
                    within = owner[ends] == owner[ends - table.length + 1]
                    ends, rows = ends[within], rows[within]
                    np.add.at(marks, ends - table.length + 1, 1)
                    np.add.at(marks, ends + 1, -1)
                    occurring.append(np.stack([owner[ends], table.items[rows]]))
                first, last = _spans(np.cumsum(marks[:-1]) > 0, words.bounds)
                spans, items_of = defaultdict(list), defaultdict(set)
                for i, a, b in zip(owner[first].tolist(), first.tolist(), last.tolist(), strict=True):
                    spans[i].append({"first": a - int(words.bounds[i]), "last": b - int(words.bounds[i])})
                for i, item in np.unique(np.concatenate([np.empty((2, 0), np.int64), *occurring], axis=1), axis=1).T.tolist():
                    if ids[item] is not None:
                        items_of[i].add(ids[item])
                out += [
                    {"n_words": n, "spans": spans.get(i, []), "items": sorted(items_of.get(i, ()))}
                    for i, n in enumerate(words.counts.tolist())
                ]
            yield pa.array(out, type=HITS_ARROW)

    return hits.asNondeterministic()(text)


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add a column `hits` (a list with an entry for each pass over the documents).

    The benchmark is sent to every task, so its size is summed first: each pass takes as
    many items as make up `PASS_BYTES`, and what earlier passes found is written between them.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + int(total // PASS_BYTES)
    docs = docs.withColumn("hits", F.array().cast(f"array<{HITS}>"))
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        found = benchmark_hits(F.col("text"), part, window)
        docs = docs.withColumn("found", found).withColumn("hits", F.concat("hits", F.array("found"))).drop("found")
        if k + 1 < passes:
            docs = written(docs, "benchmark-hits")
    return docs


def _hit_words() -> Column:
    """Number of words in the union of all passes' spans."""
    spans = F.array_sort(F.flatten(F.col("hits.spans")))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("upto"))
    return F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(acc["upto"], s["first"] - 1))).alias("n"),
            F.greatest(acc["upto"], s["last"]).alias("upto"),
        ),
        lambda acc: acc["n"],
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in benchmark passages, and a digest of the items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.flatten(F.col("hits.items"))))
    return found.select(
        "doc_id",
        F.col("hits")[0]["n_words"].alias("n_words"),
        _hit_words().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    own = docs.columns
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col("text"))
    kept = with_benchmark_hits(packed, benchmark).filter(F.size(F.flatten(F.col("hits.spans"))) == 0)
    return kept.select("row.*")
