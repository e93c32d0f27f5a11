"""Join documents whose word shingles have a Jaccard similarity of at least 0.8.

A document's set has its distinct shingles of five words. Documents with equal sets are
one node; the rest is a set similarity join that loses no link:

1. Count shingles in a table of fixed size, so that frequent ones are known. Sets are read
   rarest shingle first. Two similar sets then share a shingle among the first fifth or so
   of each, and two shingles among one more.
2. Large sets go into inverted lists by single shingles. Small sets go into lists by pairs
   of shingles, which fewer unrelated sets share. The boundary is the size at which writing
   the pairs costs as much as scanning the longer lists. Sets just above it go into both.
3. Each list is led by the set that shares most entries with others: of an original and its
   edited copies, the original. Each set is compared with the leader that it meets most
   often. Most members of a group of near copies are linked after that.
4. While lists hold many members that are still apart, each list gets another leader and
   the comparison is repeated, until it links less than a twentieth of all nodes.
5. Members of a list that are still apart are compared with each other. Sizes and a parity
   bitmap, from which a least number of differing shingles follows, rule out most pairs
   within the join. Two small sets are paired only in the list of the first shingles that
   they share, not in each of their common lists. The sets themselves decide about the rest.

So the number of pairs written follows the links that are needed to connect a group, not
the square of its size.

Words are runs of characters other than the space and tab to carriage return, with A to Z
in lower case. A text of fewer than five words is one shingle, its whole sequence; null and
empty texts have empty sets and link with nothing. Repeated rows and rows without an id
get the component of their text; a component's name is its smallest doc_id. Sets are told
apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailflow.llm.components import components
from mailflow.llm.storage import removed, written
from mailflow.llm.words import SPACED, mixed, shingles, words_of

SHINGLE_WORDS = 5
#: Counters of the shingle table and how many travel in a row.
COUNTERS, COUNTERS_IN_ROW = 1 << 21, 1 << 16
#: Writing a list entry costs about as much as scanning so many.
WRITE_COST = 32
BITMAP_WORDS = 16
#: Pairs whose sets a task holds together.
PAIRS_AT_ONCE = 64
#: Lists with more pairs than this for each entry get new leaders before all pairs are compared.
PAIRS_PER_ENTRY = 8
#: Bits of the tables that keep most unneeded rows from being moved.
MARKS = 1 << 25


BITS = [f"bits{k}" for k in range(BITMAP_WORDS)]


def shared_least(size):
    """Shingles that a set has in common with any set that is similar to it: 80 %, rounded up."""
    return (4 * size + 4) // 5


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for words in words_of(batch.column("text"), SPACED):
            counts += np.bincount((shingles(words, SHINGLE_WORDS)[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    parts = np.split(counts, COUNTERS // COUNTERS_IN_ROW)
    yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "counts": [p.astype("<i8").tobytes() for p in parts]})


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), "<i8")
    yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles occur in all documents, by the remainder of their hash. 16 MB whatever the input."""
    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(_count_shingles, schema).repartition("part").mapInArrow(_add_counts, schema)
    return np.concatenate([np.frombuffer(r.counts, "<i8") for r in sorted(parts.collect())])


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """0 for counters that hold no shingle of note, and more for more frequent ones."""
    mean = counts.mean()
    beyond = counts - mean - 4 * np.sqrt(mean)
    return np.where(beyond > 0, np.log2(np.maximum(beyond, 0) + 1) * 4 + 1, 0).astype(np.uint8)


def set_hashes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set."""
    run = np.concatenate([[np.uint64(0)], np.cumsum(mixed(sets + np.uint64(1)), dtype=np.uint64)])
    return mixed(np.diff(run[bounds]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _describe(classes: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), SPACED):
                sets, bounds = shingles(words, SHINGLE_WORDS)
                sizes = np.diff(bounds)
                ranked = (classes[(sets % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (sets >> np.uint64(8))
                kept = np.where(sizes > 3, sizes - shared_least(sizes) + 2, 0)
                first = [np.sort(ranked[a:b])[:n] for a, b, n in zip(bounds[:-1].tolist(), bounds[1:].tolist(), kept.tolist(), strict=True)]
                places = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
                bitmap = _bitmaps(sets, bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(words.first, words.last - words.first),
                        pa.array(sizes),
                        pa.array(set_hashes(sets, bounds), mask=sizes == 0),
                        pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(first).view(np.int64))),
                        *[pa.array(np.ascontiguousarray(bitmap[:, k])) for k in range(BITMAP_WORDS)],
                    ],
                    names=["doc_id", "size", "node", "rare", *BITS],
                )

    return describe


def bit_table(ids: DataFrame) -> np.ndarray:
    """A table of fixed size with the bits of all given ids set; it tells most other ids apart."""
    marks = ids.select(F.pmod("id", F.lit(MARKS)).alias("place")).selectExpr("place div 64 AS at", "shiftleft(1L, CAST(place % 64 AS INT)) AS bit")
    found = marks.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(MARKS // 64, dtype=np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def marked(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = ids.astype(np.int64) % MARKS
    return (table[place // 64] >> (place % 64).astype(np.uint64)) & np.uint64(1) > 0


def _bitmaps(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of shingles for each remainder of their hashes."""
    width = BITMAP_WORDS * 64
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.bincount(owner * width + (sets % np.uint64(width)).astype(np.int64), minlength=width * (len(bounds) - 1))
    return np.packbits((counts & 1).astype(np.uint8).reshape(-1, width), axis=1).view(np.int64)


def _texts_of(ids: np.ndarray, nodes: np.ndarray):
    """The texts, compressed, of documents whose id and whose node are marked in the tables."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            doc_ids = batch.column("doc_id")
            batch = batch.filter(pa.array(marked(ids, doc_ids.fill_null(0).to_numpy()) | doc_ids.is_null().to_numpy(zero_copy_only=False)))
            for words in words_of(batch.column("text"), SPACED):
                hashes = set_hashes(*shingles(words, SHINGLE_WORDS))
                wanted = np.flatnonzero(marked(nodes, hashes) & (words.counts > 0))
                packed = [pack(batch.column("text")[words.first + i].as_buffer()) for i in wanted.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[wanted]), pa.array(packed, pa.binary())], names=["node", "packed"])

    return texts


def _sets_of(packed: pa.Array) -> list[np.ndarray]:
    """The sets of compressed texts; a text that repeats is read once."""
    unpack, found = zstandard.ZstdDecompressor().decompress, []
    once = packed.dictionary_encode()
    for words in words_of(pa.array([unpack(t.as_buffer()) for t in once.dictionary], pa.binary()), SPACED):
        sets, bounds = shingles(words, SHINGLE_WORDS)
        found += np.split(sets, bounds[1:-1])
    return [found[i] for i in once.indices.to_pylist()]


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for first in range(0, batch.num_rows, PAIRS_AT_ONCE):
            pairs = batch.slice(first, PAIRS_AT_ONCE)
            for a, b in zip(_sets_of(pairs.column("packed_a")), _sets_of(pairs.column("packed_b")), strict=True):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * shared >= 80 * (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(near, pa.bool_()))


def may_be_similar(a: str, b: str) -> Column:
    """Whether sizes and bitmaps allow two sets to be similar: at most a ninth of all shingles differ."""
    differ = sum((F.bit_count(F.col(f"{a}.{k}").bitwiseXOR(F.col(f"{b}.{k}"))) for k in BITS), F.lit(0))
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return (5 * small >= 4 * large) & (9 * differ <= small + large)


def verified(pairs: DataFrame, named: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs (a, b) of nodes whose sets are similar.

    One text for each node is moved, found by the smallest doc_id that `named` has for it.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = named.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("id")).filter("id is not null")
    texts = _texts_of(bit_table(ids), bit_table(nodes.select(F.col("node").alias("id"))))
    texts = docs.select("doc_id", "text").mapInArrow(texts, "node bigint, packed binary")
    texts = written(texts.groupBy("node").agg(F.min("packed").alias("packed")), "compared-texts")
    both = pairs
    for side in "ab":
        both = both.join(texts.select(F.col("node").alias(side), F.col("packed").alias(f"packed_{side}")), side)
    links = written(both.select("a", "b", "packed_a", "packed_b").mapInArrow(_similar, "a bigint, b bigint"), "node-links")
    removed(texts)
    return links


def small_size(counts: np.ndarray) -> int:
    """Largest size of sets for which pairs of shingles cost no more than the lists of single ones."""
    total, width = float(counts.sum()), len(counts)
    squares = (width * float((counts.astype(float) ** 2).sum()) - total**2) / (width - 1)
    partners, size = max(0.0, squares / max(total, 1.0)), 4
    single = lambda n: n - shared_least(n) + 1
    while size < 200 and (single(size + 1) + 1) / 2 - 1 <= partners / WRITE_COST:
        size += 1
    return size


def list_keys(small: int) -> Column:
    """The lists that a set goes into."""
    size, single = F.col("size"), F.size("rare") - 1
    alone = F.when(size > small, F.slice("rare", 1, F.greatest(single, F.lit(0)))).otherwise(F.array().cast("array<bigint>"))
    pairs = F.flatten(F.transform("rare", lambda x, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda y: F.xxhash64(x, y))))
    return F.concat(alone, F.when(size * 4 <= small * 5, pairs).otherwise(F.array().cast("array<bigint>")))


def shared_lists(described: DataFrame, small: int) -> DataFrame:
    """(key, node) of all lists with at least two nodes."""
    keyed = described.filter("size > 3").withColumn("keys", list_keys(small))
    shared = keyed.select(F.explode("keys").alias("key"), "node").groupBy("key")
    shared = shared.agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    shared = written(shared.select("key"), "shared-keys")
    table = bit_table(shared.select(F.col("key").alias("id")))

    @F.arrow_udf("array<bigint>")
    def in_lists(keys: pa.Array) -> pa.Array:
        places, values = keys.offsets.to_numpy(), keys.values.to_numpy()
        kept = marked(table, values) if len(values) else np.empty(0, dtype=bool)
        upto = np.concatenate([[0], np.cumsum(kept)])[places].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(upto), pa.array(values[kept]))

    entries = keyed.select(F.explode(in_lists("keys")).alias("key"), "node").distinct()
    lists = written(entries.join(shared, "key"), "shingle-lists")
    removed(shared)
    return lists


def central_leaders(lists: DataFrame) -> DataFrame:
    """(node, leader): the leader that a node meets in most lists; each list's most connected node leads it."""
    sizes = lists.groupBy("key").agg(F.count("*").alias("n"))
    weights = lists.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("weight"))
    leaders = lists.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("first"))
    met = lists.join(leaders.select("key", F.col("first.node").alias("leader")), "key")
    met = met.filter("node <> leader").groupBy("node", "leader").count()
    return met.groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))


def _still_apart(lists: DataFrame, marks: DataFrame, joined: DataFrame) -> DataFrame:
    """Entries, with their marks, of the lists that hold nodes of different components."""
    placed = lists.select("key", "node").join(joined.withColumnRenamed("id", "node"), "node", "left")
    placed = written(placed.withColumn("component", F.coalesce("component", "node")), "placed-nodes")
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    entries = written(placed.join(several.select("key"), "key", "left_semi").join(marks, "node"), "list-entries")
    removed(placed)
    return entries


def _many_pairs(entries: DataFrame) -> bool:
    """Whether the lists hold far more pairs of nodes that are apart than they have entries."""
    parts = entries.groupBy("key", "component").agg(F.count("*").cast("double").alias("n")).groupBy("key")
    parts = parts.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
    entries, pairs = parts.agg(F.sum("n"), F.sum(F.col("n") * F.col("n") - F.col("within")) / 2).first()
    return (pairs or 0) > PAIRS_PER_ENTRY * (entries or 0)


def _led_pairs(entries: DataFrame, turn: int) -> DataFrame:
    """Each node with one other that leads a list of both in this turn and may be similar."""
    own = F.struct("node", "component", "size", *BITS)
    leaders = entries.groupBy("key").agg(F.max_by(own, F.xxhash64("key", "node", F.lit(turn))).alias("leader"))
    met = entries.select("key", own.alias("own")).join(leaders, "key")
    met = met.filter(F.col("own.component") != F.col("leader.component")).filter(may_be_similar("own", "leader"))
    return met.groupBy(F.col("own.node").alias("a")).agg(F.max("leader.node").alias("b"))


def _all_pairs(entries: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pairs of one list that are in different components and may be similar.

    Both sets of a pair are read in the same order, so the first shingles that they share name
    one list, in which the pair counts. Large sets have no prefix here and count in every list.
    """
    a, b = (entries.join(prefixes, "node", "left").alias(side) for side in "ab")
    common = F.array_intersect("a.rare", "b.rare")
    first = (F.col("a.key") == F.xxhash64(F.get(common, 0), F.get(common, 1))) | (F.col("a.key") == F.get(common, 0))
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & may_be_similar("a", "b")
    near = near & F.coalesce(first, F.lit(True))
    return a.join(b, near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = shingle_counts(docs)
    schema = "doc_id bigint, size bigint, node bigint, rare array<bigint>, " + ", ".join(f"{k} bigint" for k in BITS)
    described = written(docs.mapInArrow(_describe(frequency_classes(counts)), schema), "shingle-sets")
    small = small_size(counts)
    lists = shared_lists(described, small)
    listed = lists.select("node").distinct()
    marks = described.select("node", "size", *BITS).join(listed, "node", "left_semi").distinct()
    marks = written(marks, "set-marks")
    prefixes = described.filter(F.col("size") * 4 <= small * 5).select("node", "rare")
    prefixes = written(prefixes.join(listed, "node", "left_semi").dropDuplicates(["node"]), "set-prefixes")
    named = written(described.select("doc_id", "size", "node"), "set-names")
    removed(described)

    led = central_leaders(lists).alias("led").join(marks.alias("a"), F.col("led.node") == F.col("a.node")).join(marks.alias("b"), F.col("led.leader") == F.col("b.node"))
    led = led.filter(may_be_similar("a", "b")).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    links = verified(written(led, "node-pairs"), named, docs)
    entries, turn = _still_apart(lists, marks, components(links)), 0
    while _many_pairs(entries):
        turn += 1
        more = verified(written(_led_pairs(entries, turn), "node-pairs"), named, docs)
        links = links.unionByName(more)
        if 20 * more.count() < marks.count():
            break
        removed(entries)
        entries = _still_apart(lists, marks, components(links))
    removed(lists, marks)
    more = verified(written(_all_pairs(entries, prefixes), "node-pairs"), named, docs)
    removed(entries, prefixes)
    joined = components(links.unionByName(more))
    named = named.join(joined.withColumnRenamed("id", "node"), "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    names = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with their own columns, one of each group of near copies: that with the smallest id.

    Of rows that repeat this id, one stays. Documents without words and rows without an id all stay.
    """
    kept = similar_documents(docs).filter("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = Window.partitionBy("row.doc_id").orderBy(F.xxhash64("row.text"), F.length("row.text"))
    once = rows.filter("row.doc_id is not null").join(kept, F.col("row.doc_id") == F.col("kept_id"), "left_semi")
    once = once.withColumn("copy", F.row_number().over(same)).filter("copy = 1").select("row.*")
    return once.unionByName(rows.filter("row.doc_id is null").select("row.*"))
