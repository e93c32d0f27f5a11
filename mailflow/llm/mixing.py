"""Mix documents of several sources to target weights.

Each source gets a target, a number of words, and so a number of blocks of equally many words.
The mix is a schedule of slots that take one block each. Slot t lies at the van der Corput
point of t, its binary digits in reverse order, and belongs to the source whose part of the
cumulative numbers of blocks holds that point; so every stretch of the schedule has about the
same mix, and each source has as many slots as blocks. A source's documents lie in shuffled
order on a line of words that is cut into blocks, and its n-th slot takes the n-th block. A
target beyond the source's size starts the line again.

Words are runs of characters other than the space and tab to carriage return. Sources are
in the order of their code points, rows without a source are one more source at the end.
Documents without words are never taken. Repeated rows are separate documents. The order
depends on the data alone, so a second run gives the same mix. An empty table gives an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailflow.llm.storage import written

WEIGHTS = (5, 2, 1)
#: The mix holds so many times the words of all documents, and no source more often than that.
TOTAL_SHARE, MOST_REPEATS = 1.5, 2
SLOT_WORDS = 64
#: Slots and documents whose order one task works out.
RUN_SLOTS, RUN_ROWS = 1 << 16, 1 << 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """A row per source: its number, size in words, and target.

    Targets share the total by weight. One beyond `MOST_REPEATS` times its source's size stops
    there and the rest is shared again. With the sources in the order of the level at which they
    stop, the final level is the highest of those that remain after each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("most", F.col("source_size") * MOST_REPEATS)
    )
    left = F.sum("source_size").over(everything) * TOTAL_SHARE - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return sources.withColumn("level", level).withColumn(
        "target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything))
    ).drop("level", "most")


def running_total(rows: DataFrame, key: str, run: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of `value` over the earlier rows of the same key.

    Rows are summed within short runs, then the runs' sums; no task gets all rows of a key.
    """
    before = lambda *keys: Window.partitionBy(*keys[0]).orderBy(*keys[1]).rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy(key, run).agg(F.sum(value).alias("of_run"))
    runs = runs.select(key, run, F.coalesce(F.sum("of_run").over(before([key], [run])), F.lit(0)).alias("of_earlier"))
    within = F.coalesce(F.sum(value).over(before([key, run], order)), F.lit(0))
    return rows.withColumn("within", within).join(runs, [key, run]).withColumn(name, F.col("of_earlier") + F.col("within")).drop("within", "of_earlier")


def schedule(sources: DataFrame) -> DataFrame:
    """A slot for each block of (source_no, blocks), and the slot's rank among those of its source."""
    upto = F.sum("blocks").over(Window.orderBy("source_no"))
    parts = sources.filter("blocks > 0").select("source_no", (upto - F.col("blocks")).alias("low"), upto.alias("high"))
    total = parts.agg(F.max("high")).first()[0] or 0
    bits = max(0, total - 1).bit_length()
    stretches = parts.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("low") / RUN_SLOTS), F.floor((F.col("high") - 1) / RUN_SLOTS))))
    low, high = F.greatest("low", F.col("stretch") * RUN_SLOTS), F.least("high", (F.col("stretch") + 1) * RUN_SLOTS)
    spread = stretches.repartition(1 + total // RUN_SLOTS, "source_no", "stretch")
    points = spread.select("source_no", F.explode(F.sequence(low, high - 1)).alias("point"))
    digits = F.reverse(F.lpad(F.bin("point"), bits, "0"))
    taken = points.select("source_no", F.conv(digits, 2, 10).cast("bigint").alias("slot") if bits else F.lit(0).cast("bigint").alias("slot"))
    taken = taken.withColumn("run", F.floor(F.col("slot") / RUN_SLOTS))
    return running_total(taken, "source_no", "run", ["slot"], F.lit(1), "block").drop("run")


def mixed_parts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The documents on their sources' lines, and the parts of them that each slot takes.

    Takes (doc_id, source, text). A part has the slot and the words `first` to `last` (exclusive)
    of the document that begins at `start` on its source's line.
    """
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    runs = 1 + sizes.count() // RUN_ROWS
    blocks = F.ceil(F.round("target").cast("bigint") / SLOT_WORDS).alias("blocks")
    sources = written(source_targets(sizes, weights).select("*", blocks), "mix-sources")
    placed = (
        sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
        .select("doc_id", "size", "source_no", "source_size", "target", F.xxhash64("doc_id", F.lit("mix")).alias("shuffled"))
        .withColumn("run", F.floor((F.col("shuffled") / 2.0**64 + 0.5) * runs))
    )
    order = ["shuffled", "doc_id", "size"]
    lines = written(running_total(placed, "source_no", "run", order, F.col("size"), "start").drop("run", "shuffled"), "mix-lines")
    begin = F.col("start") + F.col("again") * F.col("source_size")
    parts = (
        lines.withColumn("again", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
        .withColumn("begin", begin)
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("bigint")))
        .filter("begin < end")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / SLOT_WORDS), F.floor((F.col("end") - 1) / SLOT_WORDS))))
        .hint("merge")
        .join(schedule(sources).hint("merge"), ["source_no", "block"])
        .select(
            "slot",
            "source_no",
            "start",
            "doc_id",
            (F.greatest("begin", F.col("block") * SLOT_WORDS) - F.col("begin")).alias("first"),
            (F.least("end", (F.col("block") + 1) * SLOT_WORDS) - F.col("begin")).alias("last"),
        )
    )
    return lines, parts


def words_taken(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    lines, parts = mixed_parts(docs, weights)
    taken = parts.groupBy("source_no", "start").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    found = lines.filter("size > 0").join(taken, ["source_no", "start"], "left")
    return found.unionByName(lines.filter("size = 0"), allowMissingColumns=True).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return words_taken(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents with their own columns, each as often as the mix takes at least half of it again.

    Rows that share an id are taken equally often; those without an id as often as most of them.
    """
    taken = words_taken(docs.select("doc_id", "source", "text"), weights)
    copies = taken.groupBy(F.col("doc_id").alias("of_id")).agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = rows.join(copies.filter("copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("of_id")))
    return kept.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
