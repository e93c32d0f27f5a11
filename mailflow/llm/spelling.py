"""Group spellings of a word that differ in one letter.

Words are runs of the letters A to Z and U+00C0 to U+00FF, A to Z in lower case, with at least
`LEAST_LETTERS` letters and `LEAST_COUNT` occurrences in all texts. Two words are near if one
inserted, deleted or replaced letter turns one into the other.

Near words are found without comparing all pairs. One word gives two chunks that don't
overlap, its halves. The other word gives its runs of letters of that length at the places
where a chunk can lie after one edit, moved by one at most. The edit leaves one chunk whole;
as it lies in the other half, it leaves a quarter of the word there whole as well. Words meet
in a chunk together with such a quarter, since halves of short words are too common, and their
edit distance then decides. The shorter word of a pair gives the chunks, of two equally long
words the smaller one.

A word's form is the near word that occurs most often, by code point the smallest of several,
if it occurs at least `FORM_RATIO` times as often as the word itself. Forms lead from word to
word to the group's root; as counts double at each step, there are few.

Null and empty texts have no words. Repeated rows count each time, other columns don't matter.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.functions.text import ascii_lower
from mailflow.llm.storage import removed, written

LEAST_LETTERS, LEAST_COUNT, FORM_RATIO = 5, 3, 2
LETTERS = r"[a-z\x{C0}-\x{FF}]+"


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = words.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= LEAST_COUNT)


def with_chunks(words: DataFrame, longer: int) -> DataFrame:
    """Each word with its pieces, as a word of `size` letters or one that has `longer` letters more.

    A piece is a chunk with a quarter of the other half: what is left without the quarter, number
    `edited`, that holds the edit. What follows the edit is moved by `longer`.
    """
    size = F.length("word") - longer
    half = F.floor(size / 2)
    bounds = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    piece = lambda i: F.concat(F.substring("word", F.lit(1), bounds[i].cast("int")), F.substring("word", (bounds[i + 1] + longer + 1).cast("int"), F.length("word")))
    pieces = F.explode(F.array(*[F.struct(F.lit(i).alias("edited"), piece(i).alias("letters")) for i in range(4)]))
    return words.select("word", size.alias("size"), pieces.alias("piece")).select("word", "size", "piece.*")


def near_words(words: DataFrame) -> DataFrame:
    """(word, other) for all pairs of near words, each pair once."""
    keys = ["size", "edited", "letters"]
    others = with_chunks(words, 0).unionByName(with_chunks(words, 1)).withColumnRenamed("word", "other")
    a, b = with_chunks(words, 0).alias("a"), others.alias("b")
    meet = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in keys]
    once = (F.length("other") > F.length("word")) | (F.col("word") < F.col("other"))
    near = F.levenshtein("word", "other", 1) == 1
    return a.join(b, meet[0] & meet[1] & meet[2] & once & near).select("word", "other").distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where the forms lead from each word."""
    roots = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        removed(roots)
        roots = found
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")


def spelling_groups(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the texts."""
    words = written(word_counts(docs), "word-counts")
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    most = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = both.join(others, "other").groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("most.less"))
    kept = F.col("form_n") >= FORM_RATIO * F.col("n")
    known = written(
        known.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(kept, F.col("most.other")).alias("form"), F.when(kept, F.col("form_n")).alias("form_n")
        ),
        "word-forms",
    )
    roots = with_roots(known.filter("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
