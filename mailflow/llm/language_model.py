"""Score whole texts with a gated recurrent language model learnt from the corpus.

The probability of a word is that of its class, given everything before it, times that of
the word within its class. The network predicts classes: each of the most frequent words is
one, the others are classed by their last two bytes, so that any word has a class. The share
of a word within its class follows from counts over all training documents; a word that they
don't have counts as one that they lack.

A first network is fitted to a bounded sample. Every partition then goes on training it with
all its training documents, and the results are averaged by the number of tokens.

Tokens are the words of a text (runs of characters other than the space and tab to carriage
return, with A to Z in lower case) and an end. Null and empty texts are an end alone. Repeated
rows are scored, and counted in training, as often as they occur. Rows without an id are
training documents. Without any training document all counts are 0 and the first network,
untrained, is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm import recurrent
from mailflow.llm.storage import written
from mailflow.llm.words import SPACED, Words, words_of

HELD_OUT_FOLD, FOLDS = 2, 7
#: Words with their own class, and classes of all others.
OWN_CLASSES, ENDINGS = 95, 64
#: The most frequent words, whose counts are sent to every task. Other words' counts are joined.
SHARED_WORDS = 1 << 18
#: Texts that the first network is fitted to, and how often it sees them.
FIRST_TEXTS, FIRST_PASSES = 1500, 3
GATHERED_WORDS = 1 << 22
END_CLASS = OWN_CLASSES + ENDINGS
CLASSES = END_CLASS + 1


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)) == HELD_OUT_FOLD, F.lit(False))


def endings(words: Words) -> np.ndarray:
    """Class of each word by its last two bytes."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    return OWN_CLASSES + (last * 31 + before) % ENDINGS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, ending, counts = map(np.concatenate, zip(*parts, strict=True))
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        return distinct, ending[first], np.bincount(which, counts, len(distinct)).astype(np.int64)

    parts, size = [], 0
    for batch in batches:
        for words in words_of(batch.column("text"), SPACED):
            if len(words.starts):
                parts.append(summed([(words.hashes(), endings(words), np.ones(len(words.starts)))]))
                size += len(parts[-1][0])
            if size > GATHERED_WORDS:
                yield _counted(summed(parts))
                parts, size = [], 0
    if parts:
        yield _counted(summed(parts))


def _counted(columns: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    hashes, ending, counts = columns
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ending), pa.array(counts)], names=["word", "ending", "n"])


class Vocabulary:
    """Classes and counts of the most frequent words."""

    def __init__(self, frequent: pa.Table):
        words, counts = frequent["word"].to_numpy(), frequent["n"].to_numpy()
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        own = np.full(len(words), -1)
        own[:OWN_CLASSES] = np.arange(min(OWN_CLASSES, len(words)))
        self.own = own[order]

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, count (-1: not among the frequent words) and class of each word."""
        hashes = words.hashes().view(np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), dtype=bool)
        if not known.any():
            return hashes, np.full(len(hashes), -1), endings(words)
        own = np.where(known, self.own[at], -1)
        return hashes, np.where(known, self.counts[at], -1), np.where(own >= 0, own, endings(words))

    def classes(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Classes of the tokens of all texts, and their number by text."""
        tokens, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for words in words_of(column, SPACED):
            tokens.append(np.insert(self.look_up(words)[2], words.bounds[1:], END_CLASS))
            counts.append(words.counts + 1)
        return np.concatenate(tokens), np.concatenate(counts)


def train(texts: DataFrame, vocabulary: Vocabulary, first: pa.Table) -> dict[str, np.ndarray]:
    """Fit a network to `first` on the driver, then to all texts in their partitions."""
    trainer = recurrent.Trainer(recurrent.new_network(CLASSES))
    tokens, counts = vocabulary.classes(first["text"])
    for _ in range(FIRST_PASSES):
        trainer.learn(tokens, counts, 64)
    begun = recurrent.flat(trainer.net)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = recurrent.Trainer(recurrent.from_flat(begun, CLASSES), recurrent.LEARNING_RATE / 4), 0
        for batch in batches:
            tokens, counts = vocabulary.classes(batch.column("text"))
            trainer.learn(tokens, counts)
            seen += len(tokens)
        if seen:
            values = recurrent.flat(trainer.net).astype(np.float64)
            yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [values]})

    trained = texts.mapInArrow(learn, "seen bigint, weights array<double>")
    each = trained.select("seen", F.posexplode("weights").alias("at", "weight")).groupBy("at")
    average = each.agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).toArrow().sort_by("at")
    return recurrent.from_flat(average["weight"].to_numpy(), CLASSES) if len(average) else trainer.net


def _scorer(vocabulary: Vocabulary, network: dict[str, np.ndarray], within: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            tokens, counts, sums = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty((3, 0))]
            rare, places = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
            for words in words_of(batch.column("text"), SPACED):
                hashes, known, classes = vocabulary.look_up(words)
                owner, n = words.text_of_word(), len(words.counts)
                gain = np.log10(np.maximum(known, 0) + 1)
                shared = classes >= OWN_CLASSES
                sums.append(np.stack([np.bincount(owner, gain, n), np.bincount(owner, known > 0, n), np.bincount(owner, (gain - within[classes]) * shared, n)]))
                rare.append(hashes[known < 0])
                places.append(places[-1][-1] + np.cumsum(np.bincount(owner[known < 0], minlength=n)))
                tokens.append(np.insert(classes, words.bounds[1:], END_CLASS))
                counts.append(words.counts + 1)
            counts, sums = np.concatenate(counts), np.concatenate(sums, axis=1)
            classes = recurrent.log_probabilities(network, np.concatenate(tokens), counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(len(counts))),
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(counts),
                    pa.array(sums[0]),
                    pa.array(sums[1].astype(np.int64)),
                    pa.array(sums[2] + classes),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(rare))),
                ],
                names=["row", "doc_id", "held_out", "n_tokens", "gain", "known", "score", "rare"],
            )
            row += len(counts)

    return score


def scored_texts(docs: DataFrame) -> DataFrame:
    """Score (doc_id, text) rows; learns from those that `held_out` doesn't name."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out"))
    training = docs.filter("not held_out").select("doc_id", "text")
    found = training.select("text").mapInArrow(_count_words, "word bigint, ending bigint, n bigint")
    counts = written(found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    vocabulary = Vocabulary(counts.select("word", "n").orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow())
    texts = training.count()
    by_ending = counts.join(F.broadcast(_own_words(vocabulary, counts)), "word", "left_anti").groupBy("ending").agg(F.sum(F.col("n") + 1).alias("size"))
    within = np.zeros(CLASSES)
    for r in by_ending.collect():
        within[r["ending"]] = np.log10(r["size"] + 1)
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, distinct = tokens + texts, distinct + (texts > 0)

    first = training.select(F.xxhash64("doc_id", F.lit("first")).alias("order"), "text").orderBy("order").limit(FIRST_TEXTS).toArrow()
    network = train(training.select("text"), vocabulary, first)
    schema = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, gain double, known bigint, score double, rare array<bigint>"
    scored = written(docs.mapInArrow(_scorer(vocabulary, network, within), schema), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_gain"), F.count("n").alias("rare_known"))
    gained, end = F.coalesce("rare_gain", F.lit(0.0)), float(np.log10(texts + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("gain") + gained + end - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("score") + gained).alias("score"),
    )


def _own_words(vocabulary: Vocabulary, counts: DataFrame) -> DataFrame:
    own = vocabulary.words[vocabulary.own >= 0].tolist()
    return counts.sparkSession.createDataFrame([(w,) for w in own], "word bigint")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document."""
    return scored_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
