"""Score text quality with a sparse ensemble of rules.

A small forest is grown on statistics of labelled texts. Every path from a tree's
root is a rule, a conjunction of bounds on statistics. A logistic regression with an
L1 penalty keeps the rules that help and weighs them. The result is one Spark column
expression, so scoring is a projection: no Python, no shuffle.

The statistics cover the whole text and depend on nothing else. A null or empty text
scores as a text whose statistics are all 0. Every row gets a score; repeated rows
get equal ones. Labels of one document that disagree are averaged and rounded. Without
labels of both kinds there is nothing to learn: every text then scores as the one kind
there is, or 1 without any label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled rows that the rules are learnt from: those with the smallest hashes of their ids.
TRAINING_ROWS = 12_000
TREES, DEPTH, PENALTY = 24, 3, 0.002
HELD_OUT_FOLD, FOLDS = 2, 4
THRESHOLD = 0.7


def statistics(text: Column) -> dict[str, Column]:
    """Figures of a whole text, each a share or a mean that doesn't grow with its length."""
    text = F.coalesce(text, F.lit(""))
    size, words = F.length(text), F.split(text, " ")
    distinct = F.log1p(F.size(F.array_distinct(words))) / F.log1p(F.size(words))  # hardly falls as a text grows
    figures = {
        "upper_share": F.regexp_count(text, F.lit(r"\p{Lu}")) / size,
        "symbol_share": F.regexp_count(text, F.lit(r"[#-&*+<=>@^_`~]")) / size,
        "bar_share": 1 - F.length(F.replace(text, F.lit("|"), F.lit(""))) / size,
        "shout_share": 1 - F.length(F.replace(text, F.lit("!"), F.lit(""))) / size,
        "stop_share": 1 - F.length(F.replace(text, F.lit("."), F.lit(""))) / size,
        "word_length": size / F.size(words),
        "distinct_words": distinct,
    }
    return {name: F.when(size > 0, value).otherwise(F.lit(0.0)) for name, value in figures.items()}


STATISTICS = (
    "upper_share",
    "symbol_share",
    "bar_share",
    "shout_share",
    "stop_share",
    "word_length",
    "distinct_words",
)


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics that must all hold: (statistic, above, threshold)."""

    bounds: frozenset[tuple[str, bool, float]]

    def holds(self) -> Column:
        parts = [F.col(name) > at if above else F.col(name) <= at for name, above, at in sorted(self.bounds)]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole & part
        return whole.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; `score` is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + rule.holds() * weight
        return 1 / (1 + F.exp(-total))


def _rules_of(node, path: frozenset = frozenset()) -> set[Rule]:
    """The rule of every node below the root of a fitted tree."""
    found = {Rule(path)} if path else set()
    if node.subtreeDepth() > 0:
        name, at = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
        found |= _rules_of(node.leftChild(), path | {(name, False, at)})
        found |= _rules_of(node.rightChild(), path | {(name, True, at)})
    return found


def fold(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS))


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit the ensemble to at most `rows` labelled documents outside the held-out fold."""
    spark = docs.sparkSession
    known = (
        labels.filter(F.col("quality").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT_FOLD))
        .groupBy("doc_id")
        .agg(F.round(F.avg("quality")).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = texts.select("label", *[c.alias(n) for n, c in statistics(F.col("text")).items()]).toPandas()
    if sample["label"].nunique() < 2:
        return RuleEnsemble(-10.0 if len(sample) and not sample["label"].any() else 10.0, {})
    table = spark.createDataFrame(sample).coalesce(1).cache()
    try:
        inputs = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(table)
        forest = RandomForestClassifier(
            featuresCol="statistics", labelCol="label", numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=7
        ).fit(inputs)
        rules = sorted(set().union(*[_rules_of(t._java_obj.rootNode()) for t in forest.trees]), key=lambda r: sorted(r.bounds))
        held = table.select("label", F.array(*[r.holds() for r in rules]).alias("held"))
        vectors = held.select("label", array_to_vector("held").alias("rules"))
        lasso = LogisticRegression(
            featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=100
        ).fit(vectors)
    finally:
        table.unpersist()
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def with_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add the column `score` to documents given as (row: struct of their columns, text)."""
    figures = docs.select("row", *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    return figures.select("row", ensemble.score().alias("score"))


def packed(docs: DataFrame) -> DataFrame:
    """All columns in one struct beside the text, so that no added name can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, and whether its label could have been learnt from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ensemble = learn_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_quality(packed(docs), ensemble).select(
        F.col("row.doc_id").alias("doc_id"),
        F.coalesce(fold(F.col("row.doc_id")) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least `THRESHOLD`, with their own columns."""
    scored = with_quality(packed(docs), learn_rules(docs, labels))
    return scored.filter(F.col("score") >= THRESHOLD).select("row.*")
