"""Text jobs on small tables with null, empty, repeated and oddly named rows."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailflow.llm import decontaminate, fingerprints, language_model, licenses, mixing, quality, recurrent, similar_sets, warc

BASE = " ".join(f"word{i}" for i in range(60))
ODD = [
    (1, BASE, "a"),
    (2, BASE.replace("word30", "other"), "a"),
    (3, BASE, None),
    (3, BASE, None),
    (4, None, "b"),
    (5, "", "b"),
    (None, "MIT license x\nline", "a"),
    (7, "one two three", "b"),
    (8, "one two three", "é"),
    (9, "long " * 5000, "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, "doc_id bigint, text string, source string").withColumn("node", F.lit(0)).withColumn("hits", F.lit("x"))


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similar_documents_match_all_pairs(docs):
    sets = []
    for _, text, _ in ODD:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(ODD)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [[ODD[j][0] for j in range(len(ODD)) if group[j] == group[i] and ODD[j][0] is not None] for i in range(len(ODD))]
    want = Counter((d, len(s), min(k, default=None)) for (d, _, _), s, k in zip(ODD, sets, ids, strict=True))
    assert Counter(map(tuple, similar_sets.similar_documents(docs).collect())) == want


def test_one_of_each_keeps_columns_and_textless_rows(docs):
    kept = similar_sets.one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, None, 7, 9])


def test_benchmark_windows(spark, docs):
    items = spark.createDataFrame([(1, " ".join(f"WORD{i}" for i in range(5, 17))), (2, "one two"), (3, None), (None, "long long")], "item_id int, text string")
    found = {(r.doc_id): r.hits[0] for r in decontaminate.with_benchmark_hits(docs.drop("hits"), items).collect()}
    assert [(s["first"], s["last"]) for s in found[1]["spans"]] == [(5, 16)] and found[1]["items"] == ["1"]
    assert found[7]["items"] == ["2"] and found[4]["n_words"] == 0 and found[9]["items"] == [] and found[9]["spans"]
    clean = decontaminate.without_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {4, 5, None}


def test_mix_meets_targets(docs):
    rows = mixing.words_taken(docs).collect()
    assert len(rows) == len(ODD) and all(r.taken <= 2 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[(r.source_size, r.target)] += r.taken
    assert all(abs(n - target) <= mixing.SLOT_WORDS for (_, target), n in taken.items())
    sizes = docs.select("source", mixing.word_count(F.col("text")).alias("size"))
    assert mixing.source_targets(sizes).agg(F.sum("target")).first()[0] == pytest.approx(1.5 * sum(len(words(t)) for _, t, _ in ODD))
    assert sorted(map(tuple, mixing.words_taken(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_small_sources_are_in_the_mix(spark):
    rows = [(i, "word " * 400, "large") for i in range(30)] + [(100 + i, "three small words", f"small{i}") for i in range(12)]
    mix = mixing.words_taken(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    small = [r for r in mix if r.doc_id >= 100]
    assert len(small) == 12 and all(r.taken == round(r.target) == 6 for r in small)
    assert sum(r.taken for r in mix) == pytest.approx(sum({r.source_size: r.target for r in mix if r.doc_id < 100}.values()) + 72, abs=1)


def test_fingerprints_estimate_likeness(spark):
    texts = [("", None), ("a b", "A  b"), (BASE, BASE + " end"), ("x " * 9 + "y", "z")]
    df = spark.createDataFrame(texts, "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa", part=1), "b", "fb", part=1)
    like = [r[0] for r in df.select(fingerprints.likeness(F.col("fa"), F.col("fb"))).collect()]
    assert like == [1.0, 1.0, pytest.approx(56 / 57), 0.0]


def test_license_spans(spark):
    notice = licenses.NOTICES["mit-notice"].replace("merge, ", "")
    rows = [(1, "mit license, MIT License"), (2, f"see {notice} end"), (3, None), (3, "general public"), (4, "the apache license")]
    found = {(r.doc_id, r.n_words): r for r in licenses.license_labels(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert len(found) == 5
    assert found[1, 4][2:6] == (2, 0, 2, "mit")
    assert [r.labels for r in found.values() if r.doc_id == 2] == ["mit-notice"]
    assert found[3, 0].labels == found[3, 2].labels == "" and found[4, 3].first_word == 1


def test_language_model_counts_and_learns(spark):
    rows = [(i, "red green blue " * 20 if i % 2 else "un deux trois " * 20) for i in range(80)] + [(None, None), (81, "")]
    scored = language_model.scored_texts(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len(scored) == len(rows)
    held = [r for r in scored if r.held_out and r.n_tokens > 1]
    assert held and all(r.score > r.base_score and r.n_known == r.n_tokens == 61 for r in held)
    assert all(r.n_tokens == 1 for r in scored if r.doc_id in (None, 81))


def test_lanes_hold_each_token_once():
    import numpy as np

    places, number = recurrent.lanes(np.array([5, 1, 0, 9, 3]), 4)
    assert len(set(places.tolist())) == 18 and number >= 1


def test_quality_rules_tell_shouting_apart(spark):
    rows = [(i, f"WORD{i}!! AGAIN!! {i}" if i % 2 else f"a calm line number {i}.") for i in range(200)] + [(None, None)]
    texts = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id int, quality int")
    kept = quality.good_documents(texts, labels)
    assert kept.columns == texts.columns
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None} == set(range(0, 200, 2))
    assert quality.good_documents(texts, labels.filter("quality = 1")).count() == len(rows)
    assert quality.good_documents(texts, labels.filter("quality = 0")).count() == 0
    assert quality.good_documents(texts.limit(0), labels.limit(0)).count() == 0


def test_archives_round_trip_in_chunks(spark, work, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 64)
    pages = [(1, "http://a\r\nb", "é" * 100), (2, None, "é" * 100), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", "é" * 100)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    records = warc.page_records(table)
    archives = warc.written(warc.payload_chunks(records, 64).mapInArrow(warc._archive_writer(work), "archive string"), "archives")
    rows = warc.read_archives(archives).orderBy("page_id", "chunk").collect()
    last = {r.page_id: r for r in rows if r.last}
    assert len(last) == 6 and last[2].refers_to == 1 and last[4].record_type == "response" and last[5].payload_bytes == 0
    assert b"".join(bytes(r.data) for r in rows if r.page_id == 1).decode() == "é" * 100
    assert last[1].digest == last[2].digest == hashlib.sha256(("é" * 100).encode()).hexdigest()
