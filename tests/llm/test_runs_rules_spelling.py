"""Periodic runs, host rules and spelling groups against plain-Python versions on small random tables."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailflow.llm import host_rules, periodic, spelling

WORD = r"[^\x20\x09-\x0D]+"


def random_texts(seed, count):
    """Texts of few distinct words, some of which repeat a stretch, with odd spacing and empty ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n ", "é " * 700, "x"]
    for _ in range(count):
        letters, words = "abcdeÉ"[: rng.choice([1, 2, 3, 6])], []
        while len(words) < rng.choice([5, 60, 300]):
            unit = [rng.choice(letters) for _ in range(rng.randint(1, 25))]
            words += (unit * 9)[: rng.randint(1, 9 * len(unit))] if rng.random() < 0.4 else unit
        texts.append("".join(w + rng.choice([" ", "\n", "  "]) for w in words))
    return texts


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_match_all_periods_tried_in_turn(spark):
    texts = random_texts(3, 60)
    rows = [(i // 2, text, "x") for i, text in enumerate(texts)]  # ids repeat
    got = periodic.periodic_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string")).collect()
    want, total = Counter(), 0
    for doc_id, text, _ in rows:
        words = re.findall(WORD, text or "")
        runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
        total += len(runs)
    assert total > 50
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in got) == want
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_transform_is_exact(size):
    rows = np.random.default_rng(size).integers(0, periodic.PRIME, (3, size))
    assert (periodic.transformed_back(periodic.transform(rows)) == rows).all()


def test_occurrences_are_those_of_plain_search():
    words = np.random.default_rng(1).integers(0, 2, (200, 12))
    block, place = periodic.occurrences(words[:, :4], words[:, 4:])
    want = {(i, d) for i, row in enumerate(words) for d in range(4) if (row[:4] == row[4 + d : 8 + d]).all()}
    assert set(zip(block.tolist(), place.tolist(), strict=True)) == want


def test_measures_match_plain_counts(spark):
    texts = [*random_texts(5, 40), "a b\na b\n\n\nc # $\na b", "ABC def", "| x |\n" * 30]
    rows = [(i, "h", text) for i, text in enumerate(texts)]
    got = {r.row: r for r in host_rules.judged(spark.createDataFrame(rows, "row int, host string, text string")).collect()}
    assert len(got) == len(rows)
    for i, _, text in rows:
        text = text or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_hosts_are_judged_as_a_whole(spark):
    # Made-up texts: clean ones, ones with a few symbols, and ones with nothing but symbols.
    clean = " ".join(f"word{i}" for i in range(40))
    some, bad = clean + " #" * 8, "# $ " * 3 + " ".join(f"#{i}" for i in range(40))
    hosts = {"good": [clean] * 40 + [some], "mixed": [clean] * 20 + [some] * 20, "awful": [bad] * 40 + [clean], "tiny": [bad, clean], None: [clean] * 5}
    rows = [(i, host, text) for i, (host, text) in enumerate((h, t) for h, texts in hosts.items() for t in texts)]
    kept = defaultdict(Counter)
    for r in host_rules.judged(spark.createDataFrame(rows, "row int, host string, text string")).collect():
        kept[rows[r.row][1]][rows[r.row][2], r.kept] += 1
    assert kept["good"] == {(clean, True): 40, (some, True): 1}
    assert kept["mixed"] == {(clean, True): 20, (some, False): 20}
    assert kept["awful"] == {(bad, False): 40, (clean, False): 1}
    assert kept["tiny"] == {(bad, False): 1, (clean, True): 1}
    assert kept[None] == {(clean, True): 5}
    assert host_rules.judged(spark.createDataFrame([], "row int, host string, text string")).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_match_all_pairs(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(400)]
    texts = [" ".join(w.upper().replace("É", "é") if rng.random() < 0.2 else w for w in rng.choices(words, [1 / (i + 1) for i in range(400)], k=60)) for _ in range(120)]
    counts = Counter(re.findall("[a-zà-ÿ]+", " ".join(texts).replace("A", "a").replace("B", "b")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in beside.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(beside[w]), counts.get(form.get(w))) for w, n in counts.items()}
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None, ""]], "text string, word string")
    assert any(root(w) != form[w] for w in form)
    assert set(map(tuple, spelling.spelling_groups(docs).collect())) == want
    assert spelling.spelling_groups(docs.filter(F.col("text") == "")).count() == 0
