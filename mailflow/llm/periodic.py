"""Find stretches of a text that repeat a few words over and over.

A run is a stretch of words in which words `period` apart are the same, at least four periods
and six words long, and as long as it can be. Its period is its smallest one.

Periods are searched by scale, those from 2 ** k up to the next power of two together. Blocks
of 2 ** k words are taken at every second multiple of their length; a run that long holds one
of them together with its next occurrence. The convolution of a block with the words behind it
gives the sum of squared differences at every distance at once. Words are small integers there
and sums stay below the modulus, so a number-theoretic transform gives them exactly, and 0
marks the distances at which the block occurs again. From each such place the run is extended
to both sides by comparing words.

Every word of a run occurs in it four times or more, so blocks with a rarer word are left out.
So is what lies within a run that is known: larger distances there are multiples of its period.

Words are runs of characters other than the space and tab to carriage return, compared by
64-bit hashes, letter case included. Null and empty texts have no words and no runs. Repeated
rows and other columns don't matter: each text is looked at alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailflow.llm.words import SPACED, Words, mixed, words_of

LEAST_PERIODS, LEAST_WORDS = 4, 6
#: A prime with roots of unity of order 2 ** 27; 31 generates its multiplicative group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Words that are transformed at a time.
AT_ONCE = 1 << 18


def _roots(size: int, inverse: bool = False) -> np.ndarray:
    """The powers 0 to size / 2 - 1 of a root of unity of order `size`."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(max(1, size // 2), np.int64)
    done = 1
    while done < len(powers):
        powers[done : 2 * done] = powers[:done] * pow(root, done, PRIME) % PRIME
        done *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    size = rows.shape[1]
    roots, half = _roots(size), size // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        pairs = np.stack([(low + high) % PRIME, (low - high) % PRIME * roots[:: size // (2 * half)] % PRIME], axis=2)
        rows, half = pairs.reshape(len(rows), size), half // 2
    return rows


def transformed_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transform this is."""
    size = rows.shape[1]
    roots, half = _roots(size, inverse=True), 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * roots[:: size // (2 * half)] % PRIME
        rows, half = np.stack([(low + high) % PRIME, (low - high) % PRIME], axis=2).reshape(len(rows), size), half * 2
    return rows * pow(size, -1, PRIME) % PRIME


def occurrences(blocks: np.ndarray, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places at which the words behind a block repeat it.

    Blocks have n words and those behind them 2 * n, the last of which doesn't matter. All are
    integers from 0 to a bound whose square times n is below the prime.
    """
    size = blocks.shape[1]
    reverse = np.zeros_like(behind)
    reverse[:, :size] = blocks[:, ::-1]
    products = transformed_back(transform(reverse) * transform(behind) % PRIME)[:, size - 1 : 2 * size - 1]
    squares = np.zeros((len(behind), 2 * size + 1), np.int64)
    np.cumsum(behind * behind, axis=1, out=squares[:, 1:])
    there = squares[:, size : 2 * size] - squares[:, :size]
    differences = ((blocks * blocks).sum(axis=1)[:, None] + there - 2 * products) % PRIME
    return np.nonzero(differences == 0)


def _equal_upto(hashes: np.ndarray, at: int, distance: int, end: int) -> int:
    """First place from `at` on whose word differs from the one `distance` on, or has none before `end`."""
    step = 64
    while at + distance < end:
        upto = min(at + step, end - distance)
        differ = hashes[at:upto] != hashes[at + distance : upto + distance]
        if differ.any():
            return at + int(differ.argmax())
        at, step = upto, step * 4
    return at


def _equal_from(hashes: np.ndarray, at: int, distance: int, start: int) -> int:
    """First place of the stretch up to `at` whose words all equal those `distance` on."""
    step = 64
    while at > start:
        low = max(start, at - step)
        differ = hashes[low:at] != hashes[low + distance : at + distance]
        if differ.any():
            return at - int(differ[::-1].argmax())
        at, step = low, step * 4
    return at


def runs_of(words: Words) -> np.ndarray:
    """(start, end, period) of all runs, in places among all words, by text, start and period."""
    hashes, bounds = words.hashes(), words.bounds
    owner = words.text_of_word()
    _, which, counts = np.unique(hashes + mixed(owner.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    rare = np.concatenate([[0], np.cumsum(counts[which] < LEAST_PERIODS)])
    known = np.zeros(len(hashes) + 1, np.int64)  # where the run around a word ends
    found: set[tuple[int, int, int]] = set()
    longest = int(words.counts.max(initial=0))
    scale = 1
    while scale * LEAST_PERIODS <= longest:
        most = isqrt((PRIME - 1) // scale)
        codes = (hashes % np.uint64(most)).astype(np.int64)
        texts = np.flatnonzero(words.counts >= max(LEAST_WORDS, scale * LEAST_PERIODS))
        blocks = -(-words.counts[texts] // (2 * scale))
        number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = np.repeat(bounds[texts], blocks) + number * 2 * scale
        ends = np.repeat(bounds[texts + 1], blocks)
        inside = starts + 2 * scale <= ends
        starts, ends = starts[inside], ends[inside]
        new = (rare[starts + scale] == rare[starts]) & (known[starts] < starts + 3 * scale)
        starts, ends = starts[new], ends[new]
        seeds = []
        rows = max(1, AT_ONCE // (2 * scale))
        for first in range(0, len(starts), rows):
            at, end = starts[first : first + rows, None], ends[first : first + rows, None]
            places = at + scale + np.arange(2 * scale)
            behind = np.where(places < end, codes[np.minimum(places, len(codes) - 1)], most)
            block, distance = occurrences(codes[at + np.arange(scale)], behind)
            seeds.append(np.stack([distance + scale, at[block, 0], end[block, 0]], axis=1))
        seeds = np.concatenate(seeds) if seeds else np.empty((0, 3), np.int64)
        seeds = seeds[known[seeds[:, 1]] < seeds[:, 1] + seeds[:, 0] + scale]
        seeds = seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]
        period, upto = 0, 0
        for distance, at, end in seeds.tolist():
            if distance == period and at < upto:
                continue
            period, upto = distance, _equal_upto(hashes, at, distance, end)
            start = _equal_from(hashes, at, distance, int(bounds[owner[at]]))
            length = upto + distance - start
            if upto > at and length >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                found.add((start, upto + distance, distance))
        smallest: dict[tuple[int, int], int] = {}
        for start, end, distance in sorted(found, key=lambda run: run[2]):
            smallest.setdefault((start, end), distance)
        found = {(start, end, distance) for (start, end), distance in smallest.items()}
        for start, end, _ in found:
            np.maximum(known[start:end], end, out=known[start:end])
        scale *= 2
    return np.array(sorted((s, p, e) for s, e, p in found), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapsed(words: Words, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words joined by single spaces, without those that repeat a run's first period."""
    dropped = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    owner = words.text_of_word()[kept]
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept]] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8) > 0
    data = words.data.copy()
    spaces = words.starts[kept[1:][owner[1:] == owner[:-1]]] - 1
    stays[spaces], data[spaces] = True, 0x20
    sizes = np.bincount(owner, words.ends[kept] - words.starts[kept] + 1, words.last - words.first).astype(np.int64)
    return data[stays], np.concatenate([[0], np.cumsum(np.maximum(sizes - 1, 0))])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), SPACED, lower=False):
            runs = runs_of(words)
            text = np.searchsorted(words.bounds, runs[:, 0], "right") - 1
            fields = [runs[:, 0] - words.bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
            places = np.searchsorted(text, np.arange(words.last - words.first + 1)).astype(np.int32)
            data, offsets = _collapsed(words, runs)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(words.first, words.last - words.first),
                    pa.ListArray.from_arrays(pa.array(places), pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])),
                    pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of (doc_id, text).

    Runs are in order of start, then period; start counts words from 0. `collapsed` has the
    text's words joined by single spaces, of each run only its first period.
    """
    schema = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(_described, schema)
