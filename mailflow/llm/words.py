"""Words of whole texts as flat numpy arrays, for use inside Spark tasks.

An Arrow string column already holds its texts as one run of UTF-8 bytes.
The functions here find the words of many texts at once in that run and hash
them without making a Python string per word. Null texts count as empty.
Memory follows the batch: the wide arrays are made for a few megabytes of
text at a time, however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 22
#: Text hashed at a time; its 64-bit values fit in a core's cache.
HASHED_BYTES = 1 << 17


def _byte_table(*separators: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


#: Everything but the space and the control characters tab to carriage return.
SPACED = _byte_table((0x20, 0x20), (0x09, 0x0D))
#: Letters and digits of ASCII and every character beyond ASCII (after lower-casing).
LETTERS = _byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64."""
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    out = np.empty(len(starts), dtype=np.uint64)
    up, down, at = powers(_BASE, HASHED_BYTES), powers(_INVERSE, HASHED_BYTES), 0
    while at < len(out):
        origin = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, origin + HASHED_BYTES, "right")))
        s, e = starts[at:upto] - origin, ends[at:upto] - origin
        if e[-1] > len(up):  # one very long word
            up, down = powers(_BASE, int(e[-1])), powers(_INVERSE, int(e[-1]))
        run = np.zeros(int(e[-1]) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin : origin + e[-1]]] * up[: e[-1]], out=run[1:])
        out[at:upto] = mixed((run[e] - run[s]) * down[s] + (e - s).astype(np.uint64))
        at = upto
    return out


@dataclass
class Words:
    """Words of the texts in rows first to last of a column, in order."""

    first: int
    last: int
    data: np.ndarray  # the texts' bytes
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i] to bounds[i + 1]
    offsets: np.ndarray  # bytes of text i are offsets[i] to offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.last - self.first), self.counts)

    def hashes(self) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends)

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, and where each text begins and the last ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of a few megabytes of text, or of one text that is longer."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last
        first = last


def words_of(column: pa.Array, kind: np.ndarray, lower: bool = True) -> Iterator[Words]:
    """The words of every text, a slice of rows at a time, with A to Z in lower case if asked."""
    data, offsets = text_buffers(column)
    for first, last in slices(offsets):
        at = offsets[first : last + 1] - offsets[first]
        text = data[offsets[first] : offsets[last]]
        text = _LOWER[text] if lower else text
        inside = np.zeros(len(text) + 2, dtype=bool)
        inside[1:-1] = kind[text]
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        joints = at[(at > 0) & (at < len(text))]  # a word never runs from one text into the next
        joints = joints[inside[joints] & inside[joints + 1]]
        starts[joints] = ends[joints] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        yield Words(first, last, text, starts, ends, np.searchsorted(starts, at), at)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of `size` consecutive words by text, and the bounds of each text's set.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    Each set is in ascending order.
    """
    hashes, counts = words.hashes(), words.counts
    place = np.arange(len(hashes))
    left = np.repeat(words.bounds[1:], counts) - place
    rolled = mixed(hashes)
    for k in range(1, size):
        near = np.flatnonzero(left > k)
        rolled[near] += mixed(hashes[near + k] + np.uint64(k))
    whole = (left >= size) | (place == np.repeat(words.bounds[:-1], counts))
    rolled = mixed(rolled[whole])
    bounds = np.concatenate([[0], np.cumsum(whole)])[words.bounds]
    fresh = np.ones(len(rolled), dtype=bool)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        rolled[low:high].sort()
        fresh[low + 1 : high] = rolled[low + 1 : high] != rolled[low : high - 1]
    return rolled[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
