"""Write documents as files of token ids, and read them back through memory maps.

Documents are dealt into ranges of ascending ids. Each range has three flat files of
little-endian integers:

- `*.tokens`: the ids of its documents, one after another, as unsigned 16-bit integers if
  the vocabulary fits, else 32-bit ones;
- `*.offsets`: for each document the place of its first id in the file, and one more entry
  for the end, as 64-bit integers;
- `*.documents`: the document ids as 64-bit integers (a null id is the smallest).

An index table names the files. A range's base, the number of ids before it in the whole
run, is a prefix sum over the index, one row per range; a document starts at its range's
base plus its offset.

Each text gets an end id; a null or empty text is its end id alone. Repeated document ids
stay separate documents, in an unspecified order among themselves. A table without rows
gives an empty index.

The files are written through pyarrow, so the folder must be one that it can open on every
machine. A task that is repeated writes files of new names, and the index names those of
the attempt that succeeded.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailflow.llm.storage import written
from mailflow.llm.words import SPACED, slices, text_buffers, word_hashes
from mailflow.sources.workspace import new_work_dir

END_ID = 2
NO_ID = -(1 << 63)
READ_TOKENS = 1 << 20
#: Pieces whose ids a task remembers before it starts anew.
KNOWN_PIECES = 1 << 20
RUN_PIECES = 500


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece only once.

    Such a tokenizer never joins a space to what stands before it, so a text may be cut
    before every space that follows another character; the pieces' ids in a row are the
    ids of the text.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a character of a token stands for a byte
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Encode pieces in long runs, which costs less than one by one, and cut the ids where pieces end."""
        apart = np.array([not (p[:1] == b" " and SPACED[p[-1]]) for p in pieces])
        order = np.argsort(apart, kind="stable")
        pieces, hashes, joined = [pieces[i] for i in order], hashes[order], int((~apart).sum())
        runs = [b"".join(pieces[i : min(i + RUN_PIECES, joined)]) for i in range(0, joined, RUN_PIECES)] + pieces[joined:]
        found = self.tokenizer.encode_batch_fast([r.decode() for r in runs], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        ends = np.cumsum([len(p) for p in pieces])
        upto = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
        lengths = np.diff(upto, prepend=0)
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + upto - lengths])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (data[1:] == 0x20) & SPACED[data[:-1]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes = word_hashes(data, starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_PIECES:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        fresh = np.ones(len(distinct), dtype=bool)
        fresh[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] != distinct[at < len(self.hashes)]
        if fresh.any():
            raw = data.tobytes()
            self._learn(distinct[fresh], [raw[a:b] for a, b in zip(starts[first[fresh]].tolist(), ends[first[fresh]].tolist(), strict=True)])
            at = np.searchsorted(self.hashes, distinct)
        at = at[which]
        lengths = self.lengths[at]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.starts[at] - upto[:-1], lengths)]
        return ids, np.diff(upto[np.searchsorted(starts, offsets)])


INDEX = "tokens string, offsets string, documents string, width int, first_doc bigint, n_docs bigint, n_tokens bigint"


def _range_writer(folder: str, tokenizer_json: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if encoder is None:
                encoder = PieceEncoder(tokenizer_json)
                wide = max(encoder.tokenizer.get_vocab_size() - 1, end_id) >= 1 << 16
                kind = np.dtype("<u4" if wide else "<u2")
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path)
                name = uuid.uuid4().hex
                outs = [store.open_output_stream(f"{path}/{name}.{part}") for part in ("tokens", "offsets", "documents")]
                n_tokens, n_docs = 0, 0
                outs[1].write(np.zeros(1, "<i8").tobytes())
            documents = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8")
            if not n_docs:
                first_doc = int(documents[0])
            outs[2].write(documents.tobytes())
            data, offsets = text_buffers(batch.column("text"))
            for first, last in slices(offsets):
                ids, counts = encoder.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                outs[0].write(ids.astype(kind).tobytes())
                outs[1].write((n_tokens + np.cumsum(counts + 1)).astype("<i8").tobytes())
                n_tokens += len(ids)
            n_docs += batch.num_rows
        if encoder is not None:
            for out in outs:
                out.close()
            files = [f"{folder}/{name}.{part}" for part in ("tokens", "offsets", "documents")]
            row = [*files, kind.itemsize, first_doc, n_docs, n_tokens]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row[:3]] + [pa.array([row[3]], pa.int32())] + [pa.array([x], pa.int64()) for x in row[4:]], names=[c.split()[0] for c in INDEX.split(", ")])

    return write


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write (doc_id, text) in ascending order of doc_id; returns the index with each range's base."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    index = written(ordered.mapInArrow(_range_writer(folder, tokenizer_json, end_id), INDEX), "token-index")
    before = Window.orderBy("first_doc", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    return index.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("bigint"))


def _mapped(uri: str, kind: str) -> np.ndarray:
    """A file's integers; a local file is mapped, not read."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=kind)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        tokens = _mapped(row["tokens"], "<u2" if row["width"] == 2 else "<u4")
        offsets, documents = _mapped(row["offsets"], "<i8"), _mapped(row["documents"], "<i8")
        first = 0
        while first < len(documents):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_TOKENS, "right")) - 1)
            at = np.asarray(offsets[first : last + 1])
            ids = np.asarray(tokens[at[0] : at[-1]]).astype("<u4")
            places = pa.py_buffer(((at - at[0]) * 4).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(documents[first:last], mask=np.asarray(documents[first:last] == NO_ID)),
                    pa.array(row["base"] + at[:-1]),
                    pa.Array.from_buffers(pa.binary(), last - first, [None, places, pa.py_buffer(ids.tobytes())]),
                ],
                names=["doc_id", "start", "ids"],
            )
            first = last


def read_tokens(index: DataFrame) -> DataFrame:
    """Every document's place in the run and its ids, as little-endian unsigned 32-bit integers."""
    spread = index.repartition(max(1, index.count()), "tokens")
    return spread.mapInArrow(_read_ranges, "doc_id bigint, start bigint, ids binary")


def token_report(docs: DataFrame, tokenizer_file: str, folder: str | None = None) -> DataFrame:
    """Write the documents' tokens, read the files back and return a digest of each document."""
    index = write_tokens(docs, tokenizer_file, folder or new_work_dir(docs.sparkSession, "tokens"))
    return read_tokens(index).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of all documents; the tokenizer is `byte_bpe_50k.json` in $TOKENIZER_DIR unless given."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_report(spark.read.parquet(f"{tables_dir}/documents.parquet"), file)
