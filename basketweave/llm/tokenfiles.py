"""Token ids of a corpus in compact binary files: patched frame-of-reference blocks with an index.

A file is a row of segments, each followed by a line feed.  A segment holds whole documents, and all its numbers are little-endian:

* eight 64-bit integers: the bytes ``TOKFOR01``, the segment's length in bytes, documents, ids, blocks, bytes of blocks, the
  number of the writing task, and the ids that this task wrote before the segment;
* per document its id, whether it has one (a byte), and how many token ids it has;
* per block its smallest id (32 bits), the width of a packed value (a byte), its exceptions (16 bits) and where it starts (32 bits);
* the blocks.  Each has BLOCK ids less the smallest one.  The width is that of the 99th percentile, values are packed one
  bit plane after another, and wider ones follow as exceptions: their places (16 bits each), then their values (32 bits each).

The index makes every block readable by itself.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketweave.llm.bpe import SPLIT, Memory

#: Ids in a block, the percentile that fits a block's width, ids after which a segment ends, and segments in a file.
BLOCK, PERCENTILE, SEGMENT, SEGMENTS_PER_FILE = 512, 99, 1 << 18, 64
MAGIC = int.from_bytes(b"TOKFOR01", "little")
HEADER = 8


#: Byte-level models write a byte that prints as itself as that character, and the others in order as those from U+0100 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SYMBOLS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTED))}
SPACE = chr(SYMBOLS[0x20])
#: A space after which white space goes on.
_WIDE = re.compile(r" (?:\s|$)")


class ByteLevelEncoder:
    """Ids of a text by a byte-level BPE tokenizer; words and pieces of them are encoded once.

    Such a tokenizer always cuts before a space that something other than white space follows, so the text between
    those places can be encoded by itself.
    """

    def __init__(self, definition: str, split: str = SPLIT):
        self.model, self.split = Tokenizer.from_str(definition).model, regex.compile(split).findall
        self.words, self.pieces = Memory(), Memory()

    def _ids(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # of these characters only the space has another symbol
            symbols = piece.replace(" ", SPACE)
        else:
            symbols = piece.encode().decode("latin-1").translate(SYMBOLS)
        return array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def _encode(self, text: str) -> bytes:
        return b"".join([self.pieces.get(p) or self.pieces.keep(p, self._ids(p)) for p in self.split(text)])

    def _word(self, word: str) -> bytes:
        # Letters alone are one piece with the space before them.
        return self.words.keep(word, self._ids(" " + word) if word.isalpha() else self._encode(" " + word))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        first, *words = text.split(" ")
        if _WIDE.search(text):
            units = [first]
            for word in words:
                if word and not word[0].isspace():
                    units.append(word)
                else:  # where white space goes on, the text stays whole
                    units[-1] += " " + word
            first, *words = units
        known = self.words.get
        return self._encode(first) + b"".join([known(w) or self._word(w) for w in words])


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Blocks of ``ids``: smallest ids, widths, numbers of exceptions, starts, and the blocks' bytes."""
    count = -(-len(ids) // BLOCK)
    grid = np.full(count * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    grid[:len(ids)] = ids
    grid = grid.reshape(count, BLOCK)
    lowest = grid.min(axis=1) if count else np.empty(0, np.uint32)
    rest = grid - lowest[:, None]
    at = BLOCK * PERCENTILE // 100
    usual = np.partition(rest, at, axis=1)[:, at]
    widths = np.frexp(usual.astype(np.float64))[1].astype(np.uint8)
    wide = rest.astype(np.uint64) >> widths[:, None].astype(np.uint64) > 0
    exceptions = wide.sum(axis=1).astype(np.uint16)
    sizes = widths.astype(np.int64) * (BLOCK // 8) + exceptions.astype(np.int64) * 6
    starts = np.cumsum(sizes) - sizes
    packed = np.where(wide, 0, rest)
    planes = np.stack([np.packbits(packed >> b & 1, axis=1) for b in range(int(widths.max(initial=0)))] or [np.empty((count, 0), np.uint8)], axis=1)
    parts = []
    for i, (width, more) in enumerate(zip(widths.tolist(), exceptions.tolist())):
        parts.append(planes[i, :width].tobytes())
        if more:
            places = np.flatnonzero(wide[i])
            parts += [places.astype("<u2").tobytes(), rest[i, places].astype("<u4").tobytes()]
    return lowest, widths, exceptions, starts.astype(np.uint32), b"".join(parts)


def unpack_blocks(lowest: np.ndarray, widths: np.ndarray, exceptions: np.ndarray, starts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Ids of the blocks with these index entries, BLOCK for each; ``data`` holds the bytes that ``starts`` counts from."""
    out = np.zeros((len(lowest), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows, plane = np.flatnonzero(widths == width), np.arange(BLOCK // 8)
        found = np.zeros((len(rows), BLOCK), np.uint32)
        for b in range(int(width)):
            found |= np.unpackbits(data[starts[rows].astype(np.int64)[:, None] + b * len(plane) + plane], axis=1).astype(np.uint32) << np.uint32(b)
        out[rows] = found
    for i in np.flatnonzero(exceptions):
        at, more = int(starts[i]) + int(widths[i]) * (BLOCK // 8), int(exceptions[i])
        out[i, data[at:at + 2 * more].view("<u2")] = np.frombuffer(data[at + 2 * more:at + 6 * more].tobytes(), "<u4")
    return (out + lowest[:, None]).reshape(-1)


def pack_segment(doc_ids: list[int | None], sizes: list[int], ids: np.ndarray, task: int, before: int) -> bytes:
    """A segment of whole documents with ``sizes`` ids each."""
    lowest, widths, exceptions, starts, data = pack_blocks(ids)
    known = np.array([d is not None for d in doc_ids], np.uint8)
    body = b"".join([np.array([d or 0 for d in doc_ids], "<i8").tobytes(), known.tobytes(), np.array(sizes, "<i8").tobytes(),
                     lowest.astype("<u4").tobytes(), widths.tobytes(), exceptions.astype("<u2").tobytes(), starts.astype("<u4").tobytes(), data])
    return np.array([MAGIC, 8 * HEADER + len(body), len(doc_ids), len(ids), len(lowest), len(data), task, before], "<i8").tobytes() + body


def segments(content: memoryview):
    """(header, segment) of every segment in a file."""
    at = 0
    while at < len(content):
        header = np.frombuffer(content, "<i8", HEADER, at)
        if header[0] != MAGIC:
            raise ValueError(f"no segment of token ids at byte {at}")
        yield header, content[at:at + int(header[1])]
        at += int(header[1]) + 1


def unpack_segment(segment: memoryview) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids of a segment."""
    _, _, documents, count, blocks, _, _, _ = np.frombuffer(segment, "<i8", HEADER).tolist()
    at, columns = 8 * HEADER, []
    for kind, length in (("<i8", documents), ("u1", documents), ("<i8", documents), ("<u4", blocks), ("u1", blocks), ("<u2", blocks), ("<u4", blocks)):
        columns.append(np.frombuffer(segment, kind, length, at))
        at += columns[-1].nbytes
    doc_ids, known, sizes, *index = columns
    ids = unpack_blocks(*index, np.frombuffer(segment, np.uint8, offset=at))[:count]
    return [d if k else None for d, k in zip(doc_ids.tolist(), known)], sizes, ids


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(definition)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 0) -> None:
    """Encode all documents and write their ids to new files in ``folder``, in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is its text's ids and then
    ``end_id``; a null or empty text is ``end_id`` alone.  Documents without an id come first, and those with
    the same id follow each other in any order.  An empty table gives files without segments.

    Documents are dealt to tasks by ranges of their id.  Spark's text writer stores the segments' bytes as they are, so
    files appear with their task's commit, on any store that Spark writes to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches):
        encoder, end, task = _encoder(shared.value), array("I", [end_id]).tobytes(), TaskContext.get().partitionId()
        doc_ids, held, before, size = [], [], 0, 0

        def segment():
            ids = np.frombuffer(b"".join(held), "<u4")
            packed = pack_segment(doc_ids, [len(h) // 4 for h in held], ids, task, before)
            return pa.record_batch({"segment": pa.array([packed], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids) // 4
                if size >= SEGMENT:
                    yield segment()
                    doc_ids, held, before, size = [], [], before + size, 0
        if held:
            yield segment()

    # Rows with the same id are dealt by the partition they come from, as one id may have very many.
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id().alias("part"))
    ordered = rows.repartitionByRange("doc_id", "part").sortWithinPartitions("doc_id", "part").select("doc_id", "text")
    packed = ordered.mapInArrow(pack, "segment binary").select(F.col("segment").cast("string"))
    packed.write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document in the files of ``folder``: doc_id, start, n_tokens, ids (binary, little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before it.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def totals(batches):
        for batch in batches:
            found = [h for c in batch.column("content") for h, _ in segments(memoryview(c.as_buffer()))]
            yield pa.record_batch({"task": pa.array([int(h[6]) for h in found], pa.int64()), "size": pa.array([int(h[3]) for h in found], pa.int64())})

    def unpack(batches):
        for batch in batches:
            for content in batch.column("content"):
                for header, segment in segments(memoryview(content.as_buffer())):
                    doc_ids, sizes, ids = unpack_segment(segment)
                    ends = np.cumsum(sizes)
                    data = ids.astype("<u4").tobytes()
                    yield pa.record_batch({
                        "task": pa.array([int(header[6])] * len(doc_ids), pa.int64()), "doc_id": pa.array(doc_ids, pa.int64()),
                        "place": pa.array(ends - sizes + header[7], pa.int64()), "n_tokens": pa.array(sizes, pa.int64()),
                        "ids": pa.array([data[4 * (e - s):4 * e] for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary())})

    found = sorted(files.mapInArrow(totals, "task long, size long").groupBy("task").agg(F.sum("size")).collect())  # a row per writing task
    bases = [(task, end - size) for (task, size), end in zip(found, accumulate(size for _, size in found))]
    base = F.broadcast(spark.createDataFrame(bases, "task long, base long"))
    documents = files.mapInArrow(unpack, "task long, doc_id long, place long, n_tokens long, ids binary")
    return documents.join(base, "task").select("doc_id", (F.col("place") + F.col("base")).alias("start"), "n_tokens", "ids")
