"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketweave.session import job_dir

#: Open sequences per task, and tasks whose unfinished sequences are packed together afterwards.
OPEN_BINS, TASKS_TOGETHER = 512, 64
#: Encoded words that a worker remembers, and the longest one worth remembering.
MAX_WORDS, MAX_WORD = 1_000_000, 64
#: Separators that Python's str.split() takes for white space and Unicode doesn't.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
#: Stops and commas between a letter and white space are pieces of their own; set apart, they leave fewer different words.
_STOP = re.compile(r"(?<=[a-z])[.,](?=\s)")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, place long, open boolean"


class BestFit:
    """Bounded-space online best fit: a fixed number of open bins, found through a bitset of their free space.

    An item goes to the fullest open bin that it fits in.  Where it fits in none, a new bin opens; if too many
    are open then, the fullest one closes.
    """

    def __init__(self, capacity: int, open_bins: int, first_number: int = 0):
        self.capacity, self.open_bins, self.next = capacity, open_bins, first_number
        self.free: dict[int, list[int]] = defaultdict(list)
        self.bits, self.open = 0, 0

    def _take(self, free: int) -> int:
        number = self.free[free].pop()
        if not self.free[free]:
            self.bits &= ~(1 << free)
        self.open -= 1
        return number

    def add(self, size: int) -> tuple[int, int]:
        """Bin and offset for an item of ``size``."""
        fits = self.bits >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            number = self._take(free)
        else:
            if self.open >= self.open_bins:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, number = self.capacity, self.next
            self.next += 1
        if free > size:
            self.free[free - size].append(number)
            self.bits |= 1 << (free - size)
            self.open += 1
        return number, self.capacity - free

    def unfinished(self) -> set[int]:
        return {n for numbers in self.free.values() for n in numbers}


class WordEncoder:
    """Ids of a text by a tokenizer that never joins text across white space; words are encoded once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        if len(self.words) + len(words) > MAX_WORDS:
            self.words.clear()
        for word in words:  # one by one: a batch would start threads beside Spark's own tasks
            self.words[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if _NOT_SPACE.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if "Σ" not in text and "İ" not in text:  # elsewhere, lower case doesn't depend on neighbouring letters
            text = text.lower()
        words = _STOP.sub(r" \g<0>", text).split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            new = list({w for w in words if w not in self.words})
            if len(self.words) + len(new) > MAX_WORDS:
                self.words.clear()
                new = list(set(words))
            self.learn([w for w in new if len(w) <= MAX_WORD])
            known = self.words
            return b"".join([known[w] if w in known else array("I", self.tokenizer.encode(w, add_special_tokens=False).ids).tobytes()
                             for w in words])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer definition (JSON, a few megabytes)."""
    return spark.read.text(path, wholetext=True).first()[0]


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1, open_bins: int = OPEN_BINS) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is its text's ids and then
    ``end_id``; a null or empty text is ``end_id`` alone.  Only documents over ``capacity`` ids are cut, into
    pieces of that length and a last one that may be shorter.  Within a sequence, pieces follow each other
    without gaps.

    Each task packs its own documents as they come.  The sequences that are still open at its end are packed
    again, whole, with those of other tasks; only their lengths move for that.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "packing")
    shared = spark.sparkContext.broadcast(definition)

    def pack(batches):
        encoder = _encoder(shared.value)
        bins = BestFit(capacity, open_bins, TaskContext.get().partitionId() << 36)
        end, rows = array("I", [end_id]).tobytes(), []
        held: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *bins.add(len(part) // 4)))
            open_now = bins.unfinished()
            held, ready = [r for r in held + rows if r[5] in open_now], [r for r in held + rows if r[5] not in open_now]
            rows = []
            yield _piece_rows(ready, False)
        yield _piece_rows(held, True)

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    def repack(batches):
        bins = BestFit(capacity, open_bins, (1 << 62) + (TaskContext.get().partitionId() << 36))
        for batch in batches:
            placed = [bins.add(size) for size in batch.column("used").to_pylist()]
            yield pa.record_batch({"bin": batch.column("bin"), "sequence": pa.array([b for b, _ in placed], pa.int64()),
                                   "base": pa.array([o for _, o in placed], pa.int64())})

    unfinished = pieces.where("open").groupBy("bin").agg(F.sum("length").alias("used"))
    tasks = pieces.where("open").select(F.shiftright("bin", 36)).distinct().count()
    groups = max(1, tasks // TASKS_TOGETHER)
    unfinished = unfinished.repartition(groups, "bin").sortWithinPartitions(F.desc("used"), "bin")
    unfinished.mapInArrow(repack, "bin long, sequence long, base long").write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")
    return pieces.join(joined, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("sequence", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("base", F.lit(0))).alias("offset"))


def _piece_rows(rows: list[tuple], unfinished: bool) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * 7
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "bin", "place")
    return pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)} | {"open": pa.array([unfinished] * len(rows), pa.bool_())})
