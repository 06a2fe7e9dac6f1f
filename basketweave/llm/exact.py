"""Exact duplicates found through an extendible-hash index that is stored on shared files."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.session import job_dir

#: Entries a bucket may hold before it is split, and the deepest directory (2^20 slots).
BUCKET_ENTRIES, MAX_DEPTH = 50_000, 20
#: Bytes of distinct texts that a task holds while it folds copies together.
FOLD_BYTES = 8_000_000
#: Rows turned into Python objects at a time.
ROWS = 500


class Directory:
    """Slots addressed by the leading bits of a hash; several slots may share one bucket.

    A bucket over its capacity is split in two by its next bit.  Where it has only one slot left, the
    directory doubles first.
    """

    def __init__(self):
        self.depth, self.slots, self.local = 0, [0], [0]

    def double(self) -> None:
        self.slots = [b for b in self.slots for _ in range(2)]
        self.depth += 1

    def split(self, bucket: int) -> int:
        """Give the upper half of the bucket's slots to a new bucket, and return its number."""
        if self.local[bucket] == self.depth:
            self.double()
        own = [i for i, b in enumerate(self.slots) if b == bucket]
        self.local[bucket] += 1
        self.local.append(self.local[bucket])
        for i in own[len(own) // 2:]:
            self.slots[i] = len(self.local) - 1
        return len(self.local) - 1

    def bucket(self, hashed: Column) -> Column:
        """The bucket of a 64-bit hash."""
        if not self.depth:
            return F.lit(0)
        slots = F.lit(self.slots) if len(self.slots) <= 64 else F.array(*[F.lit(b) for b in self.slots])
        return F.get(slots, F.shiftrightunsigned(hashed, 64 - self.depth).cast("int"))


def build_directory(hashes: DataFrame, capacity: int = BUCKET_ENTRIES) -> Directory:
    """A directory in which no bucket has more than ``capacity`` distinct values of column ``h``, down to MAX_DEPTH bits.

    The driver sees counts per prefix only, of as many bits as the number of hashes calls for (2^20 at most).
    Buckets at the deepest level may exceed the capacity; their owners read them as a sorted stream, so this costs time, not memory.
    """
    distinct = hashes.select("h").distinct()
    total = distinct.count()
    bits = min(MAX_DEPTH, max(1, (4 * total // capacity).bit_length()))
    counts = [0] * (1 << bits)
    for prefix, n in distinct.groupBy(F.shiftrightunsigned("h", 64 - bits).cast("int")).count().collect():
        counts[prefix] = n
    directory, ranges = Directory(), {0: (0, 1 << bits)}
    waiting = [0]
    while waiting:
        bucket = waiting.pop()
        low, high = ranges[bucket]
        if high - low > 1 and sum(counts[low:high]) > capacity:
            new, middle = directory.split(bucket), (low + high) // 2
            ranges[bucket], ranges[new] = (low, middle), (middle, high)
            waiting += [bucket, new]
    return directory


def _rows(batch: pa.RecordBatch):
    """(h, text, first_id, n) of each row."""
    for at in range(0, batch.num_rows, ROWS):
        yield from zip(*(batch.column(c).slice(at, ROWS).to_pylist() for c in ("h", "text", "first_id", "n")))


def _fold(batches):
    """Copies within a task as one entry, so that a text in a third of all rows is sent once a task, not once a row."""
    held: dict[tuple, list] = {}
    size = 0

    def entries():
        keys = list(held)
        return pa.record_batch({"h": pa.array([k[0] for k in keys], pa.int64()), "text": pa.array([k[1] for k in keys], pa.string()),
                                "first_id": pa.array([held[k][0] for k in keys], pa.int64()),
                                "n": pa.array([held[k][1] for k in keys], pa.int64())})

    for batch in batches:
        for h, text, first, n in _rows(batch):
            entry = held.get((h, text))
            if entry is None:
                held[h, text] = [first, n]
                size += len(text) + 100
            else:
                entry[0] = min((i for i in (entry[0], first) if i is not None), default=None)
                entry[1] += n
            if size > FOLD_BYTES:
                yield entries()
                held.clear()
                size = 0
    if held:
        yield entries()


def _chain(batches):
    """Owner of sorted key ranges: entries of one hash form a chain in which texts are compared byte by byte."""
    chain: list[list] = []  # [text, smallest id, copies]
    current = None

    def resolved():
        return [(current, link, first, n, hashlib.sha256(text.encode()).hexdigest()) for link, (text, first, n) in enumerate(chain)]

    for batch in batches:
        out = []
        for h, text, first, n in _rows(batch):
            if h != current:
                out += resolved()
                current, chain = h, []
            for entry in chain:
                if entry[0] == text:
                    entry[1] = min((i for i in (entry[1], first) if i is not None), default=None)
                    entry[2] += n
                    break
            else:
                chain.append([text, first, n])
        yield _index_rows(out)
    yield _index_rows(resolved())


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    h, link, first, n, sha = zip(*rows) if rows else ((),) * 5
    return pa.record_batch({"h": pa.array(h, pa.int64()), "link": pa.array(link, pa.int32()), "keep_id": pa.array(first, pa.int64()),
                            "group_size": pa.array(n, pa.int64()), "text_sha256": pa.array(sha, pa.string())})


def normalised(text: str = "text") -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are equal when they are identical
    after :func:`normalised`.  Of equal texts the row with the smallest doc_id stays; rows without an id stay
    only if no equal text has one.  Of rows that repeat the id as well, exactly one stays.

    The index (one row per distinct text: hash, place in the hash's chain, smallest id, copies, digest) is
    written to the shared folder by the buckets' owners; documents then look themselves up in it.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("text"))
    texts.select("doc_id", F.xxhash64("text").alias("h"), F.sha2("text", 256).alias("text_sha256")).write.parquet(f"{folder}/hashes")
    hashes = spark.read.parquet(f"{folder}/hashes")
    directory = build_directory(hashes, capacity)

    entries = texts.select(F.xxhash64("text").alias("h"), "text", F.col("doc_id").alias("first_id"), F.lit(1).cast("long").alias("n"))
    folded = entries.mapInArrow(_fold, "h long, text string, first_id long, n long").withColumn("bucket", directory.bucket(F.col("h")))
    owned = folded.repartition(max(len(directory.local), spark.sparkContext.defaultParallelism), "bucket").sortWithinPartitions("bucket", "h")
    owned.select("h", "text", "first_id", "n").mapInArrow(
        _chain, "h long, link int, keep_id long, group_size long, text_sha256 string").write.parquet(f"{folder}/index")

    index = spark.read.parquet(f"{folder}/index")
    twins = hashes.groupBy("doc_id", "h", "text_sha256").agg(F.count("*").alias("rows"))
    found = twins.join(index.drop("link"), ["h", "text_sha256"]).withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)).alias("kept"), "text_sha256")
