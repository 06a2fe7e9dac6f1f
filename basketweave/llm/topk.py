"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per shard and queries per block; a task compares one block with one shard at a time.
SHARD, BLOCK = 8192, 256
#: Terms added between two looks at which vectors can still compete.
STEP = 32
#: Vectors of a shard that give each query a first score to reach.
SAMPLE = 512
#: Once fewer than one in so many vectors compete, terms are looked up for these alone.
FEW = 50


def quantise(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """Vectors with ``vector`` as whole numbers floor(scale * x); rows with a null or non-finite component are left out."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & finite).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class Shard:
    """Postings of a shard: for each term (dimension), the values of all its vectors, in order of their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.postings = ids[order], np.ascontiguousarray(values[order].T)
        self.low, self.high = self.postings.min(1).astype(np.int64), self.postings.max(1).astype(np.int64)

    def search(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, vector ids and scores of each query's k best vectors without its own id; ties go to the smaller id.

        A term adds at most its bound to a score.  Terms are taken in falling order of how far their bounds
        lie apart.  The essential ones are those without which too many vectors could still reach a query's k-th best
        score known so far: their postings are read for all vectors.  The other terms are looked up only for
        vectors that their remaining bounds could still lift to that score.
        """
        ends = queries * self.low, queries * self.high
        bounds, least = np.maximum(*ends), np.minimum(*ends)
        terms = np.argsort(-(bounds - least).sum(0, dtype=np.float64), kind="stable")
        most = sum(max(abs(a), abs(b)) for a, b in zip(bounds.max(0).tolist(), least.min(0).tolist()))
        # Sums of whole numbers are exact in floating point as long as they fit its digits.
        kind = np.float32 if 2 * most < 1 << 24 else np.float64 if 2 * most < 1 << 53 else np.int64
        asked, postings = queries[:, terms].astype(kind), self.postings[terms].astype(kind)
        rest = np.cumsum(bounds[:, terms[::-1]], axis=1)[:, ::-1]  # most that terms from a place on can add

        first = asked @ postings[:, :SAMPLE]
        first[own_ids[:, None] == self.ids[:SAMPLE]] = -most - 1
        reach = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(asked), -most - 1, kind)

        score, at = np.zeros((len(asked), len(self.ids)), kind), 0
        alive = np.ones(score.shape, bool)
        while at < len(terms) and alive.sum() * FEW >= alive.size:
            score += asked[:, at:at + STEP] @ postings[at:at + STEP]
            at += STEP
            alive = score >= (reach - rest[:, at].astype(kind) if at < len(terms) else reach)[:, None]
        query, vector = np.nonzero(alive)
        score = score[query, vector]
        while at < len(terms):
            for term in range(at, min(at + STEP, len(terms))):
                score += asked[query, term] * postings[term, vector]
            at += STEP
            kept = score >= (reach - rest[:, at].astype(kind) if at < len(terms) else reach)[query]
            query, vector, score = query[kept], vector[kept], score[kept]

        other = self.ids[vector] != own_ids[query]
        query, vector, score = query[other], vector[other], score[other].astype(np.int64)
        order = np.lexsort((vector, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query, query)  # pairs are in order of their queries
        best = order[place < k]
        return own_ids[query[best]], self.ids[vector[best]], score[best]


def _pack(rows):
    """A shard's or block's vectors as one row, in the narrowest whole numbers that hold them."""
    flat = rows["vector"].combine_chunks().flatten().to_numpy()
    kind = next(k for k in ("<i2", "<i4", "<i8") if not len(flat) or np.iinfo(k).min <= flat.min() and flat.max() <= np.iinfo(k).max)
    return pa.table({"part": rows["part"][:1], "size": rows["size"][:1], "ids": pa.array([rows["vec_id"].to_numpy().tobytes()], pa.binary()),
                     "data": pa.array([flat.astype(kind).tobytes()], pa.binary())})


def _unpack(ids: bytes, data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a row made by :func:`_pack`."""
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(data, f"<i{len(data) // (len(found) * size)}").reshape(-1, size)


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Per query, its ``k`` best vectors by inner product: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers, from :func:`quantise`); other columns and rows
    without an id are ignored.  A query's own id is no candidate.  Vectors of different length are not compared.  Scores
    must fit 64 bits.

    Every query has to meet every vector: shards stay in place and blocks of queries travel to each of them.
    A task returns k rows per query, and the best k over all shards are kept while they are merged.
    """
    def packed(frame: DataFrame, size: int) -> tuple[DataFrame, int]:
        parts = max(1, ceil(frame.count() / size))
        frame = frame.where("vec_id is not null").select(
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.size("vector").alias("size"), F.col("vec_id").cast("long"), "vector")
        return frame.groupBy("part", "size").applyInArrow(_pack, "part int, size int, ids binary, data binary"), parts

    shards, count = packed(vectors, SHARD)
    blocks, _ = packed(queries, BLOCK)
    blocks = blocks.select("size", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("part"))

    def search(batches):
        known, shard = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, data, query_ids, query_data = (batch.column(c)[row].as_py() for c in ("size", "ids", "data", "query_ids", "query_data"))
                if known != ids:
                    known, shard = ids, Shard(*_unpack(ids, data, size))
                own_ids, vectors = _unpack(query_ids, query_data, size)
                yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(pa.array, shard.search(own_ids, vectors.astype(np.int64), k)))))

    # The blocks are many times the queries they come from.  Left to itself, Spark may take them for small and gather them all in its driver.
    pairs = blocks.join(shards.where("size > 0").hint("merge"), ["part", "size"]).select("size", "ids", "data", "query_ids", "query_data")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
