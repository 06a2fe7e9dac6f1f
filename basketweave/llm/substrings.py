"""Removal of passages that repeat across documents."""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.sketch import RANGE_BITS, among, deal, plan_layout, repeated_cells, split_ranges
from basketweave.llm.words import run_hashes, run_starts, word_hashes

WINDOW = 13
RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def _windows(rows: pa.Table, length: int, lanes: int = 1) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the chunk's windows (one array per lane), their documents' ids and where they start.

    Documents without an id have no place in the order of documents and take no part.
    """
    texts = [(t.as_py() or "").encode() for t in rows["text"]]
    ids = rows["doc_id"].to_numpy()
    hashed, counts = [], np.zeros(0, np.int64)
    for lane in range(lanes):
        words, counts = word_hashes(texts, lane)
        hashed.append(run_hashes(words, length, lane))
    known = np.repeat(np.asarray(rows["doc_id"].is_valid()), counts)
    starts = np.flatnonzero(run_starts(counts, length) & known)
    owner = np.repeat(np.arange(len(texts)), counts)[starts]
    return [h[starts] for h in hashed], np.nan_to_num(ids[owner]).astype(np.int64), starts


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where a new group begins in arrays that are sorted together."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Per document, its text without the words of every window that also starts in a document of smaller id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A window is ``length`` consecutive
    words (split at ASCII white space), judged on the input.  Returns doc_id, n_words, n_removed, kept_text
    (kept words joined by one space) and kept_sha256.  A null or empty text has no words.  Rows that share
    an id are not smaller than each other, so they keep what only they share; rows without an id keep all.

    A count-min sketch first rules out windows that occur once.  Only the rest are grouped exactly, by
    96 bits of hash: each chunk of documents sends a window's smallest id once, so a passage found in a
    third of all documents costs one entry a chunk.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    layout = plan_layout(docs)
    chunks = deal(docs, layout, "doc_id", "text")
    flags = repeated_cells(chunks, layout, lambda rows: _windows(rows, length)[0][0])
    shift = 64 - (layout.cell_bits - RANGE_BITS)

    def candidates(key, rows, flags):
        (one, two), ids, _ = _windows(rows, length, lanes=2)
        kept = among(flags, layout, one)
        one, two, ids = one[kept], (two[kept] >> np.uint64(32)).astype("<u4"), ids[kept]
        order = np.lexsort((ids, two, one))
        order = order[_firsts(one[order], two[order])]
        one, two, ids = one[order], two[order], ids[order]
        cut = list(split_ranges(one, shift)) if shift < 64 else [(0, slice(None))] * bool(len(one))
        return pa.table({
            "chunk": pa.array([key[0].as_py()] * len(cut), pa.int32()), "part": pa.array([p for p, _ in cut], pa.int32()),
            "one": pa.array([one[at].tobytes() for _, at in cut], pa.binary()),
            "two": pa.array([two[at].tobytes() for _, at in cut], pa.binary()),
            "ids": pa.array([_planes(ids[at]) for _, at in cut], pa.binary())})

    def smallest(rows):
        ones = [np.frombuffer(x.as_py(), np.uint64) for x in rows["one"]]
        one, two = np.concatenate(ones), np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in rows["two"]])
        ids = np.concatenate([_unplanes(x.as_py()) for x in rows["ids"]])
        order = np.lexsort((ids, two, one))
        first = _firsts(one[order], two[order])
        least = np.empty_like(ids)
        least[order] = np.repeat(ids[order][first], np.diff([*first, len(ids)]))
        lower, ends = least < ids, np.cumsum([len(x) for x in ones])
        back = [slice(e - len(x), e) for x, e in zip(ones, ends)]
        return pa.table({"chunk": rows["chunk"],
                         "one": pa.array([one[at][lower[at]].tobytes() for at in back], pa.binary()),
                         "ids": pa.array([_planes(least[at][lower[at]]) for at in back], pa.binary())})

    def remove(rows, lower):
        (one,), ids, starts = _windows(rows, length)
        order = np.lexsort((ids, one))
        first = _firsts(one[order])
        least, keys = ids[order][first], one[order][first]
        for sent, low in zip(lower["one"], lower["ids"]):
            at = np.searchsorted(keys, np.frombuffer(sent.as_py(), np.uint64))
            np.minimum.at(least, at, _unplanes(low.as_py()))
        repeated = np.empty(len(ids), bool)
        repeated[order] = np.repeat(least, np.diff([*first, len(ids)])) < ids[order]
        texts = [(t.as_py() or "").encode().split() for t in rows["text"]]
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        cover = np.zeros(int(ends[-1]) + 1, np.int64)
        np.add.at(cover, starts[repeated], 1)
        np.add.at(cover, starts[repeated] + length, -1)
        kept = np.cumsum(cover)[:-1] == 0
        out = []
        for words, end in zip(texts, ends):
            own = kept[end - len(words):end]
            text = b" ".join(words if own.all() else compress(words, own.tolist()))
            out.append((len(words), len(words) - int(own.sum()), text.decode(), hashlib.sha256(text).hexdigest()))
        n, removed, text, sha = zip(*out)
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(text, pa.string()), "kept_sha256": pa.array(sha, pa.string())})

    found = chunks.groupBy("chunk").cogroup(flags.groupBy("chunk")).applyInArrow(
        candidates, "chunk int, part int, one binary, two binary, ids binary")
    lower = found.groupBy("part").applyInArrow(smallest, "chunk int, one binary, ids binary")
    return chunks.groupBy("chunk").cogroup(lower.groupBy("chunk")).applyInArrow(remove, RESULT)


def _planes(ids: np.ndarray) -> bytes:
    """64-bit ids with equal bytes side by side, so that shuffles compress the high ones away."""
    return ids.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()
