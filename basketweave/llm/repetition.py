"""Stretches of a text in which the same words come round again and again."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.words import mix, run_hashes, run_starts, word_hashes

#: Texts whose words are hashed at once.
TOGETHER = 500
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_FACTOR = 0x9E3779B97F4A7C15


def _earlier(blocks: np.ndarray) -> np.ndarray:
    """For every position, how far back the last equal value lies; 0 where there is none."""
    order = np.argsort(blocks, kind="stable")
    same = blocks[order[1:]] == blocks[order[:-1]]
    lags = np.zeros(len(blocks), np.int64)
    lags[order[1:][same]] = (order[1:] - order[:-1])[same]
    return lags


def _follow(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """First and last + 1 of the words around ``at`` that equal the one ``lag`` words earlier, without a gap."""
    begin, end, step = at, at, 64
    while end < len(words):
        differ = np.flatnonzero(words[end:end + step] != words[end - lag:end - lag + len(words[end:end + step])])
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(words[end:end + step]), 2 * step
    while begin > lag and words[begin - 1] == words[begin - 1 - lag]:
        begin -= 1
    return begin, end


def find_runs(words: np.ndarray, least: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words`` (numbers, equal for equal words), by start and period.

    A run is a stretch with smallest period p and at least max(``least``, ``repeats`` * p) words that can't be
    extended; ``repeats`` is 3 or more.  Words that equal the one p places earlier form a diagonal.  Only diagonals
    that may become runs are opened, each is followed to the first word that breaks it, and its run is then complete.

    A frequent word has very many earlier occurrences, so blocks of words are looked up instead.  In a run of period
    p, a block of p or more words last occurred exactly p words earlier.  Blocks double in length, and each length
    serves the periods up to it that the one before didn't, so the work is n log(n)^2 for any text.
    """
    found, block, above = set(), least - least // repeats, 0
    hashes = run_hashes(mix(words.astype(np.uint64) + np.uint64(1)), block)
    while len(hashes) and repeats * above < len(words):
        lags = _earlier(hashes)
        opens = (lags > above) & (lags <= block)
        opens[1:] &= lags[1:] != lags[:-1]
        reached: dict[int, int] = {}
        for at in np.flatnonzero(opens).tolist():
            lag = int(lags[at])
            if at < reached.get(lag, 0):
                continue
            begin, reached[lag] = _follow(words, at, lag)
            length = reached[lag] - begin + lag
            if length >= max(least, repeats * lag):
                found.add((begin - lag, length, lag))
        hashes = mix(hashes[:-block] * np.uint64(_FACTOR) + hashes[block:])
        block, above = 2 * block, block
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repeating(texts: list[bytes], block: int) -> np.ndarray:
    """Which texts hold the same ``block`` words twice; no other can have a run."""
    hashes, counts = word_hashes(texts)
    if len(hashes) < block:
        return np.zeros(len(texts), bool)
    text = np.repeat(np.arange(len(texts)), counts)[:len(hashes) - block + 1]
    inside = run_starts(counts, block)[:len(text)]
    keys = mix(run_hashes(hashes, block) + text.astype(np.uint64) * np.uint64(_FACTOR))[inside]
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.bincount(text[inside][np.isin(keys, again)], minlength=len(texts)) > 0


def collapse_runs(docs: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """Per document: doc_id, n_words, runs (see :func:`find_runs`), and kept_text, which has one period of each run.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are treated one by one.
    Words are runs of characters other than ASCII white space, and kept ones are joined by one space.  A null or
    empty text has no words and no runs.  Every document is judged by itself, so no row moves between tasks.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three repeats are not supported")

    def collapse(batches):
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text")]
            repeats_words = chain.from_iterable(_repeating(texts[i:i + TOGETHER], least - least // repeats) for i in range(0, len(texts), TOGETHER))
            counts, runs, kept = [], [], []
            for text, repeating in zip(texts, repeats_words):
                words = text.split()
                found = find_runs(pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy(), least, repeats) if repeating else []
                counts.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                if found:
                    keep = np.ones(len(words), bool)
                    for start, length, period in found:
                        keep[start + period:start + length] = False
                    words = [w for w, k in zip(words, keep.tolist()) if k]
                kept.append(b" ".join(words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                                   "runs": pa.array(runs, kind), "kept_text": pa.array(kept, pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    found = rows.mapInArrow(collapse, f"doc_id long, n_words long, runs {RUNS}, kept_text binary")
    return found.withColumn("kept_text", F.col("kept_text").cast("string"))
