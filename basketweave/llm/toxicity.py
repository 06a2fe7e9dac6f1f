"""Toxicity scores learned from weak voters and a few labels."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.voters import fit_label_model, fit_linear
from basketweave.session import job_dir

#: Insults known beforehand: of intelligence, of worth, of character.
INSULTS = (
    ("idiot", "idiots", "idiotic", "moron", "morons", "stupid", "dumb", "imbecile", "clown", "fool"),
    ("worthless", "trash", "garbage", "scum", "pathetic", "loser", "losers", "vermin", "useless"),
    ("disgusting", "filthy", "liar", "coward", "creep", "bastard", "bitch", "asshole", "hate you", "shut up"),
)
#: Labelled documents used for fitting at most; cues considered and kept at most; prefixes of words that may be cues.
MAX_LABELLED, MAX_CANDIDATES, MAX_CUES, PREFIXES = 20_000, 3000, 200, (4, 5, 6)
#: Voters made of learned cues, besides one for each group of INSULTS and one for several different cues in a text.
LEARNED_VOTERS = 8
LETTER = re.compile(r"[^\W\d_]")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never used: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _candidates(sample: DataFrame) -> list[tuple[str, bool]]:
    """Words and beginnings of words (flag: whole word) found far more often in toxic than in other documents.

    Beginnings are marked by a final asterisk while they are counted.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))

    def start(n: int) -> Column:
        return F.transform(F.filter("words", lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    starts = [start(n) for n in PREFIXES]
    whole = F.filter("words", lambda w: F.length(w) >= 3)
    cues = sample.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(F.concat(whole, *starts))).alias("cue"))
    bad, all_bad, all_good = F.col("bad"), *[F.lit(float(sample.where(f"toxic = {t}").count()) + 1) for t in (1, 0)]
    lift = (bad + 0.5) / all_bad / ((F.col("good") + 0.5) / all_good)
    found = (cues.groupBy("cue").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
             .where((bad >= 3) & (lift >= 15)).orderBy(F.desc(bad * F.log(lift)), F.desc(F.length("cue")), "cue").limit(MAX_CANDIDATES))
    return [(r.cue.rstrip("*"), r.cue[-1] != "*") for r in found.collect()]


@lru_cache(maxsize=4)
def _automaton(cues: tuple[tuple[str, bool], ...]) -> ahocorasick.Automaton:
    made, ends = ahocorasick.Automaton(), {}
    for number, (cue, whole) in enumerate(cues):
        ends.setdefault(cue, []).append((number, whole))
    for cue, uses in ends.items():
        made.add_word(cue, (len(cue), uses))
    made.make_automaton()
    return made


def find_cues(text: str, cues: tuple[tuple[str, bool], ...]) -> list[int]:
    """Numbers of the cues that occur in a text at the start of a word, and up to its end if they are whole words."""
    text, found = text.lower(), set()
    for last, (length, uses) in _automaton(cues).iter(text):
        if last >= length and LETTER.match(text, last - length):
            continue
        ended = not LETTER.match(text, last + 1)
        found.update(number for number, whole in uses if ended or not whole)
    return sorted(found)


def _with_cues(docs: DataFrame, cues: tuple[tuple[str, bool], ...], *carry: str) -> DataFrame:
    """Columns ``carry`` and the numbers of each document's cues."""
    kept = docs.select(*carry, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def find(batches):
        for batch in batches:
            numbers = pa.array([find_cues(t.as_py(), cues) for t in batch.column("text")], pa.list_(pa.int32()))
            yield pa.record_batch({c: batch.column(c) for c in carry} | {"cues": numbers})

    return kept.mapInArrow(find, ", ".join(f"{c} {t}" for c, t in kept.select(*carry).dtypes) + ", cues array<int>")


def _choose(candidates: list[tuple[str, bool]], rows: list) -> list[tuple[str, bool]]:
    """Cues that each add toxic documents which those before don't cover, so that copies of one text don't fill the list."""
    if not candidates:
        return []
    toxic = [r.cues for r in rows if r.toxic]
    hits = np.zeros((len(candidates), len(toxic)), bool)
    for i, numbers in enumerate(toxic):
        hits[numbers, i] = True
    clean = np.bincount(np.concatenate([np.empty(0, np.int64), *[r.cues for r in rows if not r.toxic]]).astype(np.int64), minlength=len(candidates))
    chosen, needed = [], max(3, len(toxic) // 500)
    while len(chosen) < MAX_CUES:
        gains = hits.sum(1) - 3 * clean
        best = int(np.argmax(gains))
        if gains[best] < needed:
            break
        chosen.append(candidates[best])
        hits[:, hits[best]] = False
    return chosen


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher for toxic) and predicted (1 from 0.5 on).

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; other values are ignored, and a
    document labelled twice counts as toxic if one label says so).  Other columns are ignored.  A null or
    empty text gets the score of a text without cues.

    At most MAX_LABELLED labelled documents outside :func:`held_out` yield cues, words that mark toxic texts.
    Groups of these and of INSULTS are the voters.  A label model is fitted to the vote patterns of all
    documents, and a linear classifier over the cues to its posterior labels of the sample.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "toxicity")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, MAX_LABELLED / max(1, known.count()))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    docs.join(known.where(order), "doc_id").select("toxic", "text").write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")

    candidates = tuple(_candidates(sample))
    learned = _choose(list(candidates), _with_cues(sample, candidates, "toxic").collect())  # MAX_LABELLED rows at most
    insults = [(word, True) for group in INSULTS for word in group]
    cues = tuple(dict.fromkeys(insults + learned))

    groups = [{cues.index((w, True)) for w in group} for group in INSULTS]
    groups += [{cues.index(c) for c in learned[i::LEARNED_VOTERS]} for i in range(LEARNED_VOTERS)]
    bits = [sum(1 << v for v, group in enumerate(groups) if c in group) for c in range(len(cues))]
    _with_cues(docs, cues, "doc_id").write.parquet(f"{folder}/cues")
    found = spark.read.parquet(f"{folder}/cues")
    votes = F.aggregate("cues", F.lit(0), lambda s, c: s.bitwiseOR(F.get(F.lit(bits), c)))
    votes = votes.bitwiseOR(F.when(F.size("cues") > 2, 1 << len(groups)).otherwise(0))
    patterns = (found.join(known, "doc_id", "left").groupBy(votes.alias("votes"), F.coalesce("toxic", F.lit(-1)).alias("gold")).count()
                .collect())  # three rows for each of 2^12 patterns at most

    def spread(numbers) -> np.ndarray:
        return np.array([[n >> v & 1 for v in range(len(groups) + 1)] for n in numbers], bool).reshape(-1, len(groups) + 1)

    model = fit_label_model(spread(r.votes for r in patterns), np.array([r.gold for r in patterns]), np.array([r["count"] for r in patterns]))
    rows = _with_cues(sample, cues, "toxic").withColumn("votes", votes).collect()
    target = model.posterior(spread(r.votes for r in rows), np.array([r.toxic for r in rows], int))
    weights = fit_linear([np.array(r.cues, np.int64) for r in rows], len(cues), target) if rows else np.append(np.full(len(cues), 4.0), -3.0)
    margin = F.aggregate("cues", F.lit(float(weights[-1])), lambda s, c: s + F.get(F.lit([float(w) for w in weights[:-1]]), c))
    score = 1 / (1 + F.exp(-margin))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
