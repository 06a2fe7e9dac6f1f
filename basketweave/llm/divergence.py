"""How the vocabulary of each source differs from the other sources of its language.

All shares are whole billionths and all sums exact: a group of documents gives a term p = 1 + floor(10^9 (count + 1) / (N + V))
for its count there, N counted terms and V terms in the language's vocabulary.  Against a share q, a share p diverges by
floor((p - q)^2 / q).
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave.session import job_dir

#: Terms are runs of these bytes: ASCII letters, in lower case, and all of UTF-8 beyond ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Different terms that a task counts before it passes them on.
MAX_TERMS = 1_000_000
UNIT = 10**9


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, count and docs (documents that have the term), in parts that are still to be summed.

    Identical texts of a language are tokenised once: they are grouped, with the number of copies in each source as
    their weight.  Tasks that hold copies merge them before they are moved.
    """
    rows = docs.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    weighted = texts.join(copies.hint("merge"), ["lang", "digest"]).select("lang", "sources", F.col("text").cast("binary"))

    def count(batches):
        held: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        added = 0
        for batch in batches:
            for lang, sources, text in zip(batch.column("lang").to_pylist(), batch.column("sources").to_pylist(), batch.column("text")):
                words = text.as_py().translate(TERM_BYTES).split()
                different = set(words)
                for source in sources:
                    total, documents = held[lang, source["source"]]
                    if source["n"] == 1:
                        total.update(words)
                        documents.update(different)
                    else:
                        for word, times in Counter(words).items():
                            total[word] += times * source["n"]
                            documents[word] += source["n"]
                added += len(different) * len(sources)
                if added > MAX_TERMS // 4:
                    added = 0
                    if sum(len(total) for total, _ in held.values()) > MAX_TERMS:
                        yield from _term_rows(held)
                        held.clear()
        yield from _term_rows(held)

    found = weighted.mapInArrow(count, "lang string, source string, term binary, count long, docs long")
    return found.withColumn("term", F.col("term").cast("string"))


def _term_rows(held: dict):
    for (lang, source), (total, documents) in held.items():
        terms = list(total)
        yield pa.record_batch({"lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                               "term": pa.array(terms, pa.binary()), "count": pa.array([total[t] for t in terms], pa.int64()),
                               "docs": pa.array([documents[t] for t in terms], pa.int64())})


def _share(count: str, total: str) -> Column:
    """The share of a term; beyond nine billion occurrences the product no longer fits a long."""
    wide = f"CAST({UNIT} AS DECIMAL(10, 0)) * CAST({count} + 1 AS DECIMAL(19, 0)) DIV CAST({total} + terms AS DECIMAL(19, 0))"
    return F.expr(f"1 + IF({count} < 9000000000, {UNIT} * ({count} + 1) DIV ({total} + terms), {wide})")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV {q}")


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    if len(counts) and counts.max() >= 9 * UNIT:
        return np.array([1 + UNIT * (c + 1) // t for c, t in zip(counts.tolist(), total.tolist())], np.int64)
    return 1 + UNIT * (counts + 1) // total


def pair_sums(terms: list[tuple[np.ndarray, np.ndarray]], totals: np.ndarray) -> np.ndarray:
    """Divergence of every source from every other over ``terms``, beyond what terms that neither has would give.

    A term is (numbers of the sources that have it, counts there); ``totals`` has N + V of each source.  Most terms
    occur in few sources.  A source without a term gives it its least share, so a source's terms are first
    compared with the others' least shares, once per distinct share.  Then only the sources that share a term are
    corrected.
    """
    size = len(totals)
    least = _shares(np.zeros(size, np.int64), totals)
    sources, counts = (np.concatenate(c) for c in zip(*terms))
    shares = _shares(counts, totals[sources])

    def differ(p, q):
        return (p - q) * (p - q) // q

    sums, nothing = np.zeros((size, size), np.int64), differ(least[:, None], least[None, :])
    for source in range(size):
        found, times = np.unique(shares[sources == source], return_counts=True)
        sums[source] += ((differ(found[:, None], least[None, :]) - nothing[source]) * times[:, None]).sum(axis=0)
        sums[:, source] += ((differ(least[None, :], found[:, None]) - nothing[:, source]) * times[:, None]).sum(axis=0)
    widths = np.array([len(s) for s, _ in terms])
    starts, each = np.cumsum(widths) - widths, np.repeat(widths, widths)
    left = np.repeat(np.arange(len(sources)), each)
    right = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(np.repeat(starts, widths), each)
    a, b, p, q = sources[left], sources[right], shares[left], shares[right]
    both = differ(p, q) - differ(p, least[b]) - differ(least[a], q) + nothing[a, b]
    np.add.at(sums, (a, b), both)
    return sums


def audit_sources(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value, rank: how much each source diverges from its language's others, and in which terms.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty and other columns are ignored.  The vocabulary of a
    language are the terms in at least ``least`` of its documents, copies included.  Part ``pair`` has a row for each other
    source of the language with the divergence summed over the vocabulary, 0 without one.  Part ``term`` has the
    ``top`` terms that the source uses more than its language does.  Ranks count from the largest value, ties by item.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "divergence")
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Tasks have summed their own terms, so even a very frequent one has few rows for each of them.
    counted = count_terms(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("everywhere"), F.collect_list(F.struct("source", "count")).alias("found"))
    kept.where(F.col("docs") >= least).select("lang", "term", "everywhere", "found").write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")

    entries = kept.select("lang", "term", "everywhere", F.inline("found"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("everywhere").alias("lang_total"))
    groups = (rows.select("lang", "source").distinct().join(entries.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    shares = entries.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), _share("count", "total").alias("p"), _share("everywhere", "lang_total").alias("q"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", _divergence("p", "q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    # The result has a row for every two sources of a language, so a number for each source is small beside it.
    sizes: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.where("terms > 0").orderBy("lang", "source").collect():
        sizes[row["lang"]][row["source"]] = row["total"] + row["terms"]
    known = spark.sparkContext.broadcast(dict(sizes))

    def compare(batches):
        sums: dict[str, np.ndarray] = {}
        places = {lang: {s: i for i, s in enumerate(of)} for lang, of in known.value.items()}
        for batch in batches:
            found: dict[str, list] = defaultdict(list)
            for lang, sources, counts in zip(*[batch.column(c).to_pylist() for c in ("lang", "sources", "counts")]):
                found[lang].append((np.array([places[lang][s] for s in sources]), np.array(counts, np.int64)))
            for lang, listed in found.items():
                more = pair_sums(listed, np.array(list(known.value[lang].values()), np.int64))
                sums[lang] = sums[lang] + more if lang in sums else more
        for lang, values in sums.items():
            names = list(places[lang])
            yield pa.record_batch({"lang": pa.array([lang] * values.size, pa.string()), "source": pa.array(np.repeat(names, len(names)).tolist(), pa.string()),
                                   "item": pa.array(names * len(names), pa.string()), "more": pa.array(values.reshape(-1), pa.int64())})

    listed = kept.select("lang", F.col("found.source").alias("sources"), F.col("found.count").alias("counts"))
    sums = listed.mapInArrow(compare, "lang string, source string, item string, more long").groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    lowest = groups.select("lang", "source", "terms", F.when(F.col("terms") > 0, _share("CAST(0 AS BIGINT)", "total")).alias("p"))
    others = lowest.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    pairs = lowest.join(others, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
    value = F.coalesce(F.col("terms") * _divergence("p", "q") + F.col("more"), F.lit(0)).alias("value")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value).withColumn("rank", F.row_number().over(best))
    return pairs.unionByName(terms)
