"""Join of documents whose word n-grams overlap, reported as groups of linked documents."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.components import connected_components
from basketweave.llm.overlap import Groups, spanning_links
from basketweave.llm.sketch import among, deal, plan_layout, repeated_cells
from basketweave.llm.words import mix, run_hashes, run_starts, word_hashes
from basketweave.session import job_dir

SHINGLE, PERCENT = 4, 85
#: Sets that one task compares at a time, and shingles they have together, about.
BLOCK, BLOCK_SHINGLES = 500, 500_000
#: Spare parts of a set for each part that may differ, and times that a set is dealt into parts at most.
SPARE, DEALINGS = 0.2, 3


def shingle_sets(texts: list[str | None], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in order (ascending within a text), and how many each text has."""
    words, counts = word_hashes([(t or "").encode().lower() for t in texts])
    starts = np.flatnonzero(run_starts(counts, length))
    owner = np.repeat(np.arange(len(texts)), counts)[starts]
    hashes = run_hashes(words, length)[starts] if len(starts) else np.empty(0, np.uint64)
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < length))  # the whole text is one shingle
    whole = [run_hashes(words[ends[i] - counts[i]:ends[i]], int(counts[i]))[0] ^ np.uint64(counts[i]) for i in short]
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, np.array(whole, np.uint64)])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def _levels(sizes: np.ndarray) -> np.ndarray:
    return np.ceil(np.log(np.maximum(sizes, 1)) / np.log(1.5) - 1e-9).astype(np.int64)


def signatures(elements: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of which two sets have several in common if their similarity reaches ``percent``.

    Returns the keys, their sets, their batches (a set's keys of one level and dealing), and how many keys of its batch
    a set has in common with any similar set at least, unless the two meet in another batch.

    Two such sets differ in at most d elements, where d follows from the smaller one's size.  Elements are
    dealt by hash into more than d parts, so some parts are the same in both; a key is the hash of a part with elements.
    The number of parts depends on the size's level, and a set writes keys for all levels where a partner may lie.
    Two similar sets without a key in common agree in empty parts only, so both have as many of those as there are spare
    parts.  Such sets are dealt again by another hash.  The few that stay so each time write their first elements in
    hash order, so many that two similar sets have one in common.
    """
    own, least = _levels(sizes), _levels(np.ceil(sizes * percent / 100))
    first = np.cumsum(sizes) - sizes
    keys, owners, batches, needs, batch = [], [], [], [], 0

    def places(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.repeat(first[sets] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())

    def add(found: np.ndarray, holders: np.ndarray, sets: np.ndarray, common: np.ndarray, label: int) -> None:
        nonlocal batch
        keys.append(mix(found ^ mix(np.array([label], np.uint64))))
        owners.append(sets[holders])
        batches.append(batch + holders)
        needs.append(common[holders])
        batch += len(sets)

    for level in range(int(own.max(initial=-1)) + 1):
        sets = np.flatnonzero((sizes > 0) & (least <= level) & (level <= own))
        differ = int(1.5 ** level + 1e-6) * (100 - percent) // percent
        spare = 1 + ceil(SPARE * (differ + 1)) if differ else 1
        parts = differ + spare
        for dealing in range(DEALINGS):
            if not len(sets):
                break
            label = (level * (DEALINGS + 1) + dealing) << 32
            spread = mix(elements[places(sets, sizes[sets])] + np.uint64(label))
            cell = np.repeat(np.arange(len(sets)) * parts, sizes[sets]) + ((spread >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)).astype(np.int64)
            total = np.zeros(len(sets) * parts, np.uint64)
            np.add.at(total, cell, mix(spread))
            filled = np.bincount(cell, minlength=len(total)) > 0
            empty = (~filled).reshape(len(sets), parts).sum(1)
            use = np.flatnonzero(filled)
            add(total[use] ^ mix((use % parts).astype(np.uint64)), use // parts, sets, np.maximum(spare - empty, 1), label)
            sets = sets[empty >= spare]
        if len(sets):
            leading = sizes[sets] - -(-sizes[sets] * percent // 100) + 1
            add(elements[places(sets, leading)], np.repeat(np.arange(len(sets)), leading), sets, np.ones(len(sets), np.int64),
                (level * (DEALINGS + 1) + DEALINGS) << 32)
    if not keys:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    return tuple(np.concatenate(x) for x in (keys, owners, batches, needs))


def _sets(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]


def _link_table(nodes: np.ndarray, links: list[tuple[int, int]]) -> dict:
    return {"u": pa.array([int(nodes[i]) for i, _ in links], pa.int64()), "v": pa.array([int(nodes[j]) for _, j in links], pa.int64())}


def join_similar(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document's set holds its distinct
    runs of ``length`` words (ASCII letters lower-cased, split at ASCII white space), or its whole sequence
    if it has fewer.  Two documents link when their sets' Jaccard similarity is at least ``percent`` / 100.
    Documents without words link with nothing and are their own component, as are documents without an id,
    whose component is null unless linked to one that has an id.

    Equal sets count as one node from the start.  Nodes that share a signature meet in one group; groups are cut into blocks
    of bounded size that all hold the group's smallest node, and each block is searched by T-occurrence.  What a block
    leaves unconnected to the group's smallest node is then searched for in the group's other blocks, so no
    link between different sets is lost and no list of all pairs is made.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "jaccard")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    layout = plan_layout(docs)
    chunks = deal(docs, layout, "doc_id", "text")

    def keys_of(rows):
        return signatures(*shingle_sets(rows["text"].to_pylist(), length), percent)

    flags = repeated_cells(chunks, layout, lambda rows: keys_of(rows)[0])

    def describe(rows, flags):
        elements, sizes = shingle_sets(rows["text"].to_pylist(), length)
        keys, owners, batches, needs = signatures(elements, sizes, percent)
        shared = among(flags, layout, keys)
        shared &= np.bincount(batches[shared], minlength=int(batches.max(initial=0)) + 1)[batches] >= needs
        order = np.argsort(owners[shared], kind="stable")
        keys, counts = keys[shared][order], np.bincount(owners[shared], minlength=len(sizes))
        ends, stops = np.cumsum(sizes), np.cumsum(counts)
        node = [int(mix(np.add.reduce(mix(elements[e - n:e]), keepdims=True) + np.uint64(n))[0].astype(np.int64)) if n else None
                for e, n in zip(ends, sizes)]
        offsets = pa.array(np.concatenate([[0], stops]).astype(np.int32))
        return pa.table({
            "doc_id": rows["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(node, pa.int64()),
            "keys": pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
            "shingles": pa.array([elements[e - n:e].tobytes() if c else None for e, n, c in zip(ends, sizes, counts)], pa.binary())})

    chunks.groupBy("chunk").cogroup(flags.groupBy("chunk")).applyInArrow(
        describe, "doc_id long, n_shingles long, node long, keys array<long>, shingles binary").write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")

    keyed = described.select("node", "n_shingles", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    keyed.join(groups, "key").select("head", "node", "n_shingles").distinct().write.parquet(f"{folder}/heads")
    members = spark.read.parquet(f"{folder}/heads")
    # Variants of one text meet under several heads; taking the smallest head two steps away brings them together.
    nearest = members.groupBy("node").agg(F.min("head").alias("near"))
    merged = members.join(nearest, "node").groupBy("head").agg(F.min("near").alias("group"))
    members = members.join(merged, "head").select("group", "node", "n_shingles").distinct()
    in_blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    blocks = members.groupBy("group").agg(F.min("node").alias("head"), in_blocks.alias("blocks"))
    members = members.join(blocks, "group").withColumn(
        "block", F.explode(F.when(F.col("node") == F.col("head"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("node"), "blocks").cast("int")))))
    sets = described.where("shingles is not null").groupBy("node").agg(F.max("shingles").alias("shingles"))
    members.join(sets, "node").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def link(key, rows):
        rows = rows.sort_by("node")
        nodes, group, head = rows["node"].to_numpy(), key[0].as_py(), rows["head"][0].as_py()
        links = spanning_links(_sets(rows), percent)
        joined = Groups(len(nodes))
        for i, j in links:
            joined.join(i, j)
        roots = joined.roots()
        loose = np.flatnonzero(roots != roots[np.searchsorted(nodes, head)]) if rows["blocks"][0].as_py() > 1 else []
        found, rest = _link_table(nodes, links), _link_table(nodes, [(i, roots[i]) for i in loose])
        return pa.table({k: pa.chunked_array([found[k], rest[k]]) for k in found} | {
            "group": pa.array([None] * len(links) + [group] * len(loose), pa.int64())})

    members.groupBy("group", "block").applyInArrow(link, "u long, v long, group long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    # Nodes of large groups that their own block didn't connect with the head, against the other blocks.  What a block
    # has connected (nodes of one root) needs a single link to another block's nodes.
    roots = links.where("group is not null").select("group", F.col("u").alias("node"), F.col("v").alias("root"))
    loose = members.join(roots, ["group", "node"])
    parties = loose.groupBy("group").agg(in_blocks.alias("parties"))
    probes = (loose.join(parties, "group")
              .withColumn("party", F.pmod(F.xxhash64("node", F.lit(1)), "parties").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other <> block")
              .select("group", F.col("other").alias("block"), "party", "node", "root", "shingles", F.lit(True).alias("probe")))
    targets = members.join(parties, "group").join(roots, ["group", "node"], "left").withColumn("root", F.coalesce("root", "head")).select(
        "group", "block", F.explode(F.sequence(F.lit(0), F.col("parties") - 1)).alias("party"), "node", "root", "shingles", F.lit(False).alias("probe"))

    def cross(rows):
        rows = rows.sort_by([("probe", "descending"), ("node", "ascending")])
        count = sum(rows["probe"].to_pylist())
        found = spanning_links(_sets(rows), percent, count, rows["root"].to_numpy()) if 0 < count < rows.num_rows else []
        return pa.table(_link_table(rows["node"].to_numpy(), found))

    crossed = probes.unionByName(targets).groupBy("group", "block", "party").applyInArrow(cross, "u long, v long")
    components = connected_components(links.where("group is null").select("u", "v").unionByName(crossed))

    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id")).join(components, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    first = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(first, "component").select("node", "component_id")
    return described.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
