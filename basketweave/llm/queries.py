"""Ready-to-run jobs over a folder that holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet.

Each function takes a session and the folder and applies one operator to its whole table.  Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm import bpe, divergence, exact, jaccard, licenses, packing, pages, repetition, secrets, substrings, tokenfiles, topk, toxicity
from basketweave.session import job_dir

RANKS, BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level token count, and digests of its ids and of the text decoded from them."""
    ranks = bpe.read_ranks(spark, tokenizer_file(RANKS))
    decoded = bpe.encode_documents(read(spark, data_dir, "documents"), ranks, decoded=True)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding."""
    vectors = topk.quantise(read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")), "vector", 256)
    return topk.search_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses because a passage of 13 words repeats an earlier document."""
    return substrings.remove_repeated_passages(read(spark, data_dir, "documents")).drop("kept_text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places by kind."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["name"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in secrets.KINDS]
    known = F.filter("spans", lambda s: s["name"] != "random")
    return found.select("doc_id", *counts[:3], F.sha2(secrets.span_text(known), 256).alias("base_sha256"),
                        secrets.span_text(F.col("spans")).alias("spans"), counts[3])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exact.find_copies(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names."""
    return licenses.find_licenses(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more over runs of four words."""
    return jaccard.join_similar(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_main_text(read(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), packing.read_definition(spark, tokenizer_file(WORD_TOKENIZER)))


def stored_token_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every document's place and digest in compact files of token ids, written in order of document id and read back."""
    folder = f"{out_dir or job_dir(spark, 'token-ids')}/files"
    definition = packing.read_definition(spark, tokenizer_file(BYTE_TOKENIZER))
    tokenfiles.write_token_files(read(spark, data_dir, "documents"), definition, folder)
    return tokenfiles.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Repeating stretches of every document: their number, the strongest one, and digests of all and of the text without repeats."""
    found = repetition.collapse_runs(docs)

    def stronger(best: Column, run: Column) -> Column:
        # Shares are compared exactly, as products; runs come by start and period, so an equal one doesn't replace the first.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    best = F.reduce("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), stronger)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"), F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("collapsed_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary is from those of the language's other sources, and its most unusual terms."""
    return divergence.audit_sources(read(spark, data_dir, "documents"))
