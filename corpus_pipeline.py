"""From raw documents to packed training sequences, in stages that each read what the one before wrote.

Toxic documents go, of exact and of near copies one stays, secrets are blanked out, and the rest is tokenised
and packed.  ``run(spark, data_dir)`` applies all stages to the folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm import exact, jaccard, packing, secrets, toxicity
from basketweave.llm.queries import WORD_TOKENIZER, read, tokenizer_file
from basketweave.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not predicted to be toxic.  One without an id can't be told apart and stays."""
    scores = toxicity.score_toxicity(docs, read(spark, data_dir, "labels"))
    return docs.join(scores.where("predicted = 1").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, that of the smallest id."""
    kept = exact.find_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("id"), F.sha2(exact.normalised(), 256).alias("digest"))
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_text")), "left_semi")
    return found.dropDuplicates(["id", "digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (80% of all runs of five words in common), that of the smallest id."""
    groups = jaccard.join_similar(docs, length=5, percent=80)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("id"))
    return rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a placeholder for each secret in their text; n_chars is that of the new text."""
    found = secrets.find_secrets(docs, carry=True).withColumn("clean", secrets.redact(F.col("row.text"), F.col("spans")))
    new = {"text": F.col("clean"), "n_chars": F.when(F.size("spans") > 0, F.length("clean").cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the documents' token ids in sequences of at most 4096."""
    return packing.pack_documents(docs, packing.read_definition(spark, tokenizer_file(WORD_TOKENIZER)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result; every stage's result is written to the session's shared folder."""
    folder, docs = job_dir(spark, "corpus"), read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
