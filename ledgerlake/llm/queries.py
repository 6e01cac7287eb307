"""The corpus operators over the tables of one folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import find_leaks
from ledgerlake.llm.exact_duplicates import exact_duplicates, normalised
from ledgerlake.llm.exact_repeats import remove_repeats
from ledgerlake.llm.merkle_manifest import fold_proof, merkle_manifest, proof_digest, row_digest
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.phrases import collocations, frequent_phrases
from ledgerlake.llm.secrets import find_secrets
from ledgerlake.llm.token_counts import token_counts
from ledgerlake.llm.toxicity import score_toxicity
from ledgerlake.llm.vector_search import exact_top_k

TOKENIZER_DIR = "TOKENIZER_DIR"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A third of the documents, by doc_id, from whose labels nothing is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that also start elsewhere."""
    return remove_repeats(_table(spark, folder, "documents")).drop("spans")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learnt from two thirds of the labels."""
    labels = _table(spark, folder, "labels").where(~held_out())
    scores = score_toxicity(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in each document, with counts and a digest of those found by pattern."""
    found = find_secrets(_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"]))
        return F.array_join(parts, ",")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [
        F.size(F.array_remove(F.transform("secrets", lambda s: s["kind"] == kind), F.lit(False))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document by a byte-level vocabulary."""
    path = os.path.join(os.environ[TOKENIZER_DIR], "byte_bpe_50k.json")
    return token_counts(_table(spark, folder, "documents"), path)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words."""
    return near_duplicates(_table(spark, folder, "documents"), words=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    path = os.path.join(os.environ[TOKENIZER_DIR], "word_bpe_49k.json")
    return pack_documents(_table(spark, folder, "documents"), path)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text in any case of A-Z; the newest one stays."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest tree over all documents, by language, and whether each document's proof holds.

    To show that the proofs notice changes, a third of the documents are checked with the
    capital letters of their text in lower case; those that have any must fail.
    """
    documents = _table(spark, folder, "documents")
    columns = ("doc_id", "source", "lang", "n_chars")
    changed = F.when(F.col("text").isNotNull(), normalised("text"))
    leaves = documents.select(
        "lang", "doc_id", row_digest(*columns, "text").alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest(*columns, changed)).alias("changed"),
    )
    proved = merkle_manifest(leaves, "leaf", group="lang", order="doc_id", keep=("changed",))
    folded = proved.withColumn("folded_root", fold_proof(F.coalesce("changed", "leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of each language that occur 100 times or more."""
    return collocations(frequent_phrases(_table(spark, folder, "documents"), least=100, longest=5), first=2000)
