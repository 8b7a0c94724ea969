"""The text operators applied to the tables in a folder.

Each function takes a session and the folder that holds `documents`, `labels` and the other
tables as Parquet, reads its whole table and returns one row per document, piece or match.
Tokeniser files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm import bpe, lexical, packing, pii, quality, simhash, token_counts, topk, toxicity
from shelfscan.llm.training import held_out

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 1024
CONTEXT_TOKENS = 4096
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it is good enough to keep."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score and whether it counts as toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner product."""
    vectors = topk.quantise(table(spark, folder, "embeddings"), 256)
    return topk.largest_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, ranks_path(), decoded="decoded", keep=["doc_id"])
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document stands in the training sequences."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenises, cuts and packs documents into sequences of SEQUENCE_TOKENS tokens."""
    ids = packing.tokenise(docs.select("doc_id", "text"), ranks_path(), END_ID, keep=["doc_id"])
    pieces = packing.cut(ids, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    # A token has about four bytes. Counting the pieces themselves would tokenise all texts twice.
    about = F.lit(1) + F.coalesce(F.octet_length("text"), F.lit(0)) / (4 * SEQUENCE_TOKENS)
    total = docs.agg(F.ceil(F.sum(about))).first()[0] or 0
    return packing.pack(pieces, SEQUENCE_TOKENS, total=total)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the personal data in their texts replaced by pseudonyms."""
    return pii.pseudonymise(table(spark, folder, "documents"), pii.session_key(spark))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a model's context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return token_counts.add_token_counts(docs, model, keep=["doc_id", "n_bytes"]).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item, the ten documents whose words match it best."""
    return lexical.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
