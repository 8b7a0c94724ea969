"""Turns raw documents into packed training sequences.

Bad and toxic documents go, one document of each group of near duplicates stays, personal data is
replaced by pseudonyms, and what is left is tokenised and packed. Each stage's result is written
as Parquet and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm import pii, quality, queries, simhash, toxicity
from shelfscan.llm.batches import free_name, quoted
from shelfscan.session import new_output_dir


def _scored(docs: DataFrame, score, model) -> tuple[DataFrame, F.Column]:
    """`docs` with a score under a name that none of its columns has, and that column."""
    name = free_name("_score", docs.columns)
    return score(docs, model, output=name), F.col(name)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the compression classifier finds bad."""
    model = quality.fit_quality(docs, queries.table(spark, sf_dir, "labels"))
    scored, score = _scored(docs, quality.score_quality, model)
    return scored.where(score >= queries.QUALITY_THRESHOLD).select(*[quoted(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the n-gram classifier finds toxic.

    It learns from all labelled documents, also from those that an earlier stage has dropped.
    """
    model = toxicity.fit_toxicity(queries.table(spark, sf_dir, "documents"),
                                  queries.table(spark, sf_dir, "labels"))
    scored, score = _scored(docs, toxicity.score_toxicity, model)
    return scored.where(score < queries.TOXICITY_THRESHOLD).select(*[quoted(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.keep_first(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal numbers, dates and addresses."""
    return pii.pseudonymise(docs, pii.session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and gives each piece its place in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in a folder; returns the packed pieces."""
    folder = new_output_dir(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
