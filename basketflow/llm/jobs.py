"""Runnable corpus jobs: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the tables as ``<table>.parquet``.  Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import (
    centroids,
    digest_index,
    fingerprints,
    html_text,
    mixing,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality,
    resampling,
)
from basketflow.llm.staging import staged
from basketflow.llm.tokens import token_count
from basketflow.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_dir())


# Texts of one kind compete for tokens with their like: notes, articles, books.
MIX_LEVELS = ["domain", "lang", "source"]
ARTICLE_TOKENS, BOOK_TOKENS = 500, 5_000


def text_domain(tokens: str) -> Column:
    return (
        F.when(F.col(tokens) >= BOOK_TOKENS, "book")
        .when(F.col(tokens) >= ARTICLE_TOKENS, "article")
        .otherwise("note")
    )


def mix_weights() -> dict[str, Column]:
    """Target weights: half articles, then books, then notes; languages and
    sources by the square root of their tokens, which lifts the rare ones."""
    domain = F.when(F.col("domain") == "article", 0.5).when(F.col("domain") == "book", 0.3).otherwise(0.2)
    return {"domain": domain, "lang": F.sqrt("tokens"), "source": F.sqrt("tokens")}


def mix_of(docs: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """The documents that a training mix reads, and how often; its budget is a
    share of all tokens of ``docs``."""
    counted = staged(
        docs.select("doc_id", "lang", "source", token_count("text", tokenizer_dir()).alias("tokens")), "counted"
    )
    return mixing.select_by_budget(
        counted.withColumn("domain", text_domain("tokens")), MIX_LEVELS, mix_weights(), budget_share, max_epochs
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that a mix of the corpus' own size reads, each with its
    number of epochs (three at most)."""
    return mix_of(table(spark, data_dir, "documents"), budget_share=1.0, max_epochs=3)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowing fingerprints of all documents and of their edited copies."""
    return fingerprints.fingerprint_documents(table(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is never learnt, so that it can measure the
    classifier: the CRC-32 of its id is divisible by five."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel | None:
    """The quality classifier learnt from the labels of ``docs``."""
    return quality.train(docs, table(docs.sparkSession, data_dir, "labels").where(~held_out()))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    model = quality_model(docs, data_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(model).alias("score"))
    predicted = F.when(F.col("score") >= quality.ACCEPTED_SCORE, 1).otherwise(0)
    return scored.withColumn("predicted", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(table(spark, data_dir, "pages"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.detect(table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.duplicate_classes(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays.

    A fresh index takes the lower half of the ids first and then the upper half
    as new arrivals, so the smallest id of each group stays.
    """
    digests = digest_index.text_digests(table(spark, data_dir, "documents"))
    location = work_dir(spark, "digest-index")
    index = "text_digests_" + location.rpartition("-")[2]
    digest_index.open_index(spark, index, location)
    middle = F.lit(digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0])
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    for arrivals in (digests.where(earlier), digests.where(~earlier)):
        digest_index.append_new(arrivals, index)
    copies = digest_index.members(digests, index)
    # The files stay; only this run's name for them goes.
    spark.sql(f"DROP TABLE {index}")
    return copies


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn towards the texts of ``benchmark``."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors in eight clusters."""
    return centroids.cluster(table(spark, data_dir, "embeddings"))
