"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  All but the last return
documents with the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.llm import jobs, mixing, near_duplicates, packing, personal_data, quality
from basketflow.llm.staging import staged

# Share of the clean tokens that the mix keeps.
MIX_SHARE = 0.9


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, data_dir)
    return docs.where(quality.score(model) >= quality.ACCEPTED_SCORE)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks personal data in the texts."""
    return personal_data.mask(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Brings domains, languages and sources to their target weights."""
    return mixing.documents_of_mix(docs, jobs.mix_of(docs, MIX_SHARE, max_epochs=1))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_dir())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("personal_data", masked_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table below ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
