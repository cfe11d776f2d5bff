"""Token totals by source, language and tokenizer version, kept by deltas.

A store holds signed additive totals, one group of rows per committed batch.  It
is a versioned area (``basketflow.sources.versions``): a batch becomes part of
the totals in one step, together with its id.  So the first commit that finishes
counts, and any other with the same id changes nothing, whatever it holds.  Once
many batches have gathered, their rows are replaced by the totals.

NULL token counts count as 0, NULL names form groups of their own, and rows that
repeat an id count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources import versions

KEYS = ["source", "lang", "tokenizer"]
MEASURES = ["documents", "tokens"]
ENTRIES = "source string, lang string, tokenizer string, documents long, tokens long"
# Batches whose rows are kept apart.
BATCHES_APART = 50


def insertions(counts: DataFrame) -> DataFrame:
    """Entries that add the documents of ``counts`` (``source, lang, tokenizer,
    tokens``, one row per document)."""
    tokens = F.coalesce(F.col("tokens").cast("long"), F.lit(0)).alias("tokens")
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), tokens)


def deletions(counts: DataFrame) -> DataFrame:
    """Entries that take the documents of ``counts`` back."""
    return insertions(counts).withColumns({m: -F.col(m) for m in MEASURES})


def changes(before: DataFrame, after: DataFrame, key: str = "doc_id") -> DataFrame:
    """Entries that turn the totals of ``before`` into those of ``after``.

    A document that only one side has is an insert or a delete.  A revised one
    is taken back with its earlier count and added with the new one.  Documents
    that did not change leave no entry.
    """
    tokens = F.coalesce("tokens", F.lit(0)).alias("tokens")
    signed = after.select(key, *KEYS, tokens, F.lit(1).alias("_sign")).unionByName(
        before.select(key, *KEYS, tokens, F.lit(-1).alias("_sign"))
    )
    net = signed.groupBy(key, *KEYS, "tokens").agg(F.sum("_sign").alias("documents"))
    return net.where("documents <> 0").select(
        *KEYS, "documents", (F.col("documents") * F.col("tokens")).alias("tokens")
    )


def _summed(entries: DataFrame) -> DataFrame:
    sums = entries.groupBy(*KEYS).agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
    return sums.where("documents <> 0 OR tokens <> 0")


def commit(store: str, batch_id: str, entries: DataFrame) -> None:
    """Adds the entries of one batch to the store, at most once per batch id."""
    spark, batch = entries.sparkSession, (batch_id, 0)
    if versions.has_batch(spark, store, batch):
        return
    now = versions.publish(spark, store, versions.write(_summed(entries), store), batch=batch)
    if len(now.folders) > BATCHES_APART:
        versions.publish(spark, store, versions.write(totals(spark, store, now.folders), store), now.folders)


def totals(spark: SparkSession, store: str, folders: tuple[str, ...] | None = None) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed
    batches (or those in ``folders``); groups without documents are left out,
    and a store without commits has none."""
    return _summed(versions.read(spark, store, ENTRIES, folders))
