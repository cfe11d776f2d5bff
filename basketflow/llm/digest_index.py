"""Exact duplicates through a persistent index of text digests.

The index is a table of ``digest, keep_id``: the SHA-256 of every text met so
far and the document that stands for it.  It is bucketed and sorted by digest.
New documents are first reduced to one row per digest and then meet the index
in a sort-merge anti-join, which leaves the index where it lies; the digests
that it lacks are appended.

Texts are equal if they are identical once every run of white space counts as
one space.  A NULL text counts as empty.  Of equal new texts the one with the
smallest id stays (NULL ids last); a text that the index already has stays with
the document recorded there.  Of rows that repeat both id and text one stays.

A batch that is appended again changes nothing, so a run that broke off is
simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.staging import staged

# Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, row`` of every document, read once and stored; ``row``
    tells repeated rows apart."""
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    digests = docs.select("doc_id", F.unhex(F.sha2(normal, 256)).alias("digest"))
    return staged(digests.withColumn("row", F.monotonically_increasing_id()), "digests")


def open_index(spark: SparkSession, table: str, location: str, buckets: int | None = None) -> None:
    """Declare the index ``table`` over ``location`` unless it exists.

    ``buckets`` (by default the session's shuffle partitions) is fixed with the
    first declaration; about 128 MB a bucket suits a large index.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT)
        USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
        LOCATION '{location}'
        """
    )


def _by_digest(digests: DataFrame) -> DataFrame:
    """One row per digest: its number of rows, and id and row of the first."""
    return digests.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min("doc_id").alias("first_id"),
        # Without any id, the first row as stored.
        F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first_row"),
    )


def append_new(digests: DataFrame, table: str) -> None:
    """Append the digests that the index lacks, each with its first document."""
    spark = digests.sparkSession
    # Stored, because the optimizer would otherwise join first, with all copies
    # of a text in one task, and reduce them only then.
    arrived = staged(_by_digest(digests).select("digest", "first_id"), "arrived")
    known = spark.table(table).select("digest").hint("merge")
    arrived.join(known, "digest", "left_anti").write.insertInto(table)
    spark.catalog.refreshTable(table)


def members(digests: DataFrame, table: str) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of
    ``digests``, which the index must hold already."""
    groups = _by_digest(digests).join(digests.sparkSession.table(table).hint("merge"), "digest")
    # Stored, so that Spark can split the rows of a text with very many copies.
    groups = staged(
        groups.select(
            "digest",
            "keep_id",
            "group_size",
            F.when(F.col("first_id").eqNullSafe(F.col("keep_id")), F.col("first_row")).alias("kept_row"),
        ),
        "digest-groups",
    )
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
