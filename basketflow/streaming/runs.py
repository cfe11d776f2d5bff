"""Streaming jobs over the raw line stream.

Each job starts its Structured Streaming query with an ``availableNow``
trigger, so it processes everything the source holds in bounded micro-batches
and stops; it then returns the job's result read back from where the query
stored it (the landing root, the quarantine, or a result table).  A scheduler
that runs the job again continues from the checkpoint with only the new
input.  Every run takes fresh folders below the session's shared checkpoint
root unless folders are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.dates import hour_start
from basketflow.functions.money import exact_sum
from basketflow.functions.text import strip_ctl
from basketflow.operators import lines as L
from basketflow.operators.ranking import top_k
from basketflow.operators.sketches import countable
from basketflow.plans.dimension import geo_dimension
from basketflow.session import work_dir
from basketflow.sources import tables, versions
from basketflow.streaming import ingest, late_lines

# Size of the running distinct-address sketch (HLL, 2^14 registers, about
# 0.8% relative standard error); the state per category is fixed whatever the
# stream length.
DISTINCT_LG_K = 14


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land(
    spark: SparkSession,
    source: DataFrame,
    landing: str | None = None,
    quarantine: str | None = None,
    dedup: bool = False,
    max_rows_per_file: int | None = None,
    max_bytes_per_file: int | None = None,
) -> tuple[str, str]:
    """Run the ingest stream (landing plus quarantine) over ``source`` until
    it has caught up; return ``(landing, quarantine)`` folders."""
    base = work_dir(spark, "ingest")
    landing = landing or f"{base}/landed"
    quarantine = quarantine or f"{base}/rejects"
    landed = ingest.start_landing(
        source, landing, f"{landing}/_checkpoint", max_rows_per_file, max_bytes_per_file, dedup
    )
    rejected = ingest.start_quarantine(source, quarantine, f"{quarantine}/_checkpoint")
    _run(landed)
    _run(rejected)
    return landing, quarantine


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the line stream by event day; the landed table read from its root."""
    landing, _ = land(spark, tables.line_stream(spark, data_dir))
    return ingest.read_landed(spark, landing).select("line", "year", "month", "day")


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the ingest stream: undatable non-blank lines."""
    _, quarantine = land(spark, tables.line_stream(spark, data_dir))
    return ingest.read_rejects(spark, quarantine).drop("commit")


def stream_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the line stream with redelivered copies removed; the seen
    delivery numbers live in the checkpointed state store."""
    landing, _ = land(spark, tables.line_stream(spark, data_dir), dedup=True)
    return ingest.read_landed(spark, landing).select("seq", "line", "year", "month", "day")


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a running result."""
    return spark.read.parquet(*[f"{path}/files/{folder}" for folder in versions.latest(spark, path).folders])


def running_result(spark: SparkSession, source: DataFrame, aggregate, finish=None) -> DataFrame:
    """Maintain ``aggregate(source)`` as a running result and return its
    final state."""
    base = work_dir(spark, "running")
    query = ingest.start_running_result(
        source, aggregate, f"{base}/result", f"{base}/_checkpoint", finish
    )
    _run(query)
    return read_result(spark, f"{base}/result")


def _accepted(stream: DataFrame) -> DataFrame:
    parsed, _ = L.parse_lines(stream)
    return parsed


def category_counts(stream: DataFrame) -> DataFrame:
    return _accepted(stream).groupBy("category").agg(F.count(F.lit(1)).alias("cnt"))


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchases per category over the line stream."""
    return running_result(spark, tables.line_stream(spark, data_dir), category_counts)


def stream_top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Running top ``k`` categories: the counts are the state, the top-k is
    taken from the current counts after every micro-batch."""
    return running_result(
        spark,
        tables.line_stream(spark, data_dir),
        category_counts,
        finish=lambda counts: top_k(counts, "cnt", ["category"], k),
    )


def daily_counts(stream: DataFrame) -> DataFrame:
    tagged = L.tag_event_day(stream).where(F.col("reason").isNull())
    return tagged.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("cnt"))


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running landed lines per event day; a late line adds to its own day."""
    return running_result(spark, tables.line_stream(spark, data_dir), daily_counts)


def hourly_counts(stream: DataFrame) -> DataFrame:
    return _accepted(stream).groupBy(
        hour_start("pdate").alias("window_start"), "category"
    ).agg(F.count(F.lit(1)).alias("cnt"))


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchases per event hour and category, keeping every late
    line (no watermark: a window stays open for the life of the stream)."""
    return running_result(spark, tables.line_stream(spark, data_dir), hourly_counts)


def approx_distinct_buyers(stream: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per category, the HLL sketch of the stripped, non-blank addresses."""
    addresses = _accepted(stream).withColumn("_addr", strip_ctl("ip")).where(
        F.col("_addr") != ""
    )
    return addresses.groupBy("category").agg(F.hll_sketch_agg(countable(F.col("_addr")), lg_k).alias("_sketch"))


def sketch_estimate(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "category", F.hll_sketch_estimate("_sketch").cast("double").alias("buyers_estimate")
    )


def stream_approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running estimate of distinct buyer addresses per category.

    The state of each category is one HLL sketch of at most ``2^lg_k``
    registers.  Small categories stay exact, since the sketch keeps the
    hashed addresses themselves until they outgrow its register array.
    """
    return running_result(
        spark, tables.line_stream(spark, data_dir), approx_distinct_buyers, finish=sketch_estimate
    )


def stream_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed purchases of the stream joined, batch by batch, with the static
    geolocation dimension."""
    dim = geo_dimension(spark, data_dir)
    base = work_dir(spark, "with-country")
    query = ingest.start_enrichment(
        tables.line_stream(spark, data_dir),
        lambda parsed: dim.with_country(parsed.drop("dateval")),
        f"{base}/out",
        f"{base}/_checkpoint",
    )
    _run(query)
    return spark.read.parquet(f"{base}/out").select(
        "seq", "product", "price", "pdate", "category", "ip", "country"
    )


def stream_country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchases and exact spend per buyer country."""
    dim = geo_dimension(spark, data_dir)

    def aggregate(stream: DataFrame) -> DataFrame:
        named = dim.with_country(_accepted(stream).select("ip", "price"))
        return named.groupBy("country").agg(
            F.count(F.lit(1)).alias("purchases"), exact_sum("price").alias("value")
        )

    return running_result(spark, tables.line_stream(spark, data_dir), aggregate)


def stream_windowed_counts_watermarked(
    spark: SparkSession, data_dir: str, window: str = "1 hour", watermark: str = "1 day"
) -> DataFrame:
    """Hourly event-time counts per category with a watermark: a window is
    written once the watermark passes its end and its state is dropped; lines
    for windows already written are discarded."""
    base = work_dir(spark, "windowed")
    query = ingest.start_windowed_counts(
        tables.line_stream(spark, data_dir), f"{base}/out", f"{base}/_checkpoint", window,
        watermark,
    )
    _run(query)
    return spark.read.parquet(f"{base}/out")


def stream_late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and late lines per event day, kept up to date after every batch."""
    base = work_dir(spark, "late-lines")
    _run(late_lines.start_late_line_report(tables.line_stream(spark, data_dir), base, f"{base}/_checkpoint"))
    return late_lines.read_report(spark, base)
