"""Structured Streaming ingest of raw purchase lines.

The ingest stream drops blank lines, tags every other line with the year,
month and day of its event date and lands it in a versioned area, in a folder per
event day.  Lines that cannot be dated go to a quarantine of the same kind.  Each
micro-batch becomes visible with the next version, exactly once: a restart from
the checkpoint replays at most the last batch, which the version then already
has.  Late lines simply land in the folder of their own day.  As days are rebuilt
and compacted through versions too, that works while the stream runs.

Running aggregates (counts, spend, top categories, distinct estimates) are
streaming aggregations in complete mode whose state is one row per group; each
micro-batch publishes the full result as the next version of a small table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.operators import lines as L
from basketflow.sources import versions

LANDED_COLUMNS = ["seq", "received_at", "line"]
PARTITION_COLUMNS = ["year", "month", "day"]
# Folder inside a day for files with bounds: each task has its own, and a new one
# after a file that ended at its bytes.  0 throughout without bounds.
ROLL = ["roll"]
# Neighbouring deliveries that one task lands, so that small batches fill their files.
DELIVERIES_TOGETHER = 1000
LANDED_SCHEMA = "seq long, received_at timestamp_ntz, line string, year int, month int, day int, roll long"
REJECT_SCHEMA = "seq long, line string, reason string"

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider.

    De-duplication remembers every delivery number it has seen, so its state
    grows with the stream; the default provider holds all state in executor
    memory, while RocksDB keeps it on local disk and checkpoints it to the
    shared folder.  The provider is fixed when a checkpoint is created.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def tagged_lines(stream: DataFrame) -> DataFrame:
    """Non-blank lines with their event ``year``, ``month``, ``day`` (NULL when
    undatable) and the ingest rejection ``reason``."""
    return L.tag_event_day(stream)


def with_roll(lines: DataFrame, max_rows: int | None, max_bytes: int | None) -> DataFrame:
    """``lines`` with ``roll``, the folder of its day that a line goes to, in the
    order in which they fill their files.

    A writer that begins a file after every ``max_rows`` lines of a folder then
    keeps ``max_bytes`` as well, line ends included: where a file would outgrow
    them, the next folder begins.  A longer line has a file of its own.

    Each task numbers the folders of its own lines, so whole folders are moved into
    place at the end, not single files.  Only the lengths leave the JVM.
    """
    if not max_rows and not max_bytes:
        return lines.withColumn("roll", F.lit(0).cast("long"))
    own = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    if not max_bytes:
        return lines.withColumn("roll", own)

    @F.pandas_udf("long")
    def number(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last: dict[str, tuple[int, int, int]] = {}
        for days, sizes in batches:
            rolls = []
            for day, size in zip(days, sizes):
                roll, rows, held = last.get(day, (0, 0, 0))
                if rows == max_rows:
                    rows, held = 0, 0
                elif rows and held + size > max_bytes:
                    roll, rows, held = roll + 1, 0, 0
                last[day] = roll, rows + 1, held + size
                rolls.append(roll)
            yield pd.Series(rolls, dtype="int64")

    numbered = lines.withColumn("_roll", number(F.concat_ws("-", *PARTITION_COLUMNS), F.octet_length("line") + 1))
    placed = numbered.withColumns({"roll": own + F.col("_roll"), "_turn": F.monotonically_increasing_id()})
    return placed.sortWithinPartitions(*PARTITION_COLUMNS, "roll", "_turn").drop("_roll", "_turn")


def write_days(lines: DataFrame, landing: str, max_rows: int | None = None, max_bytes: int | None = None) -> list[str]:
    """Write landed lines to new day folders, which the caller publishes.

    With bounds on its files a batch becomes very many of them, so all tasks of the
    cluster share the work, however few files the batch came in.
    """
    rows = lines.select(*LANDED_COLUMNS, *PARTITION_COLUMNS)
    if max_rows or max_bytes:
        tasks = 3 * lines.sparkSession.sparkContext.defaultParallelism
        rows = rows.repartition(tasks, F.floor(F.col("seq") / DELIVERIES_TOGETHER))
    return versions.write(with_roll(rows, max_rows, max_bytes), landing, PARTITION_COLUMNS, ROLL, max_rows or 0)


def start_landing(
    stream: DataFrame,
    landing: str,
    checkpoint: str,
    max_rows_per_file: int | None = None,
    max_bytes_per_file: int | None = None,
    dedup: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stream that lands accepted lines in the versioned area
    ``landing`` by year, month and day, as Parquet (the line text is kept byte
    for byte, carriage returns included).

    ``max_rows_per_file`` and ``max_bytes_per_file`` bound every written file.
    With ``dedup`` only the first delivery of each ``seq`` is landed; the seen
    delivery numbers are kept in the checkpointed state store.
    """
    accepted = tagged_lines(stream).where(F.col("reason").isNull())
    if dedup:
        use_disk_state(stream.sparkSession)
        accepted = accepted.dropDuplicates(["seq"])

    def land(batch: DataFrame, batch_id: int) -> None:
        mark = (checkpoint, batch_id)
        if not versions.has_batch(batch.sparkSession, landing, mark):
            added = write_days(batch, landing, max_rows_per_file, max_bytes_per_file)
            versions.publish(batch.sparkSession, landing, added, batch=mark)

    writer = accepted.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def start_quarantine(
    stream: DataFrame,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps non-blank lines that cannot be dated, with
    ``seq``, the raw ``line`` and the ``reason`` ('short' or 'bad_date')."""
    rejected = tagged_lines(stream).where(F.col("reason").isNotNull()).select("seq", "line", "reason")

    def keep(batch: DataFrame, batch_id: int) -> None:
        mark = (checkpoint, batch_id)
        if not versions.has_batch(batch.sparkSession, quarantine, mark):
            versions.publish(batch.sparkSession, quarantine, versions.write(batch, quarantine), batch=mark)

    writer = rejected.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    return _trigger(writer, available_now, processing_time).start()


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """The landed lines of the current version, with their event day."""
    return versions.read(spark, landing, LANDED_SCHEMA)


def read_rejects(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined lines of the current version."""
    return versions.read(spark, quarantine, REJECT_SCHEMA)


def start_running_result(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    result_path: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain ``aggregate(stream)`` as a running result in complete mode.

    After every micro-batch the full, current result (optionally passed
    through ``finish``, such as a top-k) is published as the next version of
    ``result_path``.  State is one row per group of the aggregate.
    """
    running = aggregate(stream)

    def replace(batch: DataFrame, batch_id: int) -> None:
        versions.replace_all(finish(batch) if finish else batch, result_path, (checkpoint, batch_id))

    writer = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
    )
    return _trigger(writer, available_now, processing_time).start()


def start_windowed_counts(
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
    window: str = "1 hour",
    watermark: str = "1 day",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Event-time window counts per category with a watermark.

    A window is emitted once the watermark (the largest event time seen,
    minus ``watermark``) passes its end, and its state is then dropped; lines
    whose window has already been emitted are discarded.  Output is
    appended to the Parquet table at ``result_path``.
    """
    parsed, _ = L.parse_lines(stream)
    # Watermarks work on TIMESTAMP; the zone-free wall-clock time is carried
    # as the instant with the same UTC reading, so windows stay aligned to
    # wall-clock hours whatever the session time zone is.
    epoch = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("pdate"))
    timed = parsed.withColumn("_event_time", F.timestamp_micros(micros))

    def wall_clock(instant: Column) -> Column:
        return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)

    counts = (
        timed.withWatermark("_event_time", watermark)
        .groupBy(F.window("_event_time", window).alias("w"), "category")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            wall_clock(F.col("w.start")).alias("window_start"),
            wall_clock(F.col("w.end")).alias("window_end"),
            "category",
            "cnt",
        )
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", result_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def start_enrichment(
    stream: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land parsed purchases enriched by ``enrich`` (a stream-static join with
    the geolocation dimension) as Parquet under ``output``."""
    parsed, _ = L.parse_lines(stream)
    writer = (
        enrich(parsed).writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()
