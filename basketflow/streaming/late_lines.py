"""The late-line report as a running result over the line stream.

A line is late if a line of a later event day has a smaller delivery number.  So
one number decides for a whole event day: the smallest delivery number of all
later days, its threshold.  Lines above it are late, in whatever order the stream
reads them.

Three versioned areas hold the state:

* ``report``: per event day its lines, its threshold and its late lines;
* ``blocks``: the number of lines per event day and block of delivery numbers,
  which counts the late lines in all blocks beyond the threshold's;
* ``numbers``: the delivery numbers themselves, in a folder per block.  Only if a
  threshold has moved, the one block that it now cuts is counted anew.

Every batch writes each area once, as the area's next version, and replaces the
report in one step.  A replayed batch finds what it had written before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.operators import lines as L
from basketflow.sources import versions

# Delivery numbers per block.
BLOCK = 1 << 20

REPORT = (
    "event_day date, lines long, first_seq long, max_delay_hours double, threshold long, edge_late long, late_lines long"
)


def late_lines_of_batch(batch: DataFrame, root: str, mark: tuple[str, int], block: int = BLOCK) -> None:
    """Bring the report below ``root`` up to date with one batch of raw lines."""
    spark = batch.sparkSession
    if versions.has_batch(spark, f"{root}/report", mark):
        return
    block_of = F.floor(F.col("seq") / block).alias("block")
    rows = L.accepted_times(batch).select("event_day", "seq", "delay_hours", block_of).persist()
    if not versions.has_batch(spark, f"{root}/numbers", mark):
        numbers = versions.write(rows.select("event_day", "seq", "block"), f"{root}/numbers", ["block"])
        versions.publish(spark, f"{root}/numbers", numbers, batch=mark)
    per_block = rows.groupBy("event_day", "block").agg(F.count(F.lit(1)).alias("lines"))
    old_blocks = versions.read(spark, f"{root}/blocks", "event_day date, block long, lines long").drop("commit")
    versions.replace_all(
        old_blocks.unionByName(per_block).groupBy("event_day", "block").agg(F.sum("lines").alias("lines")),
        f"{root}/blocks",
        mark,
    )

    # One row per event day from here on.
    new = rows.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"), F.max("delay_hours").alias("max_delay_hours")
    )
    old = versions.read(spark, f"{root}/report", REPORT).drop("commit", "late_lines")
    days = old.unionByName(new, allowMissingColumns=True).groupBy("event_day").agg(
        F.sum("lines").alias("lines"),
        F.min("first_seq").alias("first_seq"),
        F.max("max_delay_hours").alias("max_delay_hours"),
        F.max("threshold").alias("old_threshold"),
        F.max("edge_late").alias("edge_late"),
    )
    days = L.with_threshold(days).withColumn("edge", F.floor(F.col("threshold") / block)).persist()
    moved = ~F.col("threshold").eqNullSafe(F.col("old_threshold"))
    cut = days.where("threshold IS NOT NULL").select("event_day", "threshold", "edge", moved.alias("moved"))

    def late_in_edge(lines: DataFrame, of: DataFrame) -> DataFrame:
        late = (F.col("block") == F.col("edge")) & (F.col("seq") > F.col("threshold"))
        found = lines.join(F.broadcast(of), "event_day").where(late)
        return found.groupBy("event_day").agg(F.count(F.lit(1)).alias("late"))

    again = {f"block={r['edge']}" for r in cut.where("moved").select("edge").distinct().collect()}
    stored = [f for f in versions.latest(spark, f"{root}/numbers").folders if f.rpartition("/")[2] in again]
    recounted = versions.read(spark, f"{root}/numbers", "event_day date, seq long, block long", stored).drop("commit")
    added = late_in_edge(rows, cut.where("NOT moved")).unionByName(late_in_edge(recounted, cut.where("moved")))
    beyond = (
        versions.read(spark, f"{root}/blocks", "event_day date, block long, lines long")
        .join(F.broadcast(cut), "event_day")
        .where(F.col("block") > F.col("edge"))
        .groupBy("event_day")
        .agg(F.sum("lines").alias("beyond"))
    )
    known = F.when(moved, 0).otherwise(F.coalesce("edge_late", F.lit(0)))
    report = (
        days.join(added, "event_day", "left")
        .join(beyond, "event_day", "left")
        .withColumn("edge_late", known + F.coalesce("late", F.lit(0)))
        .withColumn("late_lines", F.col("edge_late") + F.coalesce("beyond", F.lit(0)))
    )
    versions.replace_all(
        report.select("event_day", "lines", "first_seq", "max_delay_hours", "threshold", "edge_late", "late_lines"),
        f"{root}/report",
        mark,
    )
    days.unpersist()
    rows.unpersist()


def start_late_line_report(stream: DataFrame, root: str, checkpoint: str, block: int = BLOCK) -> StreamingQuery:
    """Start the stream that keeps the report below ``root``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: late_lines_of_batch(batch, root, (checkpoint, batch_id), block)
    )
    return writer.trigger(availableNow=True).start()


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The report over all lines read so far."""
    return L.by_event_day(versions.read(spark, f"{root}/report", REPORT))
