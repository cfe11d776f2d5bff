"""How buyers, known by their IPv4 address, come back: sessions, retention,
active buyers over trailing days, and categories with common buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.dates import dateval_date
from basketflow.functions.ipv4 import ipv4_text, with_ipv4_number
from basketflow.functions.money import from_cents, to_cents
from basketflow.session import stored

# Theta sketch size of 2^14 entries: the estimated overlap of two sets is off by
# about one percent of their union.
OVERLAP_LG_K = 14


def _with_buyer(purchases: DataFrame) -> DataFrame:
    """Purchases with a valid address, its number as ``buyer``."""
    return with_ipv4_number(purchases, "ip", "buyer").where(F.col("buyer").isNotNull())


def _pieces(rows: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Rows of ``keys, start, end, purchases, cents`` with less than the gap
    between them joined into one."""
    order = Window.partitionBy(*keys).orderBy("start")
    pause = F.timestamp_diff("MICROSECOND", F.lag("end").over(order), F.col("start"))
    begins = F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = rows.withColumn("_begins", begins).withColumn("_piece", F.sum("_begins").over(order))
    return numbered.groupBy(*keys, "_piece").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("purchases").alias("purchases"),
        F.sum("cents").alias("cents"),
    )


def buyer_sessions(purchases: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Runs of purchases by one address with less than ``gap_seconds`` between
    them: first and last time, purchases and spend.

    Purchases in one slot of time as long as the gap are always less than the gap
    apart, so each buyer's slots are added up first and only their sums are put in
    order.  The busiest buyer thus has one row per slot, however much they buy.
    """
    rows = _with_buyer(purchases.select("ip", "pdate", "price")).where(F.col("pdate").isNotNull())
    slot = F.window("pdate", f"{max(gap_seconds * 1_000_000, 1)} microseconds")["start"]
    slots = rows.withColumn("_slot", slot).groupBy("buyer", "_slot").agg(
        F.min("pdate").alias("start"),
        F.max("pdate").alias("end"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum(to_cents("price")).alias("cents"),
    )
    sessions = _pieces(slots.drop("_slot"), ["buyer"], gap_seconds)
    return sessions.select(
        ipv4_text("buyer").alias("buyer"),
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        "purchases",
        from_cents("cents").alias("spend"),
    )


def _buyer_days(purchases: DataFrame) -> DataFrame:
    """Purchases with a buyer and a real landing ``day``."""
    rows = _with_buyer(purchases.select("ip", "dateval")).select("buyer", dateval_date("dateval").alias("day"))
    return rows.where(F.col("day").isNotNull())


def buyer_retention(purchases: DataFrame) -> DataFrame:
    """For the buyers who first bought on ``first_day``: how many of them, and
    which share, bought on each ``day``."""
    days = _buyer_days(purchases).distinct()
    # A buyer has one row per day here.
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("buyer")))
    active = first.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("buyers"))
    # On their first day all of them bought.
    everyone = F.max(F.when(F.col("day") == F.col("first_day"), F.col("buyers"))).over(Window.partitionBy("first_day"))
    return active.withColumn("share", F.col("buyers") / everyone)


def active_runs(purchases: DataFrame, days: int) -> DataFrame:
    """``day, last, buyers``: how many buyers bought on ``day`` and count as active
    until ``last``, for ``days`` days or until the day before they buy again."""
    # A buyer has one row per day here.
    again = F.lead("day").over(Window.partitionBy("buyer").orderBy("day"))
    last = F.least(F.date_add("day", days - 1), F.date_sub(again, 1))
    runs = _buyer_days(purchases).distinct().select("day", last.alias("last"))
    return runs.groupBy("day", "last").agg(F.count(F.lit(1)).alias("buyers"))


def rolling_distinct_buyers(purchases: DataFrame, days: int = 7) -> DataFrame:
    """Exact number of distinct buyers over each calendar day and the ``days - 1``
    before it.

    A buyer's runs of active days don't overlap, so they are simply added up, and no
    day's buyers are ever held together.
    """
    # One row per day and length of run.
    runs = stored(active_runs(purchases, days), "active-runs")
    spans = runs.select(F.explode(F.sequence("day", "last")).alias("day"), "buyers")
    counts = spans.groupBy("day").agg(F.sum("buyers").alias("buyers"))
    known = runs.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = known.select(F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(counts, "day", "left").select("day", F.coalesce("buyers", F.lit(0)).alias("buyers"))


def category_buyer_overlap(purchases: DataFrame, lg_k: int = OVERLAP_LG_K) -> DataFrame:
    """Estimated number of buyers that each pair of categories has in common.

    Each category has one sketch of bounded size; the sketches of two categories
    give the overlap without looking at buyers again.
    """
    rows = _with_buyer(purchases.select("ip", "category")).where(F.col("category").isNotNull())
    sketches = rows.groupBy("category").agg(F.theta_sketch_agg("buyer", lg_k).alias("sketch"))
    others = sketches.select(F.col("category").alias("other_category"), F.col("sketch").alias("_other"))
    # The result itself has a row for each pair.
    pairs = sketches.join(others, F.col("category") < F.col("other_category"))
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "_other"))
    return pairs.select("category", "other_category", both.cast("double").alias("buyers_both"))
