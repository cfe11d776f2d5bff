"""IPv4 networks: where traffic concentrates, and ranges as CIDR blocks."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.ipv4 import ipv4_text, with_ipv4_number
from basketflow.session import stored

ADDRESSES = 2**32
# Prefix lengths that one step of the search adds.
STEP = 8


def _heavy_totals(counts: DataFrame, need: int) -> dict[tuple[int, int], int]:
    """Purchases of every network with at least ``need`` of them, by prefix
    length and leading bits.

    The search goes down by eight bits a step and looks only into networks that
    are heavy themselves.  No more than ``rows / need`` can be at any length.
    """
    found: dict[tuple[int, int], int] = {}
    inside = [0]
    for length in range(STEP, 33, STEP):
        prefix = F.shiftright("number", 32 - length)
        parents = F.shiftright("number", 32 - length + STEP).isin(inside)
        nets = counts.where(parents).groupBy(prefix.alias("prefix")).agg(F.sum("purchases").alias("purchases"))
        shorter = F.explode(F.sequence(F.lit(0), F.lit(STEP if length == STEP else STEP - 1)))
        levels = nets.select("prefix", "purchases", shorter.alias("cut")).groupBy(
            (F.lit(length) - F.col("cut")).alias("length"), F.expr("shiftright(prefix, cut)").alias("bits")
        )
        for row in levels.agg(F.sum("purchases").alias("n")).where(F.col("n") >= need).collect():
            found[row["length"], row["bits"]] = row["n"]
        inside = [bits for at, bits in found if at == length]
    return found


def heavy_address_prefixes(purchases: DataFrame, phi: float = 0.01) -> DataFrame:
    """``network, purchases, unexplained``: networks of any length that make at
    least ``phi`` of all purchases without those of heavy networks inside them.
    """
    spark = purchases.sparkSession
    numbered = with_ipv4_number(purchases.select("ip"), "ip", "number").where(F.col("number").isNotNull())
    counts = stored(numbered.groupBy("number").agg(F.count(F.lit(1)).alias("purchases")), "address-counts")
    total = counts.agg(F.sum("purchases")).first()[0] or 0
    need = max(1, math.ceil(Fraction(str(phi)) * total))
    heavy = _heavy_totals(counts, need)
    reported, explained = [], {}
    # Longest first; what a network explains counts for all around it.
    for length, bits in sorted(heavy, reverse=True):
        purchases_in = heavy[length, bits]
        unexplained = purchases_in - explained.get((length, bits), 0)
        if unexplained >= need:
            reported.append((bits << (32 - length), length, purchases_in, unexplained))
            for up in range(1, length + 1):
                key = length - up, bits >> up
                explained[key] = explained.get(key, 0) + unexplained
    rows = spark.createDataFrame(reported, "number long, length int, purchases long, unexplained long")
    return rows.select(_network("number", F.col("length")), "purchases", "unexplained")


def _network(number: str, length: Column) -> Column:
    return F.concat_ws("/", ipv4_text(number), length.cast("string")).alias("network")


def with_gaps(ranges: DataFrame) -> DataFrame:
    """Disjoint ``lo, hi, geoname`` within the address space, and the gaps
    between them with a NULL ``geoname``."""
    inside = ranges.where(F.col("lo") < ADDRESSES).select("lo", F.least("hi", F.lit(ADDRESSES)).alias("hi"), "geoname")
    ends = inside.unionByName(
        ranges.sparkSession.createDataFrame([(ADDRESSES, ADDRESSES, None)], "lo long, hi long, geoname int")
    )
    # The block table has a few hundred thousand rows and doesn't grow with purchases.
    before = F.coalesce(F.lag("hi").over(Window.orderBy("lo", "hi")), F.lit(0))
    gaps = ends.select(before.alias("lo"), F.col("lo").alias("hi"), F.lit(None).cast("int").alias("geoname"))
    return inside.unionByName(gaps.where(F.col("lo") < F.col("hi")))


def cidr_blocks(ranges: DataFrame) -> DataFrame:
    """``network, geoname``: each range as the fewest CIDR blocks that hold
    exactly its addresses.

    Rounding both ends of a range inwards to multiples of 2, 4, 8 and so on
    leaves out at most one block at each end in every step.
    """
    bits = ranges.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(32))))

    def up(n: int) -> Column:
        return F.expr(f"shiftleft(shiftright(lo + shiftleft(1L, k + {n}) - 1, k + {n}), k + {n})")

    def down(n: int) -> Column:
        return F.expr(f"shiftleft(shiftright(hi, k + {n}), k + {n})")

    starts = F.array(F.when(up(0) < up(1), up(0)), F.when(down(1) < down(0), down(1)))
    blocks = bits.where(up(1) <= down(1)).select("k", "geoname", F.explode(F.array_compact(starts)).alias("number"))
    return blocks.select(_network("number", F.lit(32) - F.col("k")), "geoname")
