"""Purchases for outside analysts, with addresses widened to shared networks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.ipv4 import ipv4_text, with_ipv4_number
from basketflow.session import bounded_broadcast, stored

# Addresses are compared within networks of these lengths, one after the other.
STEPS = (16, 8, 0)


def _leading(bits: int | Column) -> Column:
    return F.shiftright("buyer", 32 - bits) if isinstance(bits, int) else F.call_function("shiftright", "buyer", F.lit(32) - bits)


def network_lengths(buyers: DataFrame, k: int) -> DataFrame:
    """``buyer, length``: the longest prefix that each of the distinct address
    numbers ``buyer`` shares with enough others.

    Going from 32 bits down to 0, buyers without a network get the common one if
    at least ``k`` of them share it.  The fewer than ``k`` that may remain have no
    row.  All lengths of a step are compared within one network of at most 65,536
    addresses, or fewer than ``256 * k`` left over by the step before, so each
    step shuffles once.
    """
    found, left, longest = [], buyers.select("buyer"), 32
    for step in STEPS:
        rows = left.withColumn("within", _leading(step)).repartition("within").withColumn("length", F.lit(None).cast("int"))
        for bits in range(longest, step - 1, -1):
            # Buyers that have a network no longer count.
            sharing = F.count(F.when(F.col("length").isNull(), 1)).over(Window.partitionBy("within", _leading(bits)))
            rows = rows.withColumn("length", F.coalesce("length", F.when(sharing >= k, bits)))
        step_rows = stored(rows.select("buyer", "length"), "shared-networks")
        found.append(step_rows.where(F.col("length").isNotNull()))
        left, longest = step_rows.where(F.col("length").isNull()), step - 1
    return reduce(DataFrame.unionByName, found)


def share_purchases(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Purchases with the ``network`` of their buyer in place of the address.

    Every network stands for at least ``k`` buyers, and a buyer's purchases all
    show the same one.  Purchases without a valid address, and those of the fewer
    than ``k`` buyers for whom no network is left, are withheld.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = with_ipv4_number(purchases.select("product", "price", "category", "dateval", "ip"), "ip", "buyer")
    known = rows.where(F.col("buyer").isNotNull())
    lengths = network_lengths(known.select("buyer").distinct(), k)
    start = F.call_function("shiftleft", _leading(F.col("length")), F.lit(32) - F.col("length"))
    networks = lengths.select("buyer", F.concat_ws("/", ipv4_text(start), F.col("length").cast("string")).alias("network"))
    return known.join(bounded_broadcast(networks), "buyer").select("product", "price", "category", "dateval", "network")
