"""Products that the same buyers purchase."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.text import strip_ctl
from basketflow.session import bounded_broadcast, stored

# Products per part of a large basket.
PART_PRODUCTS = 256


def buyer_products(purchases: DataFrame) -> DataFrame:
    """Each ``buyer`` (stripped, non-blank address text) and ``product`` once."""
    rows = purchases.select(strip_ctl("ip").alias("buyer"), "product")
    return rows.where((F.col("buyer") != "") & F.col("product").isNotNull()).distinct()


def common_pairs(baskets: DataFrame, need: int, part_products: int = PART_PRODUCTS) -> DataFrame:
    """``a, b, buyers``: pairs of item numbers ``a < b`` that at least ``need``
    baskets of ``(buyer, item)`` hold both of.

    A large basket is dealt over parts of about ``part_products`` items, and every
    two parts meet in a group of their own.  So the pairs of a buyer of very many
    products are formed by many tasks, and none is left out.
    """
    sizes = baskets.groupBy("buyer").agg(F.ceil(F.count(F.lit(1)) / part_products).cast("int").alias("parts"))
    dealt = baskets.join(sizes, "buyer").withColumn("part", F.pmod(F.xxhash64("item"), "parts").cast("int"))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = meeting.groupBy("buyer", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")).agg(
        F.collect_list(F.when(F.col("part") == F.least("part", "other"), F.col("item"))).alias("left"),
        F.collect_list(F.when(F.col("part") != F.least("part", "other"), F.col("item"))).alias("right"),
    )
    # A part also meets itself.
    right = F.when(F.col("p") == F.col("q"), F.col("left")).otherwise(F.col("right"))
    pairs = groups.select("p", "q", F.explode("left").alias("x"), right.alias("right")).select(
        "p", "q", "x", F.explode("right").alias("y")
    )
    once = pairs.where((F.col("p") != F.col("q")) | (F.col("x") < F.col("y")))
    counted = once.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(
        F.count(F.lit(1)).alias("buyers")
    )
    return counted.where(F.col("buyers") >= need)


def products_bought_together(purchases: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Ordered pairs of products that at least ``min_support`` of all buyers
    bought both of, with their ``buyers``, ``confidence`` and ``lift``.

    Products below the support are dropped first: none of their pairs can reach
    it.  At most ``basket size / min_support`` products remain, whatever the
    number of purchases, and pairs are formed of their numbers, not their names.
    """
    baskets = stored(buyer_products(purchases), "baskets")
    buyers = baskets.agg(F.count_distinct("buyer")).first()[0]
    need = max(1, math.ceil(Fraction(str(min_support)) * buyers))
    frequent = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("bought")).where(F.col("bought") >= need)
    numbered = stored(frequent.withColumn("item", F.row_number().over(Window.orderBy("product"))), "products")
    items = baskets.join(bounded_broadcast(numbered.select("product", "item")), "product").select("buyer", "item")
    pairs = common_pairs(items, need)
    names = bounded_broadcast(numbered)
    one, two = (
        names.select(F.col("item").alias(key), F.col("product").alias(f"{key}_name"), F.col("bought").alias(f"{key}_n"))
        for key in ("a", "b")
    )
    both = pairs.join(one, "a").join(two, "b")
    lift = F.col("buyers") * F.lit(float(buyers)) / (F.col("a_n") * F.col("b_n"))
    ways = F.explode(
        F.array(
            *[
                F.struct(
                    F.col(f"{x}_name").alias("product"),
                    F.col(f"{y}_name").alias("also_bought"),
                    (F.col("buyers") / F.col(f"{x}_n")).alias("confidence"),
                )
                for x, y in (("a", "b"), ("b", "a"))
            ]
        )
    )
    return both.select(ways.alias("way"), "buyers", lift.alias("lift")).select(
        "way.product", "way.also_bought", "buyers", "way.confidence", "lift"
    )
