"""The purchase reports, as DataFrame functions.

Each report takes the purchase table (and, where it needs countries, the
prepared geolocation dimension) and returns a small DataFrame.  They are plain
Catalyst plans: column pruning and filters reach the Parquet scan, counts and
sums run as partial and final hash aggregates, and rankings use the top-k
operators of :mod:`basketflow.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.ipv4 import with_ipv4_number
from basketflow.functions.money import from_cents, to_cents
from basketflow.functions.text import strip_ctl
from basketflow.operators import geo
from basketflow.session import checkpoint_root
from basketflow.operators.ranking import count_by, spend_by, top_k, top_k_per_group


class GeoDimension:
    """The prepared block ranges and location names, built once per job."""

    LOCATION_EXTRA = ("continent_name", "is_in_european_union")

    def __init__(self, blocks: DataFrame, locations: DataFrame, bucket_bits: int = geo.DEFAULT_BUCKET_BITS):
        # Both prepared tables are small and bounded; they are computed once
        # and saved to the shared checkpoint folder, so the size checks before
        # broadcasting and every join read the saved rows instead of
        # repeating the preparation.
        checkpoint_root(blocks.sparkSession)
        self.blocks = blocks
        self.ranges = geo.geo_ranges(blocks, bucket_bits).checkpoint(eager=True)
        self.locations = geo.geo_locations(locations, self.LOCATION_EXTRA).checkpoint(eager=True)
        self.bucket_bits = bucket_bits

    def with_country(self, df: DataFrame, ip_col: str = "ip", out: str = "country") -> DataFrame:
        return geo.with_country(
            df, self.ranges, self.locations.select("geoname", "country_name"), ip_col, out,
            self.bucket_bits,
        )

    def locate(self, df: DataFrame, ip_col: str = "ip") -> DataFrame:
        """``df`` with ``ip_number``, the matched range id ``range_geoname``,
        ``country`` ('empty' on any miss) and the location's
        ``continent_name`` and ``is_in_european_union``."""
        with_number = with_ipv4_number(df, ip_col, "ip_number")
        joined = geo.join_ranges(
            with_number, F.col("ip_number"), self.ranges, self.bucket_bits, prefix="range_"
        )
        return geo.attach_location(
            joined, self.locations, "range_geoname", "country", self.LOCATION_EXTRA
        )


def top_categories(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most purchases: ``(category, cnt)``."""
    return top_k(count_by(purchases.select("category"), ["category"], "cnt"), "cnt", ["category"], k)


def top_categories_sort_by(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The category report as written with a reducer-local sort.

    A local sort followed by a limit would return one partition's top rows,
    so the local sort is kept only as a pre-sort of each partition and the
    limit is taken over a global order; the result is the global top ``k``.
    """
    counts = count_by(purchases.select("category"), ["category"], "cnt")
    local = counts.sortWithinPartitions(F.col("cnt").desc(), F.col("category").asc_nulls_first())
    return top_k(local, "cnt", ["category"], k)


def top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most bought products of every category:
    ``(category, product, freq)``."""
    pairs = count_by(purchases.select("category", "product"), ["category", "product"], "freq")
    return top_k_per_group(pairs, ["category"], "freq", ["product"], k)


def best_product(purchases: DataFrame, categories: int = 10) -> DataFrame:
    """The top product of each of the first ``categories`` categories in
    category order: ``(category, product, freq)``."""
    pairs = count_by(purchases.select("category", "product"), ["category", "product"], "freq")
    best = top_k_per_group(pairs, ["category"], "freq", ["product"], 1)
    return best.orderBy(F.col("category").asc_nulls_first()).limit(categories)


def top_products_overall(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most bought products over all categories, with the number of
    distinct non-null categories each was bought under."""
    per_pair = count_by(purchases.select("product", "category"), ["product", "category"], "_n")
    per_product = per_pair.groupBy("product").agg(
        F.sum("_n").alias("freq"), F.count("category").alias("categories")
    )
    return top_k(per_product, "freq", ["product"], k).select("product", "freq", "categories")


def category_spend(purchases: DataFrame) -> DataFrame:
    """Purchases, exact spend and mean price of every category."""
    return purchases.groupBy("category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(to_cents("price")).alias("_cents"),
        F.count("price").alias("_priced"),
    ).select(
        "category",
        "purchases",
        from_cents("_cents").alias("spend"),
        (from_cents("_cents") / F.col("_priced")).alias("avg_price"),
    )


def top_countries(purchases: DataFrame, dim: GeoDimension, k: int = 10) -> DataFrame:
    """The ``k`` buyer countries with the highest exact spend:
    ``(country, value)``.

    The lookup runs per purchase as broadcast joins (no shuffle of the fact
    table); only the per-country partial sums are shuffled.
    """
    enriched = dim.with_country(purchases.select("ip", "price"))
    return top_k(spend_by(enriched, ["country"], "value"), "value", ["country"], k)


def _spend_per_address(purchases: DataFrame, name: str) -> DataFrame:
    stripped = purchases.select(strip_ctl("ip").alias("ip"), "price")
    return spend_by(stripped, ["ip"], name)


def spend_by_ip(purchases: DataFrame, dim: GeoDimension, k: int = 10) -> DataFrame:
    """Spend of the first ``k`` addresses in address-text order, each labelled
    with its country: ``(ip, country, total)``.

    Addresses are aggregated first and only the ``k`` kept ones are looked up.
    """
    per_ip = _spend_per_address(purchases, "total")
    first = per_ip.orderBy(F.col("ip").asc_nulls_first()).limit(k)
    return dim.with_country(first).select("ip", "country", "total")


def top_ips(purchases: DataFrame, dim: GeoDimension, k: int = 10) -> DataFrame:
    """The ``k`` top-spending addresses with their countries:
    ``(ip, country, s)``; a country may appear several times."""
    per_ip = _spend_per_address(purchases, "s")
    best = top_k(per_ip, "s", ["ip"], k)
    return dim.with_country(best).select("ip", "country", "s")


def country_purchase_counts(purchases: DataFrame, dim: GeoDimension) -> DataFrame:
    """Per country: purchases, distinct (stripped) addresses with NULL counted
    as one, and exact spend.

    Purchases are first aggregated per address, so the lookup runs once per
    distinct address, and the per-country totals add up the address rows.
    """
    per_ip = purchases.select(strip_ctl("ip").alias("ip"), "price").groupBy("ip").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(to_cents("price")).alias("_cents")
    )
    named = dim.with_country(per_ip)
    return named.groupBy("country").agg(
        F.sum("_n").alias("purchases"),
        F.count(F.lit(1)).alias("addresses"),
        from_cents(F.sum("_cents")).alias("spend"),
    )


