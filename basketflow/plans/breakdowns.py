"""Breakdowns of the purchase table by day, hour, category, address and country.

All of these are single-pass aggregates (partial aggregation before the
shuffle, so a hot address or category is combined map-side) followed, where a
ranking is asked for, by the bounded top-k operators.  Reports that need a
country either enrich each purchase with broadcast joins and then aggregate,
or, when the measure is per address, aggregate per address first and look up
each distinct address once.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.dates import dateval_date, hour_start
from basketflow.functions.ipv4 import (
    buyer_address,
    ipv4_canonical,
    ipv4_kind,
    ipv4_number,
    with_ipv4_number,
)
from basketflow.functions.money import from_cents, to_cents
from basketflow.functions.text import fold_spaces_lower, strip_ctl
from basketflow.operators import geo
from basketflow.operators.ranking import count_by, rank_within, top_k
from basketflow.plans.reports import GeoDimension


def _cents(price: str = "price"):
    return F.sum(to_cents(price))


def daily_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per landing day: ``(dateval, cnt)``."""
    return count_by(purchases.select("dateval"), ["dateval"], "cnt")


def daily_category_counts(purchases: DataFrame) -> DataFrame:
    """Purchases and exact spend per landing day and category."""
    return purchases.groupBy("dateval", "category").agg(
        F.count(F.lit(1)).alias("cnt"), from_cents(_cents()).alias("spend")
    )


def daily_top_categories(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest categories of every landing day, with their rank."""
    counts = count_by(purchases.select("dateval", "category"), ["dateval", "category"], "cnt")
    return rank_within(counts, ["dateval"], "cnt", ["category"], k)


def daily_country_spend(purchases: DataFrame, dim: GeoDimension) -> DataFrame:
    """Purchases and exact spend per landing day and buyer country."""
    enriched = dim.with_country(purchases.select("dateval", "ip", "price"))
    return enriched.groupBy("dateval", "country").agg(
        F.count(F.lit(1)).alias("purchases"), from_cents(_cents()).alias("spend")
    )


def top_categories_per_country(purchases: DataFrame, dim: GeoDimension, k: int = 5) -> DataFrame:
    """For each buyer country, the ``k`` categories with the highest spend."""
    enriched = dim.with_country(purchases.select("category", "ip", "price"))
    spend = enriched.groupBy("country", "category").agg(from_cents(_cents()).alias("spend"))
    return rank_within(spend, ["country"], "spend", ["category"], k)


def top_countries_per_category(purchases: DataFrame, dim: GeoDimension, k: int = 5) -> DataFrame:
    """For each category, the ``k`` buyer countries with the highest spend."""
    enriched = dim.with_country(purchases.select("category", "ip", "price"))
    spend = enriched.groupBy("category", "country").agg(from_cents(_cents()).alias("spend"))
    return rank_within(spend, ["category"], "spend", ["country"], k).select(
        "category", "country", "spend", "rank"
    )


def _per_address(purchases: DataFrame, drop_null: bool = False) -> DataFrame:
    """One row per stripped address: purchases ``n`` and spend ``_cents``."""
    rows = purchases.select(strip_ctl("ip").alias("ip"), "price")
    if drop_null:
        rows = rows.where(F.col("ip").isNotNull())
    return rows.groupBy("ip").agg(F.count(F.lit(1)).alias("n"), _cents().alias("_cents"))


def top_ips_per_country(purchases: DataFrame, dim: GeoDimension, k: int = 10) -> DataFrame:
    """For each buyer country, the ``k`` addresses with the highest spend.

    Addresses are aggregated first, so the lookup runs once per address.
    """
    per_ip = dim.with_country(_per_address(purchases))
    scored = per_ip.select(
        "country", "ip", from_cents("_cents").alias("s"), F.col("n").alias("purchases")
    )
    return rank_within(scored, ["country"], "s", ["ip"], k).select(
        "country", "ip", "s", "purchases", "rank"
    )


def _country_cents(purchases: DataFrame, dim: GeoDimension) -> DataFrame:
    enriched = dim.with_country(purchases.select("ip", "price"))
    return enriched.groupBy("country").agg(_cents().alias("_cents"))


def country_spend_share(purchases: DataFrame, dim: GeoDimension) -> DataFrame:
    """Each country's exact spend, its share of all spend and its rank.

    There is one row per country, so the total and the rank are windows over
    a table no larger than the location dimension.
    """
    spend = _country_cents(purchases, dim).where(F.col("_cents").isNotNull())
    everything = Window.partitionBy()
    ordered = everything.orderBy(F.col("_cents").desc(), F.col("country").asc())
    return spend.select(
        "country",
        from_cents("_cents").alias("spend"),
        (F.col("_cents").cast("double") / F.sum("_cents").over(everything).cast("double")).alias(
            "share"
        ),
        F.row_number().over(ordered).alias("rank"),
    )


def continent_spend(purchases: DataFrame, dim: GeoDimension) -> DataFrame:
    """Purchases and exact spend per continent of the buyer's location, and
    the spend of locations in the European Union."""
    located = dim.locate(purchases.select("ip", "price"))
    eu = F.when(F.col("is_in_european_union") == 1, to_cents("price"))
    return located.groupBy("continent_name").agg(
        F.count(F.lit(1)).alias("purchases"),
        from_cents(_cents()).alias("spend"),
        from_cents(F.coalesce(F.sum(eu), F.lit(0))).alias("eu_spend"),
    )


def proxy_traffic_share(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Purchases and spend by the flag of the block holding the address:
    'proxy', 'satellite', 'plain', or 'none' when no block holds it.

    Every well-formed block counts here, with or without a location id.
    """
    ranges = geo.flagged_ranges(blocks)
    facts = with_ipv4_number(purchases.select("ip", "price"), "ip", "_number")
    joined = geo.join_ranges(facts, F.col("_number"), ranges, prefix="b_")
    flag = (
        F.when(F.col("b_is_anonymous_proxy") == 1, "proxy")
        .when(F.col("b_is_satellite_provider") == 1, "satellite")
        .when(F.col("b_is_anonymous_proxy").isNotNull(), "plain")
        .otherwise("none")
    )
    return joined.groupBy(flag.alias("flag")).agg(
        F.count(F.lit(1)).alias("purchases"), from_cents(_cents()).alias("spend")
    )


def buyer_activity(purchases: DataFrame) -> DataFrame:
    """Per stripped address (NULL excluded): purchases, exact spend, distinct
    products, first and last purchase time."""
    rows = purchases.select(strip_ctl("ip").alias("ip"), "price", "product", "pdate").where(
        F.col("ip").isNotNull()
    )
    return rows.groupBy("ip").agg(
        F.count(F.lit(1)).alias("purchases"),
        from_cents(_cents()).alias("spend"),
        F.countDistinct("product").alias("products"),
        F.min("pdate").alias("first_pdate"),
        F.max("pdate").alias("last_pdate"),
    )


def repeat_buyers_per_country(purchases: DataFrame, dim: GeoDimension) -> DataFrame:
    """Per country: addresses that bought once, addresses that bought more
    than once, and the purchases of the latter."""
    per_ip = dim.with_country(_per_address(purchases, drop_null=True))
    return per_ip.groupBy("country").agg(
        F.count(F.when(F.col("n") == 1, 1)).alias("one_time"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeat"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeat_purchases"),
    )


def distinct_buyers_per_country(purchases: DataFrame, dim: GeoDimension) -> DataFrame:
    """Exact distinct buyer addresses per country; an address is the canonical
    dotted form of a valid IPv4 text, else the stripped text."""
    addresses = (
        purchases.select(buyer_address("ip").alias("address"))
        .where(F.col("address").isNotNull())
        .distinct()
    )
    named = dim.with_country(addresses, ip_col="address")
    return named.groupBy("country").agg(F.count(F.lit(1)).alias("buyers"))


def category_product_counts(purchases: DataFrame) -> DataFrame:
    """Per category: distinct products, purchases, and the share of its most
    bought product."""
    pairs = count_by(purchases.select("category", "product"), ["category", "product"], "freq")
    return pairs.groupBy("category").agg(
        F.count("product").alias("products"),
        F.sum("freq").alias("purchases"),
        F.max("freq").alias("_top"),
    ).select(
        "category", "products", "purchases",
        (F.col("_top") / F.col("purchases")).alias("top_share"),
    )


def product_category_spread(purchases: DataFrame) -> DataFrame:
    """Products bought under two or more categories, with their main category
    (most rows, ties by category ascending) and its share."""
    rows = purchases.select("product", "category").where(
        F.col("product").isNotNull() & F.col("category").isNotNull()
    )
    pairs = count_by(rows, ["product", "category"], "n")
    # The smallest (-n, category) is the most bought, then the first by name.
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("category").alias("c")))
    per_product = pairs.groupBy("product").agg(
        F.count(F.lit(1)).alias("categories"),
        F.sum("n").alias("purchases"),
        best.alias("_best"),
    )
    return per_product.where(F.col("categories") >= 2).select(
        "product",
        "categories",
        "purchases",
        F.col("_best.c").alias("main_category"),
        (-F.col("_best.neg") / F.col("purchases")).alias("main_share"),
    )


def hourly_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Purchases and exact spend per hour of purchase time (wall clock)."""
    rows = purchases.where(F.col("pdate").isNotNull()).select(
        hour_start("pdate").alias("hour_start"), "price"
    )
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("purchases"), from_cents(_cents()).alias("spend")
    )


# Price bands of the median search: whole currency units.
MEDIAN_BAND = 1.0


def price_stats_by_category(purchases: DataFrame, band: float = MEDIAN_BAND) -> DataFrame:
    """Exact count, minimum, median, maximum and mean price per category.

    The median is found in two steps, so no task ever sorts all the prices of
    a category.  First, the rows per (category, price band) give, with a
    running sum over the bands, the band holding each middle position.  Then
    only the distinct prices of those bands are ranked, and the middle value
    (or the mean of the two middle values) is read off.  The band table is
    small (categories times occupied bands), and the second step touches one
    band per middle position.
    """
    priced = purchases.where(F.col("price").isNotNull()).select(
        "category", "price", F.floor(F.col("price") / F.lit(band)).alias("_band")
    )
    values = count_by(priced, ["category", "_band", "price"], "n")
    bands = values.groupBy("category", "_band").agg(F.sum("n").alias("_bn"))
    in_order = Window.partitionBy("category").orderBy("_band").rowsBetween(
        Window.unboundedPreceding, 0
    )
    bands = bands.select(
        "category", "_band", "_bn",
        F.sum("_bn").over(in_order).alias("_upto"),
        F.sum("_bn").over(Window.partitionBy("category")).alias("_total"),
    )
    # 1-based positions of the middle value(s): (total+1)/2 rounded down and up.
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.ceil((F.col("_total") + 1) / 2)

    def covers(upto, n, pos):
        return (F.col(upto) - F.col(n) < pos) & (F.col(upto) >= pos)

    middle_bands = bands.where(covers("_upto", "_bn", lo_pos) | covers("_upto", "_bn", hi_pos)).select(
        F.col("category").alias("_mcat"),
        F.col("_band").alias("_mband"),
        (F.col("_upto") - F.col("_bn")).alias("_before"),
        "_total",
    )
    in_band = values.join(
        middle_bands,
        F.col("category").eqNullSafe(F.col("_mcat")) & (F.col("_band") == F.col("_mband")),
    ).select("category", "_band", "price", "n", "_before", "_total")
    within = Window.partitionBy("category", "_band").orderBy("price").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = in_band.withColumn("_upto", F.col("_before") + F.sum("n").over(within))
    medians = ranked.groupBy(F.col("category").alias("_mcat")).agg(
        F.max(F.when(covers("_upto", "n", lo_pos), F.col("price"))).alias("_m1"),
        F.max(F.when(covers("_upto", "n", hi_pos), F.col("price"))).alias("_m2"),
    )
    totals = values.groupBy("category").agg(
        F.sum("n").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(to_cents("price") * F.col("n")).alias("_cents"),
    )
    joined = totals.join(medians, F.col("category").eqNullSafe(F.col("_mcat")), "left")
    return joined.select(
        "category",
        "priced",
        "min_price",
        ((F.col("_m1") + F.col("_m2")) / 2).alias("median_price"),
        "max_price",
        (from_cents("_cents") / F.col("priced")).alias("mean_price"),
    )


def price_histogram(purchases: DataFrame, width: float = 25.0) -> DataFrame:
    """Purchases per category and fixed-width price band ``[band_low,
    band_low + width)``."""
    band = (F.floor(F.col("price") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    rows = purchases.where(F.col("price").isNotNull()).select("category", band.alias("band_low"))
    return count_by(rows, ["category", "band_low"], "purchases")


def duplicate_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies."""
    cols = purchases.columns
    return (
        purchases.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def category_text_variants(purchases: DataFrame) -> DataFrame:
    """Category texts that fold (case, white space) to a form shared with
    another text: ``(folded, category, purchases)``."""
    counts = count_by(
        purchases.where(F.col("category").isNotNull()).select("category"), ["category"], "purchases"
    )
    folded = counts.withColumn("folded", fold_spaces_lower("category"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        folded.withColumn("_variants", variants)
        .where(F.col("_variants") >= 2)
        .select("folded", "category", "purchases")
    )


def _days_between(first_day: date, last_day: date) -> list[str]:
    n = (last_day - first_day).days
    return [f"{d.year}-{d.month}-{d.day}" for d in (first_day + timedelta(i) for i in range(n + 1))]


def top_categories_for_days(
    purchases: DataFrame, first_day: date, last_day: date, k: int = 10
) -> DataFrame:
    """The category report over landing days ``first_day`` to ``last_day``.

    Landing days are written unpadded (``2018-8-3``), so the range is the
    list of its day texts: an ``IN`` predicate on ``dateval`` alone, which a
    table partitioned by ``dateval`` resolves against its partition values
    (only those day folders are listed and read) and which Parquet pushes
    down to skip row groups.  The date comparison stays as the exact test.
    """
    days = _days_between(first_day, last_day)
    in_range = F.col("dateval").isin(days) & dateval_date("dateval").between(
        F.lit(first_day), F.lit(last_day)
    )
    rows = purchases.where(in_range).select("category")
    return top_k(count_by(rows, ["category"], "cnt"), "cnt", ["category"], k)


def address_normalization(purchases: DataFrame) -> DataFrame:
    """Every distinct address text with its kind, canonical form and number.

    Texts are counted first; the parsing then runs once per distinct text.
    """
    counts = count_by(purchases.select("ip"), ["ip"], "purchases")
    return counts.select(
        "ip",
        ipv4_kind("ip").alias("kind"),
        ipv4_canonical("ip").alias("canonical"),
        ipv4_number("ip").alias("ip_number"),
        "purchases",
    )


def unmatched_address_report(purchases: DataFrame, dim: GeoDimension) -> DataFrame:
    """Purchases labelled 'empty' by cause: 'invalid_address', 'no_block' or
    'unknown_id', with their distinct addresses and spend."""
    per_ip = _per_address(purchases)
    located = dim.locate(per_ip)
    cause = (
        F.when(F.col("ip_number").isNull(), "invalid_address")
        .when(F.col("range_geoname").isNull(), "no_block")
        .otherwise("unknown_id")
    )
    return (
        located.where(F.col("country") == F.lit(geo.NO_MATCH))
        .groupBy(cause.alias("cause"))
        .agg(
            F.sum("n").alias("purchases"),
            F.count(F.lit(1)).alias("addresses"),
            from_cents(F.sum("_cents")).alias("spend"),
        )
    )


def purchase_field_validation(purchases: DataFrame) -> DataFrame:
    """Nulls and rule-breaking values per column, in one pass over the table.

    Rules: product and category must be non-blank and carry no edge control
    characters or spaces; price at least 0 with at most two decimals; pdate on
    the day named by dateval; ip a valid IPv4 address after stripping;
    dateval of the form ``2018-8-<d>``.
    """
    def bad_text(c: str):
        s = strip_ctl(c)
        return (s == "") | (s != F.col(c))

    rules = {
        "product": bad_text("product"),
        "price": (F.col("price") < 0) | (F.col("price") != F.round("price", 2)),
        "pdate": F.coalesce(
            F.to_date("pdate") != dateval_date("dateval"), F.lit(True)
        ),
        "category": bad_text("category"),
        "ip": ipv4_number("ip").isNull(),
        "dateval": ~F.col("dateval").rlike(r"^2018-8-([1-9]|[12][0-9]|3[01])$"),
    }
    aggs = []
    for name, broken in rules.items():
        aggs.append(F.count(F.when(F.col(name).isNull(), 1)).alias(f"{name}__nulls"))
        aggs.append(F.count(F.when(F.col(name).isNotNull() & broken, 1)).alias(f"{name}__invalid"))
    wide = purchases.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__nulls").alias("nulls"),
                    F.col(f"{name}__invalid").alias("invalid"),
                )
                for name in rules
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")


def category_daily_trend(purchases: DataFrame) -> DataFrame:
    """Per landing day and category: purchases, the purchases of the same
    category on the previous calendar day (0 when it had none) and the
    change between them.

    The per-day counts are small (days times categories); the previous day is
    found with an equi-join on (category, day) rather than a window over each
    category, so a category holding most of the rows is not one task.
    """
    daily = count_by(purchases.select("dateval", "category"), ["dateval", "category"], "purchases")
    daily = daily.withColumn("_day", dateval_date("dateval"))
    previous = daily.select(
        F.col("category").alias("_pcat"),
        F.date_add("_day", 1).alias("_pday"),
        F.col("purchases").alias("_prev"),
    )
    joined = daily.join(
        previous,
        daily["category"].eqNullSafe(previous["_pcat"]) & (daily["_day"] == previous["_pday"]),
        "left",
    )
    prev = F.coalesce("_prev", F.lit(0)).cast("bigint")
    return joined.select(
        "dateval", "category", "purchases", prev.alias("previous_day"),
        (F.col("purchases") - prev).alias("change"),
    )


def geo_update_impact(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Purchases and spend per pair of countries that they move between;
    ``changes`` are the ranges of ``geo.country_changes``."""
    facts = with_ipv4_number(purchases.select("ip", "price"), "ip", "_number")
    moved = geo.join_ranges(facts, F.col("_number"), changes).where(F.col("old_country").isNotNull())
    return moved.groupBy("old_country", "new_country").agg(
        F.count(F.lit(1)).alias("purchases"), from_cents(_cents()).alias("spend")
    )
