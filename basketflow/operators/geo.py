"""IPv4 geolocation: dimension preparation and the address-to-country join.

The block table maps CIDR networks to location ids and the location table maps
ids to country names.  Preparation turns blocks into numeric half-open ranges
``[lo, hi)`` and removes every block that would make the lookup ambiguous
(malformed, without id, or overlapping another block), so that a purchase can
never be counted twice.

The lookup itself is a range join, ``lo <= ip_number < hi``.  A pure inequality
join plans as a nested loop, so each range is also exploded over the fixed-width
address buckets (``number >> bucket_bits``) it touches, and the join becomes an
equality join on the bucket plus the range test.  Disjoint ranges gain at most
``2^(32 - bucket_bits)`` extra rows in total, so the exploded side stays the
size of the dimension and is broadcast after a row-count check; purchases are
never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.ipv4 import ipv4_number, with_cidr_range, with_ipv4_number

__all__ = [
    "NO_MATCH", "geo_ranges", "flagged_ranges", "geo_block_validation", "geo_locations",
    "bucketed_ranges", "join_ranges", "ip_range_join", "attach_location", "with_country",
    "geo_ranges_merged", "geo_coverage_by_country", "ipv4_number",
]
from basketflow.session import bounded_broadcast

# Country label of a purchase whose address has no usable location.
NO_MATCH = "empty"

# Width of the equality key of the range join: addresses are grouped by their
# top 16 bits.
DEFAULT_BUCKET_BITS = 16

# Exploded ranges are broadcast up to this many rows (about 24 bytes each).
RANGE_BROADCAST_ROWS = 4_000_000

# Locations are broadcast up to this many rows.
LOCATION_BROADCAST_ROWS = 1_000_000

BLOCK_ID_COLUMNS = ["network", "geoname", "registered_country_geoname_id"]


def _classified_blocks(
    blocks: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS, require_id: bool = True
) -> DataFrame:
    """Distinct block rows with ``lo``, ``hi``, resolved ``geoname_id`` and the
    first rejection ``reason`` that applies (NULL for a kept block).

    With ``require_id=False`` blocks without any id are kept too and take part
    in the overlap test (used where only the block flags matter).

    Overlap is found with a sort-based sweep rather than a self-join: in ``lo``
    order a block overlaps another exactly when the largest ``hi`` before it
    exceeds its ``lo``, or the next block starts before its ``hi``.  The sweep
    runs per address bucket of ``lo`` (so it is spread over many tasks), and a
    one-row-per-bucket summary carries the neighbouring buckets' values across
    bucket edges.
    """
    rows = with_cidr_range(blocks.distinct(), "network").withColumn(
        "geoname_id", F.coalesce("geoname", "registered_country_geoname_id")
    )
    usable = F.col("_well_formed") & (F.col("geoname_id").isNotNull() | F.lit(not require_id))
    candidates = rows.where(usable).withColumn(
        "_bucket", F.shiftright("lo", bucket_bits)
    )

    # A row number makes the order total, so equal ranges see each other.
    order = ["lo", "hi", "geoname_id", "network"]
    in_bucket = Window.partitionBy("_bucket").orderBy(*order)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    swept = candidates.select(
        "*",
        F.max("hi").over(before).alias("_prev_hi"),
        F.lead("lo").over(in_bucket).alias("_next_lo"),
    )

    summary = candidates.groupBy("_bucket").agg(
        F.min("lo").alias("_bucket_min_lo"), F.max("hi").alias("_bucket_max_hi")
    )
    # One row per occupied bucket: at most 2^(32 - bucket_bits) rows, however
    # large the block table is.
    across = Window.orderBy("_bucket")
    summary = summary.select(
        "_bucket",
        F.max("_bucket_max_hi").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "_earlier_hi"
        ),
        F.lead("_bucket_min_lo").over(across).alias("_later_lo"),
    )
    swept = swept.join(F.broadcast(summary), "_bucket", "left")
    prev_hi = F.greatest("_prev_hi", "_earlier_hi")
    next_lo = F.coalesce("_next_lo", "_later_lo")
    overlaps = F.coalesce(prev_hi > F.col("lo"), F.lit(False)) | F.coalesce(
        next_lo < F.col("hi"), F.lit(False)
    )
    classified = swept.select(
        *blocks.columns, "lo", "hi", "geoname_id", F.when(overlaps, "overlap").alias("reason")
    )

    rejected_early = rows.where(~usable).select(
        *blocks.columns,
        "lo",
        "hi",
        "geoname_id",
        F.when(~F.col("_well_formed"), "malformed").otherwise("no_id").alias("reason"),
    )
    return classified.unionByName(rejected_early)


def geo_ranges(blocks: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Prepared ranges ``(lo, hi, geoname)``: one row per kept block, pairwise
    disjoint."""
    return (
        _classified_blocks(blocks, bucket_bits)
        .where(F.col("reason").isNull())
        .select("lo", "hi", F.col("geoname_id").alias("geoname"))
    )


def flagged_ranges(blocks: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Every well-formed, non-overlapping distinct block, with or without an
    id, as ``(lo, hi, geoname, is_anonymous_proxy, is_satellite_provider)``."""
    return (
        _classified_blocks(blocks, bucket_bits, require_id=False)
        .where(F.col("reason").isNull())
        .select(
            "lo", "hi", F.col("geoname_id").alias("geoname"),
            "is_anonymous_proxy", "is_satellite_provider",
        )
    )


def geo_block_validation(blocks: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Distinct block rows that preparation rejects, with the reason:
    ``malformed``, ``no_id`` or ``overlap`` (the first that applies)."""
    return (
        _classified_blocks(blocks, bucket_bits)
        .where(F.col("reason").isNotNull())
        .select(*BLOCK_ID_COLUMNS, "reason")
    )


def geo_locations(locations: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Location id to country name, ``''`` for a continent-only location, plus
    any ``extra`` location columns.

    A repeated id would make the join count purchases twice, so the job fails
    (``raise_error`` inside the plan) when one occurs.
    """
    named = locations.where(F.col("geoname").isNotNull()).groupBy("geoname").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("country_name").alias("_name"),
        *[F.first(c).alias(c) for c in extra],
    )
    checked = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit("location id occurs more than once: "), F.col("geoname").cast("string"))),
    ).otherwise(F.coalesce(F.col("_name"), F.lit("")))
    return named.select("geoname", checked.cast("string").alias("country_name"), *extra)


def bucketed_ranges(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Each range (with all its columns) repeated once for every address
    bucket it touches."""
    return ranges.select(
        F.explode(
            F.sequence(F.shiftright("lo", bucket_bits), F.shiftright(F.col("hi") - 1, bucket_bits))
        ).alias("_rbucket"),
        *ranges.columns,
    )


def _range_lookup_side(ranges: DataFrame, bucket_bits: int) -> tuple[DataFrame, bool]:
    exploded = bucketed_ranges(ranges, bucket_bits)
    side = bounded_broadcast(exploded, RANGE_BROADCAST_ROWS)
    return side, side is not exploded


def join_ranges(
    facts: DataFrame,
    number: Column,
    ranges: DataFrame,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    prefix: str = "",
) -> DataFrame:
    """Left range join: add ``<prefix>geoname`` (NULL on a miss) of the range
    with ``lo <= number < hi`` to every row of ``facts``.

    Any other columns of ``ranges`` are carried along with the same prefix.
    Rows keep their multiplicity because ranges are disjoint and an address
    lies in exactly one bucket.
    """
    side, broadcast = _range_lookup_side(ranges, bucket_bits)
    payload = [c for c in ranges.columns if c not in ("lo", "hi")]
    side = side.select(
        F.col("_rbucket"), F.col("lo").alias("_rlo"), F.col("hi").alias("_rhi"),
        *[F.col(c).alias(f"{prefix}{c}") for c in payload],
    )
    if broadcast:
        side = F.broadcast(side)
    with_key = facts.withColumn("_number", number).withColumn(
        "_bucket", F.shiftright("_number", bucket_bits)
    )
    if not broadcast:
        # Shuffled fall-back: rows without an address all share the NULL key
        # and would land in one task, so give them distinct keys that can
        # never match (negative buckets); AQE splits the hot address's bucket.
        spread = -1 - F.pmod(F.xxhash64(*facts.columns), F.lit(4096))
        with_key = with_key.withColumn("_bucket", F.coalesce("_bucket", spread))
    cond = (
        (with_key["_bucket"] == side["_rbucket"])
        & (with_key["_number"] >= side["_rlo"])
        & (with_key["_number"] < side["_rhi"])
    )
    joined = with_key.join(side, cond, "left")
    return joined.drop("_bucket", "_rbucket", "_rlo", "_rhi", "_number")


def ip_range_join(
    purchases: DataFrame, ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """``(ip, ip_number, geoname)`` for every purchase: the parsed address and
    the id of the range holding it."""
    facts = with_ipv4_number(purchases.select("ip"), "ip", "ip_number")
    return join_ranges(facts, F.col("ip_number"), ranges, bucket_bits).select(
        "ip", "ip_number", "geoname"
    )


def attach_location(
    facts: DataFrame,
    locations: DataFrame,
    id_col: str = "geoname",
    out: str = "country",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Add column ``out``: the location's country name for ``id_col``, or
    ``'empty'`` when the id is NULL or unknown.  Further location columns
    named in ``extra`` are added as they are (NULL when unknown)."""
    side = bounded_broadcast(
        locations.select(
            F.col("geoname").alias("_lgeo"), F.col("country_name").alias("_lname"), *extra
        ),
        LOCATION_BROADCAST_ROWS,
    )
    joined = facts.join(side, facts[id_col] == side["_lgeo"], "left")
    label = F.when(F.col("_lgeo").isNull(), F.lit(NO_MATCH)).otherwise(F.col("_lname"))
    return joined.withColumn(out, label).drop("_lgeo", "_lname")


def with_country(
    purchases: DataFrame,
    ranges: DataFrame,
    locations: DataFrame,
    ip_col: str = "ip",
    out: str = "country",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Every purchase with its buyer's ``country``; never drops or repeats a
    row and never yields NULL.

    ``ranges`` come from :func:`geo_ranges` and ``locations`` from
    :func:`geo_locations`.  Both joins are broadcast hash joins, so the fact
    side streams through without a shuffle.
    """
    cols = purchases.columns
    numbered = with_ipv4_number(purchases, ip_col, "_blk_number")
    joined = join_ranges(numbered, F.col("_blk_number"), ranges, bucket_bits, prefix="_blk_")
    named = attach_location(joined, locations, "_blk_geoname", out)
    return named.select(*cols, out)


def geo_ranges_merged(ranges: DataFrame) -> DataFrame:
    """Runs of touching ranges with the same id merged into one row, with the
    number of ranges merged (``parts``).

    A new run starts where a range does not touch the previous one or has
    another id; the run number is a running sum.  The sweep is partitioned by
    id, so each id's ranges are handled in their own task group.
    """
    by_id = Window.partitionBy("geoname").orderBy("lo")
    # Inside one id, ranges that touch in address order are consecutive in
    # lo order only if no range of another id sits between them; disjointness
    # makes "hi == next lo" imply nothing lies between.
    marked = ranges.withColumn(
        "_starts", F.coalesce(F.lag("hi").over(by_id) != F.col("lo"), F.lit(True)).cast("int")
    )
    runs = marked.withColumn("_run", F.sum("_starts").over(by_id.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("geoname", "_run").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count(F.lit(1)).alias("parts")
    ).select("lo", "hi", "geoname", "parts")


def geo_coverage_by_country(ranges: DataFrame, locations: DataFrame) -> DataFrame:
    """Per country: kept blocks, addresses covered and share of the 2^32
    address space."""
    named = attach_location(ranges, locations, "geoname", "country")
    return named.groupBy("country").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum(F.col("hi") - F.col("lo")).alias("addresses"),
    ).withColumn("share", F.col("addresses").cast("double") / F.lit(float(2**32)))


def country_changes(old: DataFrame, new: DataFrame, locations: DataFrame) -> DataFrame:
    """``lo, hi, old_country, new_country``: the address ranges whose country
    differs between two editions of the block table.

    The ranges of both editions are cut at the edges of address buckets.  Within a
    bucket every start and end of a range is one point, and one sweep in address
    order carries both editions' countries from point to point.
    """
    points = None
    for name, blocks in (("old_country", old), ("new_country", new)):
        named = attach_location(geo_ranges(blocks), locations, "geoname", "_country")
        cut = bucketed_ranges(named.select("lo", "hi", "_country")).select(
            "_rbucket",
            "_country",
            F.greatest("lo", F.shiftleft("_rbucket", DEFAULT_BUCKET_BITS)).alias("lo"),
            F.least("hi", F.shiftleft(F.col("_rbucket") + 1, DEFAULT_BUCKET_BITS)).alias("hi"),
        )
        starts = cut.select("_rbucket", F.col("lo").alias("at"), F.col("_country").alias(name), F.lit(1).alias("_order"))
        ends = cut.select("_rbucket", F.col("hi").alias("at"), F.lit(NO_MATCH).alias(name), F.lit(0).alias("_order"))
        edition = starts.unionByName(ends).groupBy("_rbucket", "at").agg(F.max_by(name, "_order").alias(name))
        points = edition if points is None else points.unionByName(edition, allowMissingColumns=True)
    merged = points.groupBy("_rbucket", "at").agg(F.max("old_country").alias("_o"), F.max("new_country").alias("_n"))
    order = Window.partitionBy("_rbucket").orderBy("at")
    swept = merged.select(
        F.col("at").alias("lo"),
        F.lead("at").over(order).alias("hi"),
        F.coalesce(F.last("_o", True).over(order), F.lit(NO_MATCH)).alias("old_country"),
        F.coalesce(F.last("_n", True).over(order), F.lit(NO_MATCH)).alias("new_country"),
    )
    return swept.where(F.col("hi").isNotNull() & (F.col("old_country") != F.col("new_country")))
