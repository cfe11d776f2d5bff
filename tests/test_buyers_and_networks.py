"""Buyer, basket and network reports against SQL and plain recomputation."""

import ipaddress
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import compare
from basketflow import jobs
from basketflow.operators import geo, networks
from basketflow.plans import baskets, buyers
from basketflow.plans.buyer_reference_sql import BY_REPORT
from basketflow.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_REPORT))
def test_report_matches_sql(spark, data_root, folder, name):
    expected = compare.duck(f"{data_root}/{folder}").execute(BY_REPORT[name]).df()
    got = getattr(jobs, name)(spark, f"{data_root}/{folder}").toPandas()
    for column in {"day", "first_day"} & set(got.columns):
        got[column], expected[column] = got[column].astype(str).str[:10], expected[column].astype(str).str[:10]
    assert compare.diff(got, expected) == []


def test_pairs_of_a_large_basket_are_complete(spark):
    # Made-up baskets: one holds every item, one two of them, one a single item.
    held = {1: range(60), 2: [3, 59], 3: [3], 4: range(20, 60)}
    rows = spark.createDataFrame([(b, i) for b, items in held.items() for i in items], "buyer int, item int")
    expected = Counter((a, b) for items in held.values() for a in items for b in items if a < b)
    for part in (7, 256):
        got = baskets.common_pairs(rows, 1, part_products=part)
        assert {(r.a, r.b): r.buyers for r in got.collect()} == expected
    assert {(r.a, r.b) for r in baskets.common_pairs(rows, 2, 7).collect()} == {p for p, n in expected.items() if n > 1}


@pytest.fixture(scope="module")
def nobody(spark, tiny):
    return tables.purchases(spark, tiny).where("false")


def test_empty_table_gives_empty_reports(nobody):
    for report in (
        baskets.products_bought_together, buyers.buyer_sessions, buyers.buyer_retention,
        buyers.rolling_distinct_buyers, buyers.category_buyer_overlap, networks.heavy_address_prefixes,
    ):
        assert report(nobody).count() == 0


def test_sessions_are_put_together_from_sums_of_half_hours(spark):
    # Made-up purchases around the edges of half hours, as seconds after 9:59:59.
    start = datetime(2018, 8, 1, 9, 59, 59)
    bought = [("1.2.3.4", s, 0.1) for s in (0, 0, 1, 1801, 3600, 3601, 5400, 7200, 90_000)]
    bought += [("01.2.3.4\t", 1, None), ("1.2.3.5", 7, None), (None, 8, 1.0), ("x", 9, 1.0)]
    rows = [(ip, start + timedelta(seconds=s), price) for ip, s, price in bought] + [("1.2.3.4", None, 1.0)]
    got = buyers.buyer_sessions(spark.createDataFrame(rows, "ip string, pdate timestamp_ntz, price double"))
    # One shuffle adds up the half hours, one brings them together by buyer.
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    expected = {
        ("1.2.3.4", 0, 1, 4, 0.3), ("1.2.3.4", 1801, 5400, 4, 0.4), ("1.2.3.4", 7200, 7200, 1, 0.1),
        ("1.2.3.4", 90_000, 90_000, 1, 0.1), ("1.2.3.5", 7, 7, 1, None),
    }
    second = timedelta(seconds=1)
    assert expected == {
        (r.buyer, (r.session_start - start) // second, (r.session_end - start) // second, r.purchases, r.spend)
        for r in got.collect()
    }


def test_days_without_purchases_are_counted(spark, nobody):
    rows = spark.createDataFrame([("1.2.3.4", "2018-8-1"), ("01.2.3.4\t", "2018-8-1"), ("1.2.3.5", "2018-8-5")], "ip string, dateval string")
    got = buyers.rolling_distinct_buyers(rows, days=3).collect()
    assert {r.day.day: r.buyers for r in got} == {1: 1, 2: 1, 3: 1, 4: 0, 5: 1}


def test_active_buyers_are_added_up_without_a_table_of_them(spark):
    # Made-up buyers all over the address space: each buys on two days, three or ten days apart.
    bought = [(f"{i % 250}.{i % 7}.{i % 90}.{i % 251}", f"2018-8-{d}") for i in range(500) for d in (1, 4 + i % 2 * 7)]
    rows = spark.createDataFrame(bought, "ip string, dateval string")
    runs = {(r.day.day, r["last"].day): r.buyers for r in buyers.active_runs(rows, 7).collect()}
    assert runs == {(1, 3): 250, (4, 10): 250, (1, 7): 250, (11, 17): 250}
    got = {r.day.day: r.buyers for r in buyers.rolling_distinct_buyers(rows).collect()}
    assert got == {**dict.fromkeys(range(1, 8), 500), 8: 250, 9: 250, 10: 250, 11: 250}


def test_overlap_is_within_its_stated_error(spark, sf001):
    p = tables.purchases(spark, sf001).withColumn("n", geo.ipv4_number("ip")).where("n IS NOT NULL AND category IS NOT NULL")
    sets = {r.category: set(r.s) for r in p.groupBy("category").agg(F.collect_set("n").alias("s")).collect()}
    got = buyers.category_buyer_overlap(tables.purchases(spark, sf001)).collect()
    assert {(r.category, r.other_category) for r in got} == {(a, b) for a in sets for b in sets if a < b}
    for r in got:
        a, b = sets[r.category], sets[r.other_category]
        assert abs(r.buyers_both - len(a & b)) <= 0.05 * len(a | b)


def _plain_heavy(counts, phi):
    """Networks from the longest prefix to the shortest, address by address."""
    total, left, found = sum(counts.values()), dict(counts), set()
    for length in range(32, -1, -1):
        nets, whole = Counter(), Counter()
        for number, n in left.items():
            nets[number >> (32 - length)] += n
        for number, n in counts.items():
            whole[number >> (32 - length)] += n
        for bits, n in nets.items():
            if n >= phi * total:
                text = f"{ipaddress.ip_address(bits << (32 - length))}/{length}"
                found.add((text, whole[bits], n))
                left = {number: m for number, m in left.items() if number >> (32 - length) != bits}
    return found


@pytest.mark.parametrize("phi", [0.01, 0.2])
def test_heavy_networks_equal_plain_search(spark, tiny, phi):
    p = tables.purchases(spark, tiny)
    counts = {r.n: r["count"] for r in p.groupBy(geo.ipv4_number("ip").alias("n")).count().where("n IS NOT NULL").collect()}
    assert {tuple(r) for r in networks.heavy_address_prefixes(p, phi).collect()} == _plain_heavy(counts, phi)


def test_blocks_cover_ranges_and_gaps_exactly(spark):
    ranges = [(0, 1, 5), (1, 256, 6), (1000, 70_001, 6), (2**31 - 3, 2**31 + 9, 7), (2**32 - 2, 2**32 + 50, 8), (2**32 + 60, 2**32 + 70, 9)]
    held = networks.with_gaps(spark.createDataFrame(ranges, "lo long, hi long, geoname int"))
    expected, at = set(), 0
    for lo, hi, name in [*ranges[:5], (2**32, 2**32, None)]:
        for start, end, owner in ((at, lo, None), (lo, min(hi, 2**32), name)):
            if start < end:
                first, last = ipaddress.ip_address(start), ipaddress.ip_address(end - 1)
                expected |= {(str(net), owner) for net in ipaddress.summarize_address_range(first, last)}
        at = hi
    got = networks.cidr_blocks(held).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    nothing = networks.cidr_blocks(networks.with_gaps(held.where("false")))
    assert [tuple(r) for r in nothing.collect()] == [("0.0.0.0/0", None)]


def test_cover_gives_every_address_its_range(spark, tiny):
    cover = jobs.cidr_cover(spark, tiny)
    again = cover.where("geoname IS NOT NULL").select(
        "network", "geoname", F.lit(None).cast("int").alias("registered_country_geoname_id")
    )
    merged = geo.geo_ranges_merged(geo.geo_ranges(again)).drop("parts")
    inside = jobs.geo_ranges_merged(spark, tiny).drop("parts").withColumn("hi", F.least("hi", F.lit(2**32)))
    assert compare.diff(merged.toPandas(), inside.toPandas()) == []


def test_update_impact_equals_enriching_twice(spark, data_root):
    folder = f"{data_root}/odd"
    blocks = tables.blocks(spark, folder)
    old = blocks.withColumns({"geoname": F.col("registered_country_geoname_id"), "registered_country_geoname_id": F.col("geoname")})
    locations = geo.geo_locations(tables.locations(spark, folder))
    both = tables.purchases(spark, folder)
    for name, edition in (("old_country", old), ("new_country", blocks)):
        both = geo.with_country(both, geo.geo_ranges(edition), locations, out=name)
    moved = both.where("old_country <> new_country").groupBy("old_country", "new_country")
    expected = moved.agg(F.count("*").alias("purchases"), (F.sum(F.round(F.col("price") * 100).cast("long")) / 100.0).alias("spend"))
    got = jobs.geo_update_impact(spark, folder, old)
    assert got.count() > 0 and compare.diff(got.toPandas(), expected.toPandas()) == []
    assert jobs.geo_update_impact(spark, folder, blocks).count() == 0
