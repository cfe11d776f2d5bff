"""The approximate summaries keep their stated error bounds, checked against
exact brute-force answers over the same table."""

import math

import pytest
from pyspark.sql import functions as F

from basketflow import jobs
from basketflow.functions.text import strip_ctl
from basketflow.sources import tables


def _by_key(rows, key):
    return {r[key]: r for r in rows}


def test_distinct_buyers_within_five_percent(spark, sf001):
    exact = _by_key(jobs.distinct_buyers_per_country(spark, sf001).collect(), "country")
    got = _by_key(jobs.approx_distinct_buyers_per_country(spark, sf001).collect(), "country")
    assert set(got) == set(exact)
    for c, r in got.items():
        assert abs(r.buyers_estimate - exact[c].buyers) <= 0.05 * exact[c].buyers


def test_daily_distinct_products_within_five_percent(spark, sf001):
    p = tables.purchases(spark, sf001)
    exact = _by_key(p.groupBy("dateval").agg(F.countDistinct("product").alias("e")).collect(), "dateval")
    got = _by_key(jobs.approx_daily_distinct_products(spark, sf001).collect(), "dateval")
    assert set(got) == set(exact)
    for d, r in got.items():
        assert abs(r.products_estimate - exact[d].e) <= 0.05 * exact[d].e


@pytest.mark.parametrize(
    "job,key,value",
    [
        ("approx_top_products", "product", "freq_estimate"),
        ("approx_top_ips", "ip", "purchases_estimate"),
    ],
)
def test_heavy_hitters_bounds(spark, sf001, job, key, value):
    phi, eps = 0.01, 0.001
    col = F.col("product") if key == "product" else strip_ctl("ip")
    p = tables.purchases(spark, sf001)
    n = p.count()
    true = {r["k"]: r["c"] for r in p.groupBy(col.alias("k")).agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r[key]: r[value] for r in getattr(jobs, job)(spark, sf001).collect()}
    for k, c in true.items():
        if c >= phi * n:
            assert k in got
    for k, est in got.items():
        assert true[k] >= (phi - eps) * n
        assert abs(est - true[k]) <= eps * n


def test_heavy_hitters_on_small_partitions(spark):
    # Made-up rows for the test: one hot value, a null run and a long tail,
    # spread over many small partitions so every summary is pruned.
    rows = [("hot",)] * 3000 + [(None,)] * 500 + [(f"v{i}",) for i in range(6500)]
    df = spark.createDataFrame(rows, "product string").repartition(16)
    from basketflow.operators.sketches import heavy_hitters

    got = {r.item: r.freq_estimate for r in heavy_hitters(F.col("product"), df, 0.01, 0.001).collect()}
    assert set(got) == {"hot", None}
    assert abs(got["hot"] - 3000) <= 10 and abs(got[None] - 500) <= 10


def test_quantiles_are_order_statistics(spark, sf001):
    p = tables.purchases(spark, sf001).where(F.col("price").isNotNull()).select("category", "price")
    prices = {}
    for r in p.collect():
        prices.setdefault(r.category, []).append(r.price)
    got = _by_key(jobs.approx_price_quantiles_by_category(spark, sf001).collect(), "category")
    assert set(got) == set(prices)
    for c, vals in prices.items():
        vals.sort()
        n = len(vals)
        assert got[c].n == n
        for q, v in ((0.1, got[c].p10), (0.5, got[c].p50), (0.9, got[c].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (c, q, v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 0 if n < 100 else 1)
