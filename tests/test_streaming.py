"""Each streaming job's final result equals the batch form of the same work."""

import pytest
from pyspark.sql import functions as F

from basketflow import jobs
from basketflow.operators import lines as L
from basketflow.sources import tables
import compare


def same(a, b):
    assert compare.diff(a.toPandas(), b.toPandas()) == []


@pytest.fixture(scope="module")
def parsed(spark, tiny):
    accepted, _ = L.parse_lines(tables.event_lines(spark, tiny))
    return accepted


def test_ingest_lands_every_accepted_line_in_its_day(spark, tiny):
    landed = jobs.stream_ingest(spark, tiny)
    tagged = jobs.date_partitions(spark, tiny).where(F.col("year").isNotNull())
    same(landed, tagged.select("line", "year", "month", "day"))


def test_ingest_and_rejects_partition_the_non_blank_lines(spark, tiny):
    rejects = jobs.stream_rejects(spark, tiny)
    tagged = jobs.date_partitions(spark, tiny).where(F.col("year").isNull())
    same(rejects.select("seq", "line"), tagged.select("seq", "line"))
    fields = F.size(F.split("line", ","))
    assert rejects.where((F.col("reason") == "short") != (fields < 3)).count() == 0
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {"short", "bad_date"}


def test_daily_counts_equal_batch(spark, tiny):
    days = jobs.date_partitions(spark, tiny).where("year IS NOT NULL").groupBy("year", "month", "day").count()
    same(jobs.stream_daily_counts(spark, tiny), days.withColumnRenamed("count", "cnt"))


def test_dedup_ingest_keeps_one_row_per_seq(spark, tiny):
    landed = jobs.stream_dedup_ingest(spark, tiny)
    tagged = jobs.date_partitions(spark, tiny).where(F.col("year").isNotNull())
    same(landed, tagged.dropDuplicates(["seq"]).select("seq", "line", "year", "month", "day"))


def test_category_counts_equal_batch(spark, tiny, parsed):
    same(jobs.stream_category_counts(spark, tiny), parsed.groupBy("category").count().withColumnRenamed("count", "cnt"))


def test_top_categories_equal_batch_top_ten(spark, tiny, parsed):
    counts = parsed.groupBy("category").agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.orderBy(F.col("cnt").desc(), F.col("category").asc_nulls_first()).limit(10)
    same(jobs.stream_top_categories(spark, tiny), top)


def test_hourly_counts_keep_every_line(spark, tiny, parsed):
    got = jobs.stream_hourly_counts(spark, tiny)
    assert got.agg(F.sum("cnt")).first()[0] == parsed.count()


def test_with_country_equals_batch_enrichment(spark, tiny, parsed):
    dim = jobs.geo_dimension(spark, tiny)
    batch = dim.with_country(parsed.drop("dateval"))
    same(jobs.stream_with_country(spark, tiny), batch)


def test_country_spend_equals_batch(spark, tiny, parsed):
    dim = jobs.geo_dimension(spark, tiny)
    batch = dim.with_country(parsed).groupBy("country").agg(
        F.count(F.lit(1)).alias("purchases"),
        (F.sum(F.round(F.col("price") * 100).cast("bigint")) / 100.0).alias("value"),
    )
    same(jobs.stream_country_spend(spark, tiny), batch)


def test_approx_distinct_buyers_within_five_percent(spark, tiny, parsed):
    exact = (
        parsed.withColumn("a", F.regexp_replace("ip", r"^[\x00-\x20]+|[\x00-\x20]+$", ""))
        .where(F.col("a") != "")
        .groupBy("category")
        .agg(F.countDistinct("a").alias("exact"))
    )
    got = jobs.stream_approx_distinct_buyers(spark, tiny)
    rows = got.join(exact, got.category.eqNullSafe(exact.category), "full").collect()
    assert rows
    for r in rows:
        assert r.buyers_estimate is not None and r.exact is not None
        assert abs(r.buyers_estimate - r.exact) <= 0.05 * r.exact


def test_watermarked_windows_never_exceed_batch_counts(spark, tiny, parsed):
    from basketflow.functions.dates import hour_start

    batch = {
        (r.w, r.category): r.cnt
        for r in parsed.groupBy(hour_start("pdate").alias("w"), "category")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .collect()
    }
    got = jobs.stream_windowed_counts_watermarked(spark, tiny).collect()
    assert got
    for r in got:
        assert (r.window_end - r.window_start).total_seconds() == 3600
        assert 0 < r.cnt <= batch[(r.window_start, r.category)]
