"""The SQL side equals the DataFrame side and is planned as a whole."""

import compare
from basketflow import jobs
from basketflow.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_getcountry_equals_enrichment(spark, sf001):
    got = jobs.sql_getcountry(spark, sf001)
    expected = jobs.with_country(spark, sf001).select("ip", "country").distinct()
    assert compare.diff(got.toPandas(), expected.toPandas()) == []
    assert "Python" not in _plan(got) and "NestedLoop" not in _plan(got)


def test_getcountry_in_where_and_group_by(spark, sf001):
    jobs.sql_getcountry(spark, sf001)
    grouped = spark.sql(
        f"SELECT getcountry(ip) AS country, COUNT(*) AS n FROM {jobs.SQL_PURCHASES} "
        "WHERE getcountry(ip) <> 'empty' GROUP BY getcountry(ip)"
    )
    expected = jobs.with_country(spark, sf001).where("country <> 'empty'").groupBy("country").count()
    assert compare.diff(grouped.toPandas(), expected.withColumnRenamed("count", "n").toPandas()) == []


def test_empty_text_counts_as_a_distinct_value(spark):
    from pyspark.sql import functions as F

    from basketflow.operators.sketches import distinct_estimate

    rows = spark.createDataFrame([("a", ""), ("a", ""), ("b", None)], "k string, v string")
    got = {r.k: r.n for r in distinct_estimate(rows, ["k"], F.col("v"), "n").collect()}
    assert got == {"a": 1, "b": 0}
