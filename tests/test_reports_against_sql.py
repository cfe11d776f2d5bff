"""Every report with reference SQL equals that SQL, as a multiset of rows."""

import pytest

from basketflow import jobs
from basketflow.operators.line_reference_sql import BY_JOB
from basketflow.plans.reference_sql import BY_REPORT
import compare


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", sorted(BY_REPORT))
def test_report_matches_sql(spark, sf001, con, name):
    expected = con.execute(BY_REPORT[name]).df()
    got = getattr(jobs, name)(spark, sf001).toPandas()
    assert compare.diff(got, expected) == []


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_line_job_matches_sql(spark, sf001, con, name):
    expected = con.execute(BY_JOB[name]).df()
    got = getattr(jobs, name)(spark, sf001).toPandas()
    assert compare.diff(got, expected) == []


@pytest.mark.parametrize("name", ["with_country", "top_countries", "geo_ranges", "proxy_traffic_share"])
def test_geo_reports_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    expected = compare.duck(odd).execute(BY_REPORT[name]).df()
    got = getattr(jobs, name)(spark, odd).toPandas()
    assert compare.diff(got, expected) == []


def test_unknown_report_name_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        jobs.run_reports(spark, sf001, report="most_returned_items")


def test_single_report_runs_alone(spark, sf001):
    got = jobs.run_reports(spark, sf001, report="most_frequent_categories")
    assert {r.report for r in got.select("report").distinct().collect()} == {"most_frequent_categories"}
    assert got.count() == 10


def test_getcountry_is_callable_by_name_from_dataframes(spark, sf001):
    from pyspark.sql import functions as F

    jobs.sql_getcountry(spark, sf001)
    by_name = jobs.tables.purchases(spark, sf001).select(
        "ip", F.call_function("getcountry", F.col("ip")).alias("country")
    ).distinct()
    enriched = jobs.with_country(spark, sf001).select("ip", "country").distinct()
    assert compare.diff(by_name.toPandas(), enriched.toPandas()) == []
