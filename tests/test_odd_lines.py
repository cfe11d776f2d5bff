"""Texts that only look right: line terminators after a date or an address."""

import pytest
from pyspark.sql import functions as F

from basketflow.functions.ipv4 import ipv4_kind
from basketflow.operators import lines as L

# Made-up lines whose date ends in a terminator that "$" would overlook.
ODD_DATES = ["2018-03-08 04:07:13\u0085", "2018-03-08 04:07:13.5 ", "2018-03-08 04:07:13 "]


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [(i, f"p,1.5,{text},c,1.2.3.4") for i, text in enumerate(ODD_DATES)]
    return spark.createDataFrame(rows, "seq long, line string").withColumn(
        "received_at", F.lit("2018-08-03 05:00:00").cast("timestamp_ntz")
    )


def test_date_with_terminator_is_rejected(odd_lines):
    accepted, rejected = L.parse_lines(odd_lines)
    assert accepted.count() == 0
    assert {(r.seq, r.reason) for r in rejected.collect()} == {(i, "bad_date") for i in range(3)}
    assert {r.reason for r in L.tag_event_day(odd_lines).collect()} == {"bad_date"}


def test_strict_parse_names_the_line(odd_lines):
    with pytest.raises(Exception, match="seq [0-2]: bad_date"):
        L.parse_lines_strict(odd_lines).collect()


def test_address_with_terminator_is_malformed(spark):
    df = spark.createDataFrame([("1.2.3.4\u0085",), ("1.2.3.4\t",)], "ip string")
    assert [r[0] for r in df.select(ipv4_kind("ip")).collect()] == ["malformed", "ok"]
