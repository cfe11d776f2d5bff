"""Shared networks against a plain search, and recommendations against the
products held back."""

import ipaddress
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import compare
from basketflow.functions.ipv4 import ipv4_number
from basketflow.plans import sharing
from basketflow.sources import tables


def _plain_networks(numbers, k):
    left, found = set(numbers), {}
    for length in range(32, -1, -1):
        nets = defaultdict(list)
        for number in left:
            nets[number >> (32 - length)].append(number)
        for bits, members in nets.items():
            if len(members) >= k:
                found |= dict.fromkeys(members, f"{ipaddress.ip_address(bits << (32 - length))}/{length}")
        left -= set(found)
    return found


@pytest.mark.parametrize("folder, k", [("sf0.001", 10), ("odd", 10), ("odd", 1), ("sf0.001", 100_000)])
def test_shared_networks_equal_plain_search(spark, data_root, folder, k):
    purchases = tables.purchases(spark, f"{data_root}/{folder}")
    columns = ["product", "price", "category", "dateval"]
    rows = purchases.select(*columns, ipv4_number("ip").alias("network")).where("network IS NOT NULL").toPandas()
    networks = _plain_networks(set(rows["network"]), k)
    rows["network"] = rows["network"].map(networks)
    got = sharing.share_purchases(purchases, k)
    assert compare.diff(got.toPandas(), rows[rows["network"].notna()]) == []


def test_neighbours_across_a_wide_border_share_a_network(spark):
    # 9.255.255.x and 10.0.0.x only agree in their first six bits.
    ips = ["9.255.255.254", "9.255.255.255\t", "10.0.0.0", "010.0.0.1", "200.1.1.1", "no address", None]
    rows = [("p", 1.0, None, "2018-8-1", ip) for ip in ips]
    table = spark.createDataFrame(rows, "product string, price double, category string, dateval string, ip string")
    got = Counter(r.network for r in sharing.share_purchases(table, 4).collect())
    assert got == {"8.0.0.0/6": 4}
    with pytest.raises(ValueError):
        sharing.share_purchases(table, 0)


def _bought(spark, rows):
    return spark.createDataFrame(rows, "ip string, product string, pdate string").withColumn("pdate", F.to_timestamp("pdate"))
