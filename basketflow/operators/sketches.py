"""Bounded-memory summaries: distinct-count sketches, heavy hitters and
approximate quantiles.

* Distinct counts use Spark's HLL sketch aggregate; partial sketches are built
  before the shuffle and merged after it, so a group holding a third of all
  rows costs one sketch, not one task full of values.
* Heavy hitters use Spark's frequent-items sketch.  Groups of tasks fill one
  sketch each, and the sketches are then combined.  One that tracks ``m`` items
  is off by less than ``5 / m`` of the rows.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna), whose answer is a
  value of the input with rank error at most ``n / accuracy``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
DISTINCT_LG_K = 14

# Accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000

# Sketches that tasks fill before they are combined.
SKETCH_GROUPS = 64

# The distinct-count sketch ignores an empty string, so values get a prefix.
_VALUE_PREFIX = "="


def countable(value: Column) -> Column:
    """A text as the distinct-count sketch should see it; NULL stays NULL."""
    return F.concat(F.lit(_VALUE_PREFIX), value)


def distinct_estimate(df: DataFrame, group: list[str], value: Column, name: str,
                      lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per ``group``."""
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(countable(value), lg_k)).cast("double").alias(name)
    )


def heavy_hitters(items: Column, source: DataFrame, phi: float = 0.01, eps: float = 0.001,
                  name: str = "freq_estimate") -> DataFrame:
    """Every value of ``items`` with frequency at least ``phi * N`` (and none
    below ``(phi - eps) * N``), with its estimated count, which is off by less
    than ``eps / 2 * N``.  NULL is a value of its own."""
    tracked = math.ceil(10 / eps)
    filled = (
        source.select(items.alias("item"))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)))
        .agg(F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("_sketch"), F.count(F.lit(1)).alias("_rows"))
    )
    # At most 1 / (phi - eps) values can be that frequent.
    most = math.ceil(1 / (phi - eps))
    found = filled.agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sketch, {tracked}), {most})").alias("_top"),
        F.sum("_rows").alias("_n"),
    )
    return (
        found.select("_n", F.explode("_top").alias("_hit"))
        .where(F.col("_hit.count") >= (phi - eps / 2) * F.col("_n"))
        .select(F.col("_hit.item").alias("item"), F.col("_hit.count").cast("double").alias(name))
    )


def approx_quantiles(df: DataFrame, group: list[str], value: str, qs: dict[str, float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: ``n`` non-null values and approximate quantiles ``qs``
    (output name to probability), each a value of the input."""
    present = df.where(F.col(value).isNotNull())
    probs = list(qs.values())
    agg = present.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(*group, "n", *[F.get("_q", i).alias(c) for i, c in enumerate(qs)])
