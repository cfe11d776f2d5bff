"""Counting, summing and top-k building blocks for the reports.

Ties are never left to chance: every ranking orders by its measure and then by
its key columns ascending (code-point order, NULL first), so a report gives the
same rows on every run and partitioning.

Plans: ``top_k`` is an ``orderBy`` next to a ``limit``, which Spark executes as
``TakeOrderedAndProject`` (a per-partition top-k, then a merge of k rows per
partition).  ``top_k_per_group`` filters a ``row_number`` on a literal bound,
which Spark executes as ``WindowGroupLimit`` on both sides of the shuffle, so at
most k rows per group and partition cross the network however skewed the
groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.money import exact_sum


def _order(measure: str, keys: Sequence[str], measure_nulls_last: bool = True) -> list[Column]:
    m = F.col(measure).desc_nulls_last() if measure_nulls_last else F.col(measure).desc_nulls_first()
    return [m] + [F.col(k).asc_nulls_first() for k in keys]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per key combination; every row counts, NULL keys form groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def spend_by(df: DataFrame, keys: Sequence[str], name: str = "value", price: str = "price") -> DataFrame:
    """Exact two-decimal sum of ``price`` per key combination, as DOUBLE."""
    return df.groupBy(*keys).agg(exact_sum(price).alias(name))


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties broken by
    ``keys`` ascending."""
    return df.orderBy(*_order(measure, keys)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    keys: Sequence[str],
    k: int = 10,
) -> DataFrame:
    """Up to ``k`` rows per ``group`` with the largest ``measure``, ties broken
    by ``keys`` ascending; the rank column is not returned."""
    w = Window.partitionBy(*group).orderBy(*_order(measure, keys))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Like :func:`top_k_per_group`, keeping the 1-based ``rank`` (INT)."""
    w = Window.partitionBy(*group).orderBy(*_order(measure, keys))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
