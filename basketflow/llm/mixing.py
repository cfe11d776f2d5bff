"""Mixing sources to target weights by hierarchical token budgets.

Documents sit in the leaves of a tree (domain, language, source).  A token
budget enters at the root and is divided at every node by the weights of its
children.  A child that cannot use its share, because all its documents hold
fewer tokens, takes what it can; its siblings share the rest by weight.  Only
when a whole subtree is exhausted does its shortage move up to the siblings of
its parent.

A leaf reads its documents in epochs, each in an order of its own that a seed
fixes.  It takes whole epochs while its budget lasts and then the first
documents of the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.staging import staged
from basketflow.session import bounded_broadcast

# Parts of a leaf's seeded order, each summed before one of them is cut.
PARTS = 4096


def divide_budget(nodes: DataFrame, parent: list[str], name: str, weight: Column) -> DataFrame:
    """``nodes`` with column ``budget``: each parent's ``_parent_budget``
    divided among its children by weight, none above its ``supply``.

    Children are ordered by supply per weight.  One is exhausted if the budget
    still covers its supply once all later ones get as much per weight.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("_weight"), name)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parent)

    def total(column: str | Column, window: Window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0.0))

    weighted = (
        nodes.withColumn("_weight", weight.cast("double"))
        .withColumn("_supply_before", total("supply", before))
        .withColumn("_weight_left", total("_weight", whole) - total("_weight", before))
        .withColumn(
            "_exhausted",
            F.col("_supply_before") + F.col("supply") / F.col("_weight") * F.col("_weight_left")
            <= F.col("_parent_budget"),
        )
    )
    used = total(F.when(F.col("_exhausted"), F.col("supply")).otherwise(0.0), whole)
    open_weight = total(F.when(F.col("_exhausted"), 0.0).otherwise(F.col("_weight")), whole)
    share = (F.col("_parent_budget") - used) * F.col("_weight") / open_weight
    return weighted.withColumn("budget", F.when(F.col("_exhausted"), F.col("supply")).otherwise(share)).drop(
        "_weight", "_supply_before", "_weight_left", "_exhausted", "_parent_budget"
    )


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[str, Column], budget_share: float, max_epochs: int
) -> DataFrame:
    """``leaves`` (one row per leaf, with ``tokens``) with column ``budget``.

    The budget of the root is ``budget_share`` of all tokens.  ``weights`` has a
    positive expression per level over the columns down to that level and
    ``tokens``, the subtree's tokens.
    """
    level_rows = []
    for depth in range(1, len(levels) + 1):
        level_rows.append(leaves.groupBy(*levels[:depth]).agg(F.sum("tokens").alias("tokens")))
    root = leaves.agg((F.sum("tokens") * budget_share).alias("_parent_budget"))
    budgets = None
    for depth, rows in enumerate(level_rows, 1):
        parents, name = levels[: depth - 1], levels[depth - 1]
        nodes = rows.withColumn("supply", F.col("tokens") * float(max_epochs))
        if budgets is None:
            # The root is a single row.
            nodes = nodes.join(F.broadcast(root))
        else:
            nodes = nodes.join(budgets.select(*parents, F.col("budget").alias("_parent_budget")), parents)
        budgets = divide_budget(nodes, parents, name, weights[name])
    return budgets


def select_by_budget(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, Column],
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: str = "tokens",
    key: str = "doc_id",
) -> DataFrame:
    """``key``, ``tokens``, the levels, and ``epochs``: how often the mix reads
    each document; documents it does not read are left out.

    A document belongs to a prefix if the tokens before it in the seeded order
    are fewer than the leaf's budget, so a leaf exceeds its budget by less than
    one document.  NULL levels form leaves of their own.  Documents without
    tokens are read with every full epoch of their leaf, but a leaf without any
    token is left out.  Repeated rows count as often as they occur.
    """
    null_safe = {name: F.coalesce(F.col(name).cast("string"), F.lit("\0")) for name in levels}
    rows = docs.select(key, F.col(tokens).cast("long").alias("tokens"), *[c.alias(n) for n, c in null_safe.items()])
    leaves = staged(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "leaves")
    budgets = leaf_budgets(leaves, levels, weights, budget_share, max_epochs).select(
        *levels,
        F.floor(F.col("budget") / F.col("tokens") + 1e-12).cast("int").alias("_full_epochs"),
        "budget",
        F.col("tokens").alias("_leaf_tokens"),
    )
    budgets = staged(
        budgets.withColumn("_rest", F.col("budget") - F.col("_full_epochs") * F.col("_leaf_tokens")).drop(
            "budget", "_leaf_tokens"
        ),
        "budgets",
    )
    # The order of the epoch that is read in part; a leaf may hold a large share
    # of all documents, so the order is summed in parts before it is cut.
    order = F.xxhash64(F.lit(seed), F.col("_full_epochs"), F.col(key))
    placed = (
        rows.join(budgets, levels)
        .withColumn("_order", order)
        .withColumn("_part", F.floor(F.col("_order") / F.lit(2.0**64 / PARTS)).cast("int"))
    )
    ahead = Window.partitionBy(*levels).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy(*levels, "_part")
        .agg(F.sum("tokens").alias("_part_tokens"))
        .withColumn("_before", F.coalesce(F.sum("_part_tokens").over(ahead), F.lit(0)))
        .drop("_part_tokens")
    )
    within = (
        Window.partitionBy(*levels, "_part")
        .orderBy("_order", key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    read = placed.join(parts, [*levels, "_part"]).withColumn(
        "_before", F.col("_before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    )
    epochs = F.col("_full_epochs") + F.when(F.col("_before") < F.col("_rest"), 1).otherwise(0)
    restored = {n: F.when(F.col(n) != "\0", F.col(n)) for n in levels}
    return (
        read.withColumn("epochs", epochs.cast("int"))
        .where("epochs > 0")
        .select(key, "tokens", *[c.alias(n) for n, c in restored.items()], "epochs")
    )


def documents_of_mix(docs: DataFrame, selected: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that a mix read at most once selects."""
    unread = docs.select(key).join(selected.select(key), key, "left_anti")
    return docs.join(bounded_broadcast(staged(unread, "unread")), key, "left_anti").select(docs.columns)
