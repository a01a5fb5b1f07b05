"""Mix sources to target weights: share a token budget down a tree of domains, languages and sources.

Each node of the tree has a weight relative to its siblings. A node passes its budget to its children by weight, but to
none more than it can supply; what a child can't use goes to its siblings. A node that is short as a whole has already
been given less, and its own siblings more. So shortages are made up as near as possible.

A leaf then selects documents in a seeded random order: whole epochs first, and of the last epoch only as many as the budget
asks for. This last part is a bound on the hash that orders the documents, so selecting is a filter on each row and moves no text.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.operators.joins import write_measured

UNKNOWN = "unknown"
BROADCAST_LEAVES = 200_000
ORDER_BITS = 8  # the running total of a leaf is first taken over this many bits of the order


def _weight(path: Column, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for path, w in sorted(weights.items()) for x in (path, float(w))])
    return F.coalesce(F.try_element_at(table, path), F.lit(1.0))


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``supply``.

    A child is full if the budget still suffices when all its siblings get as much for their weight. The others share what is left.
    """
    siblings = Window.partitionBy(*parent)
    upto = siblings.orderBy("_need").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = nodes.withColumn("_need", F.when(F.col("weight") > 0, F.col("supply") / F.col("weight")).otherwise(F.lit(float("inf"))))
    rest = F.sum("weight").over(siblings) - F.sum("weight").over(upto)
    full = (F.col("weight") > 0) & (F.sum("supply").over(upto) + F.when(rest > 1e-9, F.col("_need") * rest).otherwise(0.0)
                                    <= F.col("budget") * (1 + 1e-12))
    marked = ranked.withColumn("_full", full)
    left = F.col("budget") - F.sum(F.when(F.col("_full"), F.col("supply")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    share = F.when(F.col("_full"), F.col("supply")).otherwise(
        F.when(open_weight > 0, F.greatest(left, F.lit(0.0)) * F.col("weight") / open_weight).otherwise(0.0))
    return marked.withColumn("budget", share).drop("_need", "_full")


def leaf_budgets(supply: DataFrame, levels: list[str], weights: Mapping[str, float], budget: float | None,
                 fraction: float, epochs: int) -> DataFrame:
    """The token budget of every leaf; ``supply`` has ``levels`` and ``tokens``, one row for each leaf."""
    unwanted = [_weight(F.concat_ws("/", *levels[:depth]), weights) <= 0 for depth in range(1, len(levels) + 1)]
    nodes = supply.withColumn("supply", F.when(functools.reduce(operator.or_, unwanted), 0.0)
                              .otherwise(F.col("tokens") * float(epochs)))
    total = supply.agg(F.lit(float(budget)) if budget is not None else F.sum("tokens") * fraction)
    above = total.toDF("budget")
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        children = (nodes.groupBy(*path).agg(F.sum("supply").alias("supply"))
                    .withColumn("weight", _weight(F.concat_ws("/", *path), weights)))
        placed = children.join(above, path[:-1]) if depth > 1 else children.join(F.broadcast(above))
        above = share_out(placed, path[:-1] or [F.lit(0)]).select(*path, "budget")
    return supply.join(above, levels)


def mix(df: DataFrame, levels: Mapping[str, Column], *, weights: Mapping[str, float] | None = None, budget: float | None = None,
        fraction: float = 1.0, epochs: int = 1, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Select documents so that their words follow the target weights; adds ``copies``, how often to use each one.

    ``levels`` names the levels of the tree from the top and gives each one's value, null meaning ``unknown``. ``weights`` maps paths
    such as ``"web/en"`` to weights; others weigh 1. The budget in words is ``budget``, or else ``fraction`` of all words.
    No document is used more than ``epochs`` times. Each leaf may exceed its budget by a part of one document.

    Documents without words are never selected. Rows with equal keys in a leaf are selected together. All columns are kept; one already named ``copies`` is replaced.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), r"\s+"), ""))
    placed = {n: F.coalesce(c.cast("string"), F.lit(UNKNOWN)) for n, c in zip(names, levels.values())}
    sized, _ = write_measured(df.select(F.col(f"`{key}`").alias("_key"), *(c.alias(n) for n, c in placed.items()),
                                        words.cast("long").alias("_words")).where("_words > 0"), "mix")
    supply, _ = write_measured(sized.groupBy(*names).agg(F.sum("_words").alias("tokens")), "mix-supply")
    plan = leaf_budgets(supply, names, weights or {}, budget, fraction, epochs).withColumns({
        "_whole": F.floor(F.col("budget") / F.col("tokens") + 1e-9)})
    plan, leaves = write_measured(plan.withColumn("_part", F.col("budget") - F.col("_whole") * F.col("tokens")), "mix-plan")

    def order(column: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col("_whole"), column)  # another order in each epoch

    def with_plan(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(table) if leaves <= BROADCAST_LEAVES else table, names)

    placed_rows = with_plan(sized, plan.select(*names, "_whole", "_part").where("_part >= 1")).withColumn("_order", order(F.col("_key")))
    placed_rows = placed_rows.withColumn("_bin", F.shiftright("_order", 64 - ORDER_BITS))
    bins = placed_rows.groupBy(*names, "_part", "_bin").agg(F.sum("_words").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*names).orderBy("_bin")) - F.col("_sum")
    last = (bins.withColumn("_before", before).where("_before < _part AND _before + _sum >= _part")
            .select(*names, "_bin", "_before"))
    at = F.sum("_words").over(Window.partitionBy(*names).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1))
    bound = (placed_rows.join(F.broadcast(last) if leaves <= BROADCAST_LEAVES else last, [*names, "_bin"])
             .withColumn("_at", F.col("_before") + F.coalesce(at, F.lit(0))).where("_at < _part")
             .groupBy(*names).agg(F.max("_order").alias("_bound")))
    table, _ = write_measured(plan.join(bound, names, "left").select(*names, "_whole", "_bound"), "mix-bounds")
    copies = F.col("_whole") + F.coalesce((order(F.col(f"`{key}`")) <= F.col("_bound")).cast("int"), F.lit(0))
    kept = [F.col(f"`{c}`") for c in df.columns if c != "copies"]
    return (with_plan(df.withColumns(placed).where(words > 0), table)
            .withColumn("copies", copies.cast("int")).where("copies > 0").select(*kept, "copies"))
