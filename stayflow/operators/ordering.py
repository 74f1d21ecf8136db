"""Running totals within groups that may be very large.

A window over a group sorts all of its rows in one task. Here all rows are sorted
together, so that a large group lies in several blocks, one after another. Totals run
within each block, and each block is handed the total of the group's earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.sources.storage import materialise


def in_blocks(rows: DataFrame, groups: list[str], *order: Column | str) -> DataFrame:
    """``rows`` sorted by their groups and ``order``, with two more columns for
    ``running_totals``. They are stored, as blocks could be cut elsewhere if a lost
    one were sorted again."""
    placed = rows.orderBy(*groups, *order).withColumn("_place", F.monotonically_increasing_id())
    return materialise(placed.withColumn("_block", F.shiftright("_place", 33)))


def running_totals(blocks: DataFrame, groups: list[str], values: dict[str, Column],
                   total: Callable[[Column], Column] = F.sum,
                   add: Callable[[Column, Column], Column] = lambda a, b: a + b) -> DataFrame:
    """Add a column for each of ``values``: its total over the group's rows up to and
    with this one. ``total`` is an aggregate and ``add`` joins two of its results.
    Groups and values aren't null."""
    part = Window.partitionBy(*groups, "_block").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.groupBy(*groups, "_block").agg(*(total(v).alias(f"_carried_{name}") for name, v in values.items()))
    # blocks after a group's first: fewer than there are blocks, as groups lie one after another
    carried = sums.select(*groups, "_block", *(
        total(F.col(f"_carried_{name}")).over(earlier).alias(f"_carried_{name}") for name in values))
    carried = carried.where(" or ".join(f"_carried_{name} is not null" for name in values))
    within = blocks.select("*", *(total(v).over(part).alias(name) for name, v in values.items()))
    joined = within.join(F.broadcast(carried), [*groups, "_block"], "left")
    return joined.select(*blocks.columns, *(
        F.coalesce(add(F.col(name), F.col(f"_carried_{name}")), F.col(name)).alias(name) for name in values))


def numbered(rows: DataFrame, groups: list[str], name: str, *order: Column | str) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order``; a row number that never
    sorts a group in one task. Groups aren't null."""
    counted = running_totals(in_blocks(rows, groups, *order), groups, {name: F.lit(1)})
    return counted.select(*rows.columns, F.col(name).cast("int").alias(name))
