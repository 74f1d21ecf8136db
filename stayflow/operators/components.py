"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.sources.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id, component``.

    ``links`` has two columns of comparable ids, one undirected link a row;
    ids without a link to another id are not returned. Each round points all
    larger neighbours of an id at its smallest neighbour, then does the same
    among the smaller ones, so chains halve and rounds grow with the logarithm
    of the longest chain. Rounds run until nothing changes; each is written to
    the checkpoint folder, so a lost executor costs one round at most.
    """
    a, b = links.columns
    edges = materialise(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    mark = _signature(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        roots = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(roots, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialise(smaller.unionByName(roots.withColumnRenamed("m", "v")).distinct())
        after = _signature(edges)
        if after == mark:
            break
        mark = after
    tops = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(tops)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("v", "u"))).first())
