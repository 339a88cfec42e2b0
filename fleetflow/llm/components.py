"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetflow.llm.shared_folder import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (``a``, ``b``) reaches, as (``node``, ``component``).

    Nodes hang themselves under the smallest neighbour, first with their larger
    and then with their smaller neighbours, until nothing changes; the number of
    rounds grows with the logarithm of a component's width.  Nodes without an edge
    to another node are not listed.
    """
    pairs = cut_lineage(edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("low < high").distinct())
    state = None
    while state != (state := _state(pairs)):
        both = pairs.select(F.col("low").alias("u"), F.col("high").alias("v")).unionAll(pairs.select("high", "low"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("m").alias("low"), F.col("v").alias("high")).where("low < high").distinct()
        least = larger.groupBy(F.col("high").alias("u")).agg(F.min("low").alias("m"))
        smaller = larger.join(least, F.col("high") == F.col("u")).select(F.col("m").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        pairs = cut_lineage(smaller.where("low < high").distinct())
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(pairs.select("low", "low").distinct())


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())
