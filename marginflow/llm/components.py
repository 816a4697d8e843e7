"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marginflow.llm.text import stored


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    Alternates two rewrites of the links that keep the components: every larger neighbour of a
    node is linked to the smallest one, then every smaller neighbour likewise. The links shrink
    to stars around the smallest nodes within a few rounds. Each round is written to the shared
    folder. Self-links keep a lone node; links with a NULL end are ignored.
    """
    ends = stored(
        links.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
    )
    nodes, edges = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct(), ends.where("a > b")
    for _ in range(max_rounds):
        if _only_stars(edges):
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        larger = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("u")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct())
    else:
        raise RuntimeError(f"the components did not settle in {max_rounds} rounds")
    return nodes.join(edges, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("component"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has at most one smaller neighbour, which has none itself."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").isEmpty()
