"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of the component's nodes) for every node in ``links``.

    ``links`` has two columns of type long. In each round every node joins its smallest neighbour
    in a hashed order, and the links are redrawn between the groups. At least the local minima's
    neighbours disappear, so the rounds grow with the logarithm of the longest chain. Group tables
    are written before they are joined: small ones are then broadcast, and adaptive execution can
    split the links of a node that holds many.
    """
    left, right = links.columns
    node = lambda name: F.xxhash64(F.col(name))  # a bijection of longs, so hashes stand for nodes
    named = materialize(
        links.select(F.explode(F.array(left, right)).alias("node")).distinct().withColumn("hash", node("node")), "components"
    )
    edges = materialize(links.select(node(left).alias("a"), node(right).alias("b")).where("a <> b").distinct(), "components")
    found = named.withColumn("root", F.col("hash"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = materialize(both.groupBy(F.col("a").alias("child")).agg(F.min(F.least("a", "b")).alias("parent")), "components")
        found = found.join(parents, found["root"] == parents["child"], "left").select(
            "node", "hash", F.coalesce("parent", "root").alias("root")
        )
        first = parents.toDF("a", "new_a")
        second = parents.toDF("b", "new_b")
        redrawn = edges.join(first, "a").join(second, "b").where("new_a <> new_b")
        edges = materialize(redrawn.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "components")
    roots = named.toDF("component", "root")
    return found.join(roots, "root").select("node", "component")
