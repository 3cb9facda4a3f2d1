"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: whole numbers) to node and component, the smallest
    node of its component. Nodes without an edge to another don't appear.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the
    smallest. What is left are stars around the smallest nodes. Minima are
    aggregated before rows are joined to them, so a node with very many
    neighbours is never gathered.
    """
    now = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while (state := fingerprint(now)) != seen and state[0]:
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        raised = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        lowered = raised.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        now = materialize(lowered.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "edges")
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))


def fingerprint(edges: DataFrame) -> tuple[int, int]:
    """The number of edges and a sum over them that tells different sets apart."""
    n, total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return n, int(total or 0)
