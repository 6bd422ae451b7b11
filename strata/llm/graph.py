"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or not larger) neighbours at the least node around it.

    ``edges`` holds (a, b) with a > b.  The least neighbour is a partially aggregated minimum;
    joining it back keeps a node with very many neighbours splittable.
    """
    arcs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        arcs = arcs.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = arcs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = arcs.join(least, "u")
    if large:
        pointed = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        pointed = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return pointed.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list with the least node reachable from it.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and nulls do not
    matter.  Returns ``node, component`` for nodes other than the least of their component;
    nodes not listed are their own component.  The graph stays distributed: each step is a
    grouped minimum, a join and a distinct, and is checkpointed in the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    left, right = edges.columns
    state = (
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") > F.col("b")))
        .distinct()
        .checkpoint()
    )
    # The sum of hashes changes whenever the set of edges does.
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    before = state.agg(digest, F.count("*")).first()
    while True:
        state = _star(_star(state, large=True), large=False).checkpoint()
        after = state.agg(digest, F.count("*")).first()
        if after == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
