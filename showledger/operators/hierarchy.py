"""Traversal of parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.scratch import materialize


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of (member, parent) edges as (member, ancestor, steps), using shortest paths.

    Each member must have at most one parent. Cycles are allowed, but no member is listed as its own ancestor. Each
    iteration doubles the depth by extending from every member's farthest known ancestor (pointer jumping), so a chain
    of length n takes about log2(n) iterations.
    """
    closure = materialize(
        edges.filter("member != parent").selectExpr(
            "member", "parent as ancestor", "1 as steps"
        )
    )
    depth = 1
    while not (frontier := closure.filter(f"steps = {depth}")).isEmpty():
        extended_paths = (
            frontier.selectExpr("member as origin", "ancestor as member")
            .join(closure, "member")
            .filter("origin != ancestor")
            .selectExpr("origin as member", "ancestor", f"steps + {depth} as steps")
        )
        closure = materialize(
            closure.unionByName(extended_paths)
            .groupBy("member", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
    return closure
