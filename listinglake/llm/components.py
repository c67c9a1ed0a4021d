"""Connected components of a link table, without collecting links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a`` and ``b``).

    The component is the smallest node reachable.  Each pass points every node
    at the smallest of its neighbours and itself, follows that pointer once
    more, and replaces nodes by what they point at, which at least halves the
    nodes that still have links.  A node with very many links costs one row
    per task, since minima are taken before the shuffle.  All tables here grow
    with the links and are small as files, so none is broadcast.
    """
    edge = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    left = stored(links.where("a <> b").select(*edge("a", "b")).distinct(), "links")
    result = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("m"))
        near = stored(near.select(F.col("a").alias("node"), F.least("a", "m").alias("up")), "near")
        further = near.select(F.col("node").alias("up"), F.col("up").alias("top"))
        hop = stored(near.join(further.hint("merge"), "up").select("node", F.col("top").alias("component")), "hop")
        if result is None:
            result = hop
        else:
            step = hop.select(F.col("node").alias("component"), F.col("component").alias("_next"))
            result = result.join(step.hint("merge"), "component", "left").select(
                "node", F.coalesce("_next", "component").alias("component")
            )
        ends = [hop.select(F.col("node").alias(x), F.col("component").alias(f"_{x}")) for x in "ab"]
        moved = left.join(ends[0].hint("merge"), "a").join(ends[1].hint("merge"), "b").where("_a <> _b")
        left = stored(moved.select(*edge("_a", "_b")).distinct(), "links")
    if result is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stored(result, "components")
