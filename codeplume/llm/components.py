"""Connected components of a graph of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeplume.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` of every node in ``links`` (columns ``a, b bigint``); ``root`` is its component's smallest node.

    Each round hangs every node's larger neighbours under its smallest one,
    then does the same for its smaller neighbours, which halves long paths.
    The edges left at the end are those from nodes to their roots.  A node with
    very many links is one row per link, never one group.
    """
    edges = written(links.selectExpr("least(a, b) as a", "greatest(a, b) as b").where("a < b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.selectExpr("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg({"v": "min"}).toDF("w", "m").selectExpr("w", "least(w, m) as m")
        large = both.where("v > u").join(least, both.u == least.w).selectExpr("m as a", "v as b").distinct()
        least = large.groupBy("b").agg({"a": "min"}).toDF("w", "m")
        small = large.join(least, large.b == least.w).selectExpr("m as r", "a", "b")
        small = small.selectExpr("inline(array(struct(r as a, a as b), struct(r as a, b as b)))").where("a < b").distinct()
        edges = written(small, "links")
        now = edges.selectExpr("count(*)", "coalesce(sum(cast(xxhash64(a, b) as decimal(38, 0))), 0)").first()
        if now == before:
            break
        before = now
    roots = edges.selectExpr("b as node", "a as root")
    return roots.union(edges.selectExpr("a", "a").distinct())
