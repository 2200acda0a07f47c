"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every node of ``links(a, b)``; the label is the smallest node reachable.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each links nodes to their
    smallest neighbour until every component is a star. Links stay in tables, a step moves no
    more rows than there are links, and each step is cut off by a checkpoint in the shared folder.
    """
    work_root(links.sparkSession)
    links = _ordered(links).checkpoint()
    state = _state(links)
    while state[0]:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _ordered(moved.union(smallest.select("a", F.col("m").alias("b")))).checkpoint()
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots.select("node", F.col("node").alias("label")))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
