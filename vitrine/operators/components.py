"""Connected components of a graph given as a table of links, for graphs of any depth.

Two steps alternate until nothing changes. In the first, every node hands its smallest
neighbour to its larger neighbours; in the second, to its smaller ones. Each step keeps the
components as they are, never adds links, and roughly squares how far a label travels, so a
chain of a thousand links settles in about ten turns. Both steps are a grouped minimum and an
equi-join: a node with very many neighbours costs one row per task in the first and is split
by adaptive execution in the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpointed


def _fingerprint(links: DataFrame) -> tuple:
    """A count and an order-free hash of the links, to see whether a turn changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first())


def _hand_up(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it, itself included."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("_least"))
    return (both.join(least, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "_least").alias("root")).distinct())


def _hand_down(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("node").agg(F.min("root").alias("_least"))
    others = (links.join(least, "node").where(F.col("root") > F.col("_least"))
              .select(F.col("root").alias("node"), F.col("_least").alias("root")))
    return least.select("node", F.col("_least").alias("root")).union(others).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that has a link to another: ``root`` is the smallest node of
    its component, roots included. Links in any direction, repeated ones, links of a node to
    itself and links with a null end are all accepted; the last two connect nothing.
    """
    a, b = F.col(left), F.col(right)
    links = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                         .distinct())
    seen = _fingerprint(links)
    while seen[0]:
        links = checkpointed(_hand_down(_hand_up(links)))
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("root").alias("node"), "root").distinct()
    return links.union(roots)
