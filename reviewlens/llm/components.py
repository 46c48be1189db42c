"""Connected components of a link table, by alternating star contractions.

Each pass re-links every node to the smallest node it can see (first among
larger neighbours, then among smaller ones), which shortens all paths at once;
the number of passes grows with the logarithm of the graph's diameter.  Only
grouped minima and joins are used, so a node with very many links costs one
partial row per partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored


def _contract(links: DataFrame) -> DataFrame:
    """One pass over links (hi, lo) with hi > lo."""
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root"))
    large = (
        both.filter("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("root").alias("lo"))
    )
    large = large.distinct()
    smallest = large.groupBy("hi").agg(F.min("lo").alias("root"))
    small = large.join(smallest, "hi").filter("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return small.union(smallest).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``links`` has two integer columns ``a`` and ``b``; a component is named by
    its smallest node.  Links that are repeated, reversed, null or from a node
    to itself are allowed and change nothing.
    """
    links = stored(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct(),
        "links",
    )
    before = _digest(links)
    while before[0]:
        links = stored(_contract(links), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
