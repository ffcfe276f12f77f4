"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import shared_dir


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    Nodes are numbers. Each round hangs all larger neighbours of a node, then
    the node itself, on the smallest one around, until nothing moves; the number
    of rounds grows with the logarithm of the longest chain. Links with a null
    end, and of a node to itself, are ignored.
    """
    shared_dir(links.sparkSession)
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links = links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    state = None
    while True:
        count = links.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if count == state:
            roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
        state = count
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        links = small.where("u != v").distinct().checkpoint()
