"""Connected components of a link table by alternating large-star and small-star steps.

Each step is a grouped minimum and a join, so a vertex with very many links
is summed before it is shuffled and its join side can be split.  Links are
never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a vertex to the smallest vertex around it."""
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a vertex and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of vertices.  Returns (vertex, component).

    ``component`` is the smallest vertex reachable.  Vertices without a link
    to another vertex are left out, as are links with a null end.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                   .distinct(), "links")
    state = None
    while True:
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        state = now
