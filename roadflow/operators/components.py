"""Connected components of a table of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import reliable_checkpoint

# Links that one task handles well.  Every task of a step leaves files on disk, however few its
# rows, and a step shuffles the links several times.
LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the least node it is linked to, itself included.

    Returns node and component.  Each step only aggregates and joins rows of one link;
    a node's neighbours are never gathered.  The steps end when the links stop changing,
    after about the logarithm of the longest chain.
    """
    links = reliable_checkpoint(_downwards(links))
    tasks = links.count() // LINKS_PER_TASK + 1  # a step never adds links
    links = links.coalesce(tasks)
    state = None
    while True:
        links = reliable_checkpoint(_star(_star(links, tasks, large=True), tasks, large=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _downwards(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(links: DataFrame, tasks: int, large: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to its least neighbour."""
    if large:
        sides = links.union(links.select("b", "a"))
        least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        out = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        out = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return out.where("a != b").coalesce(tasks).distinct().coalesce(tasks)
