"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component``, the smallest id that links lead to, for every id in ``links``.

    In each round every node passes its smallest neighbour on to its other neighbours,
    first to the larger and then to the smaller ones, so long chains halve and end as stars
    around the smallest id.  Null ends are ignored.  Each round is checkpointed, and none has
    more rows than ``links``, which are read several times and best stored before.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        f"{a} is not null and {b} is not null and u != v")
    state = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        # The smallest neighbour itself becomes the link of ``u``.
        edges = large.join(lowest, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
    ends = F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), "v")))
    return edges.select(ends).toDF("id", "component").distinct()
