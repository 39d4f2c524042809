"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneflow.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every linked id.

    ``links`` has columns ``a`` and ``b``; rows with a null and loops are ignored, and
    an empty table gives an empty result.  Every round hangs each id's neighbours on the
    smallest id known near it (first the larger neighbours, then all of them), so the
    number of rounds grows with the logarithm of the longest chain.  The links stay in
    Spark; only their count and a checksum reach the driver.
    """
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    edges = saved(edges.where("u < v").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).union(
                edges.select("u", "u").distinct()
            )
        seen = state
        around = edges.select("u", "v").union(edges.select("v", "u"))
        least = F.least("u", F.min("v").over(Window.partitionBy("u")))
        edges = around.withColumn("m", least).where("v > u").select(F.col("m").alias("u"), "v").distinct()
        least = F.min("u").over(Window.partitionBy("v"))
        edges = edges.withColumn("m", least)
        edges = edges.select(F.explode(F.array("u", "v")).alias("v"), F.col("m").alias("u"))
        edges = saved(edges.where("u < v").distinct())
