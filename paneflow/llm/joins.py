"""Joins that stay even when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than this part of all rows, so there are fewer than 1000.
HOT = 0.001


def with_details(rows: DataFrame, details: DataFrame, *keys: str) -> DataFrame:
    """Inner join of ``rows`` with ``details``, which has one row per key.

    The details of hot keys are broadcast, as their number is bounded, so rows of a hot key
    stay where they are.  All others are shuffled.  Both tables are read several times and
    should be saved ones.  Rows with a null in a key have no details.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > HOT * rows.count())
    hot = details.join(F.broadcast(counts.drop("_rows")), list(keys))
    cold = rows.join(F.broadcast(counts.drop("_rows")), list(keys), "left_anti").join(details, list(keys))
    return rows.join(F.broadcast(hot), list(keys)).unionByName(cold)
