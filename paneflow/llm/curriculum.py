"""Mix text sources to target shares over a training run whose mixture changes with time.

Every source has a weight schedule over training time 0 to 1: straight lines between
knots.  The area under a source's schedule is its share of the budget; the inverse of its
running area says at what time each of its words is due.  Documents of a source follow in
a fixed shuffled order, several times over if the target exceeds the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneflow.sources.tables import read_table

#: Each source's shuffled order is summed up in this many ranges, then within each.
RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"
#: Weights given to the sources in turn, and how each changes over the run: knots of time
#: and factor.  Every factor averages 1.  Heavy sources fade out while light ones come in.
WEIGHTS = (5.0, 2.0, 1.0)
TRENDS = (((0.0, 1.5), (1.0, 0.5)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 0.5), (1.0, 1.5)))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def schedules_in_turn(
    sources: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    trends: Sequence[Sequence[tuple[float, float]]] = TRENDS,
) -> DataFrame:
    """``source`` and ``knots`` (time, weight): the sources by code point, null last, take
    the weights and trends in turn."""
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    knots = F.array(*[
        F.array(*[F.struct(F.lit(t).alias("time"), F.lit(w * f).alias("weight")) for t, f in trend])
        for w, trend in zip(weights, trends, strict=True)
    ])
    return sources.select("source").distinct().select("source", F.get(knots, place).alias("knots"))


def _segments(knots: Column) -> Column:
    """Lines between knots, each with the area before it."""
    lines = F.transform(
        F.sequence(F.lit(0), F.size(knots) - 2),
        lambda i: F.struct(
            F.get(knots, i)["time"].alias("time"),
            F.get(knots, i)["weight"].alias("weight"),
            ((F.get(knots, i + 1)["weight"] - F.get(knots, i)["weight"])
             / (F.get(knots, i + 1)["time"] - F.get(knots, i)["time"])).alias("slope"),
            ((F.get(knots, i + 1)["weight"] + F.get(knots, i)["weight"]) / 2
             * (F.get(knots, i + 1)["time"] - F.get(knots, i)["time"])).alias("area"),
        ),
    )
    before = lambda i: F.aggregate(F.slice(lines, 1, i), F.lit(0.0), lambda total, x: total + x["area"])
    return F.transform(lines, lambda x, i: x.withField("before", before(i)))


def _due(segments: Column, area: Column) -> Column:
    """The time at which the running area under the schedule reaches ``area``."""
    line = F.element_at(F.filter(segments, lambda x: (x["before"] <= area) | (x["before"] == 0)), -1)
    rest = F.greatest(area - line["before"], F.lit(0.0))
    root = F.sqrt(F.greatest(line["weight"] * line["weight"] + 2 * line["slope"] * rest, F.lit(0.0)))
    return line["time"] + F.coalesce(F.try_divide(2 * rest, line["weight"] + root), F.lit(0.0))


def targets(sizes: DataFrame, schedules: DataFrame, share: float = 1.0, repeats: int = 3) -> DataFrame:
    """``target`` words of every source: ``share`` of all words, dealt by the areas under
    the schedules.  No source gets more than ``repeats`` times its ``source_size``; what
    exceeds that goes to the others by their areas."""
    area = F.aggregate("segments", F.lit(0.0), lambda total, x: total + x["area"])
    plan = sizes.join(schedules, sizes["source"].eqNullSafe(schedules["source"])).drop(schedules["source"])
    plan = plan.withColumn("segments", _segments(F.col("knots"))).withColumn("area", area).drop("knots")
    # Sources reach their limit in the order of limit over area.  The level at which the
    # budget is used up is that of the first source below its limit, the highest of those.
    limit = F.col("source_size") * F.lit(float(repeats))
    reach = F.coalesce(F.try_divide(limit, F.col("area")), F.lit(float("inf")))
    plan = plan.withColumns({"limit": limit, "reach": reach})
    everything = Window.partitionBy()
    ordered = Window.orderBy("reach", F.asc_nulls_last("source"))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(share)
    level = F.try_divide(budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0)), F.sum("area").over(onward))
    plan = plan.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(final * F.col("area"), F.col("limit")))
    return plan.select("source", "source_size", "segments", "area", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    schedules: DataFrame | None = None,
    source: str = "source",
    key: str = "doc_id",
    share: float = 1.0,
    repeats: int = 3,
) -> DataFrame:
    """Assign training positions to all documents.

    Returns a row per document: ``document`` (the whole input row, so any column names are
    safe), ``size``, ``source_size``, ``target`` (of its source) and ``copies``, an array
    of (``position`` from 0 to 1, ``words``) with one entry per time the document is read.
    The array is empty for a document that the mix leaves out.  The copy at the end of the
    target counts only the words up to there, so sources meet their targets to the word.
    The order depends on the keys alone.  Null sources form a source of their own, a null
    size counts as 0, a document without words is never taken, and an empty table gives an
    empty result.
    """
    order = F.xxhash64(F.col(key))
    docs = docs.select(
        F.struct("*").alias("document"),
        F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        order.alias("order"),
        F.pmod(order, F.lit(RANGES)).alias("range"),
    )
    ranges = docs.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    plan = targets(sizes, schedules if schedules is not None else schedules_in_turn(sizes), share, repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ranges = ranges.join(plan, ranges["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    ranges = ranges.withColumnsRenamed({"source": "of_source", "range": "of_range"})

    inside = Window.partitionBy("source", "range").orderBy("order", "size")
    docs = docs.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    docs = docs.join(ranges, docs["source"].eqNullSafe(ranges["of_source"]) & (docs["range"] == ranges["of_range"]))
    start = F.col("range_start") + F.col("end") - F.col("size")
    aim = F.round("target").cast("long")

    def copy(time: Column) -> Column:
        first = start + time * F.col("source_size")
        words = F.least(F.col("size"), aim - first)
        area = F.coalesce(F.try_divide(first * F.col("area"), F.col("target")), F.lit(0.0))
        return F.struct(_due(F.col("segments"), area).alias("position"), words.alias("words"))

    copies = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy)
    copies = F.filter(copies, lambda x: x["words"] > 0)
    return docs.select("document", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mixture takes of every document, in the order of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    mixed = mix_sources(docs, F.col("size")).select(
        "document.doc_id", "size", "source_size", "target", taken.alias("taken"),
        F.get("copies", F.lit(0))["position"].alias("first_position"),
    )
    return mixed.orderBy(F.asc_nulls_last("first_position"), "doc_id")
