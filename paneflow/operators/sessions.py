"""Gap sessions over event time, safe for hot keys.

A session of a key is a maximal run of its events, ordered by time, in which
consecutive events are less than ``gap`` apart; an event ``gap`` or more after
the previous one opens a new session.

A plain window function would sort every event of a key in one task, which
fails when one key holds a large share of the data.  Instead the timeline of
each key is cut into fixed time blocks:

1. events of a key at the same time are summed up before the shuffle, and what is
   left is sessionised inside each (key, block) -- a bounded sort;
2. the local sessions are aggregated (mergeable measures only);
3. the first local session of every block -- one row per block -- is
   ordered per key (blocks, not events) to decide whether it continues the
   previous block's last session and, if so, which session start it
   inherits;
4. local sessions are re-keyed by their global start and merged.

Both halves of step 3 read the same shuffled events, so Spark reuses that
exchange instead of recomputing it.

The result is exact for any block size; the block size only bounds the work
of one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000

_MERGE = {
    "sum": F.try_sum,
    "min": F.min,
    "max": F.max,
    "count": F.sum,  # of counts
}


def _split_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: float,
    measures: Mapping[str, tuple[str, Column | str]],
    block_seconds: int,
) -> tuple[DataFrame, DataFrame]:
    """Local sessions, as (first local session of each block with its global
    start, every other local session), each row carrying its last event
    time and partial measures."""
    measures = dict(measures or {})
    keys = list(keys)
    gap_us = int(round(gap_seconds * MICROS))
    block_us = int(block_seconds) * MICROS
    if block_us <= 0 or gap_us <= 0:
        raise ValueError("gap and block must be positive")

    sums = [
        (F.count("*") if kind == "count" else _MERGE[kind](col)).alias(f"_m_{name}")
        for name, (kind, col) in measures.items()
    ]
    ev = df.where(F.col(ts).isNotNull()).groupBy(*keys, F.unix_micros(F.col(ts)).alias("_t"))
    ev = ev.agg(*sums) if sums else ev.agg(F.count("*")).select(*keys, "_t")
    ev = ev.withColumn("_blk", F.floor(F.col("_t") / F.lit(block_us)))

    # 1. Sessions inside each (key, block): a bounded sort per block.  The
    # facts about the whole block come from window aggregates over the same
    # partition, so they need no second pass over the events.
    w_local = Window.partitionBy(*keys, "_blk").orderBy("_t")
    w_block = Window.partitionBy(*keys, "_blk")
    prev = F.lag("_t").over(w_local)
    opens = F.when(prev.isNull() | (F.col("_t") - prev >= gap_us), 1).otherwise(0)
    ev = ev.withColumn("_open", opens).withColumn(
        "_lid", F.sum("_open").over(w_local.rowsBetween(Window.unboundedPreceding, 0))
    )
    ev = ev.select(
        "*",
        F.sum("_open").over(w_block).alias("_n"),
        F.min("_t").over(w_block).alias("_bmin"),
        F.max("_t").over(w_block).alias("_bmax"),
        F.max(F.when(F.col("_open") == 1, F.col("_t"))).over(w_block).alias("_blast"),
    )

    # 2. Local sessions with partial measures (same partitioning: no shuffle).
    partial = [F.min("_t").alias("_ls"), F.max("_t").alias("_le")]
    for name, (kind, _) in measures.items():
        partial.append(_MERGE[kind](f"_m_{name}").alias(f"_p_{name}"))
    local = ev.groupBy(*keys, "_blk", "_lid", "_n", "_bmin", "_bmax", "_blast").agg(*partial)
    carried = [*keys, "_le", *[f"_p_{name}" for name in measures]]

    # 3. Only the first local session of a block can continue the previous
    # block's last session.  One row per block is ordered per key (a table
    # the size of the number of blocks) to find the start it inherits.
    w_blk = Window.partitionBy(*keys).orderBy("_blk")
    firsts = (
        local.where(F.col("_lid") == 1)
        .withColumn("_cont", F.coalesce(F.col("_bmin") - F.lag("_bmax").over(w_blk) < gap_us, F.lit(False)))
        .withColumn("_definite", F.when((F.col("_n") > 1) | ~F.col("_cont"), F.col("_blast")))
        .withColumn(
            "_inherit",
            F.last("_definite", ignorenulls=True).over(w_blk.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(
            F.when(F.col("_cont"), F.col("_inherit")).otherwise(F.col("_ls")).alias("_start"),
            (~F.col("_cont")).alias("_new"),
            *carried,
        )
    )
    rest = local.where(F.col("_lid") > 1).select(F.col("_ls").alias("_start"), F.lit(True).alias("_new"), *carried)
    return firsts, rest


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: float,
    measures: Mapping[str, tuple[str, Column | str]] | None = None,
    block_seconds: int = 3600,
) -> DataFrame:
    """Sessions per key.

    ``measures`` maps an output name to ``(kind, column)`` with kind ``sum``,
    ``min``, ``max`` or ``count`` (``count`` ignores the column).  Returns
    ``keys``, ``session_start`` and ``session_last`` (timestamps of the first
    and last event) and the measures.  Events with a null key part are
    sessionised like any other value; events with a null time are dropped.
    """
    measures = dict(measures or {})
    keys = list(keys)
    firsts, rest = _split_sessions(df, keys, ts, gap_seconds, measures, block_seconds)

    # 4. Merge local sessions by their global start.
    joined = firsts.unionByName(rest).drop("_new")
    final = [F.max("_le").alias("_last")]
    for name, (kind, _) in measures.items():
        final.append(_MERGE[kind](f"_p_{name}").alias(name))
    out = joined.groupBy(*keys, "_start").agg(*final)
    return out.select(
        *keys,
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_last").alias("session_last"),
        *measures.keys(),
    )


def count_gap_sessions(
    df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float, block_seconds: int = 3600
) -> DataFrame:
    """Number of gap sessions per key (``sessions``), without building the
    sessions: every local session starts a session except a block's first
    one when it continues the previous block, so the count is one partially
    aggregated sum."""
    keys = list(keys)
    firsts, rest = _split_sessions(df, keys, ts, gap_seconds, {}, block_seconds)
    starts = firsts.unionByName(rest).where(F.col("_new"))
    return starts.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"))
