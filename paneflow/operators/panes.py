"""Count-triggered panes and other pane rules over recorded message logs.

A count pane fires after every ``n``-th element of a key.  In *accumulating*
mode it carries the total of all elements so far; in *discarding* mode only
the elements since the previous pane.  Elements of a key are taken in the
order of a unique column (the feed's message number), and an incomplete last
group fires nothing.

Ordering every element of a key in one task would not survive a key holding a
third of the feed.  The ordered operators therefore cut the order column into
blocks of ``block_size`` consecutive values: per-(key, block) totals are
prefix-summed over blocks (a small table), and elements are ranked only
inside their block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def count_panes(
    df: DataFrame, keys: Sequence[str], n: int, score: str = "score", chunk: int = DEFAULT_BLOCK
) -> DataFrame:
    """Accumulating count panes: after every ``n``-th element of a key, a row
    ``(keys, pane_index=k, score=n*k)``.  Only counts matter, so no ordering
    or sort is needed: count per key (partially aggregated before the
    shuffle), then emit one row per completed multiple of ``n``.  A key's
    panes are cut into ranges of ``chunk`` panes that are spread over tasks
    before they are expanded, so a key with a large share of the events does
    not expand all of its panes in one task."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.floor(F.count(F.lit(1)) / n).cast("bigint").alias("_panes"))
    ranges = counts.where(F.col("_panes") > 0).select(
        *keys, "_panes",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_panes") - 1) / chunk).cast("bigint"))).alias("_c"),
    ).repartition(*[F.col(k) for k in keys], F.col("_c"))
    lo = F.col("_c") * chunk + 1
    hi = F.least((F.col("_c") + 1) * chunk, F.col("_panes"))
    panes = ranges.select(*keys, F.explode(F.sequence(lo, hi)).alias("pane_index"))
    return panes.select(*keys, "pane_index", (F.col("pane_index") * n).cast("bigint").alias(score))


def rank_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column | str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Each element with its 1-based rank inside its key (ordered by the
    unique long column ``order``) and the running total of ``value`` up to
    and including it.  Columns: keys, ``order``, ``_v``, ``_rank``, ``_cum``.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    el = df.select(*keys, F.col(order), v.alias("_v")).withColumn(
        "_blk", F.floor(F.col(order) / F.lit(block_size))
    )
    w_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    w_local = Window.partitionBy(*keys, "_blk").orderBy(order)
    local = el.withColumn("_lr", F.row_number().over(w_local)).withColumn(
        "_lc", F.try_sum("_v").over(w_local.rowsBetween(Window.unboundedPreceding, 0))
    )
    # The last element of a block holds the block's totals, so both halves of the join read
    # the same shuffled elements.
    last = local.withColumn("_n", F.count("*").over(Window.partitionBy(*keys, "_blk"))).where("_lr = _n")
    offsets = last.select(
        *[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)],
        F.col("_blk").alias("_oblk"),
        F.coalesce(F.sum("_lr").over(w_blocks), F.lit(0)).alias("_oc"),
        F.coalesce(F.try_sum("_lc").over(w_blocks), F.lit(0)).alias("_os"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_ok{i}")) for i, k in enumerate(keys)]
    cond.append(F.col("_blk").eqNullSafe(F.col("_oblk")))
    return local.join(offsets, on=cond, how="inner").select(
        *keys,
        order,
        "_v",
        (F.col("_oc") + F.col("_lr")).alias("_rank"),
        (F.col("_os") + F.col("_lc")).alias("_cum"),
    )


def every_n_discarding(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column | str,
    n: int,
    total: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Discarding count panes: the total of each successive full group of
    ``n`` elements (1st-n-th, (n+1)-th-2n-th, ...) as ``pane_index`` 1, 2, ..."""
    ranked = rank_in_order(df, keys, order, value, block_size)
    grouped = ranked.groupBy(
        *keys, (F.floor((F.col("_rank") - 1) / n) + 1).cast("bigint").alias("pane_index")
    ).agg(F.try_sum("_v").alias(total), F.count(F.lit(1)).alias("_k"))
    return grouped.where(F.col("_k") == n).drop("_k")


def every_n_accumulating(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column | str,
    n: int,
    total: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Accumulating count panes: after every ``n``-th element, the total of
    all elements so far, as ``pane_index`` 1, 2, ..."""
    ranked = rank_in_order(df, keys, order, value, block_size)
    return ranked.where(F.col("_rank") % n == 0).select(
        *keys,
        (F.col("_rank") / n).cast("bigint").alias("pane_index"),
        F.col("_cum").alias(total),
    )
