"""Keyed grouping, co-grouping and lookup-list operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exclude_listed(df: DataFrame, listed: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is not in ``listed``.  Repeats in the
    list are harmless; nulls in the list exclude nothing.  Spark broadcasts the
    list if its measured size allows."""
    keys = listed.select(on).where(F.col(on).isNotNull()).distinct()
    return df.join(keys, on=on, how="left_anti")


def sorted_list(fields: Sequence[str]) -> Column:
    """All values of a group as one array of structs, repeats kept, sorted
    ascending field by field with nulls first."""
    return F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields])))


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_name: str,
    left_fields: Sequence[str],
    right_name: str,
    right_fields: Sequence[str],
) -> DataFrame:
    """Full outer co-group: one row per key found on either side, with the
    key's rows from each side as a sorted array (``[]`` for a side without
    rows).  Each side is aggregated before the join, so keys never form a
    cross product."""
    lg = left.groupBy(key).agg(sorted_list(left_fields).alias(left_name))
    rg = right.groupBy(key).agg(sorted_list(right_fields).alias(right_name))
    joined = lg.join(rg, on=key, how="full")

    def empty_like(name: str, side: DataFrame) -> Column:
        return F.coalesce(F.col(name), F.array().cast(side.schema[name].dataType)).alias(name)

    return joined.select(key, empty_like(left_name, lg), empty_like(right_name, rg))


def duplicate_rows(df: DataFrame, columns: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Distinct rows (over ``columns``, null equal to null) occurring more
    than once, with their number of occurrences."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
