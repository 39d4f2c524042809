"""Batch sinks: report lines, routed folders, clean/quarantine splits.

Writers are distributed (each task writes its own part files); nothing is
collected to the driver.  Paths are folders; ``mode`` follows Spark's save
modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_line(df: DataFrame):
    """One JSON object per row, nested lists included; field order kept."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def write_report_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per result row."""
    df.select(report_line(df).alias("value")).write.mode(mode).text(path)


def write_routes(df: DataFrame, path: str, route: str = "route", value: str = "name", mode: str = "errorifexists") -> None:
    """Write each route's values as text files in its own folder
    (``path/route=<name>/``)."""
    df.select(F.col(route), F.col(value).alias("value")).write.mode(mode).partitionBy(route).text(path)


def write_clean_and_quarantine(
    df: DataFrame, reason: str, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> None:
    """Rows without a reject reason go to the clean table, the others (with
    their reason) to the quarantine table.  The input is read once per
    output; persist it first when it is expensive to recompute."""
    df.where(F.col(reason).isNull()).drop(reason).write.mode(mode).parquet(clean_path)
    df.where(F.col(reason).isNotNull()).write.mode(mode).parquet(quarantine_path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def as_messages(df: DataFrame, text=None) -> DataFrame:
    """One message per row: ``value`` is the UTF-8 bytes of ``text`` (a
    Column), or of the row's report line when no text is given."""
    t = text if text is not None else report_line(df)
    return df.select(F.encode(t, "UTF-8").alias("value"))


def write_messages(df: DataFrame, target: str | None, fmt: str = "parquet", options: dict | None = None,
                   mode: str = "append") -> None:
    """Publish a ``value`` column to a message sink.  ``fmt`` and
    ``options`` select the connector (``kafka`` with its servers and topic
    options, or a file format with ``target`` as folder)."""
    w = df.select("value").write.format(fmt).mode(mode).options(**(options or {}))
    if target is None:
        w.save()
    else:
        w.save(target)
