"""Text-file sources: lines, delimited records and lookup lists.

Delimited files are split on every separator with no quoting, and fields are
named by a declared schema, never by the header (which is only skipped).
Files may use CRLF line ends and a byte-order mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paneflow.functions.text import rstrip_ws

BOM = "﻿"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the files matching ``path``; a line's
    CR of a CRLF end is kept, as in the file."""
    return spark.read.text(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    skip_header: bool = False,
) -> DataFrame:
    """Records of a delimited text file, typed by ``schema``.

    Every separator splits (no quoting); trailing CR/LF and a leading BOM are
    removed; fields are cast to the schema's types with ``try_cast``, so an
    unparsable field is null rather than a failed job.  With
    ``skip_header`` the first line of each file is dropped.
    """
    lines = spark.read.text(path)
    if skip_header:
        # Headers are the first line of each file; Spark's CSV reader drops
        # exactly those, and with quoting, escaping and null markers switched
        # off it returns each line untouched in one column.
        lines = (
            spark.read.option("header", True).option("sep", "\u0001").option("quote", "")
            .option("escape", "").option("nullValue", "\u0002").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema("value string").csv(path)
        )
    text = F.regexp_replace(rstrip_ws(F.col("value")), "^" + BOM, "")
    parts = F.split(text, _regex_literal(sep), -1)
    cols = [
        F.get(parts, i).try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType)
        else F.get(parts, i).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return lines.where(text != "").select(*cols)


def read_lookup(spark: SparkSession, path: str, column: str = "key") -> DataFrame:
    """Lookup keys, one per line, with trailing white space (CR included)
    removed and blank lines skipped.  Stays a DataFrame so it can drive a
    broadcast or shuffled anti join."""
    keys = spark.read.text(path).select(
        F.regexp_replace(rstrip_ws("value"), "^" + BOM, "").alias(column)
    )
    return keys.where(F.col(column) != "")


def _regex_literal(sep: str) -> str:
    import re

    return re.escape(sep)
