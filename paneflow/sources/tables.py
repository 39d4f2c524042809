"""Parquet table access.

Each raw input is one Parquet dataset named after the table inside a folder.
Readers only declare what to read; Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.functions.dates import is_time
from paneflow.session import use_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``base_dir``."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name``: every Parquet file matching the
    table's name in ``base_dir`` (a file or a folder of part files) is a unit
    of the stream.  The schema is taken from the batch table so the stream
    needs no inference."""
    use_utc(spark)
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_local_file(path):
        # A single-file table: stream the folder, restricted to that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def read_message_stream(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """Streaming read of a feed through any connector, such as ``kafka``."""
    use_utc(spark)
    if fmt == "kafka":
        options = {"includeHeaders": "true", **options}
    return with_envelope(spark.readStream.format(fmt).options(**options).load())


def with_envelope(records: DataFrame, time_header: str = "publish_ts") -> DataFrame:
    """A broker's records with the columns that every feed has.

    ``seq`` is the record's offset (unique within its partition), ``arrival_ts`` its timestamp and
    ``publish_ts`` the header ``time_header``, as text of a timestamp or milliseconds since 1970;
    null without it or if it is neither.  What else the connector gives is kept, and rows that have a ``seq``
    already stay as they are.
    """
    if "seq" in records.columns:
        return records
    columns = {"offset": "seq", "timestamp": "arrival_ts"}
    sent = F.lit(None).cast("timestamp")
    if "headers" in records.columns:
        text = F.get(F.filter("headers", lambda h: h["key"] == time_header), F.lit(0))["value"].cast("string")
        number = text.try_cast("long")
        sent = F.coalesce(F.timestamp_millis(F.when(is_time(number), number)), text.try_cast("timestamp"))
    return records.withColumn("publish_ts", sent).withColumnsRenamed(columns)


def _is_local_file(path: str) -> bool:
    import os

    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)
