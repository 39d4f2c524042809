"""Land all feeds of a message broker in typed tables.

One query reads the records and parses each once.  Every micro-batch is kept while its
outputs are written, each to a folder of the batch's own, so a batch that is repeated after a
failure writes them anew and no row is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paneflow.functions.feeds import GAME_FIELDS, LOCATION_UPDATE, STORE_FIELDS, with_device_fields, with_game_fields, with_store_fields
from paneflow.functions.text import strip_ws
from paneflow.sources.tables import with_envelope
from paneflow.streaming.jobs import write_parsed

LOADED, REJECTED, IGNORED = "loaded", "rejected", "ignored"


def _line_status(row: Column) -> Column:
    return F.when(row["valid"], LOADED).otherwise(REJECTED)


def _device_status(row: Column) -> Column:
    update = F.coalesce(row["event_type"] == LOCATION_UPDATE, F.lit(False))
    unusable = ~row["json_ok"] | (update & (row["locationid"].isNull() | row["mac"].isNull()))
    return F.when(unusable, REJECTED).when(update, LOADED).otherwise(IGNORED)


def _sale(row: Column) -> list[Column]:
    texts = [strip_ws(row[c]).alias(c) for c in STORE_FIELDS[:4]]
    return [*texts, *[row[c].alias(c) for c in (*STORE_FIELDS[4:7], "event_ts")]]


def _battle(row: Column) -> list[Column]:
    return [row[c].alias(c) for c in (*GAME_FIELDS[:-1], "event_ts")]


def _location(row: Column) -> list[Column]:
    mac = F.replace(row["mac"], F.lit(":"), F.lit("_")).alias("macaddress")
    return [row["locationid"].alias("locationid"), mac, *[row[c].alias(c) for c in ("recordtimestamp", "lastseen", "xpos", "ypos", "confidence")]]


#: For each topic: its parser, the status of a parsed record and the columns of its table.
FEEDS: dict[str, tuple[Callable, Callable, Callable]] = {
    "store_messages": (with_store_fields, _line_status, _sale),
    "game_messages": (with_game_fields, _line_status, _battle),
    "device_messages": (with_device_fields, _device_status, _location),
}


def classified(records: DataFrame) -> DataFrame:
    """Every record with its ``status``, its time ``sent_ts`` and, in a column named like its topic, its fields."""
    rows = with_envelope(records)
    partition = F.col("partition") if "partition" in rows.columns else F.lit(0)
    rows = rows.select(
        "topic", partition.alias("partition"), "seq", "arrival_ts", F.coalesce("publish_ts", "arrival_ts").alias("sent_ts"),
        F.col("value").alias("payload"),
    )
    status = F.lit(None).cast("string")
    for topic, (parse, status_of, _) in FEEDS.items():
        before = rows.columns
        # Other topics' records have no value here, so nothing is parsed twice.
        rows = parse(rows.withColumn("value", F.when(F.col("topic") == topic, F.col("payload"))))
        fields = F.struct(*[c for c in rows.columns if c not in (*before, "value")])
        rows = rows.select(*before, F.when(F.col("topic") == topic, fields).alias(topic))
        status = F.when(F.col("topic") == topic, status_of(F.col(topic))).otherwise(status)
    return rows.withColumn("status", F.coalesce(status, F.lit(REJECTED)))


def land(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of a broker's records to tables under ``root``.

    Each topic's loaded records go to a table of its name, ``quarantine`` gets the rejected
    ones with their bytes, and ``ledger`` a row for every record.  Records of unknown topics
    are rejected.
    """

    def outputs(rows: DataFrame) -> dict[str, DataFrame]:
        place = ["topic", "partition", "seq"]
        tables = {
            "ledger": rows.select(*place, F.col("sent_ts").alias("event_ts"), "status"),
            "quarantine": rows.where(F.col("status") == REJECTED).select(*place, F.col("payload").alias("raw")),
        }
        for topic, (_, _, columns) in FEEDS.items():
            loaded = rows.where((F.col("topic") == topic) & (F.col("status") == LOADED))
            tables[topic] = loaded.select("partition", "seq", *columns(F.col(topic)), "arrival_ts")
        return {f"{root}/{name}": table for name, table in tables.items()}

    return write_parsed(records, classified, outputs, checkpoint, trigger)


def landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """What :func:`land` has written to one of its tables."""
    return spark.read.parquet(f"{root}/{table}").drop("batch_id")
