"""Jobs over all three message feeds and the plain streaming copies.

The streaming jobs run to completion over what is available (trigger
``availableNow``) into a fresh folder of the shared checkpoint area and
return what their sink holds, so their result can be inspected like any
batch result.  Long-running deployments call the runners in
:mod:`paneflow.streaming.jobs` with their own paths and triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.operators.payloads import repeated_payloads
from paneflow.plans import game
from paneflow.session import new_run_dir
from paneflow.sources.tables import read_table, read_table_stream
from paneflow.streaming import jobs, publishers

FEEDS = ("store_messages", "game_messages", "device_messages")


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads delivered more than once on each message feed, with copies and first message number."""
    parts = [
        repeated_payloads(read_table(spark, base_dir, feed)).select(F.lit(feed).alias("stream"), "*")
        for feed in FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stream", "value", "copies", "first_seq")


def stream_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relay the game feed to a message folder and return what it holds."""
    run = new_run_dir(spark, "stream_relay")
    q = jobs.relay(read_table_stream(spark, base_dir, "game_messages"), f"{run}/out", f"{run}/checkpoint")
    jobs.wait(q)
    return spark.read.parquet(f"{run}/out")


def game_score_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the running battle counts of players and teams to two outputs and return their messages."""
    run = new_run_dir(spark, "game_score_messages")
    outputs = publishers.game_scores(read_table_stream(spark, base_dir, "game_messages"))
    jobs.wait(publishers.publish_all(outputs, f"{run}/out", f"{run}/checkpoint"))
    player, team = (
        spark.read.schema("value binary").parquet(f"{run}/out/{name}").select(
            F.lit(name).alias("output"), F.col("value").cast("string").alias("message")
        )
        for name in outputs
    )
    return player.union(team)


def stream_to_text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every device message as a text line and return the lines."""
    run = new_run_dir(spark, "stream_to_text_files")
    q = jobs.text_lines(read_table_stream(spark, base_dir, "device_messages"), f"{run}/out", f"{run}/checkpoint")
    jobs.wait(q)
    return spark.read.text(f"{run}/out").select(F.col("value").alias("line"))


def device_locations_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream device events into a day-partitioned location table (and its
    quarantine) and return the table's rows."""
    run = new_run_dir(spark, "device_locations")
    messages = read_table_stream(spark, base_dir, "device_messages")
    jobs.wait(jobs.device_locations(messages, f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table").select(
        "locationid", "macaddress", "recordtimestamp", "lastseen", "xpos", "ypos", "confidence", "ingest_date"
    )


REDELIVERED_MESSAGES_SQL = """
SELECT 'store_messages' AS stream, value, count(*) AS copies, min(seq) AS first_seq FROM store_messages GROUP BY value HAVING count(*) > 1
UNION ALL
SELECT 'game_messages', value, count(*), min(seq) FROM game_messages GROUP BY value HAVING count(*) > 1
UNION ALL
SELECT 'device_messages', value, count(*), min(seq) FROM device_messages GROUP BY value HAVING count(*) > 1
"""

GAME_SCORE_MESSAGES_SQL = f"""
SELECT 'player' AS output, '(''' || player_id || ''', ' || score || ')' AS message FROM ({game.PLAYER_SCORES_SQL})
UNION ALL
SELECT 'team', '(''' || team_id || ''', ' || score || ')' FROM ({game.TEAM_SCORES_SQL})
"""

STREAM_RELAY_SQL = "SELECT value FROM game_messages"

STREAM_TO_TEXT_FILES_SQL = "SELECT decode(value) AS line FROM device_messages"
