"""Indoor-location feed: flattening, de-duplication, occupancy and visits.

Input ``device_messages``: ``(seq, value, arrival_ts)`` with a UTF-8 JSON
event per value.  Location updates (``eventType = DEVICE_LOCATION_UPDATE``)
carry a nested ``deviceLocationUpdate`` object; other event types and
truncated payloads occur.  About 2 % of messages are redelivered with
identical bytes, and one device (``02:00:00:00:00:00``) is very frequent, so
per-device work relies on partial aggregation or block-split sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneflow.functions.dates import is_time
from paneflow.functions.feeds import LOCATION_UPDATE, with_device_fields
from paneflow.operators.sessions import gap_sessions
from paneflow.plans.sqlparts import strip
from paneflow.sources.tables import read_table

LOCATION_COLUMNS = ["locationid", "macaddress", "recordtimestamp", "lastseen", "xpos", "ypos", "confidence"]
VISIT_GAP_MS = 300_000
#: A device's updates are put in order hour by hour.
BLOCK_MS = 3_600_000


def _are_updates() -> Column:
    return F.col("json_ok") & (F.col("event_type") == LOCATION_UPDATE)


def updates(messages: DataFrame) -> DataFrame:
    """Every location update of the feed with its envelope columns."""
    return with_device_fields(messages).where(_are_updates())


def flat_fields(parsed: DataFrame, ingest_date: Column | None = None) -> DataFrame:
    """The seven location fields of each update among parsed events, MAC ``:`` rewritten to ``_``
    with case kept, plus the ingestion date when one is given."""
    cols = [
        "locationid",
        F.replace(F.col("mac"), F.lit(":"), F.lit("_")).alias("macaddress"),
        "recordtimestamp", "lastseen", "xpos", "ypos", "confidence",
    ]
    if ingest_date is not None:
        cols.append(ingest_date.alias("ingest_date"))
    return parsed.where(_are_updates()).select(*cols)


def flattened(messages: DataFrame, ingest_date: Column | None = None) -> DataFrame:
    """:func:`flat_fields` of unparsed messages."""
    return flat_fields(with_device_fields(messages), ingest_date)


def rejects(messages: DataFrame) -> DataFrame:
    p = with_device_fields(messages)
    reason = F.when(~F.col("json_ok"), "bad_json").when(
        (F.col("event_type") == LOCATION_UPDATE) & (F.col("locationid").isNull() | F.col("mac").isNull()),
        "missing_field",
    )
    return p.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def located(messages: DataFrame) -> DataFrame:
    """Updates with a location and a MAC; ``device`` is the lower-cased MAC."""
    return updates(messages).where(
        F.col("locationid").isNotNull() & F.col("mac").isNotNull()
    ).withColumn("device", F.lower("mac"))


def _hour(ms: str = "recordtimestamp") -> Column:
    return F.date_trunc("hour", F.timestamp_millis(F.when(is_time(ms), F.col(ms)))).alias("hour")


def hourly_occupancy(messages: DataFrame) -> DataFrame:
    return located(messages).groupBy("locationid", _hour()).agg(
        F.count_distinct("device").alias("devices"), F.count(F.lit(1)).alias("updates")
    )


def hourly_occupancy_approx(messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Updates and approximate distinct devices per location and hour from
    HyperLogLog sketches (about 0.8 % relative error at ``lg_k`` 14) merged
    across tasks."""
    return located(messages).groupBy("locationid", _hour()).agg(
        F.count(F.lit(1)).alias("updates"),
        F.hll_sketch_estimate(F.hll_sketch_agg("device", lg_k)).alias("devices_approx"),
    )


POSITION_COLUMNS = ["macaddress", "locationid", "recordtimestamp", "xpos", "ypos", "confidence"]
_POSITION = ["recordtimestamp", "seq", "locationid", "xpos", "ypos", "confidence"]


def latest_positions(located_updates: DataFrame) -> DataFrame:
    """Per device its update with the largest record time, ties broken by the
    larger message number.  ``max`` over a struct ordered by (time, seq) is a
    mergeable aggregate, so even a device with a large share of the feed is
    reduced inside each task before the shuffle."""
    best = located_updates.groupBy(F.col("device").alias("macaddress")).agg(
        F.max(F.struct(*[F.col(c) for c in _POSITION])).alias("_p")
    )
    return best.select("macaddress", *[F.col(f"_p.{c}").alias(c) for c in _POSITION])


def merge_latest_positions(spark: SparkSession, latest: DataFrame, table_root: str) -> str:
    """Upsert ``latest`` (output of :func:`latest_positions`) into the
    position table under ``table_root``; a stored row is replaced only by a
    later update.

    Each merge writes a new numbered version folder and readers take the
    highest committed one (with a ``_SUCCESS`` marker), so a merge that fails
    half-way leaves the previous version in force; the next merge takes a
    number above every folder present, committed or not.  Returns the new
    version's path.
    """
    versions = _versions(spark, table_root)
    committed = [v for v in versions if v[2]]
    merged = latest
    if committed:
        merged = latest.unionByName(spark.read.parquet(committed[-1][1]))
    reduced = merged.groupBy("macaddress").agg(
        F.max(F.struct(*[F.col(c) for c in _POSITION])).alias("_p")
    ).select("macaddress", *[F.col(f"_p.{c}").alias(c) for c in _POSITION])
    version = versions[-1][0] + 1 if versions else 1
    path = f"{table_root.rstrip('/')}/version={version:08d}"
    reduced.write.mode("errorifexists").parquet(path)
    return path


def current_version(spark: SparkSession, table_root: str) -> tuple[int, str] | None:
    """Latest committed version of the position table, if any."""
    committed = [(v, p) for v, p, ok in _versions(spark, table_root) if ok]
    return committed[-1] if committed else None


def _versions(spark: SparkSession, table_root: str) -> list[tuple[int, str, bool]]:
    """Version folders under ``table_root`` in order: (number, path, committed)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and name.split("=", 1)[1].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name.split("=", 1)[1]), status.getPath().toString(), done))
    return sorted(found)


def visits(messages: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits of a device to a location: updates ordered by record time, a
    gap of ``gap_ms`` or more starts a new visit.  Redelivered messages
    (identical bytes) count once."""
    once = messages.dropDuplicates(["value"])
    at = F.when(is_time("recordtimestamp"), F.col("recordtimestamp"))  # a filter may run after the conversion
    ev = located(once).where(is_time("recordtimestamp")).withColumn("_ts", F.timestamp_millis(at))
    s = gap_sessions(ev, ["device", "locationid"], "_ts", gap_ms / 1000.0, {"updates": ("count", None)})
    return s.select(
        F.col("device").alias("macaddress"),
        "locationid",
        F.unix_millis("session_start").alias("visit_start"),
        F.unix_millis("session_last").alias("visit_end"),
        F.col("updates").cast("bigint").alias("updates"),
    )


def visit_durations(messages: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Per location and UTC day of the visit's start: visits, distinct
    visiting devices, and mean and longest visit duration in seconds."""
    v = visits(messages, gap_ms)
    seconds = (F.col("visit_end") - F.col("visit_start")) / F.lit(1000.0)
    return v.groupBy("locationid", F.to_date(F.timestamp_millis("visit_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("macaddress").alias("devices"),
        F.avg(seconds).alias("mean_duration_s"),
        F.max(seconds).alias("max_duration_s"),
    )


def moves(messages: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Changes of location between successive updates of a device, summed up per way.

    Redelivered messages count once.  Updates are ordered inside blocks of ``block_ms``;
    only the last update of each block is carried over to the device's next one, so a busy
    device doesn't end up in one task.
    """
    place = F.struct(F.col("recordtimestamp").alias("at"), "seq", "locationid")
    rows = located(messages).where(is_time("recordtimestamp"))
    rows = rows.groupBy(F.sha2("value", 256).alias("payload")).agg(
        F.min("seq").alias("seq"), *[F.first(c).alias(c) for c in ("device", "locationid", "recordtimestamp")]
    )
    rows = rows.select("device", F.floor(F.col("recordtimestamp") / block_ms).alias("block"), place.alias("own"))
    rows = rows.repartition("device", "block")
    blocks = rows.groupBy("device", "block").agg(F.max("own").alias("last"))
    carried = F.lag("last").over(Window.partitionBy("device").orderBy("block"))
    blocks = blocks.select("device", "block", carried.alias("carried"))
    before = F.lag("own").over(Window.partitionBy("device", "block").orderBy("own"))
    steps = rows.withColumn("before", before).join(blocks, ["device", "block"])
    steps = steps.select("device", "own", F.coalesce("before", "carried").alias("before"))
    seconds = (F.col("own.at") - F.col("before.at")) / 1000
    return steps.where("own.locationid <> before.locationid").groupBy(
        F.col("before.locationid").alias("from_location"), F.col("own.locationid").alias("to_location")
    ).agg(F.count("*").alias("moves"), F.count_distinct("device").alias("devices"), F.avg(seconds).alias("mean_seconds"))


def enclosing_locations() -> Column:
    """Ids of all locations above an update's own, from the nested ``parent`` objects.

    The nesting has no fixed depth, so no schema fits it.  The location's text mentions
    ``parent`` at least as often as it is nested.
    """
    place = F.get_json_object(F.col("value").cast("string"), "$.deviceLocationUpdate.location")
    levels = F.sequence(F.lit(0), F.regexp_count(place, F.lit('"parent"')))
    path = lambda i: F.concat(F.lit("$"), F.repeat(F.lit(".parent"), i), F.lit(".locationId"))
    return F.transform(levels, lambda i: F.call_function("get_json_object", place, path(i)))


def hierarchy_occupancy(messages: DataFrame) -> DataFrame:
    """Distinct devices and updates per day for each location and all those around it."""
    rows = located(messages).where(is_time("recordtimestamp"))
    chain = F.array_distinct(F.array_compact(F.concat(F.array("locationid"), enclosing_locations())))
    day = F.to_date(F.timestamp_millis(F.when(is_time("recordtimestamp"), F.col("recordtimestamp")))).alias("day")
    return rows.select("device", day, F.explode(chain).alias("locationid")).groupBy("locationid", "day").agg(
        F.count_distinct("device").alias("devices"), F.count("*").alias("updates")
    )


# ---------------------------------------------------------------- jobs

def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_messages")


def device_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location updates as seven flat fields, MAC rewritten, with the ingestion date (the streaming job's rows, computed in batch)."""
    return flattened(_messages(spark, base_dir), F.current_date())


def device_locations_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened location updates with redelivered messages (identical bytes) written once."""
    return flattened(_messages(spark, base_dir).dropDuplicates(["value"]))


def device_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device messages that are not JSON objects or lack a location or MAC, with the reason."""
    return rejects(_messages(spark, base_dir))


def device_location_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often, by how many devices and how fast each way between two locations is taken."""
    return moves(_messages(spark, base_dir))


def location_hierarchy_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices and updates per day for every location and all that enclose it."""
    return hierarchy_occupancy(_messages(spark, base_dir))


def device_hourly_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices and updates per location and hour."""
    return hourly_occupancy(_messages(spark, base_dir))


def device_occupancy_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct devices (HyperLogLog sketch) and exact updates per location and hour."""
    return hourly_occupancy_approx(_messages(spark, base_dir))


def numbered_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest position of every device with the number of its message, which decides between equal times."""
    return latest_positions(located(_messages(spark, base_dir)))


def device_latest_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest known position of every device."""
    return numbered_positions(spark, base_dir).select(*POSITION_COLUMNS)


def device_visit_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, visiting devices and mean and longest visit per location and day."""
    return visit_durations(_messages(spark, base_dir))


def device_dwell_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of each device to each location, split by five minutes without updates."""
    return visits(_messages(spark, base_dir))


# ---------------------------------------------------------------- checking SQL

def _num(path: str, kinds: str, cast: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN ({kinds}) THEN TRY_CAST(j->>'{path}' AS {cast}) END"


_INTS = "'BIGINT', 'UBIGINT'"
_NUMS = "'BIGINT', 'UBIGINT', 'DOUBLE'"

DEVICE_FIELDS_SQL = f"""
SELECT seq, value, arrival_ts, ok, j->>'$.eventType' AS event_type,
  CASE WHEN regexp_full_match({strip("j->>'$.recordTimestamp'")}, '[+-]?[0-9]+')
       THEN TRY_CAST({strip("j->>'$.recordTimestamp'")} AS BIGINT) END AS recordtimestamp,
  j->>'$.deviceLocationUpdate.location.locationId' AS locationid,
  j->>'$.deviceLocationUpdate.device.macAddress' AS mac,
  {_num('$.deviceLocationUpdate.lastSeen', _INTS, 'BIGINT')} AS lastseen,
  {_num('$.deviceLocationUpdate.xPos', _NUMS, 'DOUBLE')} AS xpos,
  {_num('$.deviceLocationUpdate.yPos', _NUMS, 'DOUBLE')} AS ypos,
  {_num('$.deviceLocationUpdate.confidenceFactor', _NUMS, 'DOUBLE')} AS confidence
FROM (SELECT *, CASE WHEN ok THEN try(t::JSON) END AS j FROM (
  SELECT *, coalesce(json_valid(t) AND try(json_type(t)) = 'OBJECT', false) AS ok
  FROM (SELECT *, try(decode(value)) AS t FROM device_messages)))
"""

_UPDATES = f"SELECT * FROM ({DEVICE_FIELDS_SQL}) WHERE ok AND event_type = 'DEVICE_LOCATION_UPDATE'"

DEVICE_LOCATIONS_SQL = f"""
SELECT locationid, replace(mac, ':', '_') AS macaddress, recordtimestamp, lastseen, xpos, ypos, confidence,
       (now() AT TIME ZONE 'UTC')::DATE AS ingest_date
FROM ({_UPDATES})
"""

DEVICE_LOCATIONS_DEDUP_SQL = f"""
SELECT locationid, replace(mac, ':', '_') AS macaddress, recordtimestamp, lastseen, xpos, ypos, confidence
FROM (SELECT * FROM ({_UPDATES}) QUALIFY row_number() OVER (PARTITION BY value ORDER BY seq) = 1)
"""

DEVICE_MESSAGE_REJECTS_SQL = f"""
SELECT seq, CASE WHEN NOT ok THEN 'bad_json' ELSE 'missing_field' END AS reason FROM ({DEVICE_FIELDS_SQL})
WHERE NOT ok OR (event_type = 'DEVICE_LOCATION_UPDATE' AND (locationid IS NULL OR mac IS NULL))
"""

_LOCATED = f"SELECT *, lower(mac) AS device FROM ({_UPDATES}) WHERE locationid IS NOT NULL AND mac IS NOT NULL"

DEVICE_LOCATION_MOVES_SQL = f"""
WITH u AS (SELECT * FROM ({_LOCATED}) WHERE recordtimestamp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY value ORDER BY seq) = 1),
o AS (SELECT *, lag(locationid) OVER w AS came_from, lag(recordtimestamp) OVER w AS prev FROM u
      WINDOW w AS (PARTITION BY device ORDER BY recordtimestamp, seq))
SELECT came_from AS from_location, locationid AS to_location, count(*) AS moves, count(DISTINCT device) AS devices,
       avg((recordtimestamp - prev) / 1000.0)::DOUBLE AS mean_seconds
FROM o WHERE came_from <> locationid GROUP BY 1, 2
"""

# Ten levels are more than the samples have.
LOCATION_HIERARCHY_OCCUPANCY_SQL = f"""
SELECT id AS locationid, make_timestamp(recordtimestamp * 1000)::DATE AS day, count(DISTINCT device) AS devices,
       count(DISTINCT seq) AS updates
FROM (SELECT *, decode(value)::JSON->>('$.deviceLocationUpdate.location' || repeat('.parent', k::INT) || '.locationId') AS id
      FROM ({_LOCATED}), range(0, 10) AS r(k))
WHERE recordtimestamp IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2
"""

DEVICE_HOURLY_OCCUPANCY_SQL = f"""
SELECT locationid, date_trunc('hour', make_timestamp(recordtimestamp * 1000)) AS hour,
       count(DISTINCT device) AS devices, count(*) AS updates
FROM ({_LOCATED}) GROUP BY 1, 2
"""

DEVICE_LATEST_POSITIONS_SQL = f"""
SELECT device AS macaddress, locationid, recordtimestamp, xpos, ypos, confidence
FROM ({_LOCATED})
QUALIFY row_number() OVER (PARTITION BY device ORDER BY recordtimestamp DESC NULLS LAST, seq DESC) = 1
"""

DEVICE_DWELL_SESSIONS_SQL = f"""
WITH u AS (SELECT * FROM ({_LOCATED}) WHERE recordtimestamp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY value ORDER BY seq) = 1),
o AS (SELECT *, lag(recordtimestamp) OVER (PARTITION BY device, locationid ORDER BY recordtimestamp, seq) AS prev FROM u),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR recordtimestamp - prev >= 300000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY device, locationid ORDER BY recordtimestamp, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT device AS macaddress, locationid, min(recordtimestamp) AS visit_start, max(recordtimestamp) AS visit_end,
       count(*) AS updates
FROM s GROUP BY device, locationid, sid
"""

DEVICE_VISIT_DURATIONS_SQL = f"""
SELECT locationid, (make_timestamp(visit_start * 1000) AT TIME ZONE 'UTC')::DATE AS day, count(*) AS visits,
       count(DISTINCT macaddress) AS devices, avg((visit_end - visit_start) / 1000.0)::DOUBLE AS mean_duration_s,
       max((visit_end - visit_start) / 1000.0)::DOUBLE AS max_duration_s
FROM ({DEVICE_DWELL_SESSIONS_SQL}) GROUP BY 1, 2
"""
