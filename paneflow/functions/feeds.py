"""Decoding of the three message feeds.

Each feed is a log of messages ``(seq, value binary, arrival_ts, ...)``.  The
functions here add typed columns next to the envelope and a ``valid`` flag, so
a job can keep the valid rows and quarantine the rest from one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paneflow.functions.dates import FIRST_MS, LAST_MS
from paneflow.functions.text import is_integer_text, strip_ws

# Field order of a retail sales line.
STORE_FIELDS = [
    "store_id", "city", "product_id", "category",
    "pieces", "buy_rate", "sell_price", "unix_ts",
]

# Field order of a game battle line.
GAME_FIELDS = [
    "game_id", "player_id", "player_name", "team_id", "team_name",
    "weapon", "weapon_rank", "map_location",
    "opp_player_id", "opp_player_name", "opp_team_id", "opp_team_name",
    "opp_weapon", "opp_weapon_rank", "opp_map_location",
    "battle_time", "unix_ts",
]
GAME_INT_FIELDS = {"weapon_rank": "int", "opp_weapon_rank": "int", "battle_time": "int", "unix_ts": "bigint"}

# Event type of a device location update.
LOCATION_UPDATE = "DEVICE_LOCATION_UPDATE"

# Only the parts of a device event the location jobs read.  Field names are
# matched case-sensitively, as they appear in the payload.  The top-level
# record time is read as text (an integer check follows), and a nested field
# of an unexpected type becomes null without affecting its neighbours.
DEVICE_SCHEMA = T.StructType([
    T.StructField("eventType", T.StringType()),
    T.StructField("recordTimestamp", T.StringType()),
    T.StructField("deviceLocationUpdate", T.StructType([
        T.StructField("device", T.StructType([T.StructField("macAddress", T.StringType())])),
        T.StructField("location", T.StructType([T.StructField("locationId", T.StringType())])),
        T.StructField("lastSeen", T.LongType()),
        T.StructField("xPos", T.DoubleType()),
        T.StructField("yPos", T.DoubleType()),
        T.StructField("confidenceFactor", T.DoubleType()),
    ])),
])

# Building blocks of the validity patterns.  A whole line is checked by one
# anchored regular expression, which Spark evaluates once per row even when
# the filter is pushed below the projection that splits the fields.
_WS = r"[ \t\n\r\x0B\f]*"
_TEXT = r"[^,]*"
_INT = _WS + r"[+-]?[0-9]+" + _WS


def _line_pattern(kinds: list[str]) -> str:
    return "^" + ",".join(kinds) + "$"


# Retail line after stripping: four text fields, then four integers.
STORE_LINE = _line_pattern([_TEXT] * 4 + [_INT] * 4)
# Game line without its final LF or CRLF: 17 fields, ranks, battle time and
# epoch seconds integers.
GAME_LINE = _line_pattern(
    [_INT if f in GAME_INT_FIELDS else _TEXT for f in GAME_FIELDS]
)


def _with_line_fields(df: DataFrame, text: Column, pattern: str, fields: list[Column], numbers: list[str]) -> DataFrame:
    """Split lines that match ``pattern`` and emit ``fields`` of ``_parts``.  ``valid`` also
    needs every number to fit its type and ``unix_ts`` to be a time.  The one-row generator keeps later filters from
    repeating the split."""
    fits = F.coalesce(text.rlike(pattern), F.lit(False))
    out = df.withColumn("_parts", F.when(fits, F.split(text, ",", -1)))
    out = out.select(*df.columns, F.inline(F.array(F.struct(*fields))))
    valid = F.lit(True)
    for name in numbers:
        valid = valid & F.col(name).isNotNull()
    names = [c for c in out.columns if c not in df.columns]
    seconds = F.col("unix_ts")
    timed = seconds.between(FIRST_MS // 1000, LAST_MS // 1000)
    return out.select(*df.columns, (valid & F.coalesce(timed, F.lit(False))).alias("valid"), *names).withColumn(
        "event_ts", F.timestamp_seconds(F.when(timed, seconds))
    )


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as text.  A cast, unlike ``decode``, never fails on bytes
    that are not valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def with_store_fields(df: DataFrame) -> DataFrame:
    """Add the fields of a retail sales message.

    The text is stripped of surrounding white space (CR and LF included) and
    split on every comma.  ``valid``: exactly eight fields whose last four are
    integers once trimmed and fit their type.  Text fields keep their spaces (``city`` and
    ``category`` are compared as written by the profit jobs); numbers are
    parsed from the trimmed text.
    """
    text = strip_ws(payload_text())
    fields = []
    for i, name in enumerate(STORE_FIELDS):
        field = F.get(F.col("_parts"), i)
        if i >= 4:
            field = strip_ws(field).try_cast("bigint")
        fields.append(field.alias(name))
    return _with_line_fields(df, text, STORE_LINE, fields, STORE_FIELDS[4:])


def with_game_fields(df: DataFrame) -> DataFrame:
    """Add the fields of a game battle message.

    One trailing LF or CRLF is removed and the text split on every comma.
    ``valid``: exactly 17 fields, ranks, battle_time and unix_ts integers once
    trimmed.  Every text field is trimmed; long names stay whole.
    """
    # Only the last field, an integer that is trimmed anyway, can hold the
    # final LF or CRLF, so the line is checked and split as it is.
    text = payload_text()
    fields = []
    for i, name in enumerate(GAME_FIELDS):
        field = strip_ws(F.get(F.col("_parts"), i))
        if name in GAME_INT_FIELDS:
            field = field.try_cast(GAME_INT_FIELDS[name])
        fields.append(field.alias(name))
    return _with_line_fields(df, text, GAME_LINE, fields, list(GAME_INT_FIELDS))


def is_json_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object.

    Spark's JSON functions ignore what follows the object, and most accept single quotes;
    the variant parser does not.  Within brackets, and as the value of a key, an object with
    text after it no longer parses as one value.
    """
    listed = F.concat(F.lit("["), text, F.lit("]"))
    keyed = F.concat(F.lit('{"x":'), text, F.lit("}"))
    return F.coalesce(
        text.rlike(r"^\s*\{") & F.try_parse_json(listed).isNotNull() & (F.size(F.json_object_keys(keyed)) == 1),
        F.lit(False),
    )


def with_device_fields(df: DataFrame) -> DataFrame:
    """Add the fields of an indoor-location event.

    ``json_ok``: the bytes are UTF-8 text holding one JSON object.  For valid
    messages the event type, record time (epoch ms) and the location update's
    MAC address, location id, last-seen time, coordinates and confidence are
    extracted; anything missing, null or of another type is null.

    Each payload is parsed once.  The parsed record leaves through a one-row
    generator, so filters on its fields stay above it instead of being
    pushed into the scan as repeated parses of the same text.
    """
    # An object may repeat a key; the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = payload_text()
    ok = F.coalesce(F.is_valid_utf8(F.col("value")), F.lit(False)) & is_json_object(text)
    record = F.struct(ok.alias("json_ok"), F.when(ok, F.from_json(text, DEVICE_SCHEMA)).alias("_j"))
    upd = "_j.deviceLocationUpdate"
    ts = F.col("_j.recordTimestamp")
    return df.select(*df.columns, F.inline(F.array(record))).select(
        *df.columns,
        "json_ok",
        F.col("_j.eventType").alias("event_type"),
        F.when(is_integer_text(ts), strip_ws(ts).try_cast("bigint")).alias("recordtimestamp"),
        F.col(f"{upd}.location.locationId").alias("locationid"),
        F.col(f"{upd}.device.macAddress").alias("mac"),
        F.col(f"{upd}.lastSeen").alias("lastseen"),
        F.col(f"{upd}.xPos").alias("xpos"),
        F.col(f"{upd}.yPos").alias("ypos"),
        F.col(f"{upd}.confidenceFactor").alias("confidence"),
    )
