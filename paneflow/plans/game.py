"""Game battle feed: parsing, battle scores, running counts and sessions.

Input ``game_messages``: ``(seq, value, arrival_ts)`` where value is one
comma-separated battle line of 17 fields ending in LF or CRLF.  Messages that
do not parse are skipped by the reports and kept by the quarantine.  Player
``PL_00000007`` alone is about a tenth of the feed, so per-player work is
either partially aggregated or block-split (see ``operators.sessions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneflow.functions.feeds import GAME_FIELDS, with_game_fields
from paneflow.functions.scoring import battle_points as battle_points_expr
from paneflow.operators.panes import count_panes
from paneflow.operators.sessions import count_gap_sessions
from paneflow.plans.sqlparts import is_int, strip
from paneflow.sources.tables import read_table

SESSION_GAP_SECONDS = 30
PANE_EVERY = 10


def parsed(messages: DataFrame) -> DataFrame:
    """All messages with their fields and a ``valid`` flag."""
    return with_game_fields(messages)


def battles(messages: DataFrame) -> DataFrame:
    """Valid battles, typed, with their points; redelivered copies kept."""
    return (
        parsed(messages)
        .where(F.col("valid"))
        .withColumn("points", battle_points_expr())
    )


def typed_rows(messages: DataFrame) -> DataFrame:
    cols = [c for c in GAME_FIELDS if c != "unix_ts"]
    return parsed(messages).where(F.col("valid")).select("seq", *cols, "event_ts", "arrival_ts")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that do not parse, with their number and raw text."""
    return parsed(messages).where(~F.col("valid")).select("seq", F.col("value").cast("string").alias("raw"))


def weapon_session_means(b: DataFrame, time_col: str = "event_ts", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Mean points per (game, player, weapon) session; a battle ``gap`` or
    more after the previous one opens a new session.

    Such a group never exceeds one game.  Spark's session windows join events exactly one
    gap apart, so the window's gap is a microsecond shorter.
    """
    keys = ["game_id", "player_id", "weapon"]
    window = F.session_window(time_col, f"{gap_seconds * 1_000_000 - 1} microseconds")
    s = b.groupBy(*keys, window.alias("s")).agg(F.avg("points").alias("avg_points"), F.count("*").alias("battles"))
    end = F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")
    return s.select(*keys, F.col("s.start").alias("window_start"), end.alias("window_end"), "avg_points", "battles")


def session_message(sessions: DataFrame) -> Column:
    """The published text of a session result: ``game,player, weapon,
    mean average battle points `` with ``:`` in the weapon turned into a
    space and the mean written as the shortest round-tripping decimal."""
    return F.concat(
        F.col("game_id"), F.lit(","), F.col("player_id"), F.lit(", "),
        F.replace(F.col("weapon"), F.lit(":"), F.lit(" ")), F.lit(", "),
        F.col("avg_points").cast("string"), F.lit(" average battle points "),
    )


def per_weapon(b: DataFrame) -> DataFrame:
    return b.groupBy("weapon").agg(
        F.count(F.lit(1)).alias("battles"), F.avg("points").alias("avg_points")
    )


def weekly_retention(b: DataFrame) -> DataFrame:
    """Active players per week since the week in which they first played.

    Weeks start on Monday, UTC.  Battles are reduced to one row per player and week inside
    each task, so a busy player costs no more than any other.
    """
    weeks = b.select("player_id", F.trunc(F.to_date("event_ts"), "week").alias("week")).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("player_id")))
    number = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number")
    active = weeks.groupBy("cohort_week", number).agg(F.count("*").alias("active"))
    players = F.max(F.when(F.col("week_number") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("players", players).select(
        "cohort_week", "week_number", "players", "active", (F.col("active") / F.col("players")).alias("retention")
    )


def matchups(b: DataFrame) -> DataFrame:
    """Battles and mean points per (weapon, opposing weapon)."""
    return b.groupBy("weapon", "opp_weapon").agg(
        F.count(F.lit(1)).alias("battles"),
        F.avg("points").alias("avg_points"),
    )


def per_player(b: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    totals = b.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("battles"),
        F.count_distinct("game_id").alias("games"),
        F.sum("points").cast("bigint").alias("total_points"),
    )
    sessions = count_gap_sessions(b, ["player_id"], "event_ts", gap_seconds)
    return totals.join(sessions, on="player_id", how="left").select(
        "player_id", "battles", "games", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"), "total_points"
    )


def per_team_game(b: DataFrame) -> DataFrame:
    return b.groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("battles"),
        F.count_distinct("player_id").alias("players"),
        F.sum("points").cast("bigint").alias("total_points"),
    )


def time_quantiles(b: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile battle time per weapon
    from mergeable quantile sketches (rank error at most n / accuracy)."""
    q = F.percentile_approx("battle_time", [0.5, 0.9, 0.99], accuracy)
    return b.groupBy("weapon").agg(F.count(F.lit(1)).alias("battles"), q.alias("_q")).select(
        "weapon", "battles",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# HyperLogLog sketch size (log2 of the register count): a relative standard
# error of about 0.8 %.  Sketches stay small (a list of hashes) while a group
# has few distinct values and never exceed 2**14 four-bit registers.
HLL_LG_K = 14


def players_per_hour(b: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Battles and approximate distinct players per UTC hour, from
    HyperLogLog sketches built inside each task and merged per hour."""
    return b.groupBy(F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("battles"),
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_k)).alias("players_approx"),
    )


def top_players(b: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_points").desc(), F.col("player_id").asc()]
    top = (
        b.groupBy("player_id")
        .agg(F.sum("points").cast("bigint").alias("total_points"), F.count(F.lit(1)).alias("battles"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "player_id", "total_points", "battles",
    )


# ---------------------------------------------------------------- jobs

def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "game_messages")


def game_messages_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid battle messages as typed rows."""
    return typed_rows(_messages(spark, base_dir))


def game_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game feed messages that do not parse, with their raw text."""
    return quarantine(_messages(spark, base_dir))


def battle_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of every valid battle."""
    return battles(_messages(spark, base_dir)).select("seq", "game_id", "player_id", "weapon", "points")


def player_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running battle count per player, emitted after every tenth battle."""
    return count_panes(battles(_messages(spark, base_dir)), ["player_id"], PANE_EVERY)


def team_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running battle count per team, emitted after every tenth battle."""
    return count_panes(battles(_messages(spark, base_dir)), ["team_id"], PANE_EVERY)


def weapon_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean battle points per game, player and weapon in 30-second gap sessions of payload time."""
    return weapon_session_means(battles(_messages(spark, base_dir)))


def weapon_sessions_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weapon sessions timed by message arrival instead of payload time."""
    return weapon_session_means(battles(_messages(spark, base_dir)), time_col="arrival_ts")


def weapon_session_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weapon session rendered as the text message the feed publishes."""
    s = weapon_sessions(spark, base_dir)
    return s.select("game_id", "player_id", "weapon", "window_start", session_message(s).alias("message"))


def mean_points_per_weapon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Battles and mean battle points per weapon."""
    return per_weapon(battles(_messages(spark, base_dir)))


def weapon_matchups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Battles and mean points of every weapon against every opposing weapon."""
    return matchups(battles(_messages(spark, base_dir)))


def player_weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the players who started in a week still play in each later week."""
    return weekly_retention(parsed(_messages(spark, base_dir)).where("valid"))


def player_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player: battles, games, play sessions and total points."""
    return per_player(battles(_messages(spark, base_dir)))


def team_game_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Battles, players and total points per team and game."""
    return per_team_game(battles(_messages(spark, base_dir)))


def battle_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile battle time per weapon."""
    return time_quantiles(battles(_messages(spark, base_dir)))


def approx_distinct_players_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Battles and approximate distinct players per hour."""
    return players_per_hour(battles(_messages(spark, base_dir)))


def top_players_by_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten players with the most battle points."""
    return top_players(battles(_messages(spark, base_dir)))


# ---------------------------------------------------------------- checking SQL

def _field(i: int) -> str:
    return f"p[{i + 1}]"


_TEXT_FIELDS = ", ".join(
    f"{strip(_field(i))} AS {name}" for i, name in enumerate(GAME_FIELDS)
    if name not in ("weapon_rank", "opp_weapon_rank", "battle_time", "unix_ts")
)
_INT_FIELDS = ["weapon_rank", "opp_weapon_rank", "battle_time", "unix_ts"]

GAME_BATTLES_SQL = f"""
SELECT seq, arrival_ts, {_TEXT_FIELDS},
       TRY_CAST({strip(_field(6))} AS INT) AS weapon_rank,
       TRY_CAST({strip(_field(13))} AS INT) AS opp_weapon_rank,
       TRY_CAST({strip(_field(15))} AS INT) AS battle_time,
       TRY_CAST({strip(_field(16))} AS BIGINT) AS unix_ts,
       to_timestamp(TRY_CAST({strip(_field(16))} AS BIGINT)) AS event_ts,
       (CASE WHEN TRY_CAST({strip(_field(15))} AS INT) < 10 THEN 0
             WHEN TRY_CAST({strip(_field(15))} AS INT) <= 20 THEN 4
             WHEN TRY_CAST({strip(_field(15))} AS INT) <= 30 THEN 3
             WHEN TRY_CAST({strip(_field(15))} AS INT) <= 40 THEN 2 ELSE 1 END
      + CASE WHEN TRY_CAST({strip(_field(6))} AS INT) - TRY_CAST({strip(_field(13))} AS INT) >= 6 THEN 3
             WHEN TRY_CAST({strip(_field(6))} AS INT) - TRY_CAST({strip(_field(13))} AS INT) >= 3 THEN 2 ELSE 1 END
      + CASE WHEN {strip(_field(7))} <> {strip(_field(14))} THEN 3 ELSE 0 END)::INT AS points
FROM (SELECT seq, arrival_ts, string_split(regexp_replace(decode(value), '\\r?\\n$', ''), ',') AS p FROM game_messages)
WHERE len(p) = 17 AND {is_int(_field(6))} AND {is_int(_field(13))} AND {is_int(_field(15))} AND {is_int(_field(16))}
  AND TRY_CAST({strip(_field(6))} AS INT) IS NOT NULL AND TRY_CAST({strip(_field(13))} AS INT) IS NOT NULL
  AND TRY_CAST({strip(_field(15))} AS INT) IS NOT NULL AND TRY_CAST({strip(_field(16))} AS BIGINT) IS NOT NULL
"""

GAME_MESSAGE_REJECTS_SQL = f"""
SELECT seq, decode(value) AS raw FROM game_messages WHERE seq NOT IN (SELECT seq FROM ({GAME_BATTLES_SQL}))
"""

GAME_MESSAGES_PARSED_SQL = f"""
SELECT seq, game_id, player_id, player_name, team_id, team_name, weapon, weapon_rank, map_location,
       opp_player_id, opp_player_name, opp_team_id, opp_team_name, opp_weapon, opp_weapon_rank, opp_map_location,
       battle_time, event_ts, arrival_ts
FROM ({GAME_BATTLES_SQL})
"""

BATTLE_POINTS_SQL = f"SELECT seq, game_id, player_id, weapon, points FROM ({GAME_BATTLES_SQL})"

PLAYER_SCORES_SQL = f"""
SELECT player_id, k::BIGINT AS pane_index, (10 * k)::BIGINT AS score
FROM (SELECT player_id, count(*) AS n FROM ({GAME_BATTLES_SQL}) GROUP BY 1), range(1, n // 10 + 1) AS r(k)
"""

TEAM_SCORES_SQL = f"""
SELECT team_id, k::BIGINT AS pane_index, (10 * k)::BIGINT AS score
FROM (SELECT team_id, count(*) AS n FROM ({GAME_BATTLES_SQL}) GROUP BY 1), range(1, n // 10 + 1) AS r(k)
"""

# Ties in time are ordered by message number in both window passes, so the
# session numbering is the same however the engine orders equal times.
_SESSIONS = """
WITH b AS ({battles}),
o AS (SELECT *, lag({t}) OVER (PARTITION BY game_id, player_id, weapon ORDER BY {t}, seq) AS prev FROM b),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR {t} - prev >= INTERVAL 30 SECOND THEN 1 ELSE 0 END)
                OVER (PARTITION BY game_id, player_id, weapon ORDER BY {t}, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT game_id, player_id, weapon, min({t}) AS window_start, max({t}) + INTERVAL 30 SECOND AS window_end,
       avg(points) AS avg_points, count(*) AS battles
FROM s GROUP BY game_id, player_id, weapon, sid
"""

WEAPON_SESSIONS_SQL = _SESSIONS.format(battles=GAME_BATTLES_SQL, t="event_ts")
WEAPON_SESSIONS_BY_ARRIVAL_SQL = _SESSIONS.format(battles=GAME_BATTLES_SQL, t="arrival_ts")

WEAPON_SESSION_MESSAGES_SQL = f"""
SELECT game_id, player_id, weapon, window_start,
       game_id || ',' || player_id || ', ' || replace(weapon, ':', ' ') || ', ' || avg_points::VARCHAR || ' average battle points ' AS message
FROM ({WEAPON_SESSIONS_SQL})
"""

MEAN_POINTS_PER_WEAPON_SQL = f"""
SELECT weapon, count(*) AS battles, avg(points) AS avg_points FROM ({GAME_BATTLES_SQL}) GROUP BY 1
"""

WEAPON_MATCHUPS_SQL = f"""
SELECT weapon, opp_weapon, count(*) AS battles, avg(points) AS avg_points
FROM ({GAME_BATTLES_SQL}) GROUP BY 1, 2
"""

PLAYER_WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT player_id, date_trunc('week', event_ts AT TIME ZONE 'UTC')::DATE AS week FROM ({GAME_BATTLES_SQL})),
c AS (SELECT player_id, min(week) AS cohort_week FROM w GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_number, players, count(*) AS active,
       count(*) / players::DOUBLE AS retention
FROM w JOIN c USING (player_id) JOIN (SELECT cohort_week, count(*) AS players FROM c GROUP BY 1) USING (cohort_week)
GROUP BY 1, 2, 3
"""

PLAYER_SESSION_STATS_SQL = f"""
WITH b AS ({GAME_BATTLES_SQL}),
o AS (SELECT player_id, event_ts, lag(event_ts) OVER (PARTITION BY player_id ORDER BY event_ts) AS prev FROM b)
SELECT t.player_id, t.battles, t.games, s.sessions, t.total_points FROM
  (SELECT player_id, count(*) AS battles, count(DISTINCT game_id) AS games, sum(points)::BIGINT AS total_points
   FROM b GROUP BY 1) t
  JOIN (SELECT player_id, count(*) FILTER (WHERE prev IS NULL OR event_ts - prev >= INTERVAL 30 SECOND) AS sessions
        FROM o GROUP BY 1) s ON t.player_id = s.player_id
"""

TEAM_GAME_TOTALS_SQL = f"""
SELECT game_id, team_id, count(*) AS battles, count(DISTINCT player_id) AS players, sum(points)::BIGINT AS total_points
FROM ({GAME_BATTLES_SQL}) GROUP BY 1, 2
"""

TOP_PLAYERS_BY_POINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_points DESC, player_id ASC)::INT AS rank, player_id, total_points, battles
FROM (SELECT player_id, sum(points)::BIGINT AS total_points, count(*) AS battles FROM ({GAME_BATTLES_SQL}) GROUP BY 1)
ORDER BY total_points DESC, player_id ASC LIMIT 10
"""
