"""Retail sales feed: profit per category under different windows and panes.

Input ``store_messages``: ``(seq, value, arrival_ts, publish_ts)``; value is
one line ``store_id,city,product_id,category,pieces,buy_rate,sell_price,
unix_ts``.  Groceries is about a third of all sales, so every ordered
per-category computation here is block-split (sessions, every-N panes) and
every plain aggregation is partially aggregated before its shuffle.

Window and pane semantics (event time from the payload unless stated):

* tumbling: ``[k*20 s, (k+1)*20 s)``; sliding: 30 s windows every 10 s;
* sessions: a sale 25 s or more after the previous one opens a new session;
* every five: full groups of five sales in message order;
* first delay: a window's single pane closes 10 s after its first arrival;
* late dropped / panes: a watermark that trails the largest event time seen
  by the arrival clock, evaluated at trigger ticks, closes windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneflow.functions.feeds import with_store_fields
from paneflow.functions.text import strip_ws
from paneflow.operators.panes import every_n_accumulating, every_n_discarding
from paneflow.operators.sessions import gap_sessions
from paneflow.plans.sqlparts import is_int, strip
from paneflow.sources.tables import read_table

PROFIT_CITIES = ("Mumbai", "Bangalore")
TUMBLING = "20 seconds"
SLIDING_LENGTH, SLIDING_EVERY = "30 seconds", "10 seconds"
SESSION_GAP_SECONDS = 25
PANE_EVERY = 5
FIRST_DELAY_SECONDS = 10
#: A forecast looks back this many weeks.
FORECAST_WEEKS = 4


def parsed(messages: DataFrame) -> DataFrame:
    return with_store_fields(messages)


def valid_sales(messages: DataFrame) -> DataFrame:
    return parsed(messages).where(F.col("valid"))


def profit() -> Column:
    """Null if it doesn't fit a long, as with a mistyped price; sums pass over it."""
    return F.try_multiply(F.try_subtract("sell_price", "buy_rate"), F.col("pieces")).alias("profit")


def profit_sales(messages: DataFrame, cities=PROFIT_CITIES) -> DataFrame:
    """Valid sales of the given cities (compared as written) with their
    profit; losses kept, redelivered copies count again."""
    return valid_sales(messages).where(F.col("city").isin(list(cities))).withColumn("profit", profit())


def typed_rows(messages: DataFrame) -> DataFrame:
    return valid_sales(messages).select(
        "seq",
        *[strip_ws(c).alias(c) for c in ("store_id", "city", "product_id", "category")],
        "pieces", "buy_rate", "sell_price", "event_ts", "arrival_ts",
    )


def quarantine(messages: DataFrame) -> DataFrame:
    return parsed(messages).where(~F.col("valid")).select("seq", F.col("value").cast("string").alias("raw"))


def windowed_profit(sales: DataFrame, time_col: str = "event_ts", length: str = TUMBLING, every: str | None = None) -> DataFrame:
    """Profit per category and event-time window (tumbling, or sliding when
    ``every`` is given)."""
    w = F.window(time_col, length, every) if every else F.window(time_col, length)
    return sales.groupBy("category", w.alias("w")).agg(F.try_sum("profit").alias("profit")).select(
        "category", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "profit"
    )


def session_profit(sales: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    s = gap_sessions(sales, ["category"], "event_ts", gap_seconds, {"profit": ("sum", "profit")}, block_seconds=3600)
    return s.select(
        "category",
        F.col("session_start").alias("window_start"),
        (F.col("session_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("window_end"),
        F.col("profit").cast("bigint").alias("profit"),
    )


def first_delay_profit(sales: DataFrame, delay_seconds: int = FIRST_DELAY_SECONDS, length: str = TUMBLING) -> DataFrame:
    """One pane per category and window holding the sales that arrived less
    than ``delay_seconds`` after the window's first arrival; later sales of
    the window are lost.  The first arrival is a window aggregate over one
    category and event-time window -- a group bounded by the window's length
    -- and the pane total is aggregated on the same partitioning."""
    keyed = sales.select("category", F.window("event_ts", length).alias("w"), "arrival_ts", "profit")
    first = F.min("arrival_ts").over(Window.partitionBy("category", "w"))
    kept = keyed.withColumn("_first", first).where(
        F.col("arrival_ts") < F.col("_first") + F.make_dt_interval(secs=F.lit(delay_seconds))
    )
    return kept.groupBy("category", "w").agg(
        F.try_sum("profit").alias("profit"), F.count(F.lit(1)).alias("messages")
    ).select(
        "category", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "profit", "messages"
    )


# ------------------------------------------------------- watermark-based rules

# Ticks per block when the watermark is computed: the running maximum is
# taken inside blocks of this many ticks, and only one row per block is
# ordered across the whole feed.
TICKS_PER_BLOCK = 4096


def watermark_by_tick(
    sales: DataFrame, delay_seconds: float, tick_seconds: int, ticks_per_block: int = TICKS_PER_BLOCK
) -> DataFrame:
    """The watermark in force after each trigger tick of the arrival clock,
    with the watermark in force before it (``prev_us``, null for the first
    tick).

    Ticks are ``tick_seconds`` slices of arrival time.  The watermark after a
    tick is the largest event time that has arrived so far minus the delay.
    The per-tick maxima form a table that grows with the feed's duration,
    not its volume; it is block-split like any ordered work, so no task
    orders more than one block of ticks or one row per block.
    """
    delay_us = int(delay_seconds * 1_000_000)
    ticks = sales.groupBy(
        F.floor(F.unix_micros("arrival_ts") / F.lit(tick_seconds * 1_000_000)).alias("tick")
    ).agg(F.max(F.unix_micros("event_ts")).alias("_mx")).withColumn(
        "_blk", F.floor(F.col("tick") / F.lit(ticks_per_block))
    )
    w_in = Window.partitionBy("_blk").orderBy("tick")
    local = ticks.select(
        "tick", "_blk",
        F.max("_mx").over(w_in.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
        F.max("_mx").over(w_in.rowsBetween(Window.unboundedPreceding, -1)).alias("_run_prev"),
    )
    before = ticks.groupBy("_blk").agg(F.max("_mx").alias("_bmx")).select(
        F.col("_blk").alias("_b"),
        F.max("_bmx").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    joined = local.join(before, local["_blk"] == before["_b"], "inner")
    running = F.greatest(F.col("_run"), F.col("_before"))
    previous = F.greatest(F.col("_run_prev"), F.col("_before"))
    return joined.select(
        "tick",
        (running - F.lit(delay_us)).alias("wm_us"),
        (previous - F.lit(delay_us)).alias("prev_us"),
    )


def _window_close_ticks(wm: DataFrame, ends: DataFrame, length_seconds: int) -> DataFrame:
    """For every window end that occurs in ``ends``, the first tick whose watermark reaches it.

    That is the smallest tick among the watermarks from the end on.  Ends and
    watermarks are ordered by time within blocks; one row per block carries the
    smallest later tick over.
    """
    block = F.lit(length_seconds * 1_000_000 * TICKS_PER_BLOCK)
    rows = wm.select(F.col("wm_us").alias("at_us"), "tick", F.lit(False).alias("is_end")).union(
        ends.select("end_us", F.lit(None).cast("bigint"), F.lit(True)).distinct()
    ).withColumn("_blk", F.floor(F.col("at_us") / block))
    onward = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    later = rows.groupBy(F.col("_blk").alias("_b")).agg(F.min("tick").alias("_t")).select(
        "_b", F.min("_t").over(onward).alias("_later")
    )
    inside = Window.partitionBy("_blk").orderBy(F.desc("at_us")).rangeBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_near", F.min("tick").over(inside)).where("is_end")
    return found.join(later, found["_blk"] == later["_b"]).select(
        F.col("at_us").alias("end_us"), F.least("_near", "_later").alias("close_tick")
    )


def _with_lateness(sales: DataFrame, delay_seconds: float, tick_seconds: int, length_seconds: int) -> DataFrame:
    step = length_seconds * 1_000_000
    ev = sales.select(
        "category", "seq", "arrival_ts", "profit",
        (F.floor(F.unix_micros("event_ts") / step) * step).cast("bigint").alias("start_us"),
        F.floor(F.unix_micros("arrival_ts") / F.lit(tick_seconds * 1_000_000)).alias("tick"),
    ).withColumn("end_us", F.col("start_us") + F.lit(step))
    wm = watermark_by_tick(sales, delay_seconds, tick_seconds)
    closes = _window_close_ticks(wm, ev.select("end_us"), length_seconds)
    joined = ev.join(closes, on="end_us", how="left")
    # Processed in a tick after the one that closed the window: late.
    late = F.coalesce(F.col("tick") > F.col("close_tick"), F.lit(False))
    return joined.withColumn("late", late)


def on_time_profit(
    sales: DataFrame, delay_seconds: float = 0.0, tick_seconds: int = 5, length_seconds: int = 20
) -> DataFrame:
    """Profit per category and window from sales processed before the
    watermark passed the window's end; later sales are dropped."""
    marked = _with_lateness(sales, delay_seconds, tick_seconds, length_seconds)
    return marked.where(~F.col("late")).groupBy("category", "start_us").agg(
        F.try_sum("profit").alias("profit"), F.count(F.lit(1)).alias("messages")
    ).select(
        "category",
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(length_seconds * 1_000_000)).alias("window_end"),
        "profit", "messages",
    )


def pane_profit(
    sales: DataFrame,
    delay_seconds: float = 0.0,
    tick_seconds: int = 5,
    length_seconds: int = 20,
    late_every: int = PANE_EVERY,
    allowed_lateness_seconds: float | None = None,
    accumulating: bool = False,
) -> DataFrame:
    """Early, on-time and late panes per category and window.

    Sales are processed tick by tick (``tick_seconds`` of arrival time); a
    sale is late when it is processed after the tick in which the watermark
    reached its window's end (see :func:`watermark_by_tick`).

    * EARLY: one pane for every tick that brought on-time sales of the
      window, except the last such tick;
    * ON_TIME: the pane of the last tick that brought on-time sales -- what
      the window holds when the watermark closes it;
    * LATE: late sales fire one pane per ``late_every`` of them in message
      order; a remainder fires nothing.  With ``allowed_lateness_seconds``, those
      processed longer than that after the window's end are dropped.

    ``profit`` is the pane's own sales (discarding) or everything so far
    (accumulating); ``pane_index`` counts from 0 in firing order.  Every
    group ordered here is one window of one category.
    """
    marked = _with_lateness(sales, delay_seconds, tick_seconds, length_seconds)
    if allowed_lateness_seconds is not None:
        allowed = F.lit(int((allowed_lateness_seconds + delay_seconds) * 1_000_000))
        marked = marked.where(~F.col("late") | (F.unix_micros("arrival_ts") <= F.col("end_us") + allowed))
    on = marked.where(~F.col("late")).groupBy("category", "start_us", "tick").agg(
        F.try_sum("profit").alias("_p"), F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first_seq")
    )
    w_on = Window.partitionBy("category", "start_us").orderBy(F.col("tick").desc())
    on = on.withColumn("_is_last", F.row_number().over(w_on) == 1).select(
        "category", "start_us", "_p", "_n", "_first_seq",
        F.when(F.col("_is_last"), "ON_TIME").otherwise("EARLY").alias("timing"),
    )
    w_late = Window.partitionBy("category", "start_us").orderBy("seq")
    late = (
        marked.where(F.col("late"))
        .withColumn("_r", F.row_number().over(w_late))
        .groupBy("category", "start_us", F.floor((F.col("_r") - 1) / late_every).alias("_g"))
        .agg(F.try_sum("profit").alias("_p"), F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first_seq"))
        .where(F.col("_n") == late_every)
        .select("category", "start_us", "_p", "_n", "_first_seq", F.lit("LATE").alias("timing"))
    )
    panes = on.unionByName(late)
    w_pane = Window.partitionBy("category", "start_us").orderBy(
        F.when(F.col("timing") == "LATE", 1).otherwise(0), "_first_seq"
    )
    value = F.try_sum("_p").over(w_pane.rowsBetween(Window.unboundedPreceding, 0)) if accumulating else F.col("_p")
    return panes.select(
        "category",
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(length_seconds * 1_000_000)).alias("window_end"),
        (F.row_number().over(w_pane) - 1).cast("bigint").alias("pane_index"),
        "timing",
        value.cast("bigint").alias("profit"),
        F.col("_n").alias("messages"),
    )


# ---------------------------------------------------------------- reports

def _deduplicated_sales(messages: DataFrame) -> DataFrame:
    return valid_sales(messages.dropDuplicates(["value"]))


def by_store_day(messages: DataFrame) -> DataFrame:
    s = _deduplicated_sales(messages)
    return s.groupBy(
        strip_ws("store_id").alias("store_id"), strip_ws("city").alias("city"),
        strip_ws("category").alias("category"), F.to_date("event_ts").alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.try_sum("pieces").alias("pieces"),
        F.try_sum(F.try_multiply("sell_price", F.col("pieces"))).alias("revenue"),
        F.try_sum(F.try_multiply("buy_rate", F.col("pieces"))).alias("cost"),
    ).withColumn("profit", F.try_subtract("revenue", "cost"))


def losses(messages: DataFrame) -> DataFrame:
    s = _deduplicated_sales(messages).where(F.col("sell_price") < F.col("buy_rate"))
    return s.groupBy(strip_ws("category").alias("category")).agg(
        F.count(F.lit(1)).alias("loss_messages"),
        F.try_sum(F.try_multiply(F.try_subtract("buy_rate", "sell_price"), F.col("pieces"))).alias("total_loss"),
    )


def lateness_by_hour(messages: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    s = valid_sales(messages)
    lag = (F.unix_micros("arrival_ts") - F.col("unix_ts") * F.lit(1_000_000)) / F.lit(1_000_000.0)
    return s.groupBy(F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag > late_after_seconds).alias("late"),
        F.max(lag).alias("max_lag_seconds"),
    )


def demand_forecast(messages: DataFrame, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Pieces that each store is expected to sell per category on each of the next seven days.

    A day's forecast is the mean demand on the same weekday of the last ``weeks`` weeks, or
    of those since the feed's first day.  A weekday that the feed has not seen yet gets the
    mean of all days.  The next day is the one after the latest arrival; sales dated later
    are ignored, and repeated messages count once.
    """
    sales = valid_sales(messages.groupBy("value").agg(F.max("arrival_ts").alias("arrival_ts")))
    keys = [strip_ws(c).alias(c) for c in ("store_id", "category")]
    demand = sales.groupBy(*keys, F.to_date("event_ts").alias("day")).agg(
        F.try_sum("pieces").alias("pieces"), F.max("arrival_ts").alias("arrival_ts")
    )
    last = F.to_date(demand.select(F.max("arrival_ts")).scalar())
    first = demand.select(F.min("day")).scalar()
    past = demand.withColumn("ago", F.date_diff(last, "day")).where("ago >= 0")
    recent = F.when(F.col("ago") < 7 * weeks, F.col("pieces"))
    same_day = [F.coalesce(F.try_sum(F.when(F.col("ago") % 7 == 7 - ahead, recent)), F.lit(0)) for ahead in range(1, 8)]
    # 0 days ago is the same weekday as 7 days ahead.
    pairs = past.groupBy("store_id", "category").agg(F.array(*same_day).alias("sums"))
    pairs = pairs.select("*", F.posexplode("sums").alias("at", "sum"), (F.date_diff(last, first) + 1).alias("days"))
    seen = F.least(F.lit(weeks), F.floor((F.col("days") + F.col("at")) / 7))
    total = F.aggregate("sums", F.lit(0).cast("bigint"), lambda a, x: a + x)
    pieces = F.when(seen > 0, F.col("sum") / seen).otherwise(total / F.col("days"))
    return pairs.select(
        "store_id", "category", F.date_add(last, F.col("at") + 1).alias("day"),
        F.greatest(pieces, F.lit(0.0)).alias("pieces"),
    )


# ---------------------------------------------------------------- jobs

def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_messages")


def store_messages_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sales messages as typed rows."""
    return typed_rows(_messages(spark, base_dir))


def store_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales feed messages that do not parse, with their raw text."""
    return quarantine(_messages(spark, base_dir))


def retail_profit_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mumbai and Bangalore profit per category in 20-second event-time windows."""
    return windowed_profit(profit_sales(_messages(spark, base_dir)))


def retail_profit_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per category in 30-second windows sliding every 10 seconds."""
    return windowed_profit(profit_sales(_messages(spark, base_dir)), length=SLIDING_LENGTH, every=SLIDING_EVERY)


def retail_profit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per category in sessions closed by 25 seconds without sales."""
    return session_profit(profit_sales(_messages(spark, base_dir)))


def retail_profit_every_five(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per category over each successive five sales (discarding panes)."""
    return every_n_discarding(profit_sales(_messages(spark, base_dir)), ["category"], "seq", "profit", PANE_EVERY, "profit")


def retail_profit_every_five_accumulating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running profit per category, emitted after every fifth sale."""
    return every_n_accumulating(profit_sales(_messages(spark, base_dir)), ["category"], "seq", "profit", PANE_EVERY, "profit")


def retail_profit_first_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per category and window from sales arriving within 10 s of the window's first arrival."""
    return first_delay_profit(profit_sales(_messages(spark, base_dir)))


def retail_profit_late_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per category and window without the sales processed after the watermark passed the window."""
    return on_time_profit(profit_sales(_messages(spark, base_dir)))


def retail_profit_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early, on-time and late profit panes per category and 20-second window."""
    return pane_profit(profit_sales(_messages(spark, base_dir)))


def retail_profit_by_publish_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per category in 20-second windows of the sender's publish time (arrival when absent)."""
    sales = profit_sales(_messages(spark, base_dir)).withColumn(
        "publish_or_arrival", F.coalesce("publish_ts", "arrival_ts")
    )
    return windowed_profit(sales, time_col="publish_or_arrival")


def retail_profit_by_store_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily messages, pieces, revenue, cost and profit per store, city and category."""
    return by_store_day(_messages(spark, base_dir))


def retail_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces each store is expected to sell per category on each of the next seven days."""
    return demand_forecast(_messages(spark, base_dir))


def retail_loss_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales below buying rate, counted and totalled per category."""
    return losses(_messages(spark, base_dir))


def store_message_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, late messages and the largest delivery lag per event hour."""
    return lateness_by_hour(_messages(spark, base_dir))


# ---------------------------------------------------------------- checking SQL

def _f(i: int) -> str:
    return f"p[{i + 1}]"


STORE_SALES_SQL = f"""
SELECT seq, value, arrival_ts, publish_ts, p[1] AS store_id, p[2] AS city, p[3] AS product_id, p[4] AS category,
       TRY_CAST({strip(_f(4))} AS BIGINT) AS pieces, TRY_CAST({strip(_f(5))} AS BIGINT) AS buy_rate,
       TRY_CAST({strip(_f(6))} AS BIGINT) AS sell_price, TRY_CAST({strip(_f(7))} AS BIGINT) AS unix_ts,
       to_timestamp(TRY_CAST({strip(_f(7))} AS BIGINT)) AS event_ts
FROM (SELECT *, string_split({strip('decode(value)')}, ',') AS p FROM store_messages)
WHERE len(p) = 8 AND {is_int(_f(4))} AND {is_int(_f(5))} AND {is_int(_f(6))} AND {is_int(_f(7))}
"""

_PROFIT_SALES = f"""
SELECT *, (sell_price - buy_rate) * pieces AS profit FROM ({STORE_SALES_SQL}) WHERE city IN ('Mumbai', 'Bangalore')
"""

STORE_MESSAGES_PARSED_SQL = f"""
SELECT seq, {strip('store_id')} AS store_id, {strip('city')} AS city, {strip('product_id')} AS product_id,
       {strip('category')} AS category, pieces, buy_rate, sell_price, event_ts, arrival_ts
FROM ({STORE_SALES_SQL})
"""

STORE_MESSAGE_REJECTS_SQL = f"""
SELECT seq, decode(value) AS raw FROM store_messages WHERE seq NOT IN (SELECT seq FROM ({STORE_SALES_SQL}))
"""

RETAIL_PROFIT_TUMBLING_SQL = f"""
SELECT category, time_bucket(INTERVAL 20 SECOND, event_ts) AS window_start,
       time_bucket(INTERVAL 20 SECOND, event_ts) + INTERVAL 20 SECOND AS window_end, sum(profit)::BIGINT AS profit
FROM ({_PROFIT_SALES}) GROUP BY 1, 2
"""

RETAIL_PROFIT_SLIDING_SQL = f"""
SELECT category, ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, sum(profit)::BIGINT AS profit
FROM (SELECT category, profit, time_bucket(INTERVAL 10 SECOND, event_ts) - INTERVAL (k * 10) SECOND AS ws
      FROM ({_PROFIT_SALES}), range(0, 3) AS r(k))
GROUP BY 1, 2
"""

RETAIL_PROFIT_SESSIONS_SQL = f"""
WITH o AS (SELECT category, profit, event_ts, seq, lag(event_ts) OVER (PARTITION BY category ORDER BY event_ts, seq) AS prev
           FROM ({_PROFIT_SALES})),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev >= INTERVAL 25 SECOND THEN 1 ELSE 0 END)
                OVER (PARTITION BY category ORDER BY event_ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT category, min(event_ts) AS window_start, max(event_ts) + INTERVAL 25 SECOND AS window_end,
       sum(profit)::BIGINT AS profit
FROM s GROUP BY category, sid
"""

RETAIL_PROFIT_EVERY_FIVE_SQL = f"""
SELECT category, ((r - 1) // 5 + 1)::BIGINT AS pane_index, sum(profit)::BIGINT AS profit
FROM (SELECT category, profit, row_number() OVER (PARTITION BY category ORDER BY seq) AS r FROM ({_PROFIT_SALES}))
GROUP BY 1, 2 HAVING count(*) = 5
"""

RETAIL_PROFIT_EVERY_FIVE_ACCUMULATING_SQL = f"""
SELECT category, (r // 5)::BIGINT AS pane_index, c::BIGINT AS profit
FROM (SELECT category, row_number() OVER (PARTITION BY category ORDER BY seq) AS r,
             sum(profit) OVER (PARTITION BY category ORDER BY seq ROWS UNBOUNDED PRECEDING) AS c
      FROM ({_PROFIT_SALES}))
WHERE r % 5 = 0
"""

RETAIL_PROFIT_FIRST_DELAY_SQL = f"""
SELECT category, ws AS window_start, ws + INTERVAL 20 SECOND AS window_end, sum(profit)::BIGINT AS profit,
       count(*) AS messages
FROM (SELECT category, profit, arrival_ts, time_bucket(INTERVAL 20 SECOND, event_ts) AS ws,
             min(arrival_ts) OVER (PARTITION BY category, time_bucket(INTERVAL 20 SECOND, event_ts)) AS a
      FROM ({_PROFIT_SALES}))
WHERE arrival_ts < a + INTERVAL 10 SECOND
GROUP BY 1, 2
"""

RETAIL_PROFIT_BY_PUBLISH_TIME_SQL = f"""
SELECT category, time_bucket(INTERVAL 20 SECOND, coalesce(publish_ts, arrival_ts)) AS window_start,
       time_bucket(INTERVAL 20 SECOND, coalesce(publish_ts, arrival_ts)) + INTERVAL 20 SECOND AS window_end,
       sum(profit)::BIGINT AS profit
FROM ({_PROFIT_SALES}) GROUP BY 1, 2
"""

_ONCE = f"SELECT * FROM ({STORE_SALES_SQL}) QUALIFY row_number() OVER (PARTITION BY value ORDER BY seq) = 1"

RETAIL_PROFIT_BY_STORE_DAY_SQL = f"""
SELECT {strip('store_id')} AS store_id, {strip('city')} AS city, {strip('category')} AS category,
       (event_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS messages, sum(pieces)::BIGINT AS pieces,
       sum(sell_price * pieces)::BIGINT AS revenue, sum(buy_rate * pieces)::BIGINT AS cost,
       (sum(sell_price * pieces) - sum(buy_rate * pieces))::BIGINT AS profit
FROM ({_ONCE}) GROUP BY 1, 2, 3, 4
"""

RETAIL_LOSS_SUMMARY_SQL = f"""
SELECT {strip('category')} AS category, count(*) AS loss_messages, sum((buy_rate - sell_price) * pieces)::BIGINT AS total_loss
FROM ({_ONCE}) WHERE sell_price < buy_rate GROUP BY 1
"""

STORE_MESSAGE_LATENESS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE (epoch_us(arrival_ts) - unix_ts * 1000000) / 1000000.0 > 60) AS late,
       max((epoch_us(arrival_ts) - unix_ts * 1000000) / 1000000.0)::DOUBLE AS max_lag_seconds
FROM ({STORE_SALES_SQL}) GROUP BY 1
"""
