"""Streaming panes that say why they fired, and count panes of keys of any size."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from paneflow.operators.panes import rank_in_order
from paneflow.session import remove_own

_LONG = 2**63
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_WITH_TIMERS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class WindowPanes(StatefulProcessor):
    """Panes of one category and window.

    The pane of a batch waits until the next one of its window, or the watermark, tells
    whether it was the last before the window closed.
    """

    def __init__(self, length_ms: int, late_every: int, allowed_ms: int | None, accumulating: bool):
        self.length_ms, self.late_every = length_ms, late_every
        self.allowed_ms, self.accumulating = allowed_ms, accumulating

    def init(self, handle) -> None:
        self.handle = handle
        # "waiting" is the pane not yet sent: on-time sales of the latest batch, or late ones.
        self.window = handle.getValueState(
            "window", "panes long, sent decimal(38,0), waiting decimal(38,0), messages long, closed boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        self._load()
        end_ms = key[1] // 1000 + self.length_ms
        out = []
        if timerValues.getCurrentWatermarkInMs() < end_ms:
            if self.messages:
                out.append(self._send("EARLY"))
            for chunk in rows:
                self._add(chunk["profit"])
            self.handle.registerTimer(end_ms - 1)
        else:
            out += self._close()
            late = pd.concat([chunk[chunk["allowed"]] for chunk in rows]).sort_values("seq", kind="stable")["profit"]
            while len(late):
                room = self.late_every - self.messages
                self._add(late[:room])
                late = late[room:]
                if self.messages == self.late_every:
                    out.append(self._send("LATE"))
            if self.allowed_ms is not None:
                self.handle.registerTimer(end_ms + self.allowed_ms)
        self._keep()
        yield self._frame(key, out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._load()
        out = self._close()
        forget_ms = key[1] // 1000 + self.length_ms + (self.allowed_ms or 0)
        if self.allowed_ms is not None and timerValues.getCurrentWatermarkInMs() > forget_ms:
            self.window.clear()
        else:
            self._keep()
            if self.allowed_ms is not None:
                self.handle.registerTimer(forget_ms)
        yield self._frame(key, out)

    def close(self) -> None:
        pass

    def _load(self) -> None:
        stored = self.window.get() if self.window.exists() else (0, None, None, 0, False)
        self.panes, self.sent, self.waiting, self.messages, self.closed = stored

    def _keep(self) -> None:
        self.window.update((self.panes, self.sent, self.waiting, self.messages, self.closed))

    def _add(self, profits: pd.Series) -> None:
        known = profits.dropna()
        if len(known):
            self.waiting = (self.waiting or Decimal(0)) + sum(known)
        self.messages += len(profits)

    def _close(self) -> list[tuple]:
        out = [self._send("ON_TIME")] if self.messages and not self.closed else []
        self.closed = True
        return out

    def _send(self, timing: str) -> tuple:
        if self.waiting is not None:
            self.sent = (self.sent or Decimal(0)) + self.waiting
        profit = self.sent if self.accumulating else self.waiting
        fits = profit is not None and -_LONG <= profit < _LONG
        pane = (self.panes, timing, int(profit) if fits else None, self.messages)
        self.panes, self.waiting, self.messages = self.panes + 1, None, 0
        return pane

    def _frame(self, key, panes: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame([(*key, *pane) for pane in panes],
                             columns=["category", "start_us", "pane_index", "timing", "profit", "messages"])
        return frame.astype({"start_us": "int64", "pane_index": "int64", "profit": "Int64", "messages": "int64"})


def labelled_panes(
    sales: DataFrame,
    delay_seconds: float = 0.0,
    length_seconds: int = 20,
    late_every: int = 5,
    allowed_lateness_seconds: float | None = None,
    accumulating: bool = False,
) -> DataFrame:
    """Early, on-time and late panes of a stream of sales, as
    :func:`paneflow.plans.retail.pane_profit` has them for a recorded feed.

    A batch of the stream is what a tick of arrival time is there, so the trigger's interval
    sets how often early panes fire.  A window's pane is sent with the next batch that has
    sales of it, as ``EARLY``, or once the watermark has passed the window, as ``ON_TIME``.
    Late sales are grouped by ``seq`` within a batch, and those of a later batch follow.

    Every window is remembered, unless ``allowed_lateness_seconds`` is given: it is then forgotten
    once the watermark is that far past its end.  Session streams started later use the state
    store that has timers, too; streams with a checkpoint keep theirs.
    """
    sales.sparkSession.conf.set(_STATE_STORE, _WITH_TIMERS)
    length_us = length_seconds * 1_000_000
    start_us = F.unix_micros("event_ts") - F.pmod(F.unix_micros("event_ts"), F.lit(length_us))
    allowed = F.lit(True)
    if allowed_lateness_seconds is not None:
        until = start_us + F.lit(length_us + int((allowed_lateness_seconds + delay_seconds) * 1_000_000))
        allowed = F.unix_micros("arrival_ts") <= until
    # Without its time column the rows that Spark takes for late reach the windows, too.
    rows = sales.withWatermark("event_ts", f"{int(delay_seconds * 1000)} milliseconds").select(
        "category", start_us.alias("start_us"), "seq", F.col("profit").cast("decimal(38,0)").alias("profit"),
        allowed.alias("allowed"),
    )
    allowed_ms = None if allowed_lateness_seconds is None else int(allowed_lateness_seconds * 1000)
    panes = rows.groupBy("category", "start_us").transformWithStateInPandas(
        WindowPanes(length_seconds * 1000, late_every, allowed_ms, accumulating),
        "category string, start_us long, pane_index long, timing string, profit long, messages long",
        "append", "eventTime",
    )
    return panes.select(
        "category", F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(length_us)).alias("window_end"),
        "pane_index", "timing", "profit", "messages",
    )


def every_n_panes(
    events: DataFrame, key: str, order: str, value: str, n: int, accumulating: bool,
    path: str, checkpoint: str, total: str = "profit", trigger: dict | None = None,
) -> StreamingQuery:
    """After every ``n``-th event of a key write ``(key, pane_index, total)``: the sum of the last
    ``n`` events, or with ``accumulating`` of all events so far.

    Within a batch events are ranked by ``order`` in blocks, so those of a hot key spread over
    tasks; events of later batches follow those of earlier ones.  Between batches only a row
    per key is carried.  Panes go to ``path/panes`` and carried rows to ``path/carried``, in a folder
    per batch that a repeated batch writes anew: nothing is lost or doubled.
    """
    carried_paths: dict[int, str] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        before = _carried(batch, key, f"{path}/carried/batch_id={batch_id - 1}" if batch_id else None)
        panes, after = (_running_totals if accumulating else _group_totals)(batch, before, key, order, value, n)
        panes.withColumnRenamed("total", total).write.mode("overwrite").parquet(f"{path}/panes/batch_id={batch_id}")
        carried_paths[batch_id] = f"{path}/carried/batch_id={batch_id}"
        after.write.mode("overwrite").parquet(carried_paths[batch_id])
        # The rows carried by the batch before may still be needed to repeat this one.
        if batch_id - 2 in carried_paths:
            remove_own(batch.sparkSession, carried_paths.pop(batch_id - 2))

    stream = events.select(key, order, value).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def read_panes(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`every_n_panes` has written."""
    return spark.read.parquet(f"{path}/panes").drop("batch_id")


def _carried(batch: DataFrame, key: str, path: str | None) -> DataFrame:
    """Per key the events ``seen`` before this batch and the total that its next pane starts from."""
    kind = batch.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, seen long, start long"
    return batch.sparkSession.read.schema(schema).parquet(path) if path else batch.sparkSession.createDataFrame([], schema)


def _ranked(batch: DataFrame, before: DataFrame, key: str, order: str, value: str) -> DataFrame:
    old = before.select(F.col(key).alias("_key"), "seen", "start")
    ranked = rank_in_order(batch, [key], order, value)
    rows = ranked.join(old, F.col(key).eqNullSafe(F.col("_key")), "left")
    seen, start = (F.coalesce(c, F.lit(0)) for c in ("seen", "start"))
    return rows.select(key, "_v", (F.col("_rank") + seen).alias("rank"), F.try_add("_cum", start).alias("total"))


def _running_totals(batch, before, key, order, value, n) -> tuple[DataFrame, DataFrame]:
    rows = _ranked(batch, before, key, order, value)
    panes = rows.where(F.col("rank") % n == 0).select(key, (F.col("rank") / n).cast("long").alias("pane_index"), "total")
    counted = before.union(batch.select(key, F.lit(1).cast("long"), F.col(value).cast("long")))
    return panes, counted.groupBy(key).agg(F.sum("seen").alias("seen"), F.try_sum("start").alias("start"))


def _group_totals(batch, before, key, order, value, n) -> tuple[DataFrame, DataFrame]:
    rows = _ranked(batch, before, key, order, value)
    pane = (F.floor((F.col("rank") - 1) / n) + 1).cast("long").alias("pane_index")
    # The group left open by earlier batches goes on where it stopped.
    opened = before.select(key, (F.floor(F.col("seen") / n) + 1).cast("long"), F.col("seen") % n, "start")
    groups = rows.select(key, pane, F.lit(1).cast("long").alias("events"), F.col("_v").cast("long").alias("total")).union(opened)
    groups = groups.groupBy(key, "pane_index").agg(F.sum("events").alias("events"), F.try_sum("total").alias("total"))
    last = groups.groupBy(key).agg(F.max(F.struct("pane_index", "events", "total")).alias("last")).select(key, "last.*")
    after = last.select(
        key, ((F.col("pane_index") - 1) * n + F.col("events")).alias("seen"),
        F.when(F.col("events") < n, F.col("total")).otherwise(0).alias("start"),
    )
    return groups.where(F.col("events") == n).drop("events"), after
