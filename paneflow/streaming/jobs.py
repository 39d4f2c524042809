"""Checkpointed streaming runners."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from paneflow.operators.panes import DEFAULT_BLOCK
from paneflow.session import new_run_dir, remove_own
from paneflow.sources.sinks import as_messages


def _start(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger)


def append_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append every row of a stream to files under ``path``.  The file sink
    records each committed batch in its log, so a restart from
    ``checkpoint`` neither loses nor repeats rows."""
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return _start(w, trigger).start(path)


def relay(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy each message's value, bytes unchanged, to a Parquet message
    folder."""
    return append_files(messages.select("value"), path, checkpoint, trigger=trigger)


def text_lines(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each message value as one line of text files."""
    return append_files(messages.select(F.col("value").cast("string").alias("value")), path, checkpoint, fmt="text", trigger=trigger)


def write_parsed(
    messages: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    outputs: Callable[[DataFrame], dict[str, DataFrame]],
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Parse every batch of a stream once and write several tables from it.

    The parsed rows wait in files of the shared folder until the tables are written.  A task
    then reads a bounded part of them and only the columns that its table needs.

    ``outputs`` gives the rows for each folder.  A batch has a folder of its own in each of
    them, which it writes anew if it is repeated after a failure, so no table loses or repeats
    rows, wherever the failure came.  ``partition_by`` holds for the tables that have these columns.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, parsed = batch.sparkSession, parse(batch)
        folder = new_run_dir(spark, "batches")
        try:
            parsed.write.parquet(f"{folder}/rows")
            rows = spark.read.schema(parsed.schema).parquet(f"{folder}/rows")
            for path, output in outputs(rows).items():
                parts = [c for c in partition_by if c in output.columns]
                output.write.mode("overwrite").partitionBy(*parts).parquet(f"{path}/batch_id={batch_id}")
        finally:
            remove_own(spark, folder)

    return _start(messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def device_locations(
    messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Flatten location updates into a table partitioned by ingestion date,
    and quarantine payloads that are not valid JSON objects."""
    from paneflow.functions.feeds import with_device_fields
    from paneflow.plans.device import flat_fields

    def outputs(parsed: DataFrame) -> dict[str, DataFrame]:
        return {
            table_path: flat_fields(parsed, F.current_date()),
            quarantine_path: parsed.where(~F.col("json_ok")).select(
                "seq", "arrival_ts", F.col("value").cast("string").alias("raw")),
        }

    return write_parsed(messages, with_device_fields, outputs, checkpoint, trigger, ["ingest_date"])


def updates_by_batch(
    aggregated: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregation in update mode and store each trigger's
    changed rows under ``path/batch_id=N``.  A batch replayed after a failure
    overwrites its own folder, so the output stays exactly-once; the current
    value of a key is its row in the highest batch (see
    :func:`latest_updates`).

    Without a watermark on the aggregation every window stays in the state
    store, so that a sale arriving however late still updates its window;
    a watermark (as in :func:`late_dropping_windows`) bounds the state at the
    price of dropping what arrives after it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    w = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(w, trigger).start()


def latest_updates(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current result of an :func:`updates_by_batch` output folder."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def count_panes(
    events: DataFrame, key: str, n: int, score: str = "score", chunk: int = DEFAULT_BLOCK
) -> DataFrame:
    """Streaming accumulating count panes: after every ``n``-th event of a
    key, emit ``(key, pane_index, score = n * pane_index)``.

    The only state per key is its running count, kept in the state store and
    restored from the checkpoint on restart.  Tasks count the events where they
    are read, so of a hot key only its counts meet in one task, and its panes are
    listed in ranges of ``chunk`` that spread over tasks.
    """

    def counted(batches):
        for batch in batches:
            found = pa.table([batch.column(0)], names=[key]).group_by(key).aggregate([([], "count_all")])
            yield from found.select([key, "count_all"]).rename_columns([key, "events"]).to_batches()

    out_schema = T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
    ])
    state_schema = T.StructType([T.StructField("seen", T.LongType())])

    def step(k, chunks, state):
        seen = state.get[0] if state.exists else 0
        total = seen + sum(int(c["events"].sum()) for c in chunks)
        state.update((total,))
        if total // n > seen // n:
            yield pd.DataFrame({key: [k[0]], "first": [seen // n + 1], "last": [total // n]})

    counts = events.select(key).mapInArrow(counted, f"`{key}` string, events long")
    fired = counts.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
    starts = F.explode(F.sequence("first", "last", F.lit(chunk).cast("bigint"))).alias("from")
    ranges = fired.select(key, "last", starts).repartition(key, "from")
    panes = ranges.select(key, F.explode(F.sequence("from", F.least("last", F.col("from") + chunk - 1))).alias("pane_index"))
    return panes.select(key, "pane_index", (F.col("pane_index") * n).alias(score))


def wait(queries: Sequence[StreamingQuery] | StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Block until run-to-completion queries finish; re-raise failures."""
    qs = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    for q in qs:
        finished = q.awaitTermination(timeout_seconds) if timeout_seconds else q.awaitTermination()
        if finished is False:
            q.stop()
        if q.exception() is not None:
            raise q.exception()


def publish(
    messages: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict | None = None,
    target: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a stream's ``value`` column to a message sink: ``fmt`` names
    the connector (``kafka`` with ``kafka.bootstrap.servers`` and ``topic``
    options on a cluster that has it; a file format with ``target`` as the
    folder otherwise)."""
    w = (
        messages.select("value").writeStream.format(fmt).outputMode("append")
        .option("checkpointLocation", checkpoint).options(**(options or {}))
    )
    w = _start(w, trigger)
    return w.start(target) if target else w.start()


def publish_updates(
    messages: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict | None = None,
    target: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish the changed results of an aggregation after every batch, places as in :func:`publish`.

    A file format gets a folder per batch, which a repeated batch writes anew.  A broker can
    get the messages of a batch twice after a failure; they say the same.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("value").write.format(fmt).options(**(options or {}))
        if target:
            out.mode("overwrite").save(f"{target}/batch_id={batch_id}")
        else:
            out.mode("append").save()

    w = messages.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(w, trigger).start()


def score_messages(battles: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The running battle counts of each ``key`` as messages, like ``('PL_1', 10)``."""
    text = F.concat(F.lit("('"), F.col(key), F.lit("', "), F.col("score").cast("string"), F.lit(")"))
    return as_messages(count_panes(battles, key, n), text)


def late_dropping_windows(
    sales: DataFrame, delay: str = "0 seconds", length: str = "20 seconds", time_col: str = "event_ts"
) -> DataFrame:
    """Profit per category and tumbling window with a watermark of
    ``delay`` behind the largest event time seen: a window is emitted once,
    when the watermark passes its end, and sales arriving after that are
    dropped.  State of closed windows is purged, so it stays bounded."""
    return (
        sales.withWatermark(time_col, delay)
        .groupBy("category", F.window(time_col, length).alias("w"))
        .agg(F.try_sum("profit").alias("profit"), F.count(F.lit(1)).alias("messages"))
        .select("category", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "profit", "messages")
    )


def session_means(
    battles: DataFrame,
    keys: Sequence[str] = ("game_id", "player_id", "weapon"),
    time_col: str = "event_ts",
    gap_seconds: int = 30,
    delay: str = "0 seconds",
) -> DataFrame:
    """Mean points per key and gap session on a stream (append mode: a
    session is emitted once the watermark has passed its end).

    Spark merges two events exactly one gap apart into one session, whereas
    such a gap must split; the window is therefore built with a gap one
    microsecond shorter and the microsecond is added back to its end.
    """
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    return (
        battles.withWatermark(time_col, delay)
        .groupBy(*keys, F.session_window(time_col, gap).alias("s"))
        .agg(F.avg("points").alias("avg_points"), F.count(F.lit(1)).alias("battles"))
        .select(*keys, F.col("s.start").alias("window_start"),
                (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("window_end"),
                "avg_points", "battles")
    )


def first_delay_panes(
    sales: DataFrame,
    delay_seconds: int = 10,
    length: str = "20 seconds",
    retention_seconds: int | None = None,
) -> DataFrame:
    """Streaming single pane per category and event-time window: the sales
    that arrive less than ``delay_seconds`` after the window's first
    arrival.  The pane is emitted once the arrival-time watermark passes
    that deadline; sales of the window arriving later are lost.

    The clock is the message's own ``arrival_ts`` (its processing time),
    which makes a replay of a recorded feed give the same panes as the live
    run.  A closed window keeps a small marker so that its stragglers are
    recognised as lost; ``retention_seconds`` of arrival time after closing it
    is forgotten, if given, and a later straggler would open the window anew.
    """
    out_schema = T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("profit", T.LongType()),
        T.StructField("messages", T.LongType()),
    ])
    state_schema = T.StructType([
        T.StructField("first_ms", T.LongType()),
        T.StructField("profit", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("closed", T.BooleanType()),
    ])
    delay_ms = delay_seconds * 1000

    def keep(state, first_ms, profit, messages, closed):
        # Spark forgets a group's timeout on every call, so it is set each time.
        state.update((first_ms, profit, messages, closed))
        until = first_ms + delay_ms
        if closed and retention_seconds is None:
            return
        if closed:
            until += retention_seconds * 1000
        state.setTimeoutTimestamp(max(until, state.getCurrentWatermarkMs() + 1))

    def step(k, chunks, state):
        category, w = k
        if state.hasTimedOut:
            first_ms, profit, messages, closed = state.get
            if closed:
                state.remove()
                return
            keep(state, first_ms, profit, messages, True)
            yield pd.DataFrame({
                "category": [category], "window_start": [w["start"]], "window_end": [w["end"]],
                "profit": [profit], "messages": [messages],
            })
            return
        pdf = pd.concat(list(chunks), ignore_index=True)
        arrival_ms = pdf["arrival_ms"]
        if state.exists:
            first_ms, profit, messages, closed = state.get
        else:
            first_ms, profit, messages, closed = int(arrival_ms.min()), 0, 0, False
        if not closed:
            inside = arrival_ms < first_ms + delay_ms
            profit += int(pdf.loc[inside, "profit"].sum())
            messages += int(inside.sum())
        keep(state, first_ms, profit, messages, closed)

    return (
        sales.withWatermark("arrival_ts", "0 seconds")
        .select("category", F.window("event_ts", length).alias("w"), "arrival_ts",
                F.unix_millis("arrival_ts").alias("arrival_ms"), "profit")
        .groupBy("category", "w")
        .applyInPandasWithState(step, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)
    )


def latest_positions_stream(
    messages: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None, keep: int = 5
) -> StreamingQuery:
    """Keep the device position table current from a stream of device
    events: every micro-batch's latest update per device is merged into the
    versioned table under ``table_root``.  Taking the later of two updates
    is idempotent, so a batch replayed after a failure leaves the table as
    it was.

    Of the versions that this query writes, the latest ``keep`` stay for readers that have opened
    them; those of earlier runs are left alone."""
    from paneflow.plans.device import latest_positions, located, merge_latest_positions

    if keep < 1:
        raise ValueError("keep must be at least 1")
    written: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        written.append(merge_latest_positions(batch.sparkSession, latest_positions(located(batch)), table_root))
        if len(written) > keep:
            remove_own(batch.sparkSession, written.pop(0))

    w = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(w, trigger).start()
