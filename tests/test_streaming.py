"""Streaming forms: equal to the batch forms, and restartable from their
checkpoints without losing or repeating output."""

import os

import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paneflow.plans import device, game, retail
from paneflow.sources.tables import read_table
from paneflow.streaming import jobs
from tests.conftest import sf_dir


def split_table(table: str, src_dir: str, dst_dir: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files ordered by seq, to feed a stream in
    installments."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by("seq")
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def staged_feed(spark, table, scratch, parts=3):
    src = os.path.join(scratch, "all")
    os.makedirs(src)
    files = split_table(table, sf_dir("sf0.001"), src, parts)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    schema = spark.read.parquet(files[0]).schema
    return files, feed, schema


def test_relay_restart_neither_loses_nor_repeats(spark, scratch):
    files, feed, schema = staged_feed(spark, "game_messages", scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, f in enumerate(files):
        os.link(f, os.path.join(feed, os.path.basename(f)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)
        jobs.wait(jobs.relay(stream, out, ckpt))
    got = sorted(bytes(r.value) for r in spark.read.parquet(out).collect())
    want = sorted(bytes(r.value) for r in read_table(spark, sf_dir("sf0.001"), "game_messages").collect())
    assert got == want


def test_text_lines_equal_payloads(spark, scratch):
    files, feed, schema = staged_feed(spark, "device_messages", scratch, parts=2)
    for f in files:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.wait(jobs.text_lines(spark.readStream.schema(schema).parquet(feed), out, ckpt))
    jobs.wait(jobs.text_lines(spark.readStream.schema(schema).parquet(feed), out, ckpt))  # a rerun adds nothing
    got = sorted(r.value for r in spark.read.text(out).collect())
    want = sorted(r.v for r in read_table(spark, sf_dir("sf0.001"), "device_messages").select(F.col("value").cast("string").alias("v")).collect())
    assert got == want


def test_count_panes_stream_equals_batch_across_restarts(spark, scratch):
    files, feed, schema = staged_feed(spark, "game_messages", scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for f in files:
        os.link(f, os.path.join(feed, os.path.basename(f)))
        stream = spark.readStream.schema(schema).parquet(feed)
        panes = jobs.count_panes(game.battles(stream), "player_id", 10)
        jobs.wait(jobs.append_files(panes, out, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("player_id", "pane_index", "score").collect())
    want = sorted(tuple(r) for r in game.player_scores(spark, sf_dir("sf0.001")).collect())
    assert got == want


def test_profit_updates_stream_equals_batch(spark, scratch):
    files, feed, schema = staged_feed(spark, "store_messages", scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for f in files:
        os.link(f, os.path.join(feed, os.path.basename(f)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)
        jobs.wait(jobs.updates_by_batch(retail.windowed_profit(retail.profit_sales(stream)), out, ckpt))
    got = sorted(tuple(r) for r in jobs.latest_updates(spark, out, ["category", "window_start"]).select(
        "category", "window_start", "window_end", "profit").collect())
    want = sorted(tuple(r) for r in retail.retail_profit_tumbling(spark, sf_dir("sf0.001")).collect())
    assert got == want


def test_device_locations_stream_equals_batch(spark, scratch):
    files, feed, schema = staged_feed(spark, "device_messages", scratch, parts=2)
    for f in files:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    stream = spark.readStream.schema(schema).parquet(feed)
    paths = [os.path.join(scratch, p) for p in ("t", "q", "c")]
    jobs.wait(jobs.device_locations(stream, *paths))
    got = spark.read.parquet(paths[0])
    assert got.select("ingest_date").distinct().count() == 1
    cols = device.LOCATION_COLUMNS
    want = device.device_locations(spark, sf_dir("sf0.001")).select(*cols)
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    bad = spark.read.parquet(paths[1]).count()
    assert bad == device.device_message_rejects(spark, sf_dir("sf0.001")).where("reason = 'bad_json'").count()


def test_failure_between_two_outputs_neither_loses_nor_repeats_rows(spark, scratch):
    feed, first, second, checkpoint = (os.path.join(scratch, p) for p in ("feed", "first", "second", "checkpoint"))
    parsed, failing = [], [True]

    def parse(batch):
        parsed.append(batch)
        return batch.withColumn("even", F.col("id") % 2 == 0)

    def outputs(rows):
        found = {first: rows.where("even"), second: rows.where("not even")}
        # Made up for the test: the run ends after the first table is written.
        return {first: found[first], second: rows.where(F.raise_error(F.lit("lost")).isNull())} if failing[0] else found

    for start in (0, 50):
        spark.range(start, start + 50).write.mode("append").parquet(feed)
        failing[0] = start == 50
        for _ in range(2):
            query = jobs.write_parsed(spark.readStream.schema("id long").parquet(feed), parse, outputs, checkpoint)
            try:
                jobs.wait(query)
            except StreamingQueryException:
                assert failing[0]
                failing[0] = False
    assert sorted(r.id for r in spark.read.parquet(first).collect()) == list(range(0, 100, 2))
    assert sorted(r.id for r in spark.read.parquet(second).collect()) == list(range(1, 100, 2))
    assert len(parsed) == 3  # one parse a batch, and one for the repeated batch


def test_outputs_read_parsed_rows_from_files_that_go_with_the_batch(spark, scratch):
    feed, table, checkpoint = (os.path.join(scratch, p) for p in ("feed", "table", "checkpoint"))
    spark.range(50).coalesce(1).write.parquet(feed)
    kept, files = [], []

    def outputs(rows):
        kept.append(rows.storageLevel.useMemory)
        files.extend(rows.inputFiles())
        return {table: rows}

    jobs.wait(jobs.write_parsed(spark.readStream.schema("id long").parquet(feed), lambda batch: batch, outputs, checkpoint))
    assert spark.read.parquet(table).count() == 50
    assert kept == [False]
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)


def test_session_stream_equals_batch(spark, scratch):
    src = sf_dir("sf0.001")
    msgs = read_table(spark, src, "game_messages")
    battles_batch = game.battles(msgs)
    # Feed the battles in event-time order, then one far-future battle that
    # closes every session still open.
    ordered = battles_batch.orderBy("event_ts")
    feed = os.path.join(scratch, "feed")
    ordered.write.parquet(feed)
    last = battles_batch.orderBy(F.col("event_ts").desc()).limit(1).withColumn(
        "event_ts", F.col("event_ts") + F.expr("INTERVAL 3650 DAYS")).withColumn("game_id", F.lit("flush"))
    last.write.mode("append").parquet(feed)
    stream = spark.readStream.schema(ordered.schema).parquet(feed)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.wait(jobs.append_files(jobs.session_means(stream), out, ckpt))
    got = spark.read.parquet(out).where("game_id <> 'flush'")
    want = game.weapon_session_means(battles_batch)
    cols = ["game_id", "player_id", "weapon", "window_start", "window_end", "battles"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_publish_encoded_messages(spark, scratch):
    from paneflow.sources import sinks

    sessions = game.weapon_session_messages(spark, sf_dir("sf0.001"))
    out = os.path.join(scratch, "msgs")
    sinks.write_messages(sinks.as_messages(sessions, F.col("message")), out)
    got = sorted(bytes(r.value).decode("utf-8") for r in spark.read.parquet(out).collect())
    assert got == sorted(r.message for r in sessions.collect())
    assert all(m.endswith(" average battle points ") for m in got)


def test_late_rows_dropped_by_watermark(spark, scratch):
    import datetime as dt

    # Made-up sales: the one at 3 s arrives after later sales have moved the
    # watermark past its window, so it is dropped.  Spark filters late rows
    # with the watermark of the previous batch, hence the two later sales.
    base = dt.datetime(2026, 3, 2)
    rows = [("Groceries", base + dt.timedelta(seconds=s), p)
            for s, p in [(1, 5), (2, 7), (45, 1), (46, 1), (3, 100), (90, 1)]]
    feed = os.path.join(scratch, "feed")
    for i, r in enumerate(rows):
        spark.createDataFrame([r], "category string, event_ts timestamp, profit long").write.parquet(f"{feed}/{i:02d}")
    stream = spark.readStream.schema("category string, event_ts timestamp, profit long") \
        .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(feed)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.wait(jobs.append_files(jobs.late_dropping_windows(stream), out, ckpt))
    got = {(r.window_start.second, r.profit) for r in spark.read.parquet(out).collect()}
    assert (0, 12) in got and (0, 112) not in got and (40, 2) in got


def test_first_delay_panes_stream_equal_batch(spark, scratch):
    import datetime as dt

    src = sf_dir("sf0.001")
    sales = retail.profit_sales(read_table(spark, src, "store_messages"))
    cols = ["seq", "category", "event_ts", "arrival_ts", "profit"]
    ordered = sales.select(*cols).orderBy("arrival_ts")
    feed = os.path.join(scratch, "feed")
    ordered.write.parquet(feed)
    # A made-up sale arriving long after everything else moves the arrival
    # watermark past every deadline, so every pane is emitted.
    last = spark.createDataFrame(
        [(10**12, "flush", dt.datetime(2100, 1, 1), dt.datetime(2100, 1, 1), 0)],
        "seq long, category string, event_ts timestamp, arrival_ts timestamp, profit long",
    )
    last.write.mode("append").parquet(feed)
    stream = spark.readStream.schema(ordered.schema).parquet(feed)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.wait(jobs.append_files(jobs.first_delay_panes(stream), out, ckpt))
    # A second run over the same checkpoint adds nothing.
    jobs.wait(jobs.append_files(jobs.first_delay_panes(spark.readStream.schema(ordered.schema).parquet(feed)), out, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(out).where("category <> 'flush'").collect())
    want = sorted(tuple(r) for r in retail.first_delay_profit(sales).collect())
    assert got == want


def test_watermarked_updates_end_at_the_append_result(spark, scratch):
    src = sf_dir("sf0.001")
    sales = retail.profit_sales(read_table(spark, src, "store_messages"))
    cols = ["seq", "category", "event_ts", "arrival_ts", "profit"]
    feed = os.path.join(scratch, "feed")
    sales.select(*cols).orderBy("arrival_ts").repartition(1).write.parquet(feed)
    schema = spark.read.parquet(feed).schema
    app, upd = os.path.join(scratch, "append"), os.path.join(scratch, "updates")
    jobs.wait(jobs.append_files(jobs.late_dropping_windows(spark.readStream.schema(schema).parquet(feed), "60 seconds"),
                                app, os.path.join(scratch, "c1")))
    jobs.wait(jobs.updates_by_batch(jobs.late_dropping_windows(spark.readStream.schema(schema).parquet(feed), "60 seconds"),
                                    upd, os.path.join(scratch, "c2")))
    final = jobs.latest_updates(spark, upd, ["category", "window_start"])
    closed = spark.read.parquet(app)
    # Every window the append run closed has the same total in the update run.
    joined = closed.join(final, ["category", "window_start"]).where(closed["profit"] != final["profit"])
    assert closed.count() > 0 and joined.count() == 0


def test_latest_positions_stream_equals_batch(spark, scratch):
    files, feed, schema = staged_feed(spark, "device_messages", scratch, parts=3)
    root, ckpt = os.path.join(scratch, "positions"), os.path.join(scratch, "ckpt")
    for f in files:
        os.link(f, os.path.join(feed, os.path.basename(f)))
        jobs.wait(jobs.latest_positions_stream(spark.readStream.schema(schema).parquet(feed), root, ckpt))
    _, path = device.current_version(spark, root)
    got = sorted(map(tuple, spark.read.parquet(path).select(*device.POSITION_COLUMNS).collect()), key=repr)
    want = sorted(map(tuple, device.device_latest_positions(spark, sf_dir("sf0.001")).collect()), key=repr)
    assert got == want


def test_position_stream_keeps_its_latest_versions_and_those_of_earlier_runs(spark, scratch):
    files, feed, schema = staged_feed(spark, "device_messages", scratch, parts=5)
    root, checkpoint = os.path.join(scratch, "positions"), os.path.join(scratch, "checkpoint")
    for part in (files[:1], files[1:]):
        for file in part:
            os.link(file, os.path.join(feed, os.path.basename(file)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)
        jobs.wait(jobs.latest_positions_stream(stream, root, checkpoint, keep=2))
    assert sorted(os.listdir(root)) == [f"version={n:08d}" for n in (1, 4, 5)]
    got = spark.read.parquet(device.current_version(spark, root)[1]).select(*device.POSITION_COLUMNS)
    want = device.device_latest_positions(spark, sf_dir("sf0.001"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
