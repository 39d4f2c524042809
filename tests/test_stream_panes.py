"""Labelled and counted panes of streams against the rules for recorded feeds."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from paneflow.operators import panes as recorded
from paneflow.plans import retail
from paneflow.streaming import jobs, panes
from tests.conftest import sf_dir
from tests.test_streaming import staged_feed

SALES = "category string, seq long, event_ts timestamp, arrival_ts timestamp, profit long"
START = dt.datetime(2026, 3, 2)


def made_up_sales(ticks, largest):
    """A feed in which sales come up to 90 s late, and a last one that closes all windows."""
    chosen, rows = random.Random(5), []
    for tick in range(ticks):
        for _ in range(chosen.randint(4, 14)):
            arrival = tick * 5 + chosen.random() * 4.9
            event = max(0.0, arrival - chosen.choice([0, 1, 5, 30, 90]) * chosen.random())
            profit = None if chosen.random() < 0.05 else chosen.choice([chosen.randint(0, 50), largest])
            rows.append([chosen.choice("ab"), arrival, event, profit])
    rows.sort(key=lambda row: row[1])
    rows.append(["flush", ticks * 5.0, 10_000.0, 0])
    return [
        (category, seq, START + dt.timedelta(seconds=event), START + dt.timedelta(seconds=arrival), profit)
        for seq, (category, arrival, event, profit) in enumerate(rows)
    ]


@pytest.mark.parametrize("largest, options", [(2**62, {}), (70, {"accumulating": True, "allowed_lateness_seconds": 60, "late_every": 2})])
def test_labelled_panes_equal_those_of_the_recorded_feed_after_a_restart(spark, scratch, largest, options):
    rows = made_up_sales(14, largest)
    feed, out, checkpoint = (os.path.join(scratch, name) for name in ("feed", "out", "checkpoint"))
    by_tick = {}
    for row in rows:
        by_tick.setdefault((row[3] - START).seconds // 5, []).append(row)
    for half in (range(7), range(7, 15)):
        for tick in half:
            spark.createDataFrame(by_tick[tick], SALES).coalesce(1).write.parquet(f"{feed}/{tick:02d}")
            for name in os.listdir(f"{feed}/{tick:02d}"):
                os.utime(f"{feed}/{tick:02d}/{name}", (1_700_000_000 + tick, 1_700_000_000 + tick))
        source = spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True)
        jobs.wait(jobs.append_files(panes.labelled_panes(source.parquet(feed), **options), out, checkpoint))
    got = spark.read.parquet(out).where("category <> 'flush'").collect()
    want = retail.pane_profit(spark.createDataFrame(rows, SALES), **options).where("category <> 'flush'").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert {row.timing for row in got} == {"EARLY", "ON_TIME", "LATE"}


@pytest.mark.parametrize("accumulating", [False, True])
def test_panes_of_every_five_sales_equal_the_batch_report_across_restarts(spark, scratch, accumulating):
    files, feed, schema = staged_feed(spark, "store_messages", scratch, parts=4)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for file in files:
        os.link(file, os.path.join(feed, os.path.basename(file)))
        sales = retail.profit_sales(spark.readStream.schema(schema).parquet(feed))
        jobs.wait(panes.every_n_panes(sales, "category", "seq", "profit", 5, accumulating, out, checkpoint))
    report = retail.retail_profit_every_five_accumulating if accumulating else retail.retail_profit_every_five
    got = panes.read_panes(spark, out).select("category", "pane_index", "profit").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, report(spark, sf_dir("sf0.001")).collect()))


@pytest.mark.parametrize("accumulating", [False, True])
def test_panes_of_null_keys_and_small_batches(spark, scratch, accumulating):
    events = [(None if i % 3 else "x", i, i * i) for i in range(23)]
    schema = "k string, seq long, v long"
    feed, out, checkpoint = (os.path.join(scratch, name) for name in ("feed", "out", "checkpoint"))
    for start in range(0, 23, 4):
        spark.createDataFrame(events[start:start + 4], schema).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schema).parquet(feed)
        jobs.wait(panes.every_n_panes(stream, "k", "seq", "v", 3, accumulating, out, checkpoint, "total"))
    rule = recorded.every_n_accumulating if accumulating else recorded.every_n_discarding
    want = rule(spark.createDataFrame(events, schema), ["k"], "seq", "v", 3, "total").select("k", "pane_index", "total")
    got = panes.read_panes(spark, out).select("k", "pane_index", "total")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert len(os.listdir(f"{out}/carried")) >= 1


def test_panes_of_a_hot_key_are_listed_in_ranges(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    spark.range(95).select(F.lit("hot").alias("player_id")).write.parquet(feed)
    stream = spark.readStream.schema("player_id string").parquet(feed)
    found = jobs.count_panes(stream, "player_id", 3, chunk=4)
    jobs.wait(jobs.append_files(found, out, os.path.join(scratch, "checkpoint")))
    got = sorted((row.pane_index, row.score) for row in spark.read.parquet(out).collect())
    assert got == [(i, 3 * i) for i in range(1, 32)]
