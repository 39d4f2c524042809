"""Streams over the columns of a message broker.  All messages are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from paneflow.__main__ import PUBLISHERS, main
from paneflow.plans import device
from paneflow.sources.tables import read_table, with_envelope
from paneflow.streaming import jobs, publishers
from paneflow.streaming.landing import land, landed
from tests.conftest import sf_dir

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, headers array<struct<key string, value binary>>"
SALE = "1,Mumbai,2,Tea,1,5,{},1772409600"
EVENT = '{{"eventType":"{}","recordTimestamp":1,"deviceLocationUpdate":{{"device":{{"macAddress":"02:00"}},"location":{}}}}}'


def records(spark, rows):
    """Rows of (topic, offset, text, headers) as a broker's records."""
    return spark.createDataFrame(
        [(None, text.encode(), topic, 0, n, T0, [(k, v.encode()) for k, v in headers]) for topic, n, text, headers in rows], RECORD
    )


def stream_of(spark, folder):
    return spark.readStream.schema(RECORD).parquet(folder)


def test_envelope(spark):
    headers = [[], [("other", "x"), ("publish_ts", "2026-03-01 10:00:00")], [("publish_ts", "1772409600000")], [("publish_ts", "soon")]]
    rows = with_envelope(records(spark, [("t", n, "x", h) for n, h in enumerate(headers)])).orderBy("seq")
    got = [r[0] for r in rows.select(F.unix_seconds("publish_ts")).collect()]
    assert got == [None, 1772359200, 1772409600, None]
    assert with_envelope(rows).columns == rows.columns


def test_landing_survives_a_restart(spark, scratch):
    parts = [
        [("store_messages", 1, SALE.format(7), []), ("store_messages", 2, "junk", [("publish_ts", "1772409601000")]), ("unknown", 1, "x", [])],
        [("device_messages", 1, EVENT.format("DEVICE_LOCATION_UPDATE", '{"locationId":"a"}'), []),
         ("device_messages", 2, EVENT.format("DEVICE_LOCATION_UPDATE", "{}"), []), ("device_messages", 3, EVENT.format("OTHER", "{}"), []),
         ("device_messages", 4, "{", []), ("game_messages", 1, "x", [])],
    ]
    for part in parts:
        records(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/broker")
        for _ in range(2):
            jobs.wait(land(stream_of(spark, f"{scratch}/broker"), f"{scratch}/out", f"{scratch}/checkpoint"))
    ledger = {(r.topic, r.seq): r.status for r in landed(spark, f"{scratch}/out", "ledger").collect()}
    assert ledger == {
        ("store_messages", 1): "loaded", ("store_messages", 2): "rejected", ("unknown", 1): "rejected", ("device_messages", 1): "loaded",
        ("device_messages", 2): "rejected", ("device_messages", 3): "ignored", ("device_messages", 4): "rejected", ("game_messages", 1): "rejected",
    }
    assert landed(spark, f"{scratch}/out", "ledger").count() == 8 and landed(spark, f"{scratch}/out", "quarantine").count() == 5
    assert [(r.category, r.sell_price) for r in landed(spark, f"{scratch}/out", "store_messages").collect()] == [("Tea", 7)]
    assert [(r.locationid, r.macaddress) for r in landed(spark, f"{scratch}/out", "device_messages").collect()] == [("a", "02_00")]


@pytest.mark.parametrize("name", sorted(PUBLISHERS))
def test_every_publisher_runs_on_a_broker(spark, scratch, name):
    feed = read_table(spark, sf_dir("sf0.001"), PUBLISHERS[name][0])
    rows = feed.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                       F.col("seq").alias("offset"), F.col("arrival_ts").alias("timestamp"), F.array().cast("array<struct<key string, value binary>>").alias("headers"))
    rows.write.parquet(f"{scratch}/broker")
    outputs = PUBLISHERS[name][1](with_envelope(stream_of(spark, f"{scratch}/broker")))
    jobs.wait(publishers.publish_all(outputs, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert all(spark.read.parquet(f"{scratch}/out/{output}").count() for output in outputs)


def test_device_table_from_a_broker(spark, scratch):
    records(spark, [("d", 1, EVENT.format("DEVICE_LOCATION_UPDATE", '{"locationId":"a"}'), []), ("d", 2, "{", [])]).write.parquet(f"{scratch}/broker")
    jobs.wait(jobs.device_locations(with_envelope(stream_of(spark, f"{scratch}/broker")), *[f"{scratch}/{n}" for n in ("t", "q", "c")]))
    assert spark.read.parquet(f"{scratch}/t").count() == spark.read.parquet(f"{scratch}/q").count() == 1


def test_late_sales_change_published_profit(spark, scratch):
    for lines in (["1,Mumbai,2,Tea,1,5,7,1772409600", "1,Mumbai,2,Tea,1,5,7,1772499600"], ["1,Mumbai,2,Tea,1,5,8,1772409601"]):
        records(spark, [("s", n, line, []) for n, line in enumerate(lines)]).coalesce(1).write.mode("append").parquet(f"{scratch}/broker")
        outputs = publishers.retail_profit(with_envelope(stream_of(spark, f"{scratch}/broker")))
        jobs.wait(publishers.publish_all(outputs, f"{scratch}/out", f"{scratch}/checkpoint"))
    rows = spark.read.parquet(f"{scratch}/out/profit").orderBy("batch_id").collect()
    assert sorted(json.loads(r.value)["profit"] for r in rows if r.batch_id == rows[0].batch_id) == [2, 2]
    assert [json.loads(r.value)["profit"] for r in rows if r.batch_id != rows[0].batch_id] == [5]


def test_jobs_write_to_their_tables(spark, scratch):
    path = sf_dir("sf0.001")
    main(["attendance_rejects", path, f"{scratch}/attendance"])
    clean, bad = (spark.read.parquet(f"{scratch}/attendance/{t}") for t in ("table", "quarantine"))
    assert "reason" not in clean.columns and bad.count() > 0
    assert clean.count() + bad.count() == read_table(spark, path, "attendance").count()
    for _ in range(2):
        main(["clean_food_orders", path, "kitchen_test.orders"])
    assert spark.table("kitchen_test.orders").count() == 2 * read_table(spark, path, "food_orders").count()
    spark.sql("DROP DATABASE kitchen_test CASCADE")


def test_positions_are_merged_by_name(spark, scratch):
    event = '{{"eventType":"DEVICE_LOCATION_UPDATE","recordTimestamp":{},"deviceLocationUpdate":{{"device":{{"macAddress":"{}"}},"location":{{"locationId":"{}"}}}}}}'
    for run, rows in enumerate([[(5, "a", "new"), (1, "b", "old")], [(4, "a", "old"), (2, "b", "new")]]):
        feed = [(n, event.format(*r).encode(), T0) for n, r in enumerate(rows)]
        spark.createDataFrame(feed, "seq long, value binary, arrival_ts timestamp").write.parquet(f"{scratch}/{run}/device_messages.parquet")
        main(["device_latest_positions", f"{scratch}/{run}", f"{scratch}/positions"])
    current = spark.read.parquet(device.current_version(spark, f"{scratch}/positions")[1])
    assert {r.macaddress: r.locationid for r in current.collect()} == {"a": "new", "b": "new"}
