"""Hand-worked cases of the retail, device and window rules on rows built here.

All stores, sales and device events in this module are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from paneflow.operators.panes import every_n_accumulating, every_n_discarding
from paneflow.plans import device, retail

BASE = dt.datetime(2026, 3, 2)
ENVELOPE = "seq long, value binary, arrival_ts timestamp, publish_ts timestamp"


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def store_messages(spark, lines):
    """Made-up sales feed messages, one per line, arriving in order."""
    rows = [(i, bytearray(line.encode()), at(i), None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_profit_keeps_mumbai_and_drops_pune(spark):
    ts = int(BASE.timestamp())
    msgs = store_messages(spark, [
        f"north-1,Mumbai,tea-250,Drinks,3,120,95,{ts}\r\n",
        f"hill-4,Pune,tea-250,Drinks,1,120,150,{ts}\r\n",
        f"north-2,Mumbai ,tea-100,Drinks,2,50,70,{ts}\n",
        f"lake-7,Bangalore,kite,Toys, NA ,300,410,{ts}\n",
    ])
    got = [(r.category, r.profit) for r in retail.windowed_profit(retail.profit_sales(msgs)).collect()]
    assert got == [("Drinks", -75)]


def test_tumbling_and_sliding_window_bounds(spark):
    ts = int(BASE.timestamp())
    msgs = store_messages(spark, [f"S,Mumbai,P,Toys,1,0,1,{ts + s}" for s in (19, 20, 30)])
    sales = retail.profit_sales(msgs)

    def windows(df):
        return sorted((int((r.window_start - BASE).total_seconds()), int((r.window_end - BASE).total_seconds()), r.profit)
                      for r in df.collect())

    assert windows(retail.windowed_profit(sales)) == [(0, 20, 1), (20, 40, 2)]
    thirty = retail.windowed_profit(sales.where(F.col("event_ts") == at(30)), length="30 seconds", every="10 seconds")
    assert [(s, e) for s, e, _ in windows(thirty)] == [(10, 40), (20, 50), (30, 60)]


def test_every_five_discarding_and_accumulating(spark):
    df = spark.createDataFrame([("k", i, i) for i in range(1, 13)], "k string, seq long, v long")
    disc = sorted((r.pane_index, r.total) for r in every_n_discarding(df, ["k"], "seq", "v", 5, "total", 4).collect())
    acc = sorted((r.pane_index, r.total) for r in every_n_accumulating(df, ["k"], "seq", "v", 5, "total", 4).collect())
    assert disc == [(1, 15), (2, 40)] and acc == [(1, 15), (2, 55)]


def test_first_delay_pane_holds_early_arrivals_only(spark):
    sales = spark.createDataFrame(
        [("Toys", i, at(5), at(a), 1) for i, a in enumerate((0, 4, 12))],
        "category string, seq long, event_ts timestamp, arrival_ts timestamp, profit long",
    )
    got = [(r.profit, r.messages) for r in retail.first_delay_profit(sales).collect()]
    assert got == [(2, 2)]


def test_device_rows_rewrite_mac_and_keep_redeliveries(spark):
    # Made-up device events: an update, another event type and a truncated payload.
    update = json.dumps({"recordTimestamp": 1772410716562, "eventType": "DEVICE_LOCATION_UPDATE",
                         "deviceLocationUpdate": {"device": {"macAddress": "aa:bb:cc"},
                                                  "location": {"locationId": "L1"}, "xPos": 1.5}})
    other = json.dumps({"recordTimestamp": 1, "eventType": "DEVICE_ENTRY", "deviceEvent": {}})
    payloads = [update, update, other, update[:40]]
    msgs = spark.createDataFrame(
        [(i, bytearray(p.encode()), at(i)) for i, p in enumerate(payloads)], "seq long, value binary, arrival_ts timestamp"
    )
    rows = device.flattened(msgs).collect()
    assert [(r.macaddress, r.locationid, r.xpos, r.ypos) for r in rows] == [("aa_bb_cc", "L1", 1.5, None)] * 2
    assert [(r.seq, r.reason) for r in device.rejects(msgs).collect()] == [(3, "bad_json")]
    assert device.flattened(msgs.dropDuplicates(["value"])).count() == 1
