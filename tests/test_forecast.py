"""Demand forecasts and moves between locations on rows built here."""

import datetime
import json

from paneflow.plans import device, retail

FEED = "seq long, value binary, arrival_ts timestamp"
MONDAY = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.UTC)


def test_weekly_pattern_is_forecast(spark):
    rows = []
    for day in range(35):  # made-up sales: pieces follow the weekday
        at = MONDAY + datetime.timedelta(days=day)
        line = f"S1,Pune,P1,Toys,{day % 7 + 1},1,2,{int(at.timestamp())}\n"
        rows += [(2 * day, line.encode(), at), (2 * day + 1, line.encode(), at)]
    rows.append((99, b"S2,Pune,P1,Toys,5,1,2,%d\n" % int((MONDAY + datetime.timedelta(days=90)).timestamp()), MONDAY))
    got = retail.demand_forecast(spark.createDataFrame(rows, FEED)).orderBy("day").collect()
    assert [(r.store_id, (r.day - MONDAY.date()).days, r.pieces) for r in got] == [("S1", 35 + i, i + 1.0) for i in range(7)]


def test_moves_cross_blocks(spark):
    steps = [("a", 0), ("a", 5), ("b", 25), ("a", 500), ("a", 501), ("b", 502)]
    rows = [
        (i, json.dumps({
            "eventType": "DEVICE_LOCATION_UPDATE", "recordTimestamp": at * 1000,
            "deviceLocationUpdate": {"device": {"macAddress": "0A" if i % 2 else "0a"}, "location": {"locationId": place}},
        }).encode(), MONDAY)
        for i, (place, at) in enumerate(steps)
    ]
    for block in (1000, 20_000, 3_600_000):
        got = {tuple(r) for r in device.moves(spark.createDataFrame([*rows, rows[2]], FEED), block).collect()}
        assert got == {("a", "b", 2, 1, 10.5), ("b", "a", 1, 1, 475.0)}
