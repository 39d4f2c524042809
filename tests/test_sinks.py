"""Sinks: written results read back as they were computed.

The device positions built in this module are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from paneflow.plans import attendance, device, food
from paneflow.sources import sinks
from paneflow.sources.tables import read_table
from tests.conftest import sf_dir


def test_food_orders_append_by_day(spark, scratch):
    orders = read_table(spark, sf_dir("sf0.001"), "food_orders")
    path = os.path.join(scratch, "orders")
    day1 = food.cleansed(orders, F.lit(dt.date(2026, 3, 1)))
    food.append_to_path(day1, path)
    food.append_to_path(food.cleansed(orders, F.lit(dt.date(2026, 3, 2))), path)
    food.append_to_path(day1, path)  # a rerun appends again
    back = spark.read.parquet(path)
    counts = {r.ingest_date: r["count"] for r in back.groupBy("ingest_date").count().collect()}
    n = orders.count()
    assert counts == {dt.date(2026, 3, 1): 2 * n, dt.date(2026, 3, 2): n}
    assert {d for d in os.listdir(path) if d.startswith("ingest_date=")} == {
        "ingest_date=2026-03-01", "ingest_date=2026-03-02"}


def test_food_orders_catalog_table(spark, scratch):
    orders = read_table(spark, sf_dir("sf0.001"), "food_orders")
    day = food.cleansed(orders, F.lit(dt.date(2026, 3, 1)))
    food.append_to_table(day, "orders_clean", database="food_test")
    food.append_to_table(day, "orders_clean", database="food_test")
    assert spark.table("food_test.orders_clean").count() == 2 * orders.count()
    assert [r.partition for r in spark.sql("SHOW PARTITIONS food_test.orders_clean").collect()] == ["ingest_date=2026-03-01"]
    spark.sql("DROP TABLE food_test.orders_clean")
    spark.sql("DROP DATABASE food_test")


def test_routes_and_report_lines(spark, scratch):
    att = read_table(spark, sf_dir("sf0.001"), "attendance")
    routes = os.path.join(scratch, "routes")
    sinks.write_routes(attendance.routes(att), routes)
    back = spark.read.text(routes)
    assert back.count() == att.count()
    assert {r.route for r in back.select("route").distinct().collect()} <= {"start_a", "short", "long"}
    lines = os.path.join(scratch, "lines")
    report = attendance.locations_by_employee(att, read_table(spark, sf_dir("sf0.001"), "staff_contacts"))
    sinks.write_report_lines(report, lines)
    back = spark.read.schema(report.schema).json(lines)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, report.collect()))


def test_clean_and_quarantine_split(spark, scratch):
    att = attendance.with_reject_reason(read_table(spark, sf_dir("odd"), "attendance"))
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "q")
    sinks.write_clean_and_quarantine(att, "reason", clean, quarantine)
    assert spark.read.parquet(clean).count() + spark.read.parquet(quarantine).count() == att.count()
    assert spark.read.parquet(quarantine).count() == attendance.attendance_rejects(spark, sf_dir("odd")).count()


def test_latest_positions_merge_only_moves_forward(spark, scratch):
    cols = "macaddress string, recordtimestamp long, seq long, locationid string, xpos double, ypos double, confidence double"
    root = os.path.join(scratch, "positions")
    first = spark.createDataFrame([("m1", 100, 1, "L1", 1.0, 1.0, 0.5), ("m2", 100, 2, "L1", 2.0, 2.0, 0.5)], cols)
    device.merge_latest_positions(spark, first, root)
    second = spark.createDataFrame([("m1", 50, 9, "OLD", 0.0, 0.0, 0.1), ("m2", 200, 3, "L2", 3.0, 3.0, 0.9),
                                    ("m3", 10, 4, "L3", 4.0, 4.0, 0.2)], cols)
    path = device.merge_latest_positions(spark, second, root)
    got = {r.macaddress: r.locationid for r in spark.read.parquet(path).collect()}
    assert got == {"m1": "L1", "m2": "L2", "m3": "L3"}
    assert device.current_version(spark, root)[0] == 2
    # A merge that died half-way (a folder without its commit marker) is
    # ignored by readers and skipped by the next merge.
    os.makedirs(os.path.join(root, "version=00000003"))
    assert device.current_version(spark, root)[0] == 2
    path = device.merge_latest_positions(spark, first, root)
    assert path.endswith("version=00000004") and device.current_version(spark, root)[0] == 4
    assert {r.macaddress: r.locationid for r in spark.read.parquet(path).collect()} == got
