"""Inputs that the sample tables do not hold: large numbers, unreadable dates, broken JSON, late windows."""

import datetime as dt

from pyspark.sql import functions as F

from paneflow.functions.feeds import with_device_fields, with_game_fields, with_store_fields
from paneflow.plans import bank, device, retail

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_numbers_are_bounded_by_their_type_only(spark):
    battle = ",".join(["g", "p", "n", "t", "tn", "w", "3", "m", "o", "on", "ot", "otn", "ow", "4", "om", "{}", "1772409600"])
    rows = [(battle.format(n).encode(),) for n in ("1500000000", "2147483648", "x")]
    got = with_game_fields(spark.createDataFrame(rows, "value binary")).select("valid", "battle_time").collect()
    assert [r.valid for r in got] == [True, False, False]
    assert got[0].battle_time == 1_500_000_000
    sale = "1,Pune,2,Tea,1,5,{},1772409600"
    rows = [(sale.format(n).encode(),) for n in (2**63 - 1, 2**63)]
    assert [r.valid for r in with_store_fields(spark.createDataFrame(rows, "value binary")).collect()] == [True, False]


def test_customers_without_a_readable_payment_date_are_not_reported(spark):
    rows = [("c1", "A", "B", "o", "l", "Personal Loan", " 25-02-2026", " 30-02-2026", 5), ("c2", "A", "B", "o", "l", "Personal Loan", " 25-02-2026", " 20-02-2026", 5)]
    loans = spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, occupation string, loan_id string, loan_type string, due_date string, payment_date string, amount long")
    assert [r.customer_id for r in bank.loan_findings(loans).collect()] == ["c2"]


def test_only_whole_json_objects_count(spark):
    good = ['{"eventType":"a"}', ' {"eventType":"a","deviceLocationUpdate":{"xPos":"text"}}\n', "{}"]
    bad = ['{"a":1} x', "{'a':1}", '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "5", "", '{"a":', '{"a":1}]', '{"a":1},"y":{"b":2}']
    rows = [(t.encode(),) for t in good + bad]
    got = with_device_fields(spark.createDataFrame(rows, "value binary")).select("json_ok").collect()
    assert [r.json_ok for r in got] == [True] * len(good) + [False] * len(bad)


def sales(spark, rows):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    rows = [(i, "Tea", at(event), at(arrival), 1) for i, (event, arrival) in enumerate(rows)]
    return spark.createDataFrame(rows, "seq long, category string, event_ts timestamp, arrival_ts timestamp, profit long")


def test_late_sales_of_windows_before_the_first_watermark(spark):
    feed = sales(spark, [(1000, 1000), (5, 1010), (1001, 1011)])
    got = retail.on_time_profit(feed).agg(F.sum("messages")).first()[0]
    assert got == 2


def test_sales_hours_late_fire_a_late_pane(spark):
    feed = sales(spark, [(1, 1), (100, 100), *[(2, 7300 + i) for i in range(5)]])
    timing = [r.timing for r in retail.pane_profit(feed).orderBy("window_start", "pane_index").collect()]
    assert timing == ["ON_TIME", "LATE", "ON_TIME"]


def test_a_sale_far_in_the_future_costs_no_memory(spark):
    feed = sales(spark, [(1, 1), (10**12 // 400, 5), (2, 20)])
    assert retail.on_time_profit(feed).agg(F.sum("messages")).first()[0] == 2


# Numbers that no till or sensor sends, made up for the tests.
HUGE = 2**63 - 1


def feed_of(spark, values):
    rows = [(i, v.encode(), T0, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, value binary, arrival_ts timestamp, publish_ts timestamp")


def test_oversized_prices_and_times_stop_no_sales_report(spark):
    lines = ["1,Mumbai,2,Tea,2,5,7,1772409600", "1,Mumbai,2,Tea,9,0,{},1772409600", "1,Mumbai,2,Tea,1,0,{},1772409600",
             "1,Mumbai,2,Tea,1,0,{},1772409600", "1,Mumbai,2,Tea,1,5,7,1772409600000000", "1,Mumbai,2,Coffee,2,5,7,1772409600"]
    feed = feed_of(spark, [x.format(HUGE) for x in lines])
    assert [r.seq for r in retail.quarantine(feed).collect()] == [4]
    sales = retail.profit_sales(feed)
    # The sum of the tea doesn't fit; that of the coffee is unharmed.
    for report in (retail.windowed_profit(sales), retail.session_profit(sales), retail.first_delay_profit(sales), retail.pane_profit(sales)):
        assert {r.category: r.profit for r in report.collect()} == {"Tea": None, "Coffee": 4}
    assert {r.category: r.profit for r in retail.by_store_day(feed).collect()} == {"Tea": None, "Coffee": 4}
    assert retail.losses(feed).count() == 0 and retail.lateness_by_hour(feed).count() == 1


def test_oversized_record_times_and_repeated_keys_of_devices(spark):
    event = ('{{"eventType":"x","eventType":"DEVICE_LOCATION_UPDATE","recordTimestamp":{},"deviceLocationUpdate":'
             '{{"device":{{"macAddress":"02:00"}},"location":{{"locationId":"{}"}}}}}}')
    feed = feed_of(spark, [event.format(1772409600000, "a"), event.format(1772409660000, "b"), event.format(HUGE, "c"), event.format(-HUGE, "d")])
    assert device.rejects(feed).count() == 0 and device.flattened(feed).count() == 4
    assert device.hourly_occupancy(feed).count() == 4
    assert {r.locationid for r in device.visits(feed).collect()} == {r.locationid for r in device.hierarchy_occupancy(feed).collect()} == {"a", "b"}
    assert [(r.from_location, r.to_location, r.mean_seconds) for r in device.moves(feed).collect()] == [("a", "b", 60.0)]
