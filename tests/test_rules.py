"""Hand-worked boundary cases of the business rules, on rows built here.

Every id, name, amount and date in this module is made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from paneflow.functions.scoring import battle_points, card_points
from paneflow.operators.grouping import cogroup
from paneflow.plans import attendance, bank, food, payroll, text
from paneflow.plans.bank import longest_gap

CARD_COLS = "customer_id string, first_name string, last_name string, relationship_id string, card_type string, " \
    "max_limit long, spent long, cash_withdrawn long, payment_cleared long, payment_date string"
LOAN_COLS = "customer_id string, first_name string, last_name string, occupation string, loan_id string, " \
    "loan_type string, due_date string, amount long, payment_date string"
ATT_COLS = "emp_id string, name string, dept_id int, dept string, day string"


@pytest.mark.parametrize("limit,spent,paid,at_or_over,exact", [
    (500, 490, 101, 1, 1),
    (500, 100, 70, 0, 0),
    (500, 500, 500, 0, 0),
    (500, 500, 350, 1, 1),
    (500, 500, 349, 3, 3),
    (500, 600, 100, 3, 1),
    (500, 600, None, 0, 0),
])
def test_card_points(spark, limit, spent, paid, at_or_over, exact):
    df = spark.createDataFrame([(limit, spent, paid)], "max_limit long, spent long, payment_cleared long")
    row = df.select(card_points().alias("a"), card_points("exact").alias("e")).first()
    assert (row.a, row.e) == (at_or_over, exact)


@pytest.mark.parametrize("months,result", [
    ([1, 5, 6, 7, 8, 9, 10, 11, 12], 3),
    ([4, 5, 6, 7, 8, 9, 10, 11, 12], 3),
    ([1, 2, 3, 4, 5, 6, 7, 8, 9], 3),
    ([1, 5, 6, 7, 9, 10, 11, 12], 3),
    ([1, 4, 5, 8, 9, 10, 11, 12], 0),
    ([1, 3, 5, 7, 9, 11, 12], 5),
    ([1, 1, 3, 5, 7, 9, 11, 12], 0),
])
def test_personal_loan_rule(spark, months, result):
    rows = [("C1", "Ann", "Lee", "Chef", "L1", "Personal Loan", " 25-01-2026", 100, f" 25-{m:02d}-2026") for m in months]
    loans = spark.createDataFrame(rows, LOAN_COLS)
    got = bank.loan_findings(loans).collect()
    if result == 0:
        assert got == []
    else:
        assert [(r.customer_id, r.name, r.loan_type, r.missed) for r in got] == [("C1", "Ann Lee", "Personal Loan", result)]


def test_strict_rule_counts_four_missed(spark):
    months = [1, 4, 5, 8, 9, 10, 11, 12]
    rows = [("C1", "Ann", "Lee", "Chef", "L1", "Personal Loan", " 25-01-2026", 100, f" 25-{m}-2026") for m in months]
    got = bank.loan_findings(spark.createDataFrame(rows, LOAN_COLS), total_over=3, run_over=1).collect()
    assert [r.missed for r in got] == [4]


def test_longest_gap_fences(spark):
    df = spark.createDataFrame([([3, 4],), ([],), ([1, 12],)], "m array<int>")
    assert [r[0] for r in df.select(longest_gap(F.col("m"))).collect()] == [8, 12, 10]


def test_medical_late_rule(spark):
    def line(cid, due, paid):
        return (cid, "Bo", "Ng", "Nurse", "L9", "Medical Loan ", f" {due}", 50, f" {paid}")
    rows = [line("A", "5-01-2026", "5-01-2026")] * 3  # paid on the due date: never late
    rows += [line("B", "5-01-2026", "6-01-2026")] * 2  # two late: dropped
    rows += [line("C", "5-01-2026", "06-01-2026")] * 3  # three late: kept
    rows += [line("D", "5-01-2026", "30-02-2026")] * 3  # unparsable payment dates are left out
    got = bank.loan_findings(spark.createDataFrame(rows, LOAN_COLS)).collect()
    assert [(r.customer_id, r.missed) for r in got] == [("C", 3)]


@pytest.mark.parametrize("bt,own,opp,loc,opp_loc,points", [
    (20, 7, 2, "Dunes", "Marsh", 9),
    (9, 1, 3, "Dunes", "Dunes", 1),
    (10, 9, 3, "Dunes", "Marsh", 10),
    (21, 6, 3, "Dunes", "Dunes", 5),
    (30, 4, 2, "Dunes", "Dunes", 4),
    (31, 5, 5, "Dunes", "Dunes", 3),
    (40, 5, 5, "Dunes", "Dunes", 3),
    (41, 5, 5, "Dunes", "dunes", 5),
])
def test_battle_points(spark, bt, own, opp, loc, opp_loc, points):
    df = spark.createDataFrame(
        [(bt, own, opp, loc, opp_loc)],
        "battle_time int, weapon_rank int, opp_weapon_rank int, map_location string, opp_map_location string",
    )
    assert df.select(battle_points()).first()[0] == points


def test_words_split_on_everything_but_a_to_z(spark):
    df = spark.createDataFrame([("King's café 2b",), (None,), ("ÀB-cd",)], "text string")
    got = sorted((r.word, r.n) for r in text.count_words(df).collect())
    assert got == [("b", 2), ("caf", 1), ("cd", 1), ("king", 1), ("s", 1)]


def test_mean_is_nan_when_empty(spark):
    vals = [3100, 2450, -150]  # made up, with a correction
    df = spark.createDataFrame([("x", "E1", v) for v in vals] + [("y", "E2", None)], "name string, id string, salary long")
    assert payroll.mean_of(df, "salary", "m").first().m == 1800
    empty = spark.createDataFrame([], "name string, id string, salary long")
    assert math.isnan(payroll.mean_of(empty, "salary", "m").first().m)


def test_cogroup_keeps_sides_without_cross_product(spark):
    left = spark.createDataFrame([("k", 1), ("k", 2), ("k", 2), ("only_left", 5)], "id string, a int")
    right = spark.createDataFrame([("k", "x"), ("k", "y")], "id string, b string")
    rows = {r.id: r for r in cogroup(left, right, "id", "l", ["a"], "r", ["b"]).collect()}
    assert [x.a for x in rows["k"].l] == [1, 2, 2] and [x.b for x in rows["k"].r] == ["x", "y"]
    assert rows["only_left"].r == []


def test_attendance_rules(spark):
    rows = [
        ("E1", "Ana", 10, "Accounts", "7-03-2026"),
        ("E1", "Ana", 10, "Accounts", "7-03-2026"),  # repeated line counts twice
        ("E2", "Al", 10, "Accounts", "8-03-2026"),  # 2 characters: outside 3-10
        ("E3", "Maximiliano", 10, "Accounts", "8-03-2026"),  # 11 characters
        ("E8", "Bartholome", 10, "Accounts", "9-03-2026"),  # 10 characters
        ("E4", "Kyle", 10, "Accounts\r", "8-03-2026"),  # dept with CR is not Accounts
        ("E5", "anna", 20, "HR", "30-02-2026"),
        ("E6", "Marco", None, "hr ", "2026-03-04"),
        ("E7", "  ", 30, "Finance", "1-1-2026"),
    ]
    att = spark.createDataFrame(rows, ATT_COLS)
    counts = {r.name: r.days for r in attendance.lines_per_group(att, ["Accounts"], ["name"]).collect()}
    assert counts == {"Ana": 2, "Al": 1, "Maximiliano": 1, "Bartholome": 1}
    excluded = spark.createDataFrame([("E9\r",), ("E9",)], "emp_id string")
    got = {(r.emp_id, r.name, r.days) for r in attendance.excluding(att, excluded).collect()}
    assert got == {("E1", "Ana", 2), ("E8", "Bartholome", 1)}
    routes = {r.name: r.route for r in attendance.routes(att).collect()}
    assert routes["Ana"] == "start_a" and routes["anna"] == "short" and routes["Marco"] == "long"
    reasons = {r.emp_id: r.reason for r in attendance.with_reject_reason(att).collect()}
    assert reasons == {"E1": None, "E2": None, "E3": None, "E4": None, "E5": "bad_day", "E6": "bad_dept_id",
                       "E7": "blank_name", "E8": None}
    daily = {(r.day, r.dept): (r.present, r.lines) for r in attendance.daily_by_dept(att).collect()}
    assert daily[(dt.date(2026, 3, 8), "ACCOUNTS")] == (3, 3)


def test_regular_threshold_is_strict(spark):
    rows = [("E1", "Ana", 10, "HR", "1-01-2026")] * 30 + [("E2", "Bo", 10, "HR", "1-01-2026")] * 31
    got = attendance.regular(spark.createDataFrame(rows, ATT_COLS)).collect()
    assert [(r.name, r.days, r.label) for r in got] == [("Bo", 31, "Regular employee")]


def test_food_cleansing(spark):
    cols = ", ".join(f"{c} string" for c in food.ORDER_FIELDS)
    row = ("C1", "2026-03-02", "10:00:00", "O1", "Fish & Chips?", "12.50", "CARD", "Café %Rio", "Delivered", None, None)
    got = food.cleansed(spark.createDataFrame([row], cols), F.lit(dt.date(2026, 1, 1))).first()
    assert got["items"] == "fish  chips" and got["restaurant"] == "café rio" and got["ratings"] is None
    assert got["new_col"] == "1" and got["ingest_date"] == dt.date(2026, 1, 1)


def test_watermark_by_tick_matches_running_max(spark):
    from paneflow.plans import retail
    from paneflow.sources.tables import read_table
    from tests.conftest import sf_dir

    sales = retail.profit_sales(read_table(spark, sf_dir("sf0.001"), "store_messages"))
    pairs = [(r.a, r.e) for r in sales.select(F.unix_micros("arrival_ts").alias("a"), F.unix_micros("event_ts").alias("e")).collect()]
    tick_us = 5_000_000
    per_tick = {}
    for a, e in pairs:
        per_tick[a // tick_us] = max(per_tick.get(a // tick_us, e), e)
    want, running, prev = {}, None, None
    for t in sorted(per_tick):
        running = per_tick[t] if running is None else max(running, per_tick[t])
        want[t] = (running - 2_000_000, prev)
        prev = running - 2_000_000
    got = {r.tick: (r.wm_us, r.prev_us) for r in retail.watermark_by_tick(sales, 2, 5, ticks_per_block=3).collect()}
    assert got == want
