"""Watermark-based retail panes against plain-Python versions of the rules."""

from collections import defaultdict

from pyspark.sql import functions as F

from paneflow.plans import retail
from paneflow.sources.tables import read_table
from tests.conftest import sf_dir

TICK = 5_000_000
LENGTH = 20_000_000


def sales_rows(spark):
    sales = retail.profit_sales(read_table(spark, sf_dir("sf0.001"), "store_messages"))
    return [
        (r.category, r.seq, r.e, r.a, r.profit)
        for r in sales.select("category", "seq", F.unix_micros("event_ts").alias("e"),
                              F.unix_micros("arrival_ts").alias("a"), "profit").collect()
    ]


def marked(rows, delay_us=0):
    """Each row with its window start and whether it was processed after the
    tick in which the watermark passed its window's end."""
    per_tick = defaultdict(lambda: None)
    for _, _, e, a, _ in rows:
        t = a // TICK
        per_tick[t] = e if per_tick[t] is None else max(per_tick[t], e)
    wm, running = {}, None
    for t in sorted(per_tick):
        running = per_tick[t] if running is None else max(running, per_tick[t])
        wm[t] = running - delay_us
    ticks = sorted(wm)

    def close_tick(end):
        for t in ticks:
            if wm[t] >= end:
                return t
        return None

    closes = {}
    out = []
    for c, seq, e, a, p in rows:
        start = e // LENGTH * LENGTH
        end = start + LENGTH
        if end not in closes:
            closes[end] = close_tick(end)
        ct = closes[end]
        out.append((c, seq, start, a, p, ct is not None and a // TICK > ct))
    return out


def test_late_dropped_matches_brute_force(spark):
    rows = marked(sales_rows(spark))
    want = defaultdict(lambda: [0, 0])
    for c, _, start, _, p, late in rows:
        if not late:
            want[(c, start)][0] += p
            want[(c, start)][1] += 1
    got = {
        (r.category, r.s): [r.profit, r.messages]
        for r in retail.on_time_profit(retail.profit_sales(read_table(spark, sf_dir("sf0.001"), "store_messages")))
        .select("category", F.unix_micros("window_start").alias("s"), "profit", "messages").collect()
    }
    assert got == dict(want)


def test_panes_match_brute_force(spark):
    rows = marked(sales_rows(spark))
    allowed = 3_600_000_000
    on = defaultdict(lambda: defaultdict(list))
    late = defaultdict(list)
    for c, seq, start, a, p, is_late in rows:
        if not is_late:
            on[(c, start)][a // TICK].append((seq, p))
        elif a <= start + LENGTH + allowed:
            late[(c, start)].append((seq, p))
    want = set()
    for key in set(on) | set(late):
        panes = []
        ticks = sorted(on[key])
        for i, t in enumerate(ticks):
            items = on[key][t]
            timing = "ON_TIME" if i == len(ticks) - 1 else "EARLY"
            panes.append((0, min(s for s, _ in items), timing, sum(p for _, p in items), len(items)))
        items = sorted(late[key])
        for g in range(len(items) // 5):
            chunk = items[g * 5:(g + 1) * 5]
            panes.append((1, chunk[0][0], "LATE", sum(p for _, p in chunk), 5))
        for idx, (_, _, timing, total, n) in enumerate(sorted(panes)):
            want.add((key[0], key[1], idx, timing, total, n))
    got = {
        (r.category, r.s, r.pane_index, r.timing, r.profit, r.messages)
        for r in retail.pane_profit(retail.profit_sales(read_table(spark, sf_dir("sf0.001"), "store_messages")))
        .select("category", F.unix_micros("window_start").alias("s"), "pane_index", "timing", "profit", "messages")
        .collect()
    }
    assert got == want


def test_late_panes_fire_every_five_late_sales(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 2)

    def at(s):
        return base + dt.timedelta(seconds=s)

    # Made-up sales of one category: two on time in window [0, 20), one at
    # 100 s that moves the watermark past it, then six stragglers for the
    # first window arriving later.
    rows = [(1, at(1), at(2), 10), (2, at(5), at(9), 20), (3, at(100), at(101), 1)]
    rows += [(10 + i, at(3 + i), at(200 + i), 100 + i) for i in range(6)]
    sales = spark.createDataFrame(
        [("Groceries", seq, e, a, p) for seq, e, a, p in rows],
        "category string, seq long, event_ts timestamp, arrival_ts timestamp, profit long",
    )
    panes = retail.pane_profit(sales).where(F.col("window_start") == at(0)).orderBy("pane_index").collect()
    assert [(p.timing, p.profit, p.messages) for p in panes] == [
        ("EARLY", 10, 1), ("ON_TIME", 20, 1), ("LATE", 100 + 101 + 102 + 103 + 104, 5)]
    acc = retail.pane_profit(sales, accumulating=True).where(F.col("window_start") == at(0)).orderBy("pane_index")
    assert [p.profit for p in acc.collect()] == [10, 30, 540]
