"""Approximate results against exact answers, within their error bounds."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from paneflow.plans import device, game, text
from paneflow.sources.tables import read_table
from tests.conftest import sf_dir

FOLDER = sf_dir("sf0.01")


def test_quantiles_within_rank_error(spark):
    b = game.battles(read_table(spark, FOLDER, "game_messages"))
    times = defaultdict(list)
    for r in b.select("weapon", "battle_time").collect():
        times[r.weapon].append(r.battle_time)
    for r in game.time_quantiles(b).collect():
        xs = sorted(times[r.weapon])
        n = len(xs)
        assert r.battles == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_distinct_players_within_five_percent(spark):
    b = game.battles(read_table(spark, FOLDER, "game_messages"))
    exact = {r.hour: r.e for r in b.groupBy(F.date_trunc("hour", "event_ts").alias("hour"))
             .agg(F.count_distinct("player_id").alias("e")).collect()}
    got = {r.hour: r.players_approx for r in game.players_per_hour(b).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_device_occupancy_within_five_percent(spark):
    msgs = read_table(spark, FOLDER, "device_messages")
    exact = {(r.locationid, r.hour): (r.devices, r.updates) for r in device.hourly_occupancy(msgs).collect()}
    got = {(r.locationid, r.hour): (r.devices_approx, r.updates) for r in device.hourly_occupancy_approx(msgs).collect()}
    assert got.keys() == exact.keys()
    for k, (d, u) in exact.items():
        assert got[k][1] == u and abs(got[k][0] - d) <= 0.05 * d


def test_top_words_bounds(spark):
    docs = read_table(spark, FOLDER, "documents")
    counts = {r.word: r.n for r in text.count_words(docs).collect()}
    total = sum(counts.values())
    top = text.top_words(docs).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    listed = {r.word for r in top}
    for w, f in counts.items():
        if f > hundredth + 0.001 * total:
            assert w in listed
    for r in top:
        assert counts[r.word] >= hundredth - 0.001 * total
        assert abs(r.n_approx - counts[r.word]) <= 0.001 * total
