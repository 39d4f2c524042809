"""Operators against brute-force versions on generated inputs.

Block sizes are made tiny so every multi-block path (sessions continuing
across blocks, rank offsets) is exercised.  All inputs are generated for the
tests.
"""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paneflow.operators.panes import count_panes, every_n_accumulating, every_n_discarding
from paneflow.operators.payloads import repeated_payloads
from paneflow.operators.sessions import count_gap_sessions, gap_sessions

EPOCH = dt.datetime(2026, 3, 2)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 400), st.integers(-5, 9)),
    min_size=0, max_size=60,
)


def brute_sessions(rows, gap):
    by_key = defaultdict(list)
    for k, t, v in rows:
        by_key[k].append((t, v))
    out = set()
    for k, items in by_key.items():
        items.sort()
        start = last = None
        total = count = 0
        for t, v in items:
            if start is not None and t - last >= gap:
                out.add((k, start, last, total, count))
                start, total, count = t, 0, 0
            if start is None:
                start = t
            last = t
            total += v
            count += 1
        out.add((k, start, last, total, count))
    return out


@SETTINGS
@given(rows=events, gap=st.sampled_from([5, 25, 30]), block=st.sampled_from([7, 20, 3600]))
def test_gap_sessions_match_brute_force(spark, rows, gap, block):
    df = spark.createDataFrame(
        [(k, EPOCH + dt.timedelta(seconds=t), v) for k, t, v in rows], "k string, ts timestamp, v int"
    )
    got = gap_sessions(df, ["k"], "ts", gap, {"total": ("sum", "v"), "n": ("count", None)}, block_seconds=block)
    got = {
        (r.k, int((r.session_start - EPOCH).total_seconds()), int((r.session_last - EPOCH).total_seconds()), r.total, r.n)
        for r in got.collect()
    }
    assert got == brute_sessions(rows, gap)


@SETTINGS
@given(rows=events, n=st.sampled_from([1, 3, 5]), block=st.sampled_from([4, 16, 1 << 20]))
def test_every_n_panes_match_brute_force(spark, rows, n, block):
    data = [(k, seq, v) for seq, (k, _, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq long, v long")
    disc = {(r.k, r.pane_index, r.total) for r in every_n_discarding(df, ["k"], "seq", "v", n, "total", block).collect()}
    acc = {(r.k, r.pane_index, r.total) for r in every_n_accumulating(df, ["k"], "seq", "v", n, "total", block).collect()}
    want_disc, want_acc = set(), set()
    by_key = defaultdict(list)
    for k, seq, v in sorted(data, key=lambda x: x[1]):
        by_key[k].append(v)
    for k, vs in by_key.items():
        for p in range(1, len(vs) // n + 1):
            want_disc.add((k, p, sum(vs[(p - 1) * n: p * n])))
            want_acc.add((k, p, sum(vs[: p * n])))
    assert disc == want_disc and acc == want_acc
    # Discarding panes add up to the accumulating ones.
    for k, p, total in acc:
        assert total == sum(t for kk, pp, t in disc if kk == k and pp <= p)


@SETTINGS
@given(rows=events, n=st.sampled_from([1, 2, 10]), chunk=st.sampled_from([1, 3, 1 << 20]))
def test_count_panes_match_brute_force(spark, rows, n, chunk):
    df = spark.createDataFrame([(k,) for k, _, _ in rows], "k string")
    got = [(r.k, r.pane_index, r.score) for r in count_panes(df, ["k"], n, chunk=chunk).collect()]
    assert len(got) == len(set(got))
    got = set(got)
    counts = Counter(k for k, _, _ in rows)
    assert got == {(k, p, p * n) for k, c in counts.items() for p in range(1, c // n + 1)}


@SETTINGS
@given(values=st.lists(st.binary(min_size=0, max_size=3), max_size=40))
def test_repeated_payloads_match_brute_force(spark, values):
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "seq long, value binary")
    got = {(bytes(r.value), r.copies, r.first_seq) for r in repeated_payloads(df).collect()}
    counts = Counter(values)
    first = {}
    for i, v in enumerate(values):
        first.setdefault(v, i)
    assert got == {(v, c, first[v]) for v, c in counts.items() if c > 1}


def test_sessions_do_not_depend_on_partitioning(spark):
    rows = [("hot", EPOCH + dt.timedelta(seconds=s), 1) for s in range(0, 3000, 7)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    a = gap_sessions(df, ["k"], "ts", 25, {"n": ("count", None)}, block_seconds=60)
    b = gap_sessions(df.repartition(7), ["k"], "ts", 25, {"n": ("count", None)}, block_seconds=60)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 1 and a.first().n == len(rows)


def test_exact_gap_splits_and_null_keys(spark):
    rows = [("x", 0), ("x", 29), ("y", 0), ("y", 30), (None, 0), (None, 5)]
    df = spark.createDataFrame([(k, EPOCH + dt.timedelta(seconds=s)) for k, s in rows], "k string, ts timestamp")
    got = sorted(
        (r.k or "", int((r.session_start - EPOCH).total_seconds()), int((r.session_last - EPOCH).total_seconds()))
        for r in gap_sessions(df, ["k"], "ts", 30, block_seconds=10).collect()
    )
    assert got == [("", 0, 5), ("x", 0, 29), ("y", 0, 0), ("y", 30, 30)]


@SETTINGS
@given(rows=events, gap=st.sampled_from([5, 30]), block=st.sampled_from([7, 3600]))
def test_session_counts_match_brute_force(spark, rows, gap, block):
    df = spark.createDataFrame(
        [(k, EPOCH + dt.timedelta(seconds=t)) for k, t, _ in rows], "k string, ts timestamp"
    )
    got = {r.k: r.sessions for r in count_gap_sessions(df, ["k"], "ts", gap, block_seconds=block).collect()}
    want = Counter(k for k, *_ in brute_sessions(rows, gap))
    assert got == dict(want)
