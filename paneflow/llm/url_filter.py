"""Judge URLs by host and path rules with a cascade of Bloom filters.

A rule is found by testing the keys a URL can match (every parent host with every path
beginning).  Level 0 of a cascade holds the listed keys, level 1 those keys of the corpus
that level 0 lets through wrongly, level 2 the listed keys that level 1 lets through, and so
on until none is left.  For all keys of the corpus the answer is exact, and URLs are judged
where they are read, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.llm.shingles import mixed
from paneflow.session import saved
from paneflow.sources.tables import read_table

#: A level may take this many bits; a larger one is refused, as every task holds it.
LARGEST = 1 << 31
BLOCK, ALLOW = "block", "allow"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """All rules that could fit, longest first: the host and its parents, each with the
    beginnings of the path that have one of the ``lengths``."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    return F.transform(F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k), k.alias("key"))), False), lambda x: x["key"])


class Bloom:
    """One level: a bit field and the number of bits set per key."""

    def __init__(self, level: int, keys: int, others: int):
        # So many bits that about as many wrong keys pass as there are right ones.
        self.level, self.probes = level, max(1, math.ceil(math.log2(max(2.0, 2 * others / max(1, keys)))))
        self.size = 64 * math.ceil(max(1, keys) * self.probes * 1.44 / 64 + 1)
        if self.size > LARGEST:
            raise ValueError(f"a filter of {keys} keys needs {self.size} bits; the largest has {LARGEST}")
        self.words = np.zeros(self.size // 64, np.uint64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The bits of each key (column)."""
        turn = np.arange(1, self.probes + 1, dtype=np.uint64)[:, None] + np.uint64(self.level << 32)
        return (mixed(keys.view(np.uint64)[None, :] + turn * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys)
        return ((self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).all(axis=0)

    def fill(self, keys: DataFrame) -> None:
        """Set the bits of all ``key`` values; tasks send parts of the field, never keys."""

        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = np.unique(self.places(batch.column(0).to_numpy()))
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(mask)], names=["word", "mask"])

        rows = keys.select("key").mapInArrow(bits, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask"))
        for row in rows.collect():
            self.words[row["word"]] = np.array(row["mask"], np.int64).view(np.uint64)


class Cascade:
    """Exact membership of the ``listed`` keys for every key of ``universe``.

    Both tables have one column ``key`` with 64-bit hashes; repeats do no harm.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[Bloom] = []
        inside = saved(listed.select("key").distinct())
        n_inside, outside = inside.count(), universe.select("key")
        n_outside = outside.agg(F.approx_count_distinct("key")).first()[0]
        first = True
        while n_inside:
            level = Bloom(len(self.levels), n_inside, n_outside)
            level.fill(inside)
            self.levels.append(level)
            passed = _passing(outside, level)
            if first:
                passed, first = passed.join(inside, "key", "left_anti").distinct(), False
            passed = saved(passed)
            inside, n_inside, outside, n_outside = passed, passed.count(), inside, n_inside

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Keys that stop at an odd level, or pass all of an odd number of levels, are listed."""
        answer = np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            passes = level.holds(keys[left])
            answer[left[~passes]] = i % 2 == 1
            left = left[passes]
        answer[left] = len(self.levels) % 2 == 1
        return answer


def _passing(keys: DataFrame, level: Bloom) -> DataFrame:
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.holds(batch.column(0).to_numpy())))

    return keys.mapInArrow(test, "key long")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], key: str = "page_id", url: str = "url", default: str = ALLOW
) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` are (host, path, ``allow`` or ``block``).  A rule fits its host and all hosts
    below it if the path starts with the rule's; the longest fitting rule decides, and
    ``default`` without one.  A null URL has an empty host and path.  Repeated rows are
    judged alike, other columns are ignored, and an empty table gives no rows.
    """
    spark = pages.sparkSession
    lengths = sorted({len(path) for _, path, _ in rules}) or [0]
    host, path = url_parts(F.col(url))
    pages = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    pages = pages.withColumn("keys", rule_keys(F.col("host"), F.col("path"), lengths))
    pages = pages.withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k)))
    universe = pages.select(F.explode("hashes").alias("key"))
    cascades = {}
    for verdict in (BLOCK, ALLOW):
        listed = spark.createDataFrame([(h.lower() + p,) for h, p, v in rules if v == verdict], "rule string")
        cascades[verdict] = Cascade(listed.select(F.xxhash64("rule").alias("key")), universe)
    shared = spark.sparkContext.broadcast(cascades)  # LARGEST bounds its size

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = batch.column(3), batch.column(4)
            found = hashes.flatten().to_numpy()
            hit = {v: c.holds(found) for v, c in shared.value.items()}
            at = np.flatnonzero(hit[BLOCK] | hit[ALLOW])
            ends = np.cumsum(hashes.value_lengths().to_numpy(), dtype=np.int64)
            owner, first = np.unique(np.searchsorted(ends, at, "right"), return_index=True)
            rule, verdict = np.full(batch.num_rows, None), np.full(batch.num_rows, default, object)
            at, texts = at[first], keys.flatten()
            rule[owner] = texts.take(pa.array(at)).to_pylist()
            verdict[owner] = np.where(hit[BLOCK][at], BLOCK, ALLOW)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                names=["id", "host", "path", "rule", "verdict"],
            )

    kind = pages.schema["id"].dataType.simpleString()
    return pages.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")


#: Sites kept by default, with the sections left out and one exception.
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    return judge_urls(read_table(spark, base_dir, "pages"), RULES).withColumnRenamed("id", "page_id")
