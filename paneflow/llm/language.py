"""Tell the language of a text by how well labelled text of each language explains it.

A text is cut greedily into the longest phrases that occur somewhere in a language's
sample (cross-parsing).  Text in the sample's language needs few, long phrases.  A suffix
automaton of the sample finds the phrases while reading each byte once.  The language with
the fewest phrases, each weighted by the logarithm of its sample's length, wins.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneflow.sources.tables import read_table

#: Learning reads at most this many texts and bytes per language.
SAMPLE_TEXTS, SAMPLE_BYTES = 100, 30_000
#: Texts are parsed in runs of this many bytes side by side; a phrase ends with its run.
RUN = 512
RUNS_AT_ONCE, TEXTS_AT_ONCE = 4096, 1000
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The lower-cased words of a text, with one space around each."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Numerals such as a half or a superscript two are no digits to the pattern.
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


def suffix_automaton(sample: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions [state, symbol] of the automaton of all substrings; -1 where none.

    State 0 is the start.
    """
    to: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample.tolist():
        new = len(to)
        to.append({})
        link.append(0)
        length.append(length[last] + 1)
        p, last = last, new
        while p >= 0 and c not in to[p]:
            to[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = to[p][c]
        if length[p] + 1 == length[q]:
            link[new] = q
            continue
        clone = len(to)
        to.append(dict(to[q]))
        link.append(link[q])
        length.append(length[p] + 1)
        link[q] = link[new] = clone
        while p >= 0 and to[p].get(c) == q:
            to[p][c] = clone
            p = link[p]
    table = np.full((len(to), symbols), -1, np.int32)
    for state, edges in enumerate(to):
        table[state, list(edges)] = list(edges.values())
    return table


class CrossParser:
    """Automata of one sample per language."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        known = np.unique(np.frombuffer(b"".join(samples.values()), np.uint8))
        self.symbol = np.zeros(256, np.uint8 if len(known) < 255 else np.uint16)  # 0: in no sample
        self.symbol[known] = np.arange(1, len(known) + 1)
        self.tables = []
        for language in self.languages:
            table = suffix_automaton(self.symbol[np.frombuffer(samples[language], np.uint8)], len(known) + 1)
            # Where a phrase ends, the next begins with the same byte: go where the start
            # goes and mark the step by a negative state.
            restart = np.maximum(table[0], 0)
            self.tables.append(np.where(table >= 0, table, -1 - restart).ravel())
        self.width = len(known) + 1
        self.weight = np.log([max(2, len(samples[x])) for x in self.languages])

    def phrases(self, runs: np.ndarray) -> np.ndarray:
        """Phrases per language (row) and run (column); ``runs`` is [byte, run], padded with 0."""
        symbols, read = self.symbol[runs], runs != 0
        counts = np.zeros((len(self.languages), runs.shape[1]), np.int32)
        for table, count in zip(self.tables, counts, strict=True):
            state = np.zeros(runs.shape[1], np.int32)
            for c, real in zip(symbols, read, strict=True):
                state = table[state * self.width + c]
                ended = state < 0
                count += ended & real
                state = np.where(ended, -1 - state, state)
            count += read[0]  # the last phrase of each run
        return counts

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the lead over the second, from 0 to 1."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        parts = [letters(t) for t in texts]
        n_runs = np.array([-(-len(p) // RUN) for p in parts], np.int64)
        data = b"".join(p.ljust(int(n) * RUN, b"\0") for p, n in zip(parts, n_runs, strict=True))
        runs = np.frombuffer(data, np.uint8).reshape(-1, RUN)
        counts = [self.phrases(np.ascontiguousarray(runs[i : i + RUNS_AT_ONCE].T)) for i in range(0, len(runs), RUNS_AT_ONCE)]
        found = np.concatenate([np.zeros((len(self.languages), 1)), *counts], axis=1).cumsum(axis=1)
        ends = np.r_[0, n_runs.cumsum()]
        cost = (found[:, ends[1:]] - found[:, ends[:-1]]) * self.weight[:, None]
        best = cost.argmin(axis=0)
        order = np.sort(cost, axis=0)
        lead = 1 - order[0] / np.maximum(order[1], 1e-9) if len(order) > 1 else np.ones(len(texts))
        some = n_runs > 0
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, some, strict=True)], np.where(some, lead, 0.0)


def learn(labelled: DataFrame) -> CrossParser:
    """Learn from ``text`` and ``lang``, with ``key`` to choose a fixed sample.

    The sample holds at most SAMPLE_TEXTS texts and SAMPLE_BYTES bytes of each language, an
    equal part of the bytes from each text, so its size does not depend on the table's.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    labelled = labelled.where("lang is not null and text is not null")
    chosen = labelled.select("lang", "key").withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= SAMPLE_TEXTS).select("key")
    rows = labelled.join(F.broadcast(chosen), "key", "left_semi").select(
        "lang", F.substring("text", 1, SAMPLE_BYTES // 10).alias("text"), "key"
    )
    samples: dict[str, list[bytes]] = {}
    for row in rows.orderBy("lang", "key").collect():
        samples.setdefault(row["lang"], []).append(letters(row["text"]))
    joined = {}
    for language, texts in samples.items():
        share = SAMPLE_BYTES // len(texts)
        texts = sorted(texts, key=len)
        left = SAMPLE_BYTES
        for i, text in enumerate(texts):  # short texts leave their room to longer ones
            share = left // (len(texts) - i)
            texts[i] = text[:share]
            left -= len(texts[i])
        joined[language] = b"".join(texts)
    return CrossParser({k: v for k, v in joined.items() if v})


def language_of(spark: SparkSession, parser: CrossParser) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``lang_pred`` and ``score``.

    A null text or one without letters is ``und`` with score 0, as is every text if no
    language was learnt.  Equal costs go to the language first in the alphabet.
    """
    shared = spark.sparkContext.broadcast(parser)  # SAMPLE_BYTES bounds its size

    def judge(text: pa.Array) -> pa.Array:
        found, lead = [], [np.zeros(0)]
        for at in range(0, len(text), TEXTS_AT_ONCE):
            texts = text.slice(at, TEXTS_AT_ONCE).to_pylist()
            languages, score = shared.value.judge(texts)
            found += languages
            lead.append(score)
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.string()), pa.array(np.concatenate(lead))], names=["lang_pred", "score"]
        )

    judge.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(judge, "lang_pred string, score double")


def held_out(key: Column) -> Column:
    """A fifth of all documents, never learnt from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def learn_from_documents(docs: DataFrame) -> CrossParser:
    return learn(docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, base_dir, "documents")
    language = language_of(spark, learn_from_documents(docs))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")
