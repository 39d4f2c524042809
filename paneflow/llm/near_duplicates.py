"""Groups of near-duplicate texts by an exact Jaccard join over word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a
threshold.  The join finds every such pair without comparing all texts:

1. *Copies.*  Texts with equal sets are linked by a digest.  Only signatures that different
   sets have in common go further.
2. *Signatures.*  Linked sets differ in few shingles, at most a fixed share of their
   size.  The shingle domain is cut into more parts than that, so linked sets agree on
   whole parts.  A signature is the hash of a set's shingles within one part; sets of
   similar size use the same cut.
3. *Pruning.*  A set that may differ in k shingles needs only its k + 1 rarest
   signatures: linked sets share one of them.  Text without near duplicates has that many
   signatures of its own and drops out, whatever passages it shares with others.
4. *Stars.*  Within the texts that share a signature, each is compared with the most
   connected one, so thousands of copies cost as many comparisons, not their square.  Small
   parity sketches, which never overstate a difference, rule out most pairs before that.
5. *Remainder.*  Texts around one centre that are still in different groups are compared
   by their sketches, and those within reach by their full sets.  This makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from paneflow.llm.components import connected_components
from paneflow.llm.joins import with_details
from paneflow.llm.shingles import mixed, shingle_sets
from paneflow.session import saved
from paneflow.sources.tables import read_table

#: Sets below 2 ** SMALL shingles use single shingles as parts.
SMALL = 5
#: Texts hashed together in a task, and texts of one neighbourhood compared together.
TEXTS_AT_ONCE = 200
BLOCK = 2000
#: Sets that a task remembers, so that their copies need no signatures.
SEEN = 1_000_000


def signatures(features: np.ndarray, similarity: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """(list number, number of signatures that may be left out, signatures) of one set.

    List b serves pairs whose smaller set has 2**b to 2**(b+1)-1 features.
    """
    n = len(features)
    own = n.bit_length() - 1
    lists = [own, own - 1] if own and similarity * n < 2**own else [own]
    for b in lists if n else []:
        top = 2 ** (b + 1) - 1
        partner = n / similarity if b == own else top
        differ = int((1 - similarity) / (1 + similarity) * (n + partner) + 1e-6)
        if b >= SMALL:
            parts = np.uint64(1.2 * ((1 - similarity) / similarity * top + 1))
            part = ((features >> np.uint64(32)) * parts) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
            found = mixed(np.add.reduceat(mixed(features + np.uint64(b)), starts)) + part[starts]
            yield b, max(0, len(found) - differ - 1), mixed(found)
            if len(found) > differ:
                continue
        # Too few parts hold features to be sure of an equal one: compare feature by feature.
        yield 64 + b, n - differ - 1, mixed(features + np.uint64(64 + b))


def _marks(similarity: float, width: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows, slots, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
                for row, features in enumerate(shingle_sets(part.column(1).to_pylist(), width)):
                    own = _digest(features)
                    # A set that this task has met has given its signatures already.
                    if own in seen:
                        continue
                    seen.add(own)
                    for b, spare, signs in signatures(features, similarity):
                        rows.append(np.full(len(signs), row))
                        slots.append(np.full(len(signs), (own & 2**44 - 1) << 19 | min(spare, 2**12 - 1) << 7 | b))
                        found.append(signs)
                if len(seen) > SEEN:
                    seen.clear()
                ids = part.column(0).take(pa.array(np.concatenate(rows)))
                columns = [np.concatenate(slots), np.concatenate(found).view(np.int64)]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["id", "slot", "signature"])

    return emit


def _digest(features: np.ndarray) -> int:
    return int.from_bytes(blake2b(features.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(features: np.ndarray) -> bytes:
    """Parities of the numbers of features in 2 to 4 times as many buckets as features."""
    buckets = 8 << max(0, len(features).bit_length() - 2)
    counts = np.bincount((features & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _sets(width: int, whole: bool):
    """Digest of each text's set with the set, or with its size and sketch."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = shingle_sets(part.column(1).to_pylist(), width)
                found = {"id": part.column(0), "digest": pa.array(map(_digest, sets), pa.int64())}
                if whole:
                    found["features"] = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                else:
                    found["n"] = pa.array(map(len, sets), pa.int64())
                    found["sketch"] = pa.array(map(_sketch, sets), pa.binary())
                yield pa.RecordBatch.from_pydict(found)

    return emit


def _apart(a: bytes, b: bytes) -> int:
    """A number of features in which two sets differ at least, by their sketches."""
    while len(a) != len(b):  # halves laid over each other: the smaller sketch
        a, b = (a, b) if len(a) > len(b) else (b, a)
        half = len(a) // 2
        a = (int.from_bytes(a[:half]) ^ int.from_bytes(a[half:])).to_bytes(half)
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


@F.pandas_udf(LongType())
def _least_difference(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(map(_apart, a, b), dtype="int64")


def _within_reach(similarity: float):
    """Pairs of a neighbourhood in different groups whose sketches allow a link."""
    ratio = (1 - similarity) / (1 + similarity)

    def emit(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = [], []
        width = rows["sketch"].map(len)
        ids, n, group = (rows[c].to_numpy() for c in ("id", "n", "component"))
        bits = {}
        for size in sorted(set(width)):
            own = np.flatnonzero(width == size)
            bits[size] = own, np.frombuffer(b"".join(rows["sketch"].iloc[own]), np.uint8).reshape(-1, size)
            near = [bits[size]]
            if size % 2 == 0 and size // 2 in bits:  # halves laid over each other: the smaller sketch
                near.append(bits[size // 2])
            for other, theirs in near:
                mine = bits[size][1]
                if theirs.shape[1] < size:
                    packed = np.unpackbits(mine, axis=1)
                    half = packed.shape[1] // 2
                    mine = np.packbits(packed[:, :half] ^ packed[:, half:], axis=1)
                for i, sketch in zip(own, mine, strict=True):
                    apart = np.bitwise_count(theirs ^ sketch).sum(axis=1)
                    hit = (apart <= ratio * (n[other] + n[i]) + 1e-6) & (group[other] != group[i])
                    hit = other[hit & ((ids[other] < ids[i]) | (theirs.shape[1] < size))]
                    left.append(ids[hit])
                    right.append(np.full(len(hit), ids[i]))
        return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})

    return emit


def _linked(pairs: DataFrame, light: DataFrame, docs: DataFrame, similarity: float, width: int) -> DataFrame:
    """The pairs (a, b) of different texts whose sets reach the similarity.

    Sizes and sketches rule most others out, so few whole sets are built and moved.
    """
    for side in "ab":
        pairs = pairs.join(light.select("id", "n", "digest", "sketch").toDF(side, *(f"{c}_{side}" for c in ("n", "digest", "sketch"))), side)
    pairs = pairs.where(
        (F.col("digest_a") != F.col("digest_b")) & (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
    )
    most = F.lit((1 - similarity) / (1 + similarity)) * (F.col("n_a") + F.col("n_b")) + 1e-6
    near = pairs.where(_least_difference("sketch_a", "sketch_b") <= most).drop("sketch_a", "sketch_b")
    near = saved(near)
    needed = near.select("a", "digest_a").union(near.select("b", "digest_b")).toDF("id", "digest")
    # Saved, so that Spark knows its size before it decides whether to move the texts.
    needed = saved(needed.groupBy("digest").agg(F.min("id").alias("id")).select("id").distinct())
    features = saved(docs.join(needed, "id", "left_semi").mapInArrow(_sets(width, True), "id long, digest long, features array<long>"))
    features = features.drop("id")
    # One text can be the centre of very many.
    near = with_details(near, features.toDF("digest_a", "set_a").dropDuplicates(["digest_a"]), "digest_a")
    near = near.join(features.toDF("digest_b", "set_b"), "digest_b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    near = near.withColumn("shared", shared)
    reached = F.col("shared") >= F.lit(similarity) * (F.col("n_a") + F.col("n_b") - F.col("shared")) - 1e-9
    return near.where(reached).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = 0.75,
    width: int = 5,
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own without any.
    Texts that are null or have no words have no shingles and no links.  Rows with the
    same id count as one document; a null id stays alone, with a null component.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    light = saved(docs.mapInArrow(_sets(width, False), "id long, digest long, n long, sketch binary"))
    marks = docs.where("id is not null").mapInArrow(_marks(similarity, width), "id long, slot long, signature long")
    # Only signatures of different sets matter; 44 bits of a set's digest are part of its slot.
    of_signature, own = Window.partitionBy("signature"), F.shiftright("slot", 19)
    marks = marks.withColumns({
        "copies": F.count("*").over(of_signature), "apart": F.min(own).over(of_signature) != F.max(own).over(of_signature),
    })
    marks = marks.where("apart").select("id", "signature", "copies", F.col("slot").bitwiseAND(2**19 - 1).alias("slot"))
    of_id = Window.partitionBy("id")
    marks = marks.withColumn("weight", F.sum("copies").over(of_id)).withColumn(
        "place", F.row_number().over(Window.partitionBy("id", "slot").orderBy(F.desc("copies"), "signature"))
    )
    marks = marks.where(F.col("place") > F.shiftright("slot", 7))

    centre = F.first("id").over(Window.partitionBy("signature").orderBy(F.desc("weight"), "id"))
    stars = saved(marks.select(centre.alias("a"), F.col("id").alias("b")).distinct())
    sets = light.where("n > 0 and id is not null").select("digest", F.col("id").alias("b"))
    first = sets.groupBy("digest").agg(F.min("b").alias("a"), F.count("*").alias("copies")).where("copies > 1")
    copies = with_details(sets, first.drop("copies"), "digest").select("a", "b")
    links = saved(_linked(stars.where("a <> b"), light, docs, similarity, width).union(copies))
    groups = saved(connected_components(links))

    member = F.coalesce("component", "id")
    around = stars.select(F.col("a").alias("centre"), F.col("b").alias("id")).join(groups, "id", "left")
    around = around.join(light, "id").withColumn("component", member)
    around = around.groupBy("centre", "digest", "component").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    of_centre = Window.partitionBy("centre")
    around = around.withColumns({
        "blocks": F.ceil(F.count("*").over(of_centre) / BLOCK),
        "apart": F.min("component").over(of_centre) != F.max("component").over(of_centre),
    }).where("apart")
    block, other = F.pmod(F.hash("id"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    around = around.select("*", block.alias("block"), other.alias("other"))
    around = around.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    rest = around.groupBy("centre", "low", "high").applyInPandas(_within_reach(similarity), "a long, b long")
    more = saved(_linked(rest.distinct(), light, docs, similarity, width))
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    return light.select("id", F.col("n").alias("n_shingles")).join(groups, "id", "left").select("id", "n_shingles", member.alias("component_id"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")
