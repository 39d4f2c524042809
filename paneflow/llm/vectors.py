"""Exact nearest vectors by inner product with a vector-approximation file.

Every vector is stored twice: exactly, and as one small cell number per dimension.  A scan
of the cells gives each query an upper and a lower bound for every score.  Exact vectors
are then read in the order of their bounds until no unread one can still enter the top k.
Queries and vectors meet in blocks, and only k rows per query leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneflow.sources.tables import read_table

#: Vectors and queries in a block, and cells per dimension.
VECTORS, QUERIES, CELLS = 4096, 512, 64


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if one is null, infinite or not a number."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(fine, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _packed(vectors: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as hold them all."""
    low, high = vectors.min(), vectors.max()
    kind = next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return vectors.astype(kind).tobytes()


def _unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    """The vectors of :func:`_packed` as 64-bit numbers."""
    return np.frombuffer(data, f"<i{len(data) // (rows * width)}").reshape(rows, width).astype(np.int64)


def _blocks(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of (id, vector) as blocks of equally long vectors."""
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(width), strict=True))
            columns = [pa.array([width]), pa.array([ids.tobytes()]), pa.array([_packed(vectors)])]
            return pa.RecordBatch.from_arrays(columns, names=["width", "ids", "vectors"])

        for batch in batches:
            vectors = batch.column(1)
            values, widths = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
            ends, ids = np.cumsum(widths, dtype=np.int64), batch.column(0).to_numpy()
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                for at in range(0, len(rows), size):
                    own = rows[at : at + size]
                    table = values[(ends[own] - width)[:, None] + np.arange(width)]
                    waiting.setdefault(width, []).append((ids[own], table))
                    if sum(len(x) for x, _ in waiting[width]) >= size:
                        yield block(width)
        for width in list(waiting):
            yield block(width)

    return pack


class ApproximationFile:
    """A block of vectors with their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        self.step = (vectors.max(axis=0) - self.low) // CELLS + 1
        self.cells = ((vectors - self.low) // self.step).astype(np.uint8)

    def search(self, query: np.ndarray, query_id: int, bounds: np.ndarray, slack: float, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) but the query's own; ``bounds`` are upper bounds of the
        scores and exceed them by ``slack`` at most."""
        others = self.ids != query_id
        bounds = np.where(others, bounds, -np.inf)
        if others.sum() > k:
            certain = np.partition(bounds, -k)[-k] - slack  # k scores are at least this
            read = np.flatnonzero(bounds >= certain)
        else:
            read = np.flatnonzero(others)
        read = read[np.argsort(-bounds[read], kind="stable")]
        best: list[tuple[int, int]] = []
        for at in range(0, len(read), 64):
            rows = read[at : at + 64]
            if len(best) == k and bounds[rows[0]] < -best[-1][0]:
                break
            scores = self.vectors[rows] @ query
            best = sorted([*best, *zip((-scores).tolist(), self.ids[rows].tolist(), strict=True)])[:k]
        return [(-score, key) for score, key in best]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, query_ids, queries, ids, vectors = (c[row].as_py() for c in batch.columns)
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                queries = _unpacked(queries, len(query_ids), width)
                file = ApproximationFile(ids, _unpacked(vectors, len(ids), width))
                # score = q.(low + step * cell) + q.rest, with 0 <= rest < step
                exact = queries.astype(float)
                upper = exact @ file.low + np.maximum(exact, 0) @ (file.step - 1)
                slack = np.abs(exact) @ (file.step - 1)
                upper = (exact * file.step) @ file.cells.T.astype(float) + upper[:, None]
                spare = 1e-9 * (np.abs(upper).max(axis=1) + 1)  # of rounding, for huge numbers
                found = [
                    (int(q), s, v)
                    for i, q in enumerate(query_ids)
                    for s, v in file.search(queries[i], q, upper[i] + spare[i], slack[i] + 2 * spare[i], k)
                ]
                columns = zip(*found, strict=True) if found else [()] * 3
                arrays = [pa.array(c, pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays(arrays, names=["query_id", "score", "vec_id"])

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best vectors.

    Both inputs have ``id`` (long) and ``vector`` (array of long).  Candidates are all
    vectors as long as the query except those with its id; ties go to the smaller id, and a
    query with fewer candidates gets them all.  Null ids and null or empty vectors take no
    part, repeated rows count once, and an empty table gives no rows.  An id is expected to
    have one vector.
    """
    spark = vectors.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = "width long, ids binary, vectors binary"
    usable = "id is not null and size(vector) > 0"
    vectors, queries = (x.where(usable).select("id", "vector").distinct() for x in (vectors, queries))
    stored = vectors.mapInArrow(_blocks(VECTORS), blocks)
    stored = stored.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = queries.repartition(slots, "id").mapInArrow(_blocks(QUERIES), blocks)
    # Every block of queries visits every slot of stored blocks.
    asked = asked.select(
        "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"),
    )
    # Spark's size estimate leaves out that the queries are repeated, so it would broadcast them.
    pairs = asked.join(stored.hint("merge"), ["slot", "width"]).select("width", "query_ids", "queries", "ids", "vectors")
    found = pairs.mapInArrow(_search(k), "query_id long, score long, vec_id long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, base_dir, "embeddings")
    rows = rows.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_inner_products(rows, rows.where("id % 50 = 0"))
