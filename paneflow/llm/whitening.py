"""Whiten embeddings: decorrelate their dimensions and give each the same variance.

Equal vectors are grouped first, so each distinct one is multiplied once however often it
occurs.  Entries are whole numbers (see :func:`whole_vector`), which makes equality, sums
and distances from the mean exact.  The covariance comes from vectors that are centred
before they are multiplied, so a large common offset costs no precision.  Tasks multiply
blocks of vectors; only sums per dimension and the covariance matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneflow.llm.joins import with_details
from paneflow.session import saved

#: Entries beyond this are not whole numbers in double precision.
LARGEST = 2.0**52
#: Vectors multiplied at once.
BLOCK = 4096
#: Share of the largest variance below which a component is taken for rounding noise.
NOISE = 1e-12


def whole_vector(vector: Column | str, scale: float = 1.0, offset: int = 0) -> Column:
    """Each entry times ``scale``, rounded down, plus ``offset``.

    Null if the vector is null or has an entry that is null, not finite or too large.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def _rows_of(matrix: np.ndarray) -> pa.RecordBatch:
    values = pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1])
    columns = [pa.array(np.arange(len(matrix), dtype=np.int32)), values.cast(pa.list_(pa.float64()))]
    return pa.RecordBatch.from_arrays(columns, names=["row", "entries"])


def _summed(products: DataFrame, size: int) -> np.ndarray:
    """The sum of one matrix per task, whose rows are added up by Spark."""
    entries = products.select("row", F.posexplode("entries").alias("column", "entry"))
    found = entries.groupBy("row", "column").agg(F.sum("entry").alias("entry"))
    found = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("column", "entry"))).alias("entries"))
    matrix = np.zeros((size, size))
    for row in found.select("row", "entries.entry").toLocalIterator():
        matrix[row["row"]] = row["entry"]
    return matrix


def _covariance(vectors: DataFrame, size: int, total: int, centre) -> np.ndarray:
    """Covariance of ``vectors`` (columns ``vector`` and ``weight``), centred by ``centre``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((size, size))
        for block in _blocks(batches):
            apart = centre(_matrix(block.column(0), size))
            product += (apart * block.column(1).to_numpy()[:, None]).T @ apart
        yield _rows_of(product)

    products = vectors.select("vector", "weight").mapInArrow(multiply, "row int, entries array<double>")
    return _summed(products, size) / total


def whitened(
    rows: DataFrame, id_column: str = "vec_id", vector: str = "vector", components: int = 16, by_count: bool = False
) -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component.

    ``vector`` holds arrays of whole numbers.  The mean and covariance count every distinct
    vector once, or ``by_count`` as often as it occurs.  Columns: ``id``, ``component`` (from
    1, by falling variance), ``n`` (vectors counted), ``deviation`` (sum over dimensions of
    (n * entry - sum of the dimension) ** 2, exact; null if it doesn't fit a long),
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error`` (largest
    difference of the whitened vectors' covariance from the identity matrix, measured).

    Rows with a null vector are left out, and so are components without variance; equal
    vectors alone have none.  Vectors of different lengths belong to different spaces, and
    each length is whitened by itself.  Repeated rows are kept, other columns ignored, and an
    empty table gives an empty result.
    """
    # Two hashes of 64 bits stand for a vector, so that it travels once, not with every row.
    keys = [F.xxhash64(F.lit(seed), vector).alias(f"key_{seed}") for seed in (0, 1)]
    rows = saved(rows.where(F.col(vector).isNotNull()).select(F.col(id_column).alias("id"), F.col(vector).alias("vector"), *keys))
    distinct = rows.groupBy("key_0", "key_1").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    weight = F.col("copies") if by_count else F.lit(1).cast("long")
    distinct = saved(distinct.withColumn("weight", weight))
    sums = distinct.select(F.size("vector").alias("size"), "weight", F.posexplode("vector").alias("at", "entry"))
    sums = sums.groupBy("size", "at").agg(
        F.sum("weight").alias("n"), F.sum(F.col("entry").cast("decimal(38,0)") * F.col("weight")).alias("total")
    )
    spaces: dict[int, list] = {}
    for row in sums.orderBy("size", "at").collect():  # a row per dimension
        spaces.setdefault(row["size"], []).append((row["n"], int(row["total"])))
    result = None
    for size, totals in spaces.items():
        space = distinct.where(F.size("vector") == size)
        found = _whitened_space(rows.where(F.size("vector") == size), space, totals, components)
        result = found if result is None else result.union(found)
    if result is None:
        return rows.select("id", *[F.lit(None).cast(kind).alias(name) for name, kind in RESULT.items()]).limit(0)
    return result


RESULT = {
    "component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double",
    "identity_error": "double",
}


def _whitened_space(rows: DataFrame, distinct: DataFrame, totals: list[tuple[int, int]], components: int) -> DataFrame:
    size, n = len(totals), totals[0][0]
    # The mean is split into a whole part, taken off exactly, and a rest below one.
    whole = np.array([total // n for _, total in totals], np.int64)
    rest = np.array([total % n for _, total in totals], np.int64)

    def centre(vectors: np.ndarray) -> np.ndarray:
        return (vectors - whole) - rest / n

    values, vectors = np.linalg.eigh(_covariance(distinct, size, n, centre))
    order = np.argsort(-values)[:components]
    order = order[values[order] > NOISE * max(values.max(), 0.0)]
    explained = values[order] / max(values.sum(), np.finfo(float).tiny)
    project = vectors[:, order] / np.sqrt(values[order])

    def deviations(vectors: np.ndarray) -> list[int | None]:
        apart = vectors - whole
        if float(np.abs(apart).max(initial=0) + 1) ** 2 * n**2 * size < 2.0**62:
            apart = apart * n - rest
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum((int(a) * n - int(r)) ** 2 for a, r in zip(row, rest, strict=True)) for row in apart]
        return [x if x < 2**63 else None for x in exact]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            own = _matrix(block.column(2), size)
            found = pa.FixedSizeListArray.from_arrays(pa.array((centre(own) @ project).ravel()), len(order))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), block.column(1), pa.array(deviations(own), pa.int64()), found.cast(pa.list_(pa.float64())), block.column(3)],
                names=["key_0", "key_1", "deviation", "vector", "weight"],
            )

    if not len(order):
        return rows.select("id", *[F.lit(None).cast(kind).alias(name) for name, kind in RESULT.items()]).limit(0)
    white = saved(distinct.select("key_0", "key_1", "vector", "weight").mapInArrow(
        whiten, "key_0 long, key_1 long, deviation long, vector array<double>, weight long"
    ))
    means = white.select(F.posexplode("vector").alias("at", "entry"), "weight")
    means = means.groupBy("at").agg(F.sum(F.col("entry") * F.col("weight")).alias("total")).orderBy("at").collect()
    mean = np.array([row["total"] / n for row in means])
    error = np.abs(_covariance(white, len(order), n, lambda x: x - mean) - np.eye(len(order))).max()
    found = with_details(rows.select("id", "key_0", "key_1"), white.drop("weight"), "key_0", "key_1")
    shares = F.array(*[F.lit(float(share)) for share in explained])
    found = found.select("id", "deviation", F.posexplode("vector").alias("at", "whitened"))
    return found.select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
