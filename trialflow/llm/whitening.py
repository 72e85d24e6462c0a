"""Whitening embeddings by the covariance of their distinct vectors.

Vectors become whole multiples of a small step, so that copies are equal bit by bit.
Equal ones are grouped first; sums, covariance and whitening then work on each
distinct vector once, with its number of copies or one as its weight, and the results
are joined back to the rows.  Each task multiplies its own centred vectors; only
square matrices of the vectors' dimension are added up and reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import stored

#: Bound of an entry in steps, so that sums over billions of vectors fit a long.
LIMIT = 1 << 31
#: Components with less than this share of the variance count as constant.
FLAT = 1e-12


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def covariance(rows: DataFrame, vector: str, weight: str, mean: np.ndarray, total: float) -> np.ndarray:
    """Weighted covariance of ``vector`` about ``mean``, with the divisor ``total``."""
    dims = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((dims, dims))
        for batch in batches:
            centred = _matrix(batch.column(0), dims) - mean
            found += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"row": np.arange(dims), "products": list(found)})

    parts = rows.select(vector, F.col(weight).cast("double")).mapInArrow(products, "row long, products array<double>")
    sums = parts.groupBy("row").agg(*[F.sum(F.get("products", F.lit(i))).alias(str(i)) for i in range(dims)])
    return sums.toPandas().sort_values("row").drop(columns="row").to_numpy(float).reshape(-1, dims) / total


def whiten_embeddings(
    vectors: DataFrame,
    components: int = 4,
    steps: int = 256,
    count_copies: bool = False,
    vector: str = "embedding",
    id: str = "vec_id",
) -> DataFrame:
    """``id``, ``n``, ``deviation``, ``identity_error`` and the arrays ``whitened`` and
    ``explained`` of every vector, each with the first ``components`` components.

    Entry ``c`` counts as ``x = floor(steps * c)``.  The covariance is over the ``n`` distinct
    vectors, or over all rows if ``count_copies``.  ``whitened`` is the centred vector
    projected on the unit eigenvectors, by falling variance, over its standard deviation;
    ``explained`` is each one's share of all variance.  ``deviation`` is the exact sum of
    ``(n x - S) ** 2`` with ``S`` the sum of ``x``, and null if it exceeds a long.
    ``identity_error`` is how far the whitened vectors' covariance is from the identity.

    Vectors that are null or hold a null, non-finite or huge entry are left out, and so
    are those of another length than most (the longer one, if as many).  A component
    without variance has 0 everywhere.  Repeated rows and null ids each give a row.
    """
    entries = F.transform(F.col(vector), lambda c: F.floor(F.when(F.abs(c.cast("double")) < LIMIT / steps, c.cast("double")) * steps).cast("long"))
    # NaN is greater than any number in Spark, so it gives null here as infinity does.
    rows = vectors.select(F.col(id).alias("id"), entries.alias("x")).where("x is not null and size(x) > 0 and not exists(x, e -> e is null)")
    rows = stored(rows, "whitening-rows")
    distinct = rows.groupBy("x").agg(F.count("*").alias("copies"))
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = stored(distinct.select("x", F.size("x").alias("dims"), "copies", weight.alias("weight")), "whitening-distinct")
    lengths = distinct.groupBy("dims").agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    dims = lengths["dims"] if lengths else 1
    distinct = distinct.where(F.col("dims") == dims)

    sums = distinct.agg(F.sum("weight"), *[F.sum(F.get("x", F.lit(i)) * F.col("weight")) for i in range(dims)]).first()
    n, total = sums[0] or 0, np.array([s or 0 for s in sums[1:]], dtype=object)
    mean = np.array([s / max(n, 1) for s in total], float)
    found = covariance(distinct, "x", "weight", mean, max(n, 1)) if n else np.zeros((dims, dims))
    variance, axes = np.linalg.eigh(found)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(found))
    varied = variance > FLAT * trace
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, variance, 1)), 0)
    explained = np.where(varied, variance / (trace or 1), 0).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), dims)
            far = x.astype(object) * n - total if n * LIMIT >= 1 << 62 else x * n - total.astype(np.int64)
            # Whole numbers of any size where a long might not hold the squares.
            exact = far if dims * float(np.abs(far).max(initial=0)) ** 2 < 2**62 else far.astype(object)
            squares = [int(s) if s < 1 << 63 else None for s in (exact * exact).sum(axis=1)]
            white = (x - mean) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(squares, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
                ["x", "weight", "deviation", "whitened"],
            )

    white = distinct.select("x", "weight").mapInArrow(project, "x array<long>, weight long, deviation long, whitened array<double>")
    white = stored(white, "whitening-results")
    centre = white.agg(*[F.sum(F.get("whitened", F.lit(i)) * F.col("weight")) for i in range(len(variance))]).first()
    centre = np.array([c or 0 for c in centre], float) / max(n, 1)
    spread = covariance(white, "whitened", "weight", centre, max(n, 1)) if n else np.diag(varied.astype(float))
    error = float(np.abs(spread - np.diag(varied.astype(float))).max(initial=0))
    return rows.join(white, "x").select(
        F.col("id").alias(id), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")
    )
