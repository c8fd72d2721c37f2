"""Whitening of embeddings with distributed block matrices.

Centred rows are laid out in blocks over the cluster.  The transposed matrix times itself is
the scatter matrix, of the vectors' width only, whose eigenvectors are found in numpy.  One more
distributed multiplication projects all rows, so that the new components are uncorrelated and
have variance one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from joinlens.checkpoints import checkpointed
from joinlens.llm.vectors import whole_vectors

COMPONENTS = 32
# Numbers in a block, and how many blocks that meet in one of the result a task adds up.
BLOCK_CELLS = 1 << 16
TASK_BLOCKS = 16
# Directions with a smaller share of the variance than this are rounding errors.
LEAST_SHARE = 1e-10


class Whitened(NamedTuple):
    """``rows`` has the input's columns, ``deviation`` and ``whitened``, an array with a number per component."""

    rows: DataFrame
    n: int
    # Each component's share of the whole variance.
    explained: list[float]
    # Largest absolute difference between the covariance of the whitened rows and the identity.
    identity_error: float


def product(a: BlockMatrix, b: BlockMatrix) -> BlockMatrix:
    """``a`` times ``b``, with the sums along a long inner side split over many tasks.

    The Python method has no argument for that and would send all blocks that meet in one block of the result to one task.
    """
    splits = -(-a.numCols() // (a.colsPerBlock * TASK_BLOCKS))
    return BlockMatrix(a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, splits), a.rowsPerBlock, b.colsPerBlock)


def covariance(rows: BlockMatrix, n: int) -> np.ndarray:
    return product(rows.transpose(), rows).toLocalMatrix().toArray() / n


def numbered(rows: DataFrame, block_rows: int) -> DataFrame:
    """``rows``, stored, with a ``row`` number; the rows of a task begin with a new block."""
    marked = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    task, place = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    longest = marked.agg(F.max(place)).first()[0] or 0
    return marked.withColumn("row", task * (longest // block_rows + 1) * block_rows + place)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> Whitened:
    """Whiten the array ``vector`` of whole numbers (long) of each row; all must have one length.

    ``deviation`` is the exact sum of squares of ``n * vector - sum of all vectors``, a decimal.
    Components are numbered by falling variance; there are fewer than ``components`` if the vectors vary in
    fewer directions, and none for less than two different vectors.  Repeated rows count each time.
    """
    first = vectors.select(F.size("vector").alias("width")).first()
    width = first.width if first else 0
    n, *sums = vectors.agg(F.count("*"), *(F.sum(F.get("vector", F.lit(k))) for k in range(width))).first()
    offset = F.array(*(F.lit(s) for s in sums)) if sums else F.array().cast("array<long>")
    away = F.zip_with("vector", offset, lambda x, s: x * n - s)
    squares = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)"))
    block_rows = max(BLOCK_CELLS // max(width, 1), 1)
    rows = numbered(vectors.drop("deviation", "whitened", "row").withColumn("deviation", squares), block_rows)
    nothing = Whitened(rows.drop("row").withColumn("whitened", F.array().cast("array<double>")), n, [], 0.0)
    if not n:
        return nothing
    centred = rows.select(F.col("row").alias("index"), array_to_vector(F.transform(away, lambda x: x / F.lit(float(n)))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector")).toBlockMatrix(block_rows, width).persist(StorageLevel.MEMORY_AND_DISK)
    variance, directions = np.linalg.eigh(covariance(matrix, n))
    total = variance.sum()
    best = [k for k in np.argsort(-variance)[:components] if variance[k] > LEAST_SHARE * total]
    if not best:
        return nothing
    scaled = directions[:, best] / np.sqrt(variance[best])
    weights = vectors.sparkSession.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel("F")))], 1)
    projected = product(matrix, BlockMatrix(weights, width, len(best))).persist(StorageLevel.MEMORY_AND_DISK)
    error = float(np.abs(covariance(projected, n) - np.eye(len(best))).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = found.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
    return Whitened(rows.join(whitened, "row").drop("row"), n, (variance[best] / total).tolist(), error)


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The first whitened components of each embedding, one per row.

    Entries are taken in 64ths and moved by a million, as whole numbers, so that sums over any number of rows are exact.
    Embeddings that are null or hold null or non-finite entries are left out.
    """
    table = whole_vectors(spark.read.parquet(f"{source}/embeddings.parquet"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    found = whiten(table.select("vec_id", whole.alias("vector")))
    rows = found.rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.array(*map(F.lit, found.explained)).cast("array<double>"), F.col("at"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )
