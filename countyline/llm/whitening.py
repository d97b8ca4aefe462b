"""Whiten embeddings: project them on their principal components, each scaled to variance one.

Equal vectors are grouped first.  The covariance is fitted on distinct vectors, each weighted by how
often it occurs (or by one), every distinct vector is whitened once, and the results are joined back
to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyline.session import materialize

# Vectors are fitted as whole numbers, so that equal ones are found and sums are exact.
STEPS, OFFSET = 1024, 100_000
# Entries from here on count as infinite.
LARGEST = 1e12
# A component with a smaller share of the variance is only rounding.
LEAST_SHARE = 1e-12
# Tasks over which the rows of one vector are dealt when they are joined back.
SALTS = 32
# Numbers of vectors that are multiplied at a time.
BLOCK = 1 << 22

EMPTY = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Fit:
    """What the fitted vectors have in common: their number, exact sums, components and variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; whole parts cancel before anything is rounded."""
    return (x - sums // n) - (sums % n) / n


def whole_numbers(vector: Column) -> Column:
    """A vector's entries as whole numbers; null if it is null or holds null or infinite entries."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(STEPS * c.cast("double")) + OFFSET))


def _blocks(batches: Iterator[pa.RecordBatch], columns: tuple[str, str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors as the rows of a matrix, with their weights, some at a time."""
    for batch in batches:
        vectors, weights = batch.column(columns[0]), batch.column(columns[1]).to_numpy()
        if len(batch):
            matrix = vectors.flatten().to_numpy().reshape(len(batch), -1)
            step = max(1, BLOCK // max(1, matrix.shape[1]))
            for at in range(0, len(batch), step):
                yield matrix[at : at + step], weights[at : at + step]


def _add_up(vectors: DataFrame, column: str, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum ``measure`` (matrix, weights) over all vectors: first in every task, then over the tasks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for matrix, weights in _blocks(batches, (column, "weight")):
            part = measure(matrix, weights).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["part"])

    parts = vectors.select(column, "weight").mapInArrow(partial, f"part array<{kind}>")
    rows = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return np.array([r["total"] for r in rows])


def _covariance(vectors: DataFrame, column: str, centre: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    def gemm(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = centre(matrix)
        return (centred * weights[:, None]).T @ centred

    flat = _add_up(vectors, column, gemm, "double") / n
    return flat.reshape(int(len(flat) ** 0.5), -1)


def fit(vectors: DataFrame, components: int) -> Fit:
    """Fit (x, weight): exact sums, then the covariance around them and its largest eigenvectors."""
    n = vectors.agg(F.sum("weight")).first()[0]
    sums = _add_up(vectors, "x", lambda x, w: w @ x, "long")
    covariance = _covariance(vectors, "x", lambda x: _centred(x, n, sums), n)
    variances, directions = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    largest = [i for i in range(len(sums) - 1, -1, -1) if variances[i] > LEAST_SHARE * total][:components]
    return Fit(n, sums, directions[:, largest], variances[largest], total)


def _whiten(vectors: DataFrame, fitted: Fit) -> DataFrame:
    """Add ``whitened`` and ``deviation`` to distinct vectors."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened, deviation = [], []
            for x, _ in _blocks(iter([batch]), ("x", "weight")):
                whitened.append(fitted.centred(x) @ fitted.components / np.sqrt(fitted.variances))
                off = fitted.n * (x - fitted.sums // fitted.n) - fitted.sums % fitted.n
                # Whole numbers wrap around beyond a long, which the rounded sum tells.
                fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63
                deviation.append(pa.array((off**2).sum(axis=1), mask=~fits))
            if whitened:
                flat = np.concatenate(whitened)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), flat.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.chunked_array(deviation).combine_chunks()], [*batch.schema.names, "whitened", "deviation"])

    return vectors.mapInArrow(apply, "x array<long>, weight long, salts array<int>, whitened array<double>, deviation long")


def whiten_embeddings(embeddings: DataFrame, components: int = 8, by_count: bool = True) -> DataFrame:
    """Per row of (vec_id, embedding) and component, from 1 by falling variance: the whitened value.

    Other columns: n (fitted vectors), deviation (squared distance from the mean, times n squared;
    null beyond a long), explained (the component's share of the variance) and identity_error (how
    far the covariance of all whitened values is from the identity).  With ``by_count`` a vector
    weighs as often as it occurs, else once.

    Vectors that are null, empty or hold null, NaN or infinite entries are left out, and so are those
    of another length than the commonest.  Repeated rows and ids and null ids stay.  Other columns are
    ignored.  If fewer components vary, fewer are returned: none for an empty table or equal vectors.
    """
    spark = embeddings.sparkSession
    salt = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(SALTS)).cast("int")
    # The salts are written, as they would differ if a lost task ran again.
    rows = embeddings.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding")).alias("x"), salt.alias("salt")).where("size(x) > 0")
    rows = materialize(rows, "whole-vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], EMPTY)
    rows = rows.where(F.size("x") == lengths["size"])

    weight = F.count(F.lit(1)) if by_count else F.lit(1).cast("long")
    distinct = materialize(rows.groupBy("x").agg(weight.alias("weight"), F.collect_set("salt").alias("salts")), "distinct-vectors")
    fitted = fit(distinct, components)
    if not len(fitted.variances):
        return spark.createDataFrame([], EMPTY)
    whitened = materialize(_whiten(distinct, fitted), "whitened-vectors")
    mean = _add_up(whitened, "whitened", lambda z, w: w @ z, "double") / fitted.n
    error = _covariance(whitened, "whitened", lambda z: z - mean, fitted.n) - np.eye(len(mean))

    back = whitened.select("x", F.explode("salts").alias("salt"), "whitened", "deviation")
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    return rows.join(back, ["x", "salt"]).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(float(np.abs(error).max())).alias("identity_error"),
    )
