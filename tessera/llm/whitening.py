"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation of their centred matrix X.

Orthonormal right vectors V and left vectors U are built in turns, each from the
products Xv and Xᵀu of the last ones, until X is upper bidiagonal between them.
The singular values and vectors of that small matrix give the deviations and,
through V, the components.  Vectors come in blocks as wide as the number of wanted
components, so components of equal deviation are found too, in a few passes over the rows.

Left vectors have an entry for each row.  As each is a combination of X's columns, only its
coefficients W (U = XW) are kept, and tasks work out its entries for the rows they hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace
from tessera.session import read_table

TINY = 1e-7  # directions in which rows deviate less than this part of the largest deviation count as none
NOISE = 1e-14  # accepted part of the largest deviation that a component may miss
ROWS = 4096  # rows that a task multiplies at a time
LARGEST = 1 << 31  # entries beyond are taken for this, so that sums stay exact


def _matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


class CentredRows:
    """Rows of a written table (``x``: integer vectors of one length) around their mean, seen through products."""

    def __init__(self, table: DataFrame, dimensions: int):
        self.table, self.dimensions = table, dimensions
        found = table.mapInArrow(_sums(dimensions), "i int, x long").groupBy("i").agg(F.sum("x").alias("x")).toArrow()
        totals = np.zeros(dimensions + 1, np.int64)
        totals[found["i"].to_numpy()] = found["x"].to_numpy()
        self.sums, self.n = totals[:-1], int(totals[-1])

    def products(self, new: np.ndarray, left: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """With Y = X ``new``: YᵀY, (X ``left``)ᵀY and XᵀY, each summed over all rows."""
        both = new if left is None else np.concatenate((new, left), axis=1)
        k = new.shape[1]
        found = np.zeros((both.shape[1] + self.dimensions, k))
        totals = self.table.mapInArrow(_products(self.n, self.sums, both, k), "i int, value double").groupBy("i").agg(
            F.sum("value").alias("value")).toArrow()
        found.ravel()[totals["i"].to_numpy()] = totals["value"].to_numpy()
        return tuple(np.split(found, [k, both.shape[1]]))


def _scaled(column: pa.ListArray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each row's distance from the mean, in whole numbers."""
    return _matrix(column, len(sums)) * n - sums


def _sums(dimensions: int):
    def run(batches):
        total = np.zeros(dimensions + 1, np.int64)
        for batch in batches:
            total[:-1] += _matrix(batch["x"], dimensions).sum(axis=0)
            total[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(dimensions), dimensions).astype(np.int32)), pa.array(total)], ["i", "x"])
    return run


def _products(n: int, sums: np.ndarray, both: np.ndarray, k: int):
    def run(batches):
        total = np.zeros((both.shape[1] + len(sums), k))
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                x = _scaled(batch["x"].slice(lo, ROWS), n, sums) / n
                y = x @ both
                total += np.concatenate((y, x), axis=1).T @ y[:, :k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["i", "value"])
    return run


def principal_components(rows: CentredRows, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading components, one a column, and the rows' variance along each, largest first.

    Fewer than ``count`` come back if the rows vary in fewer directions.  Ends when what the last
    left vectors add to the right ones no longer moves a wanted component, at the latest when
    the right vectors span all dimensions.
    """
    d = rows.dimensions
    v = np.linalg.qr(np.random.default_rng(5).normal(size=(d, min(d, count))))[0]
    right, left, back = v, np.zeros((d, 0)), np.zeros((d, 0))  # V, W and XᵀU
    small, largest = np.zeros((0, 0)), 0.0  # UᵀXV
    while True:
        # Left vectors: Xv without its part in U, made orthonormal.  The second turn clears the first one's rounding errors.
        inside = back.T @ v
        new, outside = v - left @ inside, np.eye(v.shape[1])
        for turn in range(2):
            square, overlap, down = rows.products(new, left)
            inside = inside + overlap @ outside
            values, axes = np.linalg.eigh(square - overlap.T @ overlap)
            lengths = np.sqrt(np.maximum(values, 0))
            if not turn:
                largest = max(largest, lengths.max(initial=0))
            keep = lengths > (0.5 if turn else TINY * largest)
            new, down = ((m @ axes)[:, keep] / lengths[keep] for m in (new - left @ overlap, down - back @ overlap))
            outside = lengths[keep, None] * axes[:, keep].T @ outside
        small = np.block([[small, inside], [np.zeros((len(outside), small.shape[1])), outside]])
        left, back = np.concatenate((left, new), axis=1), np.concatenate((back, down), axis=1)
        u, lengths, axes = np.linalg.svd(small, full_matrices=False)
        # Right vectors: Xᵀu without its part in V.
        for _ in range(2):
            down = down - right @ (right.T @ down)
        missed = np.linalg.norm(down @ u[len(u) - len(outside):, :count], axis=0)
        if right.shape[1] == d or (missed <= NOISE * largest).all():
            break
        v, sizes, _ = np.linalg.svd(down, full_matrices=False)
        v = v[:, sizes > NOISE * largest][:, :d - right.shape[1]]
        v = np.linalg.qr(v - right @ (right.T @ v))[0]
        right = np.concatenate((right, v), axis=1)
    lengths = lengths[:count][lengths[:count] > TINY * largest]
    return right @ axes[:len(lengths)].T, lengths ** 2 / max(1, rows.n)


def _whiten(n: int, sums: np.ndarray, axes: np.ndarray):
    def run(batches):
        k = axes.shape[1]
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                part = batch.slice(lo, ROWS)
                x = _scaled(part["x"], n, sums)
                if float(np.abs(x).max(initial=0)) ** 2 * len(sums) < 2.0 ** 62:
                    deviation = pa.array((x * x).sum(axis=1))
                else:
                    exact = [sum(int(v) ** 2 for v in row) for row in x]
                    deviation = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
                row = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), deviation.take(row),
                     pa.array((x / n @ axes).ravel())], ["id", "component", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = 8) -> DataFrame:
    """Every vector's whitened coordinates along the leading principal components, one row each.

    ``vector_col`` is an array of integers.  Returns ``(id_col, component, n, deviation, whitened, explained,
    identity_error)``: the component's number from 1, the number of vectors, the exact sum over dimensions of the squares
    of ``n`` times the distance from the mean (null beyond 64 bits), the coordinate over its standard deviation,
    the component's share of all variance, and the largest error of the whitened covariance as an identity matrix.

    Null vectors, empty ones, those that hold a null, and those of another length than most are left out.
    Repeated rows count as often as they occur and all come back.  Components along which nothing
    varies don't exist, so equal vectors give an empty result, as an empty table does.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    x = F.transform(vector_col, lambda c: F.greatest(F.least(c.cast("long"), F.lit(LARGEST)), F.lit(-LARGEST)))
    whole = F.forall(vector_col, lambda c: c.isNotNull()) & (F.size(vector_col) > 0)
    rows = vectors.filter(whole).select(F.col(id_col).alias("id"), x.alias("x"))
    table = work.keep(rows, "vectors")
    common = table.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common:
        table = table.filter(F.size("x") == common["d"])
    centred = CentredRows(table, common["d"] if common else 1)
    axes, variances = principal_components(centred, components) if centred.n else (np.zeros((1, 0)), np.zeros(0))
    axes = axes / np.sqrt(variances)
    found = centred.products(np.concatenate((axes, np.eye(len(axes))), axis=1))[0] / max(1, centred.n) if len(variances) else np.zeros((1, 1))
    k = len(variances)
    error = float(np.abs(found[:k, :k] - np.eye(k)).max(initial=0))
    shares = F.array(*(F.lit(float(v / np.trace(found[k:, k:]))) for v in variances)) if k else F.lit(None).cast("array<double>")
    kind = dict(table.dtypes)["id"]
    return table.mapInArrow(_whiten(centred.n, centred.sums, axes), f"id {kind}, component int, deviation long, whitened double").select(
        F.col("id").alias(id_col), "component", F.lit(centred.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def in_steps(vector: str, steps: int = 1024, zero: int = 100_000):
    """A vector's entries as whole numbers, ``steps`` to the unit; null if an entry is null or not finite."""
    value = lambda c: c.cast("double")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(value(c)) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(value(c) * steps, F.lit(float(LARGEST - zero))), F.lit(float(-LARGEST)))) + zero))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in the coordinates of their eight leading components, scaled to unit variance."""
    rows = read_table(spark, data_dir, "embeddings")
    return whiten(rows.select("vec_id", in_steps("embedding").alias("steps")), "vec_id", "steps")
