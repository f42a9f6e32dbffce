"""Near-duplicate vectors by Euclidean locality-sensitive hashing and exact cosines.

For unit vectors the cosine fixes the distance, so near vectors fall into the same
cell of most quantised random projections.  Each of several tables cuts the space by a few
projections; vectors that share a cell of any table are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.grouping import groups
from tessera.llm.workspace import Workspace
from tessera.session import read_table

WIDTH = 1.6  # of a cell, in unit lengths
PROJECTIONS = 10  # in a table
MISS = 1e-6  # accepted chance that a pair at the least cosine meets in no table
BLOCK = 1024  # vectors of a cell's block; two blocks at most are compared in one go
KEYS = ["label_code", "tab", "cell", "low", "high"]


def _tables(cosine: float) -> int:
    """Tables needed for ``MISS``: a projection separates two vectors at distance d with a chance of about 0.8 d / width."""
    together = (1 - math.sqrt(2 - 2 * cosine) * math.sqrt(2 / math.pi) / WIDTH) ** PROJECTIONS
    return max(1, math.ceil(math.log(MISS) / math.log(1 - together)))


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and which rows have one; all rows must be of one length."""
    rows = column.to_pylist()
    good = np.array([v is not None and len(v) > 0 and None not in v for v in rows], bool)
    x = np.array([v for v, g in zip(rows, good) if g], np.float64)
    if len(x):
        with np.errstate(all="ignore"):
            x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares in range
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
        fine = np.isfinite(x).all(axis=1)
        good[np.flatnonzero(good)[~fine]] = False
        x = x[fine]
    return x, good


def _cells(tables: int):
    def run(batches):
        for batch in batches:
            for lo in range(0, len(batch), 2048):
                part = batch.slice(lo, 2048)
                x, good = _unit(part.column(2))
                if not len(x):
                    continue
                rng = np.random.default_rng(11)
                axes = rng.normal(size=(tables * PROJECTIONS, x.shape[1]))
                cells = np.floor((x @ axes.T + rng.uniform(0, WIDTH, len(axes))) / WIDTH).astype(np.int64).view(np.uint64)
                codes = np.zeros((len(x), tables), np.uint64)
                for j in range(PROJECTIONS):
                    codes = (codes ^ cells[:, j::PROJECTIONS]) * np.uint64(0x9E3779B97F4A7C15)
                    codes ^= codes >> np.uint64(29)
                cells = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), (codes >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel())
                keep = part.filter(pa.array(good))
                yield pa.RecordBatch.from_arrays([*keep.columns, cells], ["id", "label", "vector", "copies", "cells"])
    return run


def _compare(cosine: float):
    def links(rows: pa.RecordBatch) -> list[np.ndarray] | None:
        """Links within one cell, or between two of its blocks; pairs that met in an earlier table were counted there."""
        x, _ = _unit(rows["vector"])
        a, b = np.nonzero(np.triu(x @ x.T >= cosine, 1))
        part = rows["part"].to_numpy()
        table, own = rows["tab"][0].as_py(), rows["low"][0].as_py() == rows["high"][0].as_py()
        new = np.full(len(a), True) if own else part[a] != part[b]
        if table and len(a):
            cells = rows["cells"].flatten().to_numpy().reshape(len(x), -1)[:, :table]
            for lo in range(0, len(a), 100_000):
                some = slice(lo, lo + 100_000)
                new[some] &= (cells[a[some]] != cells[b[some]]).all(axis=1)
        a, b = a[new], b[new]
        if not len(a):
            return None
        # One row per vector: how many it is linked with, copies included, and the least vector that these links reach.
        copies, ids = rows["copies"].to_numpy(), rows["id"].to_numpy()
        known, at = np.unique(np.concatenate((a, b)), return_inverse=True)
        other = np.concatenate((b, a))
        root = _roots(at, np.searchsorted(known, other))
        return [ids[known], np.bincount(at, copies[other]).astype(np.int64), ids[known][root]]

    def run(batches):
        for rows in groups(batches, KEYS):
            if found := links(rows):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["id", "links", "root"])
    return run


def _roots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each node's group, over links ``a``-``b`` given in both directions."""
    root = np.arange(int(a.max()) + 1)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Links between similar vectors of equal labels: ``(id_col, n_links, component_id, kept)``, one row per vector.

    Two vectors are linked if their labels are equal and not null and their cosine, in double
    precision, is at least ``cosine``.  ``n_links`` counts a vector's direct links,
    ``component_id`` is the smallest id reachable over links and ``kept`` marks that vector.
    A pair at exactly ``cosine`` goes unseen with a chance of about one in a million, nearer ones far more rarely.

    Vectors that are null, empty, zero or hold null or non-finite numbers have no links.  Ids should be unique
    integers and the vectors of one length.  Equal vectors are compared once, for all their copies.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "near-vectors")
    tables = _tables(cosine)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    classes = work.keep(rows.filter("label is not null and vector is not null").groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "classes")
    columns = classes.select("id", "label", "vector", "copies")
    hashed = work.keep(columns.mapInArrow(_cells(tables), columns.withColumn("cells", F.array(F.lit(0))).schema), "hashed")
    cells = hashed.select("id", F.xxhash64("label").alias("label_code"), F.posexplode("cells").alias("tab", "cell"))
    # Cells with one vector need no comparison; full ones are compared block by block.
    sizes = cells.groupBy("label_code", "tab", "cell").agg(F.count("*").alias("n")).filter("n > 1").withColumn(
        "parts", F.ceil(F.col("n") / BLOCK).cast("int"))
    members = (cells.join(sizes, ["label_code", "tab", "cell"]).withColumn("part", F.pmod(F.hash("id"), "parts"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select(*KEYS[:3], F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id")
               .join(hashed.drop("label"), "id"))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = work.keep(members.repartition(slots, *KEYS).sortWithinPartitions(*KEYS, "id").mapInArrow(
        _compare(cosine), "id long, links long, root long"), "links")
    named_groups = connected_components(found, "id", "root", work)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    good = hashed.select("id").withColumn("good", F.lit(True))
    named = classes.join(good, "id", "left").join(counts, "id", "left").join(named_groups, "id", "left").select(
        "label", "vector", F.when(F.col("good"), F.coalesce("component_id", "id")).alias("component_id"),
        F.when(F.col("good"), F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.join(named, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine of 0.98 or more within a label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
