"""Exact k nearest neighbours by Euclidean distance, without comparing or shuffling all pairs.

Points are cut into cells of near vectors by median splits and written by cell to
the session's shared folder.  Near queries share a task, which reads the cell closest
to them first; the distances of their k-th finds are bounds that tighten as it goes on, and only
cells whose bounding box comes within them are read as well.  So neither queries nor
points are copied, whatever the number of cells that a query has to see.
Inside a cell small leaves of near queries and near points are compared in the
same order with NumPy.  The splits are fitted to a bounded sample of the points,
but boxes cover every point, so the sample decides the speed and never the result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize, run_dir, shared_folder

# Sampled points per cell to which the median splits are fitted.
SAMPLE_PER_CELL = 200
# Few cells keep a query's copies few; a cell still has to fit a task.
USUAL_CELLS, LARGEST_CELL = 64, 262_144
SLACK = 1e-12  # more than rounding can take from a bound


def _cut(v: np.ndarray) -> tuple[int, float]:
    """The dimension whose middle 80 % are widest and their centre, judged by at most 200 rows."""
    some = np.sort(v[::-(-len(v) // 200)], axis=0)
    low, high = some[len(some) // 10], some[len(some) - 1 - len(some) // 10]
    dim = int(np.argmax(high - low))
    return dim, float(low[dim] + (high[dim] - low[dim]) / 2)


def _leaves(v: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of ``v`` in groups of at most ``size`` near rows."""
    todo, out = [np.arange(len(v))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            out.append(rows)
            continue
        part = v[rows]
        dim, at = _cut(part)
        low = part[:, dim] <= at
        if low.all() or not low.any():
            # mostly equal rows: halves along the widest dimension
            low = np.argsort(np.argsort(part[:, np.argmax(np.ptp(part, axis=0))], kind="stable"), kind="stable") < len(rows) // 2
        todo += [rows[~low], rows[low]]
    return out


def _box_bound(qlo, qhi, lo, hi, sign: int) -> np.ndarray:
    """Least ``sign * distance²`` between a row of one box and a row of another."""
    gap = np.maximum(0, np.maximum(lo - qhi, qlo - hi)) if sign > 0 else np.maximum(hi - qlo, qhi - lo)
    return sign * (gap * gap).sum(axis=-1)


def _loosened(bound):
    return bound + SLACK * np.where(np.isinf(bound), 0, np.abs(bound))


class _Nearest:
    """The k best points so far of a few near queries."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int, sign: int, exclude_self: bool):
        self.rows, self.ids, self.v, self.k, self.sign, self.exclude_self = rows, ids, v, k, sign, exclude_self
        self.low, self.high, self.mid = v.min(axis=0), v.max(axis=0), v.mean(axis=0)
        self.a = v - self.mid
        self.aa = (self.a * self.a).sum(axis=1)
        self.limit = np.full(len(v), np.inf)  # ``sign * distance²`` of the k-th point
        self.distances, self.pids = np.full((len(v), k), np.inf * sign), np.full((len(v), k), np.iinfo(np.int64).max)

    def meet(self, leaves: "_Leaves") -> None:
        """Compare with all leaves that can hold a better point, those that promise most first."""
        least = _box_bound(self.low, self.high, leaves.low, leaves.high, self.sign)
        turn = np.lexsort((leaves.first_id, least))
        turn = turn[least[turn] <= _loosened(self.limit.max())]
        at, width = 0, 1
        while at < len(turn):
            worst = self.limit.max()
            picked = turn[at:at + width]
            picked = picked[least[picked] <= _loosened(worst)]
            if worst == 0 and self.sign > 0:
                # only copies of the queries matter now, and of those only smaller ids
                picked = picked[leaves.first_id[picked] < self.pids[:, -1].max()]
            at, width = at + width, min(2 * width, 4)
            if len(picked):
                self._compare(leaves, picked)

    def _compare(self, leaves: "_Leaves", picked: np.ndarray) -> None:
        k, sign, rows = self.k, self.sign, np.arange(len(self.v))
        if np.isfinite(self.limit).all():
            reach = _box_bound(self.v[:, None], self.v[:, None], leaves.low[picked], leaves.high[picked], sign) <= _loosened(self.limit)[:, None]
            rows, picked = np.flatnonzero(reach.any(axis=1)), picked[reach.any(axis=0)]
            if not len(rows):
                return
        cols = np.concatenate([np.arange(leaves.start[j], leaves.start[j + 1]) for j in picked])
        pid, pv = leaves.pid[cols], leaves.v[cols]
        a, aa, limit = self.a[rows], self.aa[rows], self.limit[rows]
        b = pv - self.mid
        bb = (b * b).sum(axis=1)
        # quick distances choose the pairs whose exact distances are taken; the margin covers their rounding
        scale = aa.max() + bb.max()
        small = np.float32 if 1e-20 < scale < 1e30 else np.float64
        quick = (np.column_stack([-2 * sign * a, sign * aa, np.full(len(a), sign)]).astype(small)
                 @ np.column_stack([b, np.ones(len(b)), bb]).astype(small).T)
        if self.exclude_self:
            quick[self.ids[rows][:, None] == pid] = np.inf
        error = 8 * (pv.shape[1] + 2) * np.finfo(small).eps
        cut = np.minimum(limit, 4 * scale)
        if len(cols) >= k and np.isinf(limit).any():
            cut = np.minimum(cut, np.partition(quick, k - 1, axis=1)[:, k - 1] + error * scale)
        cut = (cut + error * (scale + np.abs(cut))).astype(small)
        r, c = np.divmod(np.flatnonzero(quick <= cut[:, None]), len(cols))
        total = np.zeros(len(r))
        for x, y in zip(self.v[rows].T, pv.T):
            total += (x[r] - y[c]) ** 2
        better = sign * total <= _loosened(limit)[r]
        r, c, total = r[better], c[better], total[better]
        if not len(r):
            return
        changed, r = np.unique(r, return_inverse=True)
        at = rows[changed]
        r = np.concatenate([np.repeat(np.arange(len(at)), k), r])
        p = np.concatenate([self.pids[at].ravel(), pid[c]])
        d = np.concatenate([self.distances[at].ravel(), np.sqrt(total)])
        ranked = np.lexsort((p, sign * d, r))
        r = r[ranked]
        best = ranked[np.arange(len(r)) - np.searchsorted(r, r) < k].reshape(len(at), k)
        self.pids[at], self.distances[at] = p[best], d[best]
        self.limit[at] = sign * self.distances[at, -1] ** 2


class _Leaves:
    """Points of some leaves, as ``_in_leaves`` stores them: one row a leaf."""

    def __init__(self, batch: pa.RecordBatch):
        ids, vecs, low, high = (batch.column(c).to_pylist() for c in ("pids", "vecs", "low", "high"))
        self.low, self.high = np.array(low), np.array(high)
        self.pid = np.frombuffer(b"".join(ids), np.int64)
        self.v = np.frombuffer(b"".join(vecs), np.float64).reshape(len(self.pid), -1)
        self.start = np.cumsum([0, *(len(x) // 8 for x in ids)])
        self.first_id = np.minimum.reduceat(self.pid, self.start[:-1])


def _in_leaves(p: pd.DataFrame) -> pd.DataFrame:
    """One row for each leaf of near points, with its box."""
    p = p.sort_values("pid")  # copies of one vector then lie in leaves by their ids
    pid, v = p["pid"].to_numpy(np.int64), np.stack(p["vec"].to_numpy())
    parts = [(pid[rows], v[rows]) for rows in _leaves(v, 512)]
    return pd.DataFrame({"g": p["g"].iloc[0], "cell": p["cell"].iloc[0], "pids": [i.tobytes() for i, _ in parts], "vecs": [x.tobytes() for _, x in parts],
                         "low": [x.min(axis=0) for _, x in parts], "high": [x.max(axis=0) for _, x in parts]})


def _visit_cells(folder: str, boxes: dict, k: int, sign: int, exclude_self: bool):
    """Takes near queries through the cells that can hold their neighbours, from their own outwards."""

    def run(q: pd.DataFrame) -> pd.DataFrame:
        name = None if pd.isna(q["g"].iloc[0]) else q["g"].iloc[0]
        cells, low, high = boxes[name]
        ids, v = q["qid"].to_numpy(np.int64), np.stack(q["vec"].to_numpy())
        parts = [_Nearest(rows, ids[rows], v[rows], k, sign, exclude_self) for rows in _leaves(v, 256)]
        least = np.stack([_box_bound(x.low, x.high, low, high, sign) for x in parts])
        files, path = shared_folder(folder)
        for c in np.lexsort((least.mean(axis=0), cells != q["cell"].iloc[0])):
            reach = lambda: [x for x, bound in zip(parts, least[:, c]) if bound <= _loosened(x.limit.max())]
            if not reach():
                continue
            points = ds.dataset(f"{path}/cell={cells[c]}", format="parquet", filesystem=files)
            for batch in points.to_batches(batch_size=64, batch_readahead=1, fragment_readahead=1, use_threads=False):
                if batch.num_rows:
                    leaves = _Leaves(batch)
                    for x in reach():
                        x.meet(leaves)
        row, pid, d = (np.concatenate(x) for x in zip(*((np.repeat(x.rows, k), x.pids.ravel(), x.distances.ravel()) for x in parts)))
        found = np.isfinite(d)
        return pd.DataFrame({"g": name, "query_id": q["qid"].to_numpy()[row[found]], "point_id": pid[found], "distance": d[found]})
    return run


def _split_tree(sample: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """``depth`` levels of median splits ``(dimension, threshold)`` in heap order."""
    tree, level = [], [sample]
    for _ in range(depth):
        below = []
        for part in level:
            dim, at = _cut(part) if len(part) else (0, 0.0)
            tree.append((dim, at))
            below += [part[part[:, dim] <= at], part[part[:, dim] > at]]
        level = below
    return tree


def _cells(p: DataFrame, block_rows: int) -> tuple[str, dict]:
    """The folder that points are written to by cell, and the cells of each group: ``{g: (cells, lows, highs)}``."""
    sizes = {r["g"]: r["count"] for r in p.groupBy("g").count().collect()}
    depth = {g: max(0, math.ceil(math.log2(n / min(LARGEST_CELL, max(block_rows, n / USUAL_CELLS))))) for g, n in sizes.items()}
    wanted = SAMPLE_PER_CELL * sum(1 << d for d in depth.values())
    every = max(1, sum(sizes.values()) // wanted)
    trees = {g: [] for g in sizes}
    if any(depth.values()):
        sample = p.filter(F.pmod(F.xxhash64("pid", "vec"), F.lit(every)) == 0).select("g", "vec").toPandas()
        for g, part in sample.groupby("g", dropna=False)["vec"]:
            trees[None if pd.isna(g) else g] = _split_tree(np.stack(part.to_numpy()), depth[None if pd.isna(g) else g])
    first = dict(zip(sizes, np.cumsum([0, *(1 << d for d in depth.values())]).tolist()))

    @F.pandas_udf("int")
    def cell_of(g: pd.Series, vec: pd.Series) -> pd.Series:
        out = np.zeros(len(g), np.int64)
        for name, rows in g.groupby(g, dropna=False).indices.items():
            name = None if pd.isna(name) else name
            tree, node, v = trees[name], np.zeros(len(rows), np.int64), np.stack(vec.to_numpy()[rows])
            if tree:
                dims, at = (np.array(x) for x in zip(*tree))
                for _ in range(int(math.log2(len(tree) + 1))):
                    node = 2 * node + 1 + (v[np.arange(len(v)), dims[node]] > at[node])
            out[rows] = first[name] + node - len(tree)
        return pd.Series(out)

    placed = p.withColumn("cell", cell_of("g", "vec"))
    n = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    folder = run_dir(p.sparkSession, "neighbour_points")
    schema = f"g {dict(p.dtypes)['g']}, pids binary, vecs binary, low array<double>, high array<double>, cell int"
    _in_parts(placed, {c: -(-m // LARGEST_CELL) for c, m in n.items()}).applyInPandas(_in_leaves, schema).write.partitionBy("cell").parquet(folder)
    leaves = p.sparkSession.read.schema(schema).parquet(folder)
    width = leaves.agg(F.max(F.size("low"))).first()[0] or 0
    ends = [f(F.get(side, F.lit(i))) for f, side in ((F.min, "low"), (F.max, "high")) for i in range(width)]
    boxes = {}
    for r in leaves.groupBy("g", "cell").agg(F.array(*ends).alias("ends")).collect():
        lo, hi = ([x for x in part if x is not None] for part in (r["ends"][:width], r["ends"][width:]))
        boxes.setdefault(r["g"], []).append((r["cell"], lo, hi))
    return folder, {g: tuple(np.array(x) for x in zip(*sorted(rows))) for g, rows in boxes.items()}


def _in_parts(rows: DataFrame, parts: dict[int, int]):
    """Rows grouped by cell, a cell's rows in so many parts."""
    n = F.get(F.lit([parts.get(c, 1) for c in range(max(parts, default=0) + 1)]), F.col("cell"))
    return rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), n)).repartition(max(1, sum(parts.values())), "cell", "part").groupBy("cell", "part")


def _search_cells(q: DataFrame, search, group_type: str) -> DataFrame:
    """Runs ``search`` on the queries of each cell, in so many parts that all cores work and each part fits a task."""
    n = {r["cell"]: r["count"] for r in q.groupBy("cell").count().collect()}
    rows = min(LARGEST_CELL // 4, max(1000, sum(n.values()) // (8 * q.sparkSession.sparkContext.defaultParallelism)))
    return _in_parts(q, {c: -(-m // rows) for c, m in n.items()}).applyInPandas(
        search, f"g {group_type}, query_id long, point_id long, distance double")


def knn(queries: DataFrame, points: DataFrame, k: int, query_id: str = "id", point_id: str = "id",
        vector: str = "features", farthest: bool = False, block_rows: int = 16_384,
        exclude_self: bool = False, group: str | None = None) -> DataFrame:
    """The k nearest (or farthest) points of every query: ``(query_id, rank, point_id, distance)``.

    With ``group`` (a column on both sides) a query only meets points of its
    own group, and the group is added to the output.
    ``vector`` is an ``array<double>`` column on both sides.  Points are
    ordered by distance, then by smaller point id; ``rank`` runs 1..k.
    ``exclude_self`` drops a point whose id equals the query's id.
    A query vector with a missing entry gets the smallest point ids at distance NaN; such points are never found.
    ``block_rows`` is the size of a cell while there are few of them.
    """
    spark, sign = queries.sparkSession, -1 if farthest else 1
    group_type = dict(queries.dtypes)[group] if group else "int"
    g = F.col(group) if group else F.lit(0)
    every = points.select(g.alias("g"), F.col(point_id).cast("long").alias("pid"), F.col(vector).alias("vec"))
    complete = ~F.exists("vec", lambda x: x.isNull() | F.isnan(x))
    folder, boxes = _cells(every.filter(complete), block_rows)

    def reachable(name, vec):
        cells, lo, hi = boxes[name]
        v = np.stack(vec)
        for s in range(0, len(v), 1024):
            yield s, cells, _box_bound(v[s:s + 1024, None], v[s:s + 1024, None], lo, hi, sign)

    def by_group(g):
        named = ((None if pd.isna(name) else name, rows) for name, rows in g.groupby(g, dropna=False).indices.items())
        return [(name, rows) for name, rows in named if name in boxes]

    @F.pandas_udf("int")
    def closest(g: pd.Series, vec: pd.Series) -> pd.Series:
        out = np.full(len(g), -1)
        for name, rows in by_group(g):
            for s, cells, least in reachable(name, vec.to_numpy()[rows]):
                out[rows[s:s + 1024]] = cells[least.argmin(axis=1)]
        return pd.Series(out)

    q = queries.select(g.alias("g"), F.col(query_id).cast("long").alias("qid"), F.col(vector).alias("vec"))
    incomplete = q.filter(~complete).select("g", "qid")
    q = materialize(q.filter(complete).withColumn("cell", closest("g", "vec")), spark, "neighbour_queries").filter("cell >= 0")
    cand = _search_cells(q, _visit_cells(folder, boxes, k, sign, exclude_self), group_type)
    if not incomplete.isEmpty():
        # nothing is known of these distances, so the ids alone decide
        for name in boxes:
            lowest = every.filter(F.col("g").eqNullSafe(F.lit(name))).select("pid").orderBy("pid").limit(k + exclude_self)
            cand = cand.unionByName(incomplete.filter(F.col("g").eqNullSafe(F.lit(name))).crossJoin(F.broadcast(lowest)).filter(
                F.col("qid") != F.col("pid") if exclude_self else F.lit(True)).select(
                "g", F.col("qid").alias("query_id"), F.col("pid").alias("point_id"), F.lit(math.nan).alias("distance")))
    order = F.desc("distance") if farthest else F.asc("distance")
    w = Window.partitionBy("g", "query_id").orderBy(order, F.asc("point_id"))
    # written, since callers read the neighbours several times
    found = materialize(cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k), spark, "neighbours")
    return found.select(*([F.col("g").alias(group)] if group else []), "query_id", F.col("rank").cast("int"), "point_id", "distance")


def vector_of(columns) -> "F.Column":
    """An ``array<double>`` of the given numeric columns."""
    return F.array(*[F.col(c).cast("double") for c in columns])
