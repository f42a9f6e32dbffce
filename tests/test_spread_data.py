"""Shared helpers over data that really spans many partitions: adaptive merging off, small blocks, extra columns."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.neighbors import knn, vector_of
from tessera.operators.relational import global_positions


@pytest.fixture
def spread_out(spark):
    """Adaptive execution off and 16 shuffle partitions, so equal keys meet only if they hash alike."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def test_knn_over_many_blocks_matches_brute_force(spread_out):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    df = spread_out.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double")
    df = df.withColumn("features", vector_of("abc"))
    got = knn(df.filter("id < 100"), df.filter("id >= 100"), 5, block_rows=50).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], {})[r["rank"]] = r["point_id"]
    dist = np.sqrt(((x[:100, None] - x[None, 100:]) ** 2).sum(-1))
    want = np.argsort(dist, axis=1, kind="stable")[:, :5] + 100
    assert {q: [found[q][k] for k in range(1, 6)] for q in found} == {q: want[q].tolist() for q in range(100)}


def test_positions_with_extra_columns(spread_out):
    n = 200_000
    df = spread_out.range(n).select((F.col("id") * 7919 % n).alias("k"), F.repeat(F.lit("x"), 40).alias("extra"),
                                    F.rand(1).alias("other"))
    out = global_positions(df, ["k"], "pos")
    assert out.filter("pos <> k").count() == 0
    assert out.select("extra", "pos").filter("extra is null").count() == 0
    assert out.count() == n


def test_pairs_join_each_line_with_its_successor(spread_out):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "corpus_lines.parquet")
    lines = spread_out.read.parquet(path).filter("file = 'chat'").select("line_no", "text")
    texts = [r["text"] for r in lines.orderBy("line_no").collect()]
    want = {(i, texts[2 * i], texts[2 * i + 1]) for i in range(len(texts) // 2)}
    placed = global_positions(lines, ["line_no"], "pos")
    even, odd = placed.filter("pos % 2 = 0"), placed.filter("pos % 2 = 1")
    got = even.alias("q").join(odd.alias("a"), F.expr("a.pos = q.pos + 1")).select(
        F.expr("cast(q.pos / 2 as long)"), "q.text", "a.text").collect()
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("farthest", [False, True])
def test_knn_sends_queries_to_few_cells_and_finds_all(spark, monkeypatch, farthest):
    """Two far clusters and many copies of one vector, in cells so small that the copies fill several parts."""
    from tessera.operators import neighbors
    monkeypatch.setattr(neighbors, "LARGEST_CELL", 60)
    rng = np.random.default_rng(3)
    vecs = np.concatenate([rng.normal(0, 1, (400, 3)), rng.normal(50, 1, (400, 3)), np.full((300, 3), 7.0)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id long, features array<double>")
    searched, search_cells = [], neighbors._search_cells
    monkeypatch.setattr(neighbors, "_search_cells", lambda q, *rest: searched.append(q.count()) or search_cells(q, *rest))
    got = {}
    for r in neighbors.knn(df.filter("id % 5 = 0"), df, 4, farthest=farthest, block_rows=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.point_id)
    dist = np.sqrt(((vecs[::5, None] - vecs[None]) ** 2).sum(axis=2)) * (-1 if farthest else 1)
    assert got == {5 * i: np.argsort(d, kind="stable")[:4].tolist() for i, d in enumerate(dist)}
    assert sum(searched) < 0.7 * 220 * len(vecs) / 60


@pytest.mark.parametrize("farthest", [False, True])
def test_knn_sends_a_query_once_however_many_cells_it_sees(spark, monkeypatch, farthest):
    """In ten dimensions nearly every cell can hold a neighbour."""
    from tessera.operators import neighbors
    x = np.random.default_rng(5).normal(size=(600, 10))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, features array<double>")
    sent, search_cells = [], neighbors._search_cells
    monkeypatch.setattr(neighbors, "_search_cells", lambda q, *rest: sent.append(q.count()) or search_cells(q, *rest))
    got = {}
    for r in neighbors.knn(df.filter("id < 60"), df, 3, farthest=farthest, exclude_self=True, block_rows=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.point_id)
    dist = np.sqrt(((x[:60, None] - x[None]) ** 2).sum(axis=2)) * (-1 if farthest else 1)
    dist[np.arange(60), np.arange(60)] = np.inf
    assert got == {i: np.argsort(d, kind="stable")[:3].tolist() for i, d in enumerate(dist)}
    assert sum(sent) == 60
