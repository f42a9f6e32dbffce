"""Neighbour search, k-means, rebalancing and classifiers against brute-force NumPy versions and laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.neighbors import knn
from tessera.plans import census_models


def _points(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "id long, features array<double>")


def test_knn_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    pts = rng.integers(0, 4, size=(60, 3)).astype(float)  # many repeated vectors and equal distances
    qs = rng.integers(0, 4, size=(25, 3)).astype(float)
    P = _points(spark, list(enumerate(pts)))
    Q = _points(spark, [(100 + i, v) for i, v in enumerate(qs)])
    got = {(r.query_id, r.rank): (r.point_id, r.distance) for r in knn(Q, P, 4, block_rows=16).collect()}
    for qi, q in enumerate(qs):
        d = np.sqrt(((pts - q) ** 2).sum(axis=1))
        order = sorted(range(len(pts)), key=lambda j: (d[j], j))[:4]
        for rank, j in enumerate(order, 1):
            pid, dist = got[(100 + qi, rank)]
            assert pid == j and dist == pytest.approx(d[j])


def test_knn_farthest_and_self_exclusion(spark):
    P = _points(spark, [(0, [0.0]), (1, [1.0]), (2, [5.0]), (3, [5.0])])
    far = knn(P, P, 1, farthest=True).filter("query_id = 0").first()
    assert (far.point_id, far.distance) == (2, 5.0)
    near = knn(P, P, 1, exclude_self=True).filter("query_id = 2").first()
    assert (near.point_id, near.distance) == (3, 0.0)


@pytest.fixture(scope="module")
def census_split(spark, sf001):
    return census_models._split(spark, sf001)


def _accuracy(pred):
    r = pred.agg(F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("a"),
                 F.avg("actual").alias("p")).first()
    return r.a, max(r.p, 1 - r.p)
