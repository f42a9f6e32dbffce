"""Belief-network posteriors and route searches against brute-force Python versions."""

import heapq
import itertools
import json
import math
import random
from collections import deque

import pytest

from tessera.operators import probability as pr
from tessera.plans import networks
from tessera.session import read_table


def test_posteriors_match_enumeration(spark, sf001):
    cpt_rows = read_table(spark, sf001, "bn_cpt").collect()
    table = {(r.node, tuple(json.loads(r.given))): r.p_true for r in cpt_rows}
    parents = {r.node: json.loads(r.parents) for r in cpt_rows}
    nodes = sorted(parents)

    def joint(a):
        p = 1.0
        for n in nodes:
            pt = table[(n, tuple(a[x] for x in parents[n]))]
            p *= pt if a[n] else 1 - pt
        return p

    assignments = [dict(zip(nodes, bits)) for bits in itertools.product([False, True], repeat=len(nodes))]
    got = {r.obs_id: r.p_true for r in networks.network_posteriors(spark, sf001).collect()}
    obs = read_table(spark, sf001, "bn_evidence").collect()
    assert len(got) == len(obs)
    for o in obs[:200]:
        ev = {n: o[n] for n in nodes if n != "heavy_rain" and o[n] is not None}
        ok = [a for a in assignments if all(a[k] == v for k, v in ev.items())]
        want = sum(joint(a) for a in ok if a["heavy_rain"]) / sum(joint(a) for a in ok)
        assert got[o.obs_id] == pytest.approx(want, rel=1e-9)


def _graph(spark, data):
    rows = networks.undirected_edges(spark, data).collect()
    adj = {}
    for r in rows:
        adj.setdefault(r.src, []).append((r.dst, r.weight))
    return adj


def test_routes_match_python(spark, sf001):
    adj = _graph(spark, sf001)
    src = "Centrum"
    # least cost, then fewest edges, then smallest path
    best = {src: (0, 0, [src])}
    heap = [(0, 0, [src])]
    while heap:
        c, h, path = heapq.heappop(heap)
        node = path[-1]
        if best.get(node) != (c, h, path):
            continue
        for nxt, w in adj.get(node, []):
            cand = (c + w, h + 1, path + [nxt])
            if nxt not in best or cand < best[nxt]:
                best[nxt] = cand
                heapq.heappush(heap, cand)
    got = {r.node: (r.cost, r.hops, r.path) for r in networks.cheapest_paths(spark, sf001).collect()}
    assert got == best
    # fewest hops, then least cost, then smallest path (level by level)
    level = {src: (0, [src])}
    seen = {src: (0, 0, [src])}
    h = 0
    while level:
        h += 1
        nxt_level = {}
        for node, (c, path) in level.items():
            for nxt, w in adj.get(node, []):
                if nxt in seen:
                    continue
                cand = (c + w, path + [nxt])
                if nxt not in nxt_level or cand < nxt_level[nxt]:
                    nxt_level[nxt] = cand
        for node, (c, path) in nxt_level.items():
            seen[node] = (h, c, path)
        level = nxt_level
    got_h = {r.node: (r.hops, r.cost, r.path) for r in networks.fewest_hops(spark, sf001).collect()}
    assert got_h == seen


def test_categorical_nb_error_ratio(spark, sf001):
    pred = networks.categorical_nb(spark, sf001)
    majority = pred.groupBy("actual").count().agg({"count": "max"}).first()[0] / pred.count()
    assert networks.error_ratio(pred) <= 1 - majority + 1e-9


def _fit_plainly(rows, table, nodes, rounds):
    """The same rounds over every row and assignment in turn; also the likelihood before each."""
    p, likelihoods = [r[3] for r in table], []
    every = [dict(zip(nodes, bits)) for bits in itertools.product([False, True], repeat=len(nodes))]
    row_of = lambda a, node: next(i for i, r in enumerate(table) if r[0] == node and all(a[x] == v for x, v in zip(r[1], r[2])))
    for _ in range(rounds):
        joint = [math.prod(p[row_of(a, n)] if a[n] else 1 - p[row_of(a, n)] for n in nodes) for a in every]
        seen, true, total = [0.0] * len(table), [0.0] * len(table), 0.0
        for row in rows:
            agree = [i for i, a in enumerate(every) if all(v is None or a[n] == v for n, v in zip(nodes, row))]
            if not (all_of := sum(joint[i] for i in agree)):
                continue
            total += math.log(all_of)
            for i in agree:
                for n in nodes:
                    at = row_of(every[i], n)
                    seen[at] += joint[i] / all_of
                    true[at] += joint[i] / all_of * every[i][n]
        likelihoods.append(total)
        p = [t / s if s else old for t, s, old in zip(true, seen, p)]
    return list(zip(p, seen)), likelihoods


def test_network_fitted_to_incomplete_rows(spark):
    rng = random.Random(3)
    nodes = ["rain", "late", "full"]
    table = [("rain", [], [], 0.5), ("late", ["rain"], [True], 0.6), ("late", ["rain"], [False], 0.3),
             ("full", ["late", "rain"], [True, True], 0.9), ("full", ["late", "rain"], [True, False], 0.0),
             ("full", ["late", "rain"], [False, True], 0.4), ("full", ["late", "rain"], [False, False], 0.2)]
    rows = [tuple(rng.choice([True, False, None]) for _ in nodes) for _ in range(300)] + [(None,) * 3] * 20 + [(False, True, True)] * 5
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "obs_id long, " + ", ".join(f"{n} boolean" for n in nodes)).repartition(4)
    got = pr.fit_network(df, table, rounds=10)
    want, likelihoods = _fit_plainly(rows, table, nodes, 10)
    assert all(abs(x - y) < 1e-9 for a, b in zip(got, want) for x, y in zip(a, b))
    assert all(b >= a - 1e-9 for a, b in zip(likelihoods, likelihoods[1:]))
    kept = len(rows) - sum(r == (False, True, True) for r in rows)
    for node in nodes:
        assert abs(sum(n for (x, *_), (_, n) in zip(table, got) if x == node) - kept) < 1e-6
    assert pr.fit_network(df.limit(0), table, rounds=2) == [(r[3], 0.0) for r in table]
