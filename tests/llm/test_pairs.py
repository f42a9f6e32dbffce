"""Near duplicates of texts, lines and vectors against all-pairs comparisons."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import near_duplicates as near_duplicates_module
from tessera.llm.components import connected_components
from tessera.llm.line_duplicates import drop_repeated_lines
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.vector_duplicates import near_duplicate_vectors
from tessera.llm.workspace import Workspace

from tests.llm.texts import LOWER, documents, words


def least_reachable(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text, k=5):
    found = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(found[i:i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    rng.shuffle(links)
    df = spark.createDataFrame(links, "a long, b long")
    got = {r["id"]: r["component_id"] for r in connected_components(df, "a", "b", Workspace(spark, "test")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_near_duplicates_match_all_pairs(spark):
    rows = documents()
    sets = {i: shingles(t) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = least_reachable(sets, linked)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")
    got = near_duplicates(df).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_duplicates(df.limit(0)).collect() == []


def test_copies_with_many_changes_match_all_pairs(spark):
    rng = random.Random(12)
    first = words(rng, 120)
    rows = []
    for i in range(150):
        # Each copy has its own number of new words, so pairs lie on both sides of the limit.
        copy = list(first)
        for at in rng.sample(range(len(copy)), rng.randint(0, 5)):
            copy[at] = f"new{rng.randint(0, 30)}"
        rows.append((i, " ".join(copy[rng.randint(0, 12):])))
    sets = {i: shingles(t) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=90).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == least_reachable(sets, linked)


def test_large_families_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "NODE", 8)
    rng = random.Random(21)
    template, rows = words(rng, 300), []
    for i in range(150):
        # Pairs of near copies on one template; texts of different pairs are below the limit.
        text = list(template)
        for at in range(rng.randrange(60), 300, 60):
            text[at] = f"own{i}"
        copy = list(text)
        for at in rng.sample(range(300), 4):
            copy[at] = f"new{i}"
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(copy))]
    sets = {i: shingles(t) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = least_reachable(sets, linked)
    assert len(set(want.values())) > 100
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_members_of_large_nodes_branch_into_small_ones(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "NODE", 60)
    rng = random.Random(5)
    n, tokens = near_duplicates_module.TOKENS, []
    common = set(rng.sample(range(n), n // 4))
    for i in range(200):
        # Made-up signatures: all share a quarter of their tokens, and each two neighbours 17 of 20.
        own = [7 if at in common else rng.randrange(10**6) for at in range(n)]
        tokens += [own, [t if rng.random() < 0.85 else rng.randrange(10**6) for t in own]]
    signatures = spark.createDataFrame(list(enumerate(tokens)), "id long, tokens array<int>")
    nodes = spark.createDataFrame([(1, i, 10, i) for i in range(400)] + [(2, i, 10, i) for i in range(9)],
                                  "node long, id long, n_shingles long, group long")
    got = near_duplicates_module._branched(nodes, signatures, 85, Workspace(spark, "test"))
    members = {}
    for r in got.collect():
        members.setdefault(r["node"], set()).add(r["id"])
    assert members[2] == set(range(9)) and 1 not in members
    met = {(a, b) for own in members.values() for a in own for b in own if a < b}
    assert all((2 * i, 2 * i + 1) in met for i in range(200))
    assert sum(len(own) * (len(own) - 1) // 2 for own in members.values()) < 400 * 399 // 4


def test_blocks_of_large_nodes_are_small_and_hold_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "NODE", 40)
    group = {i: 0 if i < 120 else i % 7 for i in range(200)}
    rows = [(1, i, g) for i, g in group.items()] + [(2, i, i) for i in range(30)] + [(3, i, 5) for i in range(90)]
    tasks = {}
    for r in near_duplicates_module._blocks(spark.createDataFrame(rows, "node long, id long, group long").withColumn("n_shingles", F.lit(1))).collect():
        tasks.setdefault((r["node"], r["low"], r["high"]), []).append((r["id"], r["part"]))
    assert max(map(len, tasks.values())) <= 80
    met = {(node, a, b) for (node, low, high), own in tasks.items() for a, p in own for b, q in own if a < b and (low == high or p != q)}
    wanted = {(1, a, b) for a in group for b in group if a < b and group[a] != group[b]} | {(2, a, b) for a in range(30) for b in range(a + 1, 30)}
    assert wanted <= met and not any(node == 3 for node, *_ in tasks)


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(3)
    pool = [words(rng, rng.randint(1, 14)) for _ in range(12)]
    rows = []
    for i in range(40):
        lines = []
        for _ in range(rng.randint(1, 5)):
            line = list(rng.choice(pool))
            change = rng.randrange(5)
            at = rng.randrange(len(line))
            if change == 1:
                line[at] = "new" + str(rng.randrange(50))
            elif change == 2:
                line.insert(at, "new")
            elif change == 3 and len(line) > 1:
                del line[at]
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    rows += [(40, None), (41, ""), (42, "\n\n"), (43, rows[0][1])]

    def distance_one(a, b):
        if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 8:
            return a == b
        head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a == b or a[head + (len(a) >= len(b)):] == b[head + (len(b) >= len(a)):]

    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n") if text is not None else []:
            own = line.translate(LOWER).split()
            if not own or not any(distance_one(own, other) for other in seen):
                kept.append(line)
            if own:
                seen.append(own)
        want[i] = None if text is None else "\n".join(kept)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(df).collect()} == want


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    close = base[rng.integers(0, 10, 120)] + rng.normal(scale=0.12, size=(120, 16))
    x = np.concatenate((base, close, close[:10])).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, rows[0][1], None), (n + 3, [float("nan")] * 16, 1), (n + 4, [None] * 16, 1)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = [(a, b) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))) if a % 2 == b % 2]
    want = least_reachable(range(len(rows)), linked)
    counts = np.bincount(np.array(linked).ravel(), minlength=len(rows))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(df).collect()}
    assert len(linked) > 50
    assert got == {i: (counts[i], want[i], want[i] == i) for i in range(len(rows))}
