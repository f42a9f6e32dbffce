"""Near-duplicate documents by a similarity join over minwise tokens of word shingles.

Texts are compared by their sets of word shingles.  Each set gets a short
signature of minwise tokens.  Each of the first few tokens puts a set into one
node, so similar sets tend to meet.  Small nodes are compared exhaustively.  Members of
large ones branch again by more tokens at once, in as many independent trees as it takes
for similar sets to meet at that depth.  Nodes that are still large at the last depth
are compared block by block in many tasks.
Every link is confirmed on the full shingle sets of both texts.

Groups of copies stay cheap without losing a link between different texts.  Equal
sets are one class from the start, and every node first compares its members with its
smallest one.  Only nodes that still hold members of different groups are compared
further, and there only members whose signatures are close to another group's.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.grouping import groups
from tessera.llm.hashing import chunks, mix, release_memory, shingle_sets, text_bytes, word_hashes
from tessera.llm.workspace import Workspace, having
from tessera.session import read_table

TOKENS = 64  # minwise tokens per signature
NODE = 4000  # weight (see ``_weight``) up to which a node is compared in one task
DEPTHS = (2, 4, 8)  # tokens that choose the nodes of members whose nodes were too large before
MISSED = 1e-4  # most of the pairs at the least similarity that the trees of one depth may miss
KEYS = ["node", "low", "high"]  # a node, and the two of its blocks that are compared

_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(1, 2**32, TOKENS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, TOKENS, dtype=np.uint32)


def _signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minwise tokens of each non-empty set: one row per set."""
    low = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, TOKENS), np.uint32)
    for j in range(TOKENS):
        out[:, j] = np.minimum.reduceat(low * _FACTOR[j] + _SHIFT[j], bounds[:-1])
    return out


def _sketch(k: int):
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for lo, hi in chunks(offsets):
                own = offsets[lo:hi + 1]
                values, bounds = shingle_sets(*word_hashes(data[own[0]:own[-1]], own - own[0]), k)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                tokens = np.zeros((hi - lo, TOKENS), np.uint32)
                prints = np.zeros((hi - lo, 2), np.uint64)
                if len(full):
                    begin = np.append(bounds[:-1][full], bounds[-1])
                    tokens[full] = _signatures(values, begin)
                    for i, salt in enumerate((0, 0x5851F42D4C957F2D)):
                        prints[full, i] = np.add.reduceat(mix(values + np.uint64(salt)), begin[:-1])
                nibbles = (tokens & 15).astype(np.uint64).reshape(-1, 4, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
                marks = np.bitwise_or.reduce(nibbles, axis=2).view(np.int64)
                none = sizes == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(sizes.astype(np.int64)),
                     *(pa.array(prints[:, i].view(np.int64), mask=none) for i in (0, 1)),
                     *(pa.array(marks[:, i]) for i in range(4)),
                     pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, TOKENS, dtype=np.int32), tokens.view(np.int32).ravel())],
                    ["id", "n_shingles", "set_a", "set_b", "m0", "m1", "m2", "m3", "tokens"])
            release_memory()
    return run


def _far_apart(percent: int) -> int:
    """Differing tokens that a pair at the least similarity exceeds with a chance of at most one in a million."""
    beyond = 1 - np.cumsum(_binomial((1 - percent / 100) * 15 / 16))
    return int(np.argmax(beyond <= 1e-6))


def _binomial(p: float) -> np.ndarray:
    """The chance of each number of hits among all tokens of a signature."""
    return np.array([comb(TOKENS, i) * p**i * (1 - p) ** (TOKENS - i) for i in range(TOKENS + 1)])


def _trees(depth: int, percent: int) -> int:
    """Trees that choose nodes by ``depth`` tokens, enough of them to miss no more than ``MISSED``.

    All trees draw on one signature, so the chance is taken over the number of tokens that a pair shares.
    """
    shared = _binomial(percent / 100)
    meet = np.array([comb(i, depth) / comb(TOKENS, depth) for i in range(TOKENS + 1)])
    trees = 1
    while (shared * (1 - meet) ** trees).sum() > MISSED:
        trees += 1
    return trees


def _apart(a: str, b: str) -> Column:
    """Of the 64 tokens of two sets, how many differ, read from four bits of each."""
    unequal = F.lit(0)
    for i in range(4):
        bits = F.col(f"{a}.m{i}").bitwiseXOR(F.col(f"{b}.m{i}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        unequal += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return unequal


def _may_link(percent: int) -> Column:
    """Pairs whose set sizes and signatures allow the wanted similarity."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (_apart("a", "b") <= _far_apart(percent))


def _confirm(k: int, percent: int):
    def sets(column, lo, hi, data, offsets):
        own = offsets[lo:hi + 1]
        return shingle_sets(*word_hashes(data[own[0]:own[-1]], own - own[0]), k)

    def run(batches):
        for batch in batches:
            left, right = text_bytes(batch.column(2)), text_bytes(batch.column(3))
            linked = np.zeros(len(batch), bool)
            for lo, hi in chunks(left[1] + right[1], 2 << 20):
                va, ba = sets("a", lo, hi, *left)
                vb, bb = sets("b", lo, hi, *right)
                for i in range(hi - lo):
                    x, y = va[ba[i]:ba[i + 1]], vb[bb[i]:bb[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked[lo + i] = both and 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(linked)) for c in batch.columns[:2]], ["u", "v"])
    return run


def _close_members(percent: int):
    """Of each two blocks, the members whose size and signature are close to a member of another group."""
    def run(batches):
        for rows in groups(batches, KEYS):
            own, part = rows["low"][0] == rows["high"][0], rows["part"].to_numpy()
            marks = np.stack([rows[f"m{i}"].to_numpy() for i in range(4)], axis=1).view(np.uint64)
            sizes, of = rows["n_shingles"].to_numpy(), np.unique(rows["group"].to_numpy(), return_inverse=True)[1]
            close = np.zeros(len(rows), bool)
            for lo in range(0, len(rows), 256):
                bits = marks[lo:lo + 256, None] ^ marks[None]
                bits |= bits >> np.uint64(1)
                bits |= bits >> np.uint64(2)
                apart = np.bitwise_count(bits & np.uint64(0x1111111111111111)).sum(axis=2)
                small, large = np.minimum.outer(sizes[lo:lo + 256], sizes), np.maximum.outer(sizes[lo:lo + 256], sizes)
                close[lo:lo + 256] = ((apart <= _far_apart(percent)) & (small * 100 >= large * percent)
                                      & (of[lo:lo + 256, None] != of[None])
                                      & (own | (part[lo:lo + 256, None] != part[None]))).any(axis=1)
            if close.any():
                yield rows.select([*KEYS, "id", "group"]).filter(pa.array(close))
    return run


def _node_links(k: int, percent: int):
    """Links that join the groups of each two blocks as far as any pair of their members does, on full shingle sets.

    One member at a time is compared with all others at once.  Members of the largest group needn't
    take a turn: any link they have to another group shows when that group's members do.

    With shingles in order of how rare they are in the node, sets that are similar enough share
    one of their first few, so only members that do are compared in full.
    """
    def run(batches):
        for rows in groups(batches, KEYS):
            data, offsets = text_bytes(rows["text"])
            parts = [shingle_sets(*word_hashes(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]), k)
                     for lo, hi in chunks(offsets)]
            values, sizes = np.concatenate([v for v, _ in parts]), np.concatenate([np.diff(b) for _, b in parts])
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            lead = _Leads(values, sizes, percent)
            of = np.unique(rows["group"].to_numpy(), return_inverse=True)[1]
            waiting, found = np.ones(len(rows), bool), []
            while True:
                largest = np.bincount(of).argmax()
                turn = np.flatnonzero(waiting & (of != largest))
                if not len(turn):
                    break
                x = int(turn[0])
                waiting[x] = False
                others = lead.partners(x)
                others = others[of[others] != of[x]]
                if not len(others):
                    continue
                own, n = values[bounds[x]:bounds[x + 1]], sizes[others]
                before = np.cumsum(n) - n
                theirs = values[np.arange(n.sum()) + np.repeat(bounds[others] - before, n)]
                same = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
                both = np.add.reduceat(same, before, dtype=np.int64)
                linked = others[100 * both >= percent * (sizes[x] + n - both)]
                joined, first = np.unique(of[linked], return_index=True)
                found += [(x, y) for y in linked[first].tolist()]
                of[np.isin(of, joined)] = of[x]
            if found:
                ids = rows["id"]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(c)) for c in zip(*found)], ["u", "v"])
    return run


class _Leads:
    """The rarest shingles of each set of a node, enough of them that similar sets share one.

    If two sets share at least ``n`` shingles, the first shared one has ``n - 1`` others
    after it in both.  The larger set must share ``percent`` hundredths of its own
    size; the smaller one more, since the union is at least as large as the other set.
    """

    def __init__(self, values: np.ndarray, sizes: np.ndarray, percent: int):
        _, code, counts = np.unique(values, return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        rank = rank[code]
        by = np.lexsort((rank, owner))
        place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        as_larger = sizes + percent * sizes // -100 + 1
        as_smaller = sizes + 2 * percent * sizes // -(100 + percent) + 1
        lead = place < as_larger[owner]
        self._rank, self._short = rank[by][lead], (place < as_smaller[owner])[lead]
        self._bounds = np.concatenate(([0], np.cumsum(as_larger)))
        order = np.argsort(self._rank, kind="stable")
        self._rank_by, self._owner_by, self._short_by = self._rank[order], owner[lead][order], self._short[order]
        self._sizes, self._percent = sizes, percent

    def partners(self, x: int) -> np.ndarray:
        """The sets that may be similar enough to set ``x``, itself included."""
        own = slice(self._bounds[x], self._bounds[x + 1])
        lo, hi = (np.searchsorted(self._rank_by, self._rank[own], side) for side in ("left", "right"))
        n = hi - lo
        at = np.arange(n.sum()) + np.repeat(lo - np.cumsum(n) + n, n)
        y = self._owner_by[at]
        size, other = self._sizes[x], self._sizes[y]
        fits = np.where(other <= size, self._short_by[at], np.repeat(self._short[own], n))
        return np.unique(y[fits & (np.minimum(size, other) * 100 >= np.maximum(size, other) * self._percent)])


def _links(pairs: DataFrame, texts: DataFrame, k: int, percent: int, work: Workspace) -> DataFrame:
    """The pairs ``(u, v)`` that are similar enough on their full shingle sets."""
    ids = work.keep(pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct(), "compared")
    texts = having(texts, ids, "id")
    kind = dict(pairs.dtypes)["u"]
    both = (pairs.join(texts.select(F.col("id").alias("v"), F.col("text").alias("text_v")), "v")
            .join(texts.select(F.col("id").alias("u"), F.col("text").alias("text_u")), "u"))
    return work.keep(both.select("u", "v", "text_u", "text_v").mapInArrow(_confirm(k, percent), f"u {kind}, v {kind}"), "confirmed")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, percent: int = 80,
                    tables: int = 8) -> DataFrame:
    """Groups of near-duplicate texts: ``(id_col, n_shingles, component_id, kept)``, one row per input row.

    Two texts are linked when their sets of distinct ``k``-word shingles share at
    least ``percent`` (80 or more) hundredths of their union.  Words are runs of
    characters other than ASCII white space, with A-Z lower-cased.  A component is
    everything reachable over links; its id is its smallest member, the one
    with ``kept``.

    A pair at the least similarity shares each of the ``tables`` tokens that choose its nodes with a chance of
    ``percent`` hundredths, so eight of them miss about one in 400,000 such pairs.  Where many texts are alike but
    not linked, members branch again at up to three depths, which miss at most one in 10,000 such pairs each.

    Null and empty texts have no shingles and are linked with nothing.  A text of
    fewer than ``k`` words has one shingle, its whole word sequence.  Ids should be
    unique; rows that repeat an id share its component.  Other columns are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be 80 to 100")
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(texts.dtypes)["id"]
    sketches = work.keep(texts.mapInArrow(
        _sketch(k), f"id {kind}, n_shingles long, set_a long, set_b long, m0 long, m1 long, m2 long, m3 long, tokens array<int>"), "sketches")

    # Documents with equal sets form one class, named by its smallest id.
    classes = work.keep(sketches.filter("set_a is not null and id is not null").groupBy("set_a", "set_b")
                        .agg(F.min("id").alias("class_id")), "classes")
    first = having(sketches, classes.select(F.col("class_id").alias("id")), "id").dropDuplicates(["id"])
    brief = ["id", "n_shingles", "m0", "m1", "m2", "m3"]
    roots = first.select(*brief, F.posexplode(F.slice("tokens", 1, tables)).alias("table", "token")).select(
        F.xxhash64("table", "token").alias("node"), *brief)
    shared = roots.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("least")).filter("n > 1")
    members = work.keep(roots.join(shared.drop("n"), "node"), "members")

    stars = members.filter("id <> least").drop("node").distinct()
    pairs = work.keep(
        stars.alias("b").join(first.select(*brief).alias("a"), F.col("a.id") == F.col("b.least"))
        .filter(_may_link(percent)).select(F.col("a.id").alias("u"), F.col("b.id").alias("v")), "pairs")
    links = _links(pairs, texts, k, percent, work)
    joined = connected_components(links, "u", "v", work)

    nodes = members.drop("least").join(joined, "id", "left").withColumn("group", F.coalesce("component_id", "id")).drop("component_id")
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_block = lambda df: df.repartition(slots, *KEYS).sortWithinPartitions(*KEYS)
    nodes = _branched(nodes, first.select("id", "tokens"), percent, work)
    near = work.keep(by_block(_blocks(nodes)).mapInArrow(
        _close_members(percent), f"node long, low int, high int, id {kind}, group {kind}"), "close")
    if not near.isEmpty():
        own = having(texts, work.keep(near.select("id").distinct(), "compared"), "id")
        links = links.unionByName(by_block(near.join(own, "id")).mapInArrow(_node_links(k, percent), f"u {kind}, v {kind}"))
        joined = connected_components(links, "u", "v", work)

    named = classes.join(joined, F.col("class_id") == F.col("id"), "left").select(
        "set_a", "set_b", F.coalesce("component_id", "class_id").alias("component_id"))
    return sketches.select("id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, see ``near_duplicates``; all columns stay.

    Of rows that repeat both id and text one stays.  Rows that only share an id stay or go together; rows with a null id stay.
    """
    work = Workspace(docs.sparkSession, "one-of-each")
    others = work.keep(near_duplicates(docs, id_col, text_col, k, percent).filter("not kept").select(id_col).distinct(), "others")
    again = work.keep(docs.groupBy(id_col).agg(F.count("*").alias("rows")).filter("rows > 1").select(id_col), "repeated")
    kept = having(docs, others, id_col, how="left_anti")
    if again.isEmpty():
        return kept
    return having(kept, again, id_col, how="left_anti").unionByName(having(kept, again, id_col).dropDuplicates([id_col, text_col]))


def _weight() -> Column:
    """What a member adds to its node: one, and one more for every thousand shingles, so that long texts fill a block sooner."""
    return 1 + F.floor(F.col("n_shingles") / 1000)


def _sizes(nodes: DataFrame) -> DataFrame:
    """Of each node with several groups: its largest one, and the weights of that (``main``) and of the others (``rest``)."""
    n, most = F.col("n"), F.col("most.n")
    return (nodes.groupBy("node", "group").agg(F.sum(_weight()).alias("n")).groupBy("node")
            .agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("most")).filter(n > most)
            .select("node", F.col("most.group").alias("largest"), most.alias("main"), (n - most).alias("rest")))


def _branched(nodes: DataFrame, tokens: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """``nodes``, with those that are too large to compare replaced by branches of their members.

    A node is too large if more than ``NODE`` lies outside its largest group.  Two similar members meet in some node of
    each depth.  If one of these is small enough they are compared there; if none is, both
    branch again, by more tokens.  What is left at the last depth stays as it is.
    """
    done = []
    for depth in DEPTHS:
        large = work.keep(_sizes(nodes).filter(F.col("rest") > NODE).select("node"), "large")
        if large.isEmpty():
            break
        done.append(having(nodes, large, "node", how="left_anti"))
        members = having(nodes, large, "node").drop("node").distinct().join(tokens, "id")
        tree = F.col("tree")
        start, step = F.pmod(F.xxhash64("tree"), TOKENS), 2 * F.pmod(F.hash("tree"), TOKENS // 2) + 1
        path = [F.get("tokens", F.pmod(start + i * step, TOKENS).cast("int")) for i in range(depth)]
        trees = members.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(_trees(depth, percent)))))
        nodes = work.keep(trees.withColumn("node", F.xxhash64(F.lit(depth), tree, *path)).select(*nodes.columns), "branches")
    for part in done:
        nodes = nodes.unionByName(part)
    return nodes


def _blocks(nodes: DataFrame) -> DataFrame:
    """Members of the nodes that hold several groups, once for each two blocks that they are compared in.

    A node of up to ``NODE`` is one block.  In larger ones the largest group has blocks of
    its own.  These are compared with all others but not with each other, so a large family with few
    other members takes few comparisons.
    """
    main, rest = F.col("main"), F.col("rest")
    blocks = lambda weight: F.ceil(weight / (NODE // 2)).cast("int")
    sizes = _sizes(nodes).select("node", "largest", (main + rest > NODE).alias("split"), blocks(main).alias("main"), blocks(rest).alias("rest"))
    split, in_main, code = F.col("split"), F.col("group") == F.col("largest"), F.xxhash64("id")
    last = main + rest - 1
    part = F.when(~split, 0).when(in_main, F.pmod(code, "main")).otherwise(main + F.pmod(code, "rest")).cast("int")
    others = F.when(~split, F.array(F.lit(0))).when(in_main, F.sequence("main", last)).otherwise(F.sequence(F.lit(0), last))
    return (nodes.join(sizes, "node").withColumn("part", part).withColumn("other", F.explode(others))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("split", "largest", "main", "rest", "other"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
