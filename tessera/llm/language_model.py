"""Fluency scores of texts: each word's probability given the words on both its sides.

A small network predicts every word from the two words before and the two after it.  It is
trained in NumPy over all texts: each task starts from the same weights and
takes one pass over its own texts, and the weights are averaged.  A text's score is the sum of its
words' log-probabilities, each with the word itself masked.

The network has 1024 entries in 32 groups of 32: the most frequent words of the
corpus, and shared entries for all other words.  An entry's probability is that of its group times
its own within the group, so a prediction costs 64 outputs and not 1024.  A word of a shared entry has
that entry's probability times its own share of the entry's words in the corpus, so every word of
the corpus has a probability of its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import chunks, text_bytes, word_hashes
from tessera.llm.workspace import Workspace
from tessera.session import read_table

GROUPS, IN_GROUP, SHARED = 32, 32, 256
ENTRIES = GROUPS * IN_GROUP
NONE = ENTRIES  # stands for the missing neighbours at both ends of a text
SIZE = 24
SIDES = (-2, -1, 1, 2)
BATCH = 8192
RATE = 0.1
MERGED = 32  # weight sets averaged by one task
KNOWN = 1 << 18  # words whose counts go to every task; rarer ones are looked up by a join
SHAPES = ((len(SIDES), ENTRIES + 1, SIZE), (GROUPS, SIZE), (GROUPS,), (GROUPS, IN_GROUP, SIZE), (GROUPS, IN_GROUP))


class Model(NamedTuple):
    """What training learns from a corpus."""

    frequent: np.ndarray  # hashes of the words with an entry of their own
    weights: bytes
    known: np.ndarray  # sorted hashes of the commoner words
    known_logs: np.ndarray  # logarithms of their counts, 0 for words with an entry of their own
    entry_logs: np.ndarray  # for each shared entry, the logarithm of its number of words in the corpus; 0 for others
    rarer: DataFrame  # (word, n) of all other words found more than once


def _start() -> list[np.ndarray]:
    rng = np.random.default_rng(17)
    return [rng.normal(0, 0.05, s).astype(np.float32) if len(s) > 1 and s[-1] == SIZE else np.zeros(s, np.float32) for s in SHAPES]


def _word_counts(batches):
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        found = [word_hashes(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])[0] for lo, hi in chunks(offsets)]
        words, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, most frequent first."""
    top = counts.orderBy(F.desc("n"), "word").limit(ENTRIES - SHARED).collect()
    return np.array([r["word"] for r in top], np.int64).view(np.uint64)


def _shares(counts: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, DataFrame]:
    """The last four parts of a ``Model``."""
    size = F.floor(F.log2("n"))
    least, total = 63, 0
    for r in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True):
        total += r["words"]
        if total > KNOWN:
            break
        least = r["size"]
    own = F.col("word").isin(frequent.view(np.int64).tolist())
    common = counts.filter((size >= least) & (F.col("n") > 1)).toArrow()
    words, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    other = ~np.isin(words, frequent)
    known = np.concatenate((frequent, words[other]))
    logs = np.concatenate((np.zeros(len(frequent)), np.log(n[other])))
    order = np.argsort(known)

    entry_logs = np.zeros(ENTRIES)
    for r in counts.filter(~own).groupBy(F.pmod("word", F.lit(SHARED)).alias("rest")).agg(F.sum("n").alias("n")).collect():
        entry_logs[_place(ENTRIES - SHARED + r["rest"])] = np.log(r["n"])
    return known[order], logs[order], entry_logs, counts.filter((size < least) & (F.col("n") > 1))


def _place(entry):
    """Where an entry stands among the outputs: neighbours in frequency are dealt over all groups."""
    return entry % GROUPS * IN_GROUP + entry // GROUPS


def _entries(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Vocabulary entries of words; frequent ones are dealt over all groups."""
    out = (ENTRIES - SHARED + (words % np.uint64(SHARED)).astype(np.int64))
    if len(frequent):
        order = np.argsort(frequent)
        at = np.minimum(np.searchsorted(frequent[order], words), len(frequent) - 1)
        known = frequent[order][at] == words
        out[known] = order[at[known]]
    return _place(out)


def _neighbours(entries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each side, the entry of each word's neighbour there, or ``NONE`` past the end of its text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.full((len(SIDES), len(entries)), NONE)
    for row, side in zip(out, SIDES):
        to, of = (slice(-side, None), slice(None, side)) if side < 0 else (slice(None, -side), slice(side, None))
        row[to] = np.where(text[to] == text[of], entries[of], NONE)
    return out


def _log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def _forward(weights, around, entries):
    """Hidden layer, order of the words by group with the groups' bounds, and log-probabilities of groups and entries."""
    sides, groups, group_bias, inner, inner_bias = weights
    hidden = np.tanh(sum(sides[i][around[i]] for i in range(len(SIDES))))
    outer = _log_softmax(hidden @ groups.T + group_bias)
    own = entries // IN_GROUP
    order = np.argsort(own, kind="stable")
    cuts = np.searchsorted(own[order], np.arange(GROUPS + 1))
    within = np.empty((len(entries), IN_GROUP), np.float32)
    for g in range(GROUPS):
        rows = order[cuts[g]:cuts[g + 1]]
        within[rows] = hidden[rows] @ inner[g].T + inner_bias[g]
    return hidden, order, cuts, outer, _log_softmax(within)


def _step(weights, squares, around, entries):
    """One step of gradient descent, with each weight's rate lowered by the gradients it has had."""
    hidden, order, cuts, outer, within = _forward(weights, around, entries)
    rows = np.arange(len(entries))
    outer, within = np.exp(outer), np.exp(within)
    outer[rows, entries // IN_GROUP] -= 1
    within[rows, entries % IN_GROUP] -= 1
    back = outer @ weights[1]
    slopes = [np.zeros_like(w) for w in weights]
    slopes[1], slopes[2] = outer.T @ hidden, outer.sum(axis=0)
    for g in range(GROUPS):
        own = order[cuts[g]:cuts[g + 1]]
        back[own] += within[own] @ weights[3][g]
        slopes[3][g], slopes[4][g] = within[own].T @ hidden[own], within[own].sum(axis=0)
    back *= 1 - hidden * hidden
    for side, entry in zip(slopes[0], around):
        by = np.argsort(entry, kind="stable")
        known, first = np.unique(entry[by], return_index=True)
        side[known] = np.add.reduceat(back[by], first, axis=0)
    for weight, square, slope in zip(weights, squares, slopes):
        slope /= len(entries)
        square += slope * slope
        weight -= RATE * slope / np.sqrt(square + 1e-10)


def _texts(batch: pa.RecordBatch, column: int, frequent: np.ndarray):
    data, offsets = text_bytes(batch.column(column))
    for lo, hi in chunks(offsets):
        words, bounds = word_hashes(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        entries = _entries(words, frequent)
        yield lo, hi, bounds, words, entries, _neighbours(entries, bounds)


def _row(weights, seen: int):
    flat = np.concatenate([w.ravel() for w in weights]).astype(np.float32)
    return pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.array([seen], pa.int64())], ["weights", "seen"])


def _unpack(flat: bytes) -> list[np.ndarray]:
    values, out, at = np.frombuffer(flat, np.float32), [], 0
    for shape in SHAPES:
        size = int(np.prod(shape))
        out.append(values[at:at + size].reshape(shape).copy())
        at += size
    return out


def _train(frequent: np.ndarray):
    def run(batches):
        weights, seen = _start(), 0
        squares = [np.zeros_like(w) for w in weights]
        for batch in batches:
            for *_, entries, around in _texts(batch, 0, frequent):
                for at in range(0, len(entries), BATCH):
                    _step(weights, squares, around[:, at:at + BATCH], entries[at:at + BATCH])
                seen += len(entries)
        if seen:
            yield _row(weights, seen)
    return run


def _average(batches):
    total, seen = None, 0
    for batch in batches:
        for flat, n in zip(*(c.to_pylist() for c in batch.columns)):
            part = np.frombuffer(flat, np.float32).astype(np.float64) * n
            total, seen = part if total is None else total + part, seen + n
    if seen:
        yield _row([total / seen], seen)


def train_model(docs: DataFrame, text_col: str = "text") -> Model:
    """Word counts and trained weights, from one pass over all texts for each.

    The weights are averaged by tasks of ``MERGED`` sets each until that many are left, so
    what reaches the driver doesn't grow with the corpus.
    """
    work = Workspace(docs.sparkSession, "language-model")
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counts = work.keep(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    frequent = frequent_words(counts)
    sets = work.keep(texts.mapInArrow(_train(frequent), "weights binary, seen long"), "weights")
    while (n := sets.count()) > MERGED:
        sets = work.keep(sets.repartition(-(-n // MERGED)).mapInArrow(_average, "weights binary, seen long"), "weights")
    last = sets.repartition(1).mapInArrow(_average, "weights binary, seen long").first()
    weights = bytes(last["weights"]) if last else _row(_start(), 0)["weights"][0].as_py()
    return Model(frequent, weights, *_shares(counts, frequent))


def _score(frequent: np.ndarray, flat: bytes, known: np.ndarray, known_logs: np.ndarray, entry_logs: np.ndarray):
    def run(batches):
        weights = _unpack(flat)
        for batch in batches:
            counts, sums = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            rare, n_rare = [np.zeros(0, np.uint64)], np.zeros(len(batch), np.int64)
            for lo, hi, bounds, words, entries, around in _texts(batch, 1, frequent):
                each = np.zeros(len(entries) + 1)
                for at in range(0, len(entries), BATCH):
                    own = entries[at:at + BATCH]
                    *_, outer, within = _forward(weights, around[:, at:at + BATCH], own)
                    rows = np.arange(len(own))
                    each[at + 1:at + 1 + len(own)] = outer[rows, own // IN_GROUP] + within[rows, own % IN_GROUP]
                each[1:] -= entry_logs[entries]
                missing = np.ones(len(words), bool)
                if len(known):
                    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                    missing = known[at] != words
                    each[1:] += np.where(missing, 0, known_logs[at])
                rare.append(words[missing])
                n_rare[lo:hi] = np.diff(np.concatenate(([0], np.cumsum(missing)))[bounds])
                total = np.cumsum(each)
                counts[lo:hi], sums[lo:hi] = np.diff(bounds), total[bounds[1:]] - total[bounds[:-1]]
            ends = np.concatenate(([0], np.cumsum(n_rare))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(sums), pa.ListArray.from_arrays(ends, np.concatenate(rare).view(np.int64))],
                ["id", "n_words", "log_prob", "rare"])
    return run


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, log_prob, mean_log_prob)`` for every row, from its whole text.

    Words that the model's corpus lacks count as if it had them once.  Null texts and texts
    without words have no words, a sum of 0 and a null mean.
    """
    work = Workspace(docs.sparkSession, "fluency")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = work.keep(rows.mapInArrow(_score(*model[:5]), f"id {dict(rows.dtypes)['id']}, n_words long, log_prob double, rare array<long>")
                       .withColumn("row", F.monotonically_increasing_id()), "scored")
    logs = (scored.select("row", F.explode("rare").alias("word")).join(model.rarer, "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("logs")))
    log_prob = F.col("log_prob") + F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(logs, "row", "left").select(
        F.col("id").alias(id_col), "n_words", log_prob.alias("log_prob"),
        F.when(F.col("n_words") > 0, log_prob / F.col("n_words")).alias("mean_log_prob"))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fluency of every document under a model trained on all of them."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, train_model(docs))
