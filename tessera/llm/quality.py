"""Quality scores from supervised subword embeddings, trained with NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import NOT_SPACE, chunks, mix, text_bytes, word_hashes
from tessera.llm.language_id import held_out
from tessera.llm.workspace import Workspace
from tessera.session import read_table

BUCKETS = 1 << 17
SIZE = 8  # numbers per vector
EPOCHS = 6
RATE = 0.5
KEEP_CASE = np.arange(256, dtype=np.uint8)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of each text in a row, and where each text's start.

    A text has its words, its pairs of neighbouring words and its runs of four
    bytes.  A word pair is hashed by the difference of its words, so that any word
    repeated at once gives the same feature.
    """
    top = np.uint64(64 - BUCKETS.bit_length() + 1)
    words, bounds = word_hashes(data, offsets, KEEP_CASE, NOT_SPACE)
    pair = np.zeros(len(words), np.uint64)
    pair[1:] = words[1:] - words[:-1]
    pair[bounds[:-1][np.diff(bounds) > 0]] = 1
    grams = np.zeros(len(data), np.uint32)
    for i in range(4):
        grams[:len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    # Runs that would reach into the next text are left out.
    inside = np.ones(len(data), bool)
    for i in range(1, 4):
        inside[np.maximum(offsets[1:] - i, offsets[:-1])[np.diff(offsets) > 0]] = False
    kept = np.concatenate(([0], np.cumsum(inside)))[offsets]
    sizes = 2 * np.diff(bounds) + np.diff(kept)
    at = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(at[-1], np.int64)
    n, g = np.diff(bounds), np.diff(kept)
    place = np.arange(bounds[-1]) + np.repeat(at[:-1] - bounds[:-1], n)
    out[place] = words >> top
    out[place + np.repeat(n, n)] = mix(pair) >> top
    out[np.arange(kept[-1]) + np.repeat(at[:-1] + 2 * n - kept[:-1], g)] = grams[inside]
    return out, at


def train(texts: list[str], good: np.ndarray, weight: np.ndarray, seed: int = 5) -> tuple[np.ndarray, float]:
    """Score per bucket and the constant: a text's score is the sigmoid of its buckets' mean plus the constant.

    Stochastic gradient descent on bucket vectors averaged per text and a
    softmax layer over both classes.  Scoring only needs each vector's product with
    the difference of the layer's two rows, so that is what is returned.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((2, SIZE), np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        found, _ = _features(data, np.array([0, len(data)]))
        ids, counts = np.unique(found, return_counts=True)
        bags.append((ids, (counts / max(1, len(found))).astype(np.float32)))
    steps, total = 0, EPOCHS * len(bags)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            ids, share = bags[i]
            mean = share @ vectors[ids]
            z = layer @ mean + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[int(good[i])] -= 1
            step = RATE * (1 - steps / total) * weight[i]
            back = p @ layer
            layer -= step * np.outer(p, mean)
            bias -= 0.1 * step * p
            # A bucket moves by its share of the text; shares are small, hence the larger step.
            vectors[ids] -= (20 * step) * share[:, None] * back
            steps += 1
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, texts: int = 2500,
                characters: int = 20_000) -> tuple[np.ndarray, float]:
    """Train on at most ``texts`` different texts of each label, none longer than ``characters``.

    ``labels`` has one row per labelled id.  The sample takes the texts with the smallest
    hashes, and only those texts leave the table.  Each class counts by its share of all
    labelled texts, so scores near 0.5 mean what they say.
    """
    rows = docs.filter(F.length(text_col) <= characters).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"))
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    different = rows.select("id", "h").join(known, "id").groupBy("label", "h").agg(F.min("id").alias("id"))
    different = Workspace(docs.sparkSession, "quality").keep(different, "different")
    least = [different.filter(F.col("label") == c).orderBy("h").limit(texts) for c in (0, 1)]
    chosen = least[0].unionByName(least[1])
    sample = rows.join(F.broadcast(chosen), ["id", "h"]).dropDuplicates(["label", "h"]).collect()
    sample.sort(key=lambda r: (r["h"], r["label"]))
    if not sample:
        return np.zeros(BUCKETS, np.float32), 0.0
    sizes = {r["label"]: r["count"] for r in different.groupBy("label").count().collect()}
    good = np.array([r["label"] for r in sample])
    taken = np.bincount(good, minlength=2)
    share = np.array([sizes.get(c, 0) / max(1, taken[c]) for c in (0, 1)])
    weight = share[good] / share[good].mean()
    return train([r["text"] for r in sample], good, np.minimum(weight, 5))


def _score(table: np.ndarray, constant: float):
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            scores = np.full(len(batch), constant)
            for lo, hi in chunks(offsets):
                own = offsets[lo:hi + 1]
                found, at = _features(data[own[0]:own[-1]], own - own[0])
                full = np.flatnonzero(np.diff(at))
                if len(full):
                    scores[lo + full] += np.add.reduceat(table[found], at[:-1][full], dtype=np.float64) / np.diff(at)[full]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-scores)))], ["id", "score"])
    return run


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score, predicted)`` for every row, from its whole text.

    ``score`` is the modelled probability of label 1, ``predicted`` is 1 from 0.5 on.
    Null and empty texts have no features and get the model's constant.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(_score(*model), f"id {kind}, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled rows outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    model = fit_quality(docs.filter(~held_out()), labels, "doc_id", "text", "quality")
    return score_quality(docs, model).withColumn("held_out", held_out()).select("doc_id", "held_out", "score", "predicted")
