"""Packing of tokenized documents into fixed-length training sequences by cutting-stock column generation.

Documents are cut into whole sequences and one rest each.  The rests are the
stock problem's items, in size classes of a few tokens: a linear program over
their length histogram finds how often to use which combination of sizes, and new
combinations are priced by a knapsack recurrence.  The program's size depends on the
number of classes alone.  Rounded down, it places nearly all rests; the few left over
are placed one by one.  Finally the documents, ranked within each class, take the
places of their class.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.token_ids import encoder
from tessera.llm.workspace import Workspace
from tessera.operators.relational import global_positions
from tessera.session import read_table

CLASS = 8  # tokens that a size class spans; a place is as long as the longest rest of its class
GAP = 0.0005  # the linear program is solved to within this share of its optimum


def _cut(tokenizer: str, end_id: int, length: int):
    def run(batches):
        tokens = encoder(tokenizer, end_id)
        for batch in batches:
            for lo, hi, ids, bounds in tokens.encode(batch.column(1)):
                sizes = np.diff(bounds)
                pieces = -(-sizes // length)
                row = np.repeat(np.arange(hi - lo), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                size = np.minimum(length, sizes[row] - start)
                at = bounds[row] + start
                ids = np.ascontiguousarray(ids, "<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + size).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo).take(pa.array(row)), pa.array(start), pa.array(size), pa.array(sums, pa.int64()),
                     pa.array(sizes[row])], ["id", "start", "length", "ids_crc32", "doc_tokens"])
        tokens.forget()
    return run


def _best_fills(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each exact fill, the greatest total worth of items and the last item that reaches it (-1: none)."""
    best, last = np.full(room + 1, -np.inf), np.full(room + 1, -1)
    best[0] = 0
    upto = np.searchsorted(sizes, np.arange(room + 1), "right")
    for fill in range(int(sizes[0]), room + 1):
        values = best[fill - sizes[:upto[fill]]] + worth[:upto[fill]]
        i = int(values.argmax())
        if values[i] > -np.inf:
            best[fill], last[fill] = values[i], i
    return best, last


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one row each, items per size) and how often to use each: the fewest sequences, fractions allowed.

    ``sizes`` ascend and are at most ``room``.  Starts from sequences of one size only and
    exchanges patterns for those that the current prices make worthwhile, until the bound that
    the prices imply is within ``GAP`` of the plan.
    """
    m = len(sizes)
    own = room // sizes
    patterns, inverse, use = np.diag(own).astype(float), np.diag(1 / own), counts / own
    # Exchanges that leave the plan as it is could repeat without end; the plan is valid after any number.
    for _ in range(100 * m):
        prices = inverse.sum(axis=0)
        best, last = _best_fills(sizes, prices, room)
        fill = int(best.argmax())
        if best[fill] <= 1 + GAP:
            break
        pattern = np.zeros(m)
        while fill:
            pattern[last[fill]] += 1
            fill -= int(sizes[last[fill]])
        change = inverse @ pattern
        limits = np.where(change > 1e-9, use / np.maximum(change, 1e-9), np.inf)
        out = int(limits.argmin())
        use = np.maximum(use - limits[out] * change, 0)
        use[out], patterns[out] = limits[out], pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns.astype(np.int64), use


def plan_sequences(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all items: ``(size, first rank, end rank, items a sequence, first sequence, slot)``.

    Items of one size are ranked from 0.  Each entry gives ranks ``first`` to ``end`` their places: so many
    in each of consecutive sequences, in slots side by side from ``slot`` on.
    """
    sizes = np.array(sorted(counts), np.int64)
    left = np.array([counts[s] for s in sizes.tolist()], np.int64)
    places, rank, sequence = [], np.zeros(len(sizes), np.int64), 0
    if not len(sizes):
        return places

    def place(pattern: np.ndarray, times: int):
        nonlocal sequence
        slot = 0
        for i in np.flatnonzero(pattern).tolist():
            each = int(pattern[i])
            places.append((int(sizes[i]), int(rank[i]), int(rank[i]) + each * times, each, sequence, slot))
            rank[i] += each * times
            left[i] -= each * times
            slot += each
        sequence += times

    for pattern, use in zip(*solve_patterns(sizes, left, room)):
        # Rounding errors must not ask for more items than there are.
        times = min([int(use + 1e-6), *(left[pattern > 0] // pattern[pattern > 0]).tolist()])
        if times:
            place(pattern, times)
    while left.any():
        # The largest item left opens a sequence, which the largest ones that still fit fill up.
        pattern, free = np.zeros(len(sizes), np.int64), room
        while len(fits := np.flatnonzero((left > pattern) & (sizes <= free))):
            pattern[fits[-1]] += 1
            free -= int(sizes[fits[-1]])
        place(pattern, 1)
    return places


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole texts into sequences of ``length`` ids: one row per piece of a document.

    Columns: ``id_col``, ``start`` (the document's ids before the piece), ``length``, ``ids_crc32`` (of the
    piece's ids as little-endian unsigned 32-bit integers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` in the sequence.  Pieces of a sequence leave no gap; padding
    only follows the last one.

    ``length`` must be a multiple of 8.  Null texts are empty: their end id alone is packed.  Ids may be null or repeat; every row is packed.
    """
    work = Workspace(docs.sparkSession, "packing")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    pieces = work.keep(rows.mapInArrow(
        _cut(tokenizer, end_id, length), f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    size_class = F.ceil(F.col("length") / CLASS)
    counts = {r["size"]: r["count"] for r in pieces.groupBy(size_class.alias("size")).count().collect()}
    first, before = {}, 0
    for size in sorted(counts):
        first[size] = before
        before += counts[size]
    # One entry per size in a pattern: bounded by the sequence length, not by the number of documents.
    places = docs.sparkSession.createDataFrame(
        [(size, first[size] + a, first[size] + b, each, sequence, slot)
         for size, a, b, each, sequence, slot in plan_sequences(counts, length // CLASS)],
        "size long, from_rank long, to_rank long, each long, sequence long, slot long")
    ranked = global_positions(pieces.withColumn("size", size_class), ["size", "id", "start"], "rank")
    k = F.col("rank") - F.col("from_rank")
    placed = (ranked.join(F.broadcast(places), "size").filter("rank >= from_rank and rank < to_rank")
              .withColumn("sequence_id", F.col("sequence") + F.floor(k / F.col("each")))
              .withColumn("slot", F.col("slot") + k % F.col("each")))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 ids; see ``pack``.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, data_dir, "documents"), tokenizer, end_id=0)
