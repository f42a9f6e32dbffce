"""Token ids in binary shard files with a minimal perfect hash index from document id to payload.

A shard holds the documents of one range of ids in ascending order.  Its index
needs a few bits per key: each level is a bit array twice as long as the keys still
to place, in which a bit is set where exactly one key falls; the others go on to
the next level.  A key's slot is the number of set bits before its own.  The slot
stores a fingerprint, which tells unknown keys apart, and the document's row.

Layout, all little-endian: a header of 64-bit numbers (magic, documents, keys, ids,
bytes per id, levels, then each level's length in 64-bit words), the level bits, set
bits before each word, row and fingerprint per slot, then for each document its id and
where its ids end, then the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import mix
from tessera.llm.token_ids import encoder
from tessera.llm.workspace import Workspace
from tessera.session import read_table, shared_folder

MAGIC = 0x31444B4F54
SHARD_IDS = 16 << 20  # ids after which a shard is closed
NULL_ID = np.iinfo(np.int64).min


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 99) >> np.uint64(32)).astype(np.uint32)


def _levels(keys: np.ndarray) -> list[np.ndarray]:
    """The index bits of distinct ``keys``, as 64-bit words per level."""
    levels = []
    while len(keys):
        words = max(1, -(-2 * len(keys) // 64))
        place = (_hash(keys, len(levels)) % np.uint64(words * 64)).astype(np.int64)
        alone = np.bincount(place, minlength=words * 64) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        keys = keys[~alone[place]]
    return levels


def index_slots(keys: np.ndarray, sizes: np.ndarray, words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The slot of each key that the index was built from; others get any slot or -1."""
    slots, first = np.full(len(keys), -1), 0
    for level, size in enumerate(sizes.tolist()):
        left = np.flatnonzero(slots < 0)
        place = (_hash(keys[left], level) % np.uint64(size * 64)).astype(np.int64)
        word, bit = first + (place >> 6), (place & 63).astype(np.uint64)
        here = (words[word] >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        slots[left[here]] = (before[word] + below)[here]
        first += size
    return slots


class Shard:
    """One shard file's content, read in place."""

    def __init__(self, content):
        head = np.frombuffer(content, np.int64, 6)
        if head[0] != MAGIC:
            raise ValueError("not a token shard")
        _, docs, keys, ids, width, levels = map(int, head)
        at = 48

        def take(kind, n):
            nonlocal at
            out = np.frombuffer(content, kind, n, at)
            at += -(-out.nbytes // 8) * 8
            return out

        self._sizes = take(np.int64, levels)
        self._words = take(np.uint64, int(self._sizes.sum()))
        self._before = take(np.uint32, len(self._words))
        self._rows, self._prints = take(np.uint32, keys), take(np.uint32, keys)
        self.keys, self.ends = take(np.int64, docs), take(np.int64, docs)
        self.ids = take(np.dtype(f"u{width}"), ids)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key's first document, or -1 for keys that aren't here."""
        keys = np.ascontiguousarray(keys, np.int64)
        slots = index_slots(keys, self._sizes, self._words, self._before)
        rows = np.full(len(keys), -1)
        known = np.flatnonzero(slots >= 0)
        known = known[self._prints[slots[known]] == _fingerprints(keys[known])]
        rows[known] = self._rows[slots[known]]
        return rows

    def tokens(self, row: int) -> np.ndarray:
        """The ids of the document in ``row``."""
        return self.ids[self.ends[row - 1] if row else 0:self.ends[row]]


def shard_bytes(keys: np.ndarray, ends: np.ndarray, ids: list[np.ndarray], width: int) -> Iterator[bytes]:
    """The parts of a shard file for documents in ascending order of ``keys``; repeated keys stand side by side."""
    different, rows = np.unique(keys, return_index=True)
    levels = _levels(different)
    words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
    counts = np.bitwise_count(words).astype(np.int64)
    head = [MAGIC, len(keys), len(different), int(ends[-1]) if len(ends) else 0, width, len(levels), *map(len, levels)]
    before = (np.cumsum(counts) - counts).astype(np.uint32)
    yield np.array(head, np.int64).tobytes() + words.tobytes() + _padded(before)
    slots = index_slots(different, np.array([len(x) for x in levels], np.int64), words, before)
    own, prints = np.zeros((2, len(different)), np.uint32)
    own[slots], prints[slots] = rows, _fingerprints(different)
    yield _padded(own) + _padded(prints) + keys.astype(np.int64).tobytes() + ends.astype(np.int64).tobytes()
    for part in ids:
        yield part.astype(f"<u{width}").tobytes()


def _padded(values: np.ndarray) -> bytes:
    return values.tobytes() + bytes(-values.nbytes % 8)


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches):
        tokens = encoder(tokenizer, end_id)
        task = TaskContext.get()
        keys, sizes, parts, held, made = [], [], [], 0, 0

        def close():
            nonlocal keys, sizes, parts, held, made
            files, path = shared_folder(folder)
            name = f"{task.partitionId():06d}-{made:04d}.ids"
            own, ends = np.concatenate(keys), np.cumsum(np.concatenate(sizes))
            # A file appears under its name when it is whole, so an attempt that dies or runs twice does no harm.
            with files.open_output_stream(draft := f"{path}/.{name}-{task.taskAttemptId()}") as out:
                for part in shard_bytes(own, ends, parts, tokens.width):
                    out.write(part)
            files.move(draft, f"{path}/{name}")
            row = [name], [int(own[0])], [len(own)], [int(ends[-1])]
            keys, sizes, parts, held, made = [], [], [], 0, made + 1
            return pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["shard", "first_id", "n_docs", "n_ids"])

        for batch in batches:
            own = batch.column(0).fill_null(int(NULL_ID)).to_numpy(zero_copy_only=False)
            for lo, hi, ids, bounds in tokens.encode(batch.column(1)):
                keys.append(own[lo:hi])
                sizes.append(np.diff(bounds))
                parts.append(ids.astype(f"<u{tokens.width}"))
                held += len(ids)
                if held >= SHARD_IDS:
                    yield close()
        if keys:
            yield close()
        tokens.forget()
    return run


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode whole texts into shard files in ``folder``: one row ``(shard, first_id, n_docs, n_ids)`` per file.

    Documents are spread by ranges of their ids, so shards in order of ``first_id`` hold
    all documents in ascending order.  Each document ends with ``end_id``; null texts are
    empty.  Ids must be integers; a null id is stored as the smallest 64-bit integer,
    and rows that repeat an id stand side by side.  Reading the result is what runs the job: write it once.
    """
    files, path = shared_folder(folder)
    files.create_dir(path, recursive=True)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(
        _write(folder, tokenizer, end_id), "shard string, first_id long, n_docs long, n_ids long")


def _digest(folder: str):
    def run(batches):
        files, path = shared_folder(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_file(f"{path}/{name}") as file:
                    shard = Shard(file.read_buffer())
                new = np.ones(len(shard.keys), bool)
                new[1:] = shard.keys[1:] != shard.keys[:-1]
                # Repeats of an id follow the row that the index gives for it.
                rows = shard.find(shard.keys) + np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
                sums = [zlib.crc32(shard.tokens(r).astype("<u4")) for r in rows.tolist()]
                sizes = np.diff(shard.ends, prepend=0)[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys, mask=shard.keys == NULL_ID), pa.array(start + shard.ends[rows] - sizes),
                     pa.array(sizes), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])
    return run


def read_token_digests(shards: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Look every document up in its shard: ``(id_col, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its ids
    as little-endian unsigned 32-bit integers.  ``shards`` has one row per file.
    """
    before = Window.orderBy("first_id", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, shards.count())).mapInArrow(
        _digest(folder), "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids as shard files, then read each document back through the index.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    work = Workspace(spark, "token-shards")
    folder = work.path("ids")
    shards = work.keep(write_token_shards(read_table(spark, data_dir, "documents"), folder, tokenizer, end_id=1), "shards")
    return read_token_digests(shards, folder)
