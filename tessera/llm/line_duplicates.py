"""Repeated lines across documents, up to one changed word, by a deletion-neighbourhood join.

Two lines differ by at most one inserted, deleted or replaced word exactly if they
become equal by deleting at most one word from each, at the same place if from both.
So each line emits a hashed key for itself and for every such variant, equal keys
are joined, and the places confirm the distance.  Only lines that share their first
or last half with another line can have a partner, and only those emit variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.hashing import _power_tables, chunks, mix, release_memory, text_bytes, word_hashes
from tessera.llm.workspace import BROADCAST_BYTES, Workspace, having
from tessera.session import read_table

LINE_FEED = 10


class _Lines:
    """The lines with words of several texts, and hashes of any run of their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts = np.unique(np.concatenate((offsets[:-1], np.flatnonzero(data == LINE_FEED) + 1)))
        starts = starts[starts < len(data)]
        words, bounds = word_hashes(data, np.append(starts, len(data)))
        self.text = np.searchsorted(offsets, starts, "right") - 1
        before = np.searchsorted(starts, offsets[:-1])
        self.number = np.arange(len(starts)) - before[self.text]
        full = np.diff(bounds) > 0
        self.text, self.number = self.text[full], self.number[full]
        self.first, self.end = bounds[:-1][full], bounds[1:][full]
        power, self._inverse = _power_tables(len(words) + 2)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * power[:len(words)], out=self._sums[1:])

    def _run(self, a, b, shift=0):
        return (self._sums[b] - self._sums[a]) * self._inverse[a + shift]

    def codes(self, a, b):
        """A hash of the words ``a`` to ``b`` of all lines, their number included."""
        return mix(self._run(a, b) + (b - a).astype(np.uint64))

    def without(self, line, word):
        """The hash that each ``line`` has if its ``word`` (counted over all lines) is deleted."""
        a, b = self.first[line], self.end[line]
        tail = (self._sums[b] - self._sums[word + 1]) * self._inverse[a + 1]
        return mix(self._run(a, word) + tail + (b - a - 1).astype(np.uint64))


def _list_lines(least_words: int):
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for lo, hi in chunks(offsets):
                own = offsets[lo:hi + 1]
                lines = _Lines(data[own[0]:own[-1]], own - own[0])
                n = lines.end - lines.first
                ids = batch.column(0).slice(lo, hi - lo).take(pa.array(lines.text))
                # Lines whose lengths differ by a word share one of these halves whichever word differs.
                halves = []
                for h in ((n - 1) // 2, n // 2):
                    halves += [mix(lines.codes(lines.first, lines.first + h) + np.uint64(1)), mix(lines.codes(lines.end - h, lines.end) + np.uint64(2))]
                halves = np.stack(halves, axis=1).astype(np.uint64).view(np.int64)
                counts = np.where(n >= least_words, 4, 0)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lines.number.astype(np.int32)), pa.array(lines.codes(lines.first, lines.end).view(np.int64)),
                     pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), halves[n >= least_words].ravel())],
                    ["id", "line_no", "line", "halves"])
            release_memory()
    return run


def _variants(batches):
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        wanted = batch.column(2)
        for lo, hi in chunks(offsets):
            own = offsets[lo:hi + 1]
            lines = _Lines(data[own[0]:own[-1]], own - own[0])
            numbers = wanted.slice(lo, hi - lo)
            keys = np.repeat(np.arange(hi - lo), numbers.value_lengths().to_numpy()) << 32 | numbers.flatten().to_numpy().astype(np.int64)
            chosen = np.flatnonzero(np.isin(lines.text << 32 | lines.number, keys))
            n = (lines.end - lines.first)[chosen]
            line = np.repeat(chosen, n)
            at = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
            code = lines.codes(lines.first, lines.end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((code[chosen], code[line])).view(np.int64)),
                 pa.array(np.concatenate((code[chosen], lines.without(line, lines.first[line] + at))).view(np.int64)),
                 pa.array(np.concatenate((np.full(len(chosen), -1), at)).astype(np.int32))], ["line", "key", "at"])
        release_memory()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 8,
                   work: Workspace | None = None) -> DataFrame:
    """Every line that repeats an earlier one: ``(id, line_no, source)``.

    Documents are in order of their ids, lines in order of ``line_no`` (from 0).  A line repeats
    another if both have the same words, A-Z lower-cased, or, from ``least_words`` words on,
    if they differ by one inserted, deleted or replaced word.  ``source`` is the id of an
    earlier document, or the same one, that has such a line.  Lines without words never count.
    """
    work = work or Workspace(docs.sparkSession, "repeated-lines")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    kind = dict(texts.dtypes)["id"]
    lines = work.keep(texts.mapInArrow(_list_lines(least_words), f"id {kind}, line_no int, line long, halves array<long>"), "lines")
    # Equal lines are one from here on, standing where the first of them stands.
    different = work.keep(lines.groupBy("line").agg(F.min(F.struct("id", "line_no")).alias("first"), F.first("halves").alias("halves")), "different")
    halves = different.select("line", "first", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    partners = halves.join(shared, "half", "left_semi").select("line", "first").distinct()
    wanted = work.keep(partners.groupBy(F.col("first.id").alias("id")).agg(F.collect_set("first.line_no").alias("numbers")), "wanted")
    rows = having(texts, wanted.select("id"), "id").join(wanted, "id").select("id", "text", "numbers")
    variants = rows.mapInArrow(_variants, "line long, key long, at int").distinct()
    variants = work.keep(variants.join(different.select("line", "first"), "line"), "variants")

    # Per key, the earliest whole line and the earliest lines that lose a word; both only need minima, however many share a key.
    by_place = variants.groupBy("key", "at").agg(F.min("first").alias("same_place"))
    by_key = by_place.groupBy("key").agg(F.min(F.when(F.col("at") < 0, F.col("same_place"))).alias("whole"),
                                         F.min(F.when(F.col("at") >= 0, F.col("same_place"))).alias("shortened"))
    earliest = variants.join(by_place, ["key", "at"]).join(by_key, "key").select(
        "line", F.least("first", "same_place", F.when(F.col("at") < 0, F.col("shortened")).otherwise(F.col("whole"))).alias("source"))
    near = earliest.groupBy("line").agg(F.min("source").alias("source"))
    sources = different.join(near, "line", "left").select("line", F.least("first", "source").alias("source"))
    return lines.drop("halves").join(sources, "line").filter(F.struct("id", "line_no") > F.col("source")).select(
        "id", "line_no", F.col("source.id").alias("source"))


@F.arrow_udf(StringType())
def _without_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text without the lines whose numbers are given."""
    for texts, dropped in batches:
        yield pa.array(map(_cut_lines, texts, dropped), pa.string())
        release_memory()


def _cut_lines(text: pa.Scalar, dropped: pa.Scalar) -> str | None:
    text = text.as_py()
    if text is None:
        return None
    lines = text.split("\n")
    gone = np.zeros(len(lines), bool)
    numbers = dropped.values.to_numpy()
    gone[numbers[numbers < len(lines)]] = True
    return "\n".join(line for line, out in zip(lines, gone.tolist()) if not out)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 8,
                        counts: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; adds the numbers of lines before and of dropped ones.

    These two columns are named by ``counts`` and replace any so named.

    See ``repeated_lines`` for what repeats.  All rows and columns stay, also rows
    whose lines all go and so have an empty text.  Null texts stay null, with no lines; rows with a null id stay
    as they are and don't count as earlier ones.  Rows that share an id lose the same line numbers.
    """
    work = Workspace(docs.sparkSession, "line-duplicates")
    repeats = repeated_lines(docs, id_col, text_col, least_words, work)
    dropped = work.keep(repeats.groupBy("id").agg(F.collect_set("line_no").alias("dropped")), "dropped")
    # The list of dropped lines goes to every task only if it is small.
    size = dropped.agg(F.sum(F.size("dropped") * 4 + 48)).first()[0] or 0
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row")).join(
        F.broadcast(dropped) if size <= BROADCAST_BYTES else dropped, "id", "left")
    # Only texts that lose lines go through Python.
    text, cut = F.col("row")[text_col].cast("string"), F.col("dropped").isNotNull()
    less = F.when(cut, _without_lines(F.when(cut, text), F.when(cut, F.col("dropped")))).otherwise(text)
    return rows.select(
        *(less.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in counts),
        F.greatest(F.size(F.split(text, "\n")), F.lit(0)).alias(counts[0]), F.greatest(F.size("dropped"), F.lit(0)).alias(counts[1]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every document without lines that an earlier place has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")
