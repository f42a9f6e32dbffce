"""Groups of spelling variants: words one letter apart, found with bitsets over the vocabulary.

For every position and letter a bitset tells which words have that letter there.
Reading a word letter by letter, a few bitsets hold the words that agree with it so far,
and those that agree after one replaced, skipped or added letter; each step updates
all of them with bitwise operations, 64 words at a time, the last two with bitsets of
the position before and after.

Two words one letter apart agree in their first or their last half.  So the index is cut by
such halves, and each part is searched in a task of its own; common halves are cut further.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace
from tessera.session import read_table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SLIP = 199  # one in so many words of a document loses a letter
HELD = 200_000  # different words that a task counts before it hands them on
PART = 16_384  # words of a half that are indexed in one task
CELLS = 4 << 20  # bitset words of the indexes that a task searches at a time
LANES = 1 << 18  # pairs of a word and 64 indexed words that a task follows at a time


def _count_words(least_letters: int):
    def run(batches):
        counts = Counter()

        def handed():
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                if (text := text.as_py()) is None:
                    continue
                name = (name.as_py() or "") + ":"
                for word, n in Counter(RUN.findall(text.translate(LOWER))).items():
                    checksum = zlib.crc32((name + word).encode())
                    if checksum % SLIP == 0:
                        at = checksum % len(word)
                        word = word[:at] + word[at + 1:]
                    if len(word) >= least_letters:
                        counts[word] += n
                if len(counts) > HELD:
                    yield handed()
        yield handed()
    return run


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: words of whole texts, A-Z lower-cased, some with a typing slip, and how often they occur.

    A word is a longest run of Latin letters.  In every document, one in ``SLIP`` different words loses a letter,
    chosen by a checksum of the document's id and the word.  Only words of ``least_letters`` and ``least_count``
    occurrences come back.  Null and empty texts have no words; a null id counts as empty text; repeated rows count again.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_count_words(least_letters), "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= least_count)


class _Index:
    """Position-and-letter bitsets over words in blocks of 64, for several groups of words at once."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray, block: np.ndarray, bit: np.ndarray, alphabet: int):
        blocks, positions = int(block.max()) + 1, letters.shape[1] + 2
        self._shape = positions, alphabet
        flag = np.uint64(1) << bit.astype(np.uint64)
        self._bits = np.zeros(blocks * positions * alphabet, np.uint64)
        word, at = np.nonzero(letters)
        np.bitwise_or.at(self._bits, self._place(block[word], at, letters[word, at]), flag[word])
        self._by_length = np.zeros((positions + 1, blocks), np.uint64)
        np.bitwise_or.at(self._by_length, (lengths, block), flag)

    def _place(self, block, position, letter):
        return (block * self._shape[0] + position) * self._shape[1] + letter

    def near(self, letters: np.ndarray, length: int, block: np.ndarray, half: int, suffix: bool) -> np.ndarray:
        """For each row, a word of ``length`` and a block: which of the block's words are one letter away.

        Only pairs whose shorter word has 2 * ``half`` or 2 * ``half`` + 1 letters count, with ``suffix``
        only those that differ in the first half, so a pair counts in one part of the index only.
        """
        same = np.full(len(block), ~np.uint64(0))
        replaced, skipped, added = (np.zeros(len(block), np.uint64) for _ in range(3))
        start = same
        for i in range(length):
            if i == half:
                start = same
            here = self._bits[self._place(block, i, letters[:, i])]
            after = self._bits[self._place(block, i + 1, letters[:, i])]
            before = self._bits[self._place(block, i - 1, letters[:, i])] if i else skipped
            replaced = replaced & here | same & ~here
            added = (added | same) & after
            skipped = skipped & before | same
            same = same & here
        shorter, equal, longer = (self._by_length[n][block] for n in (length - 1, length, length + 1))
        found = skipped & shorter if (length - 1) // 2 == half else np.zeros_like(same)
        if length // 2 == half:
            found |= replaced & equal | (added | same) & longer
        return found & ~start if suffix else found


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """The words' letters as small numbers from 1, one word a row, padded with 0; their lengths; one more than there are letters."""
    words = words.to_pylist()
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    different, codes = np.unique(codes, return_inverse=True)
    out = np.zeros((len(words), lengths.max()), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = codes + 1
    return out, lengths, len(different) + 1


def _whole_groups(batches, most: int = PART):
    """The rows in runs of at least ``most``, cut only between groups."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size > most:
            rows = pa.Table.from_batches(held).combine_chunks()
            group = rows["group"].to_numpy()
            cut = int(np.flatnonzero(group != group[-1])[-1]) + 1 if group[0] != group[-1] else 0
            if cut:
                yield rows.slice(0, cut)
            held, size = rows.slice(cut).to_batches(), len(rows) - cut
    if size:
        yield pa.Table.from_batches(held)


def _search(rows: pa.Table):
    """``(word, n_near, form_n, form)`` for words of some groups, all of one kind of half, that have a near word there."""
    half, suffix = rows["half"][0].as_py(), rows["suffix"][0].as_py()
    group = rows["group"].to_numpy()
    group = np.cumsum(np.concatenate(([False], group[1:] != group[:-1])))
    indexed, asking = (rows[c].to_numpy() for c in ("indexed", "asking"))
    letters, lengths, alphabet = _letters(rows["word"].combine_chunks())

    # Indexed words stand in order of preference, so the first bit set is a word's form.
    listed = np.flatnonzero(indexed)
    sizes = np.bincount(group[listed], minlength=group[-1] + 1)
    rank = np.arange(len(listed)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    blocks = -(-sizes // 64)
    first = np.cumsum(blocks) - blocks
    block = first[group[listed]] + rank // 64
    index = _Index(letters[listed], lengths[listed], block, rank % 64, alphabet)
    at = np.zeros((int(blocks.sum()), 64), np.int64)
    at[block, rank % 64] = listed

    for length in np.unique(lengths[asking]).tolist():
        askers = np.flatnonzero(asking & (lengths == length))
        wide = blocks[group[askers]]
        ends = np.cumsum(wide)
        lo = 0
        while lo < len(askers):
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] - wide[lo] + LANES, "right")))
            asker, width = askers[lo:hi], wide[lo:hi]
            lane = np.repeat(asker, width)
            where = np.repeat(first[group[asker]] - (np.cumsum(width) - width), width) + np.arange(len(lane))
            found = index.near(letters[lane], length, where, half, suffix)
            hit = np.flatnonzero(found)
            if len(hit):
                word, best = np.unique(lane[hit], return_index=True)
                bits = found[hit[best]]
                form = at[where[hit[best]], np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))]
                near = np.bincount(lane[hit], np.bitwise_count(found[hit]), len(group))[word].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows["word"].take(word).combine_chunks(), pa.array(near), rows["n"].take(form).combine_chunks(),
                     rows["word"].take(form).combine_chunks()], ["word", "n_near", "form_n", "form"])
            lo = hi


def _search_groups(batches):
    for rows in _whole_groups(batches):
        # Halves of one length at a time, and no more groups than their bitsets have room for.
        kind = rows["half"].to_numpy() * 2 + rows["suffix"].to_numpy()
        group = rows["group"].to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]))
        lo = 0
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            room = CELLS // (100 * (int(kind[a]) + 5))  # words of twice the half's length, of about 100 letters
            if a > lo and (kind[a] != kind[lo] or b - lo > room):
                yield from _search(rows.slice(lo, a - lo))
                lo = a
        yield from _search(rows.slice(lo))


def near_words(words: DataFrame, work: Workspace) -> DataFrame:
    """``(word, n_near, form_n, form)`` for every word of ``(word, n)`` that is one letter away from others.

    Words are unique.  ``form`` is the near word of largest ``n``, the first in order of letters among equals.
    """
    size = F.length("word")
    halves = []
    for half in (F.floor(size / 2), F.floor((size - 1) / 2)):
        half = half.cast("int")
        for suffix, text in ((False, F.substring("word", F.lit(1), half)), (True, F.substring("word", size - half + 1, half))):
            halves.append(F.struct(half.alias("half"), F.lit(suffix).alias("suffix"), text.alias("text")))
    rows = words.select("word", "n", F.inline(F.array_distinct(F.array(*halves))))
    key = ["half", "suffix", "text"]
    # Halves that only one word has need no search.  Those of many words are cut; there can only be 4 / PART of them a word.
    shared = rows.groupBy(*key).agg(F.count("*").alias("size")).filter("size > 1")
    rows = rows.join(shared, key).withColumn("parts", F.ceil(F.col("size") / PART).cast("int"))
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    pairs = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.array(
        F.struct(F.col("own").alias("a"), i.alias("b")), F.struct(i.alias("a"), F.col("own").alias("b")))))
    cells = rows.withColumn("own", own).select("word", "n", *key, "own", F.inline(F.array_distinct(pairs)))
    cells = cells.select("word", "n", "half", "suffix", F.xxhash64(*key, "a", "b").alias("group"),
                         (F.col("b") == F.col("own")).alias("indexed"), (F.col("a") == F.col("own")).alias("asking"))
    found = cells.repartition("group").sortWithinPartitions("half", "suffix", "group", F.desc("n"), "word").mapInArrow(
        _search_groups, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return work.keep(found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form")), "near")


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Every word with the more frequent word it is a variant of: ``(word, form, root, n, n_near, form_n)``.

    ``words`` has unique words and their counts ``n``.  Two words are near if one inserted, deleted or
    replaced letter makes them equal.  A word's ``form`` is its most frequent near word, the first in order of letters
    among equals, if that is at least ``ratio`` (2 or more) times as frequent, else null.  ``root`` is where following the forms ends,
    the word itself if it has none.  ``n_near`` counts the near words.
    """
    work = Workspace(words.sparkSession, "spelling")
    words = work.keep(words, "words")
    near = near_words(words, work)
    variant = F.col("form_n") >= ratio * F.col("n")
    found = work.keep(words.join(near, "word", "left").select(
        "word", F.when(variant, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variant, F.col("form_n")).alias("form_n")), "forms")
    # Each round doubles the steps followed; counts grow with each step, so a few rounds reach every root.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work.keep(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not roots.filter("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(count_words(read_table(spark, data_dir, "documents")))
