"""Benchmark passages in documents, found by winnowed fingerprints and confirmed word by word.

Both sides keep the least hash of every few neighbouring word groups.  A passage that
both hold, of at least as many words as a window, leaves the same least hash on both,
so documents without a common fingerprint can't hold any and are done.  In the others
every fingerprint hit is extended: the whole windows of the benchmark are
looked up at each of the document's words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace, having
from tessera.session import read_table

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 5  # words in a fingerprint


def _words(text: str) -> Column:
    """Runs of letters, digits and characters outside ASCII."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _lower(text: str) -> Column:
    """``text`` with A-Z lower-cased and everything else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _gram_hashes(words: str, n: int) -> Column:
    """A hash of each ``n`` neighbouring entries of the array ``words``."""
    grams = F.transform(words, lambda w, i: F.xxhash64(F.lit(n), w, *(F.get(words, i + j) for j in range(1, n))))
    return F.slice(grams, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))


def _fingerprints(df: DataFrame, window: int) -> DataFrame:
    """Adds ``prints``: the different least hashes of each run of ``window`` words of the array ``codes``.

    Each step is a projection of its own, since it uses the one before several times.
    """
    df = df.withColumn("grams", _gram_hashes("codes", GRAM))
    near = range(1, window - GRAM + 1)
    least = F.transform("grams", lambda g, i: F.least(g, *(F.get("grams", i + j) for j in near)))
    return df.withColumn("prints", F.array_distinct(least)).drop("grams")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document stands in a benchmark: one row per document.

    Texts are compared by their words in ``WORD``, with A-Z lower-cased.  A window is any
    ``window`` neighbouring words of an item, or all words of a shorter one.  A document's word
    is hit if it lies in any occurrence of a window.

    Returns ``id_col``, ``n_words``, ``n_hit``, ``n_items`` (different items with a window in
    the document), ``items_sha256`` (of their ids as strings, sorted and joined by commas) and
    ``contaminated``: at least one word in twenty is hit.

    Null and empty texts have no words on either side.  Items without an id count for hits
    but not as items, and repeated items count once.  Documents should have unique ids;
    rows that repeat one are all returned, with the hits of all their texts.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(_lower(item_text_col)).alias("words"))
    items = work.keep(items.filter(F.size("words") > 0).withColumn("codes", F.transform("words", lambda w: F.xxhash64(F.lower(w)))), "items")
    long, short = items.filter(F.size("words") >= window), items.filter(F.size("words") < window)
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect())

    # A shorter item has no window that the fingerprints promise to show, so its longest word stands for it.
    anchor = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), F.xxhash64(F.lower(w)).alias("code"))))["code"]
    prints = work.keep(_fingerprints(long, window).select(F.explode("prints").alias("print"))
                       .unionByName(short.select(anchor.alias("print"))).distinct().withColumn("found", F.lit(True)), "prints")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    coded = rows.select("id", F.monotonically_increasing_id().alias("row"),
                        F.transform(_words("text"), lambda w: F.xxhash64(F.lower(w))).alias("codes"))
    own = _fingerprints(coded, window)
    marks = F.concat("prints", F.array_distinct("codes")) if lengths and lengths[0] < window else F.col("prints")
    n_words = F.greatest(F.size("codes"), F.lit(0)).alias("n_words")
    judged = work.keep(
        own.select("id", "row", n_words, F.explode_outer(marks).alias("print")).join(prints, "print", "left")
        .groupBy("id", "row", "n_words").agg(F.max("found").alias("found")), "judged")

    # From here on only documents with a common fingerprint matter.
    windows = work.keep(_union([
        items.filter(F.size("words") == n if n < window else F.size("words") >= n)
        .select("item", F.explode(_gram_hashes("words", n)).alias("code"), F.lit(n).alias("n")) for n in lengths]).distinct()
        if lengths else items.selectExpr("item", "0L code", "0 n"), "windows")
    suspects = having(rows, work.keep(judged.filter("found").select("id").distinct(), "suspects"), "id").select(
        "id", _words(_lower("text")).alias("words"))
    places = _union([suspects.select("id", F.posexplode(_gram_hashes("words", n)).alias("at", "code")) for n in lengths or [1]])
    hits = work.keep(places.join(windows, "code").select("id", "at", (F.col("at") + F.col("n")).alias("to"), "item").distinct(), "hits")

    # Words already covered by hits that begin earlier aren't counted again.
    earlier = Window.partitionBy("id").orderBy("at", "to").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.col("to") - F.greatest("at", F.coalesce(F.max("to").over(earlier), F.lit(0)))
    counts = hits.select("id", "at", "to").distinct().select("id", F.greatest(covered, F.lit(0)).alias("new")).groupBy("id").agg(
        F.sum("new").alias("n_hit"))
    found = hits.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return judged.join(counts.join(found, "id"), "id", "left").select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items_of).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items_of), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document, in windows of 13 words."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
