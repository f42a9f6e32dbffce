"""Allow and block decisions for web addresses: a few ordered rules, then a listed set of addresses.

The listed set is held in a cascade of Bloom filters.  The first level holds the
listed keys, the second those other keys of the corpus that the first takes for
listed, the third the listed keys that the second takes for others, and so on until a
level makes no mistake.  The first level that lacks a key decides, so the answer is exact
for every key that the cascade was built over, without a join.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import mix
from tessera.llm.workspace import BROADCAST_BYTES, Workspace
from tessera.session import read_table

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without a ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits, or null: its host or a subdomain of it, and a path that starts as the rule's does."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _places(a: np.ndarray, b: np.ndarray, level: int, bits: int, hashes: int):
    """The bit places of keys with hashes ``a`` and ``b``; every level has its own, so its mistakes differ from the last one's."""
    first, step = (mix(x.view(np.uint64) + np.uint64(level + 1)) for x in (a, b))
    for i in range(hashes):
        yield ((first + np.uint64(i) * step) % np.uint64(bits)).astype(np.int64)


def _holds(words: np.ndarray, level: int, bits: int, hashes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which keys a level takes for its own."""
    found = np.ones(len(a), bool)
    for at in _places(a, b, level, bits, hashes):
        found &= (words[at >> 6] >> (at & 63) & 1).astype(bool)
    return found


class Cascade:
    """The levels of a finished cascade: their bits, as 64-bit words, with length and number of hashes."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, int, int]] = []

    @property
    def size(self) -> int:
        return sum(words.nbytes for words, _, _ in self.levels)

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key is listed."""
        listed, open_ = np.zeros(len(a), bool), np.arange(len(a))
        for level, (words, bits, hashes) in enumerate(self.levels):
            held = _holds(words, level, bits, hashes, a[open_], b[open_])
            # Lacking from an even level means not listed, from an odd one listed.
            listed[open_[~held]] = level % 2 == 1
            open_ = open_[held]
        listed[open_] = len(self.levels) % 2 == 1
        return listed


def build_cascade(keys: DataFrame, work: Workspace, most_bytes: int = BROADCAST_BYTES) -> Cascade | None:
    """A cascade over ``keys`` (``a``, ``b``: two hashes of a key; ``listed``), or None if it would outgrow ``most_bytes``.

    The first level is as sharp as the ratio of other to listed keys asks; each later one
    halves what is left.  The levels take about ``1.5 * log2(others / listed) + 4`` bits a
    listed key.  Bits are set and combined in Spark; only the finished words come to the driver.
    """
    sizes = {r["listed"]: r["count"] for r in keys.groupBy("listed").count().collect()}
    inside, other = sizes.get(True, 0), sizes.get(False, 0)
    cascade, owners, rest = Cascade(), keys.filter("listed"), keys.filter("not listed")
    while inside:
        rate = min(0.5, inside / max(1, other) / math.sqrt(2)) if not cascade.levels else 0.5
        hashes = max(1, round(-math.log2(rate)))
        bits = -(-max(64, math.ceil(hashes * inside / math.log(2))) // 64) * 64
        if cascade.size + bits // 8 > most_bytes:
            return None
        words = np.zeros(bits // 64, np.int64)
        level = len(cascade.levels)
        found = owners.mapInArrow(_set_bits(level, bits, hashes), "w long, bits long").groupBy("w").agg(
            F.bit_or("bits").alias("bits")).toArrow()
        words[found["w"].to_numpy()] = found["bits"].to_numpy()
        cascade.levels.append((words, bits, hashes))
        # The other side's keys that this level wrongly holds are what the next one must hold.
        wrong = work.keep(rest.mapInArrow(_held(words, level, bits, hashes), rest.schema), "wrong")
        owners, rest, inside = wrong, owners, wrong.count()
    return cascade


def _set_bits(level: int, bits: int, hashes: int):
    def run(batches):
        for batch in batches:
            at = np.concatenate(list(_places(*(batch.column(i).to_numpy() for i in (0, 1)), level, bits, hashes)))
            at = np.unique(at)
            words, first = np.unique(at >> 6, return_index=True)
            if len(at):
                values = np.bitwise_or.reduceat(np.int64(1) << (at & 63), first)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(values)], ["w", "bits"])
    return run


def _held(words: np.ndarray, level: int, bits: int, hashes: int):
    def run(batches):
        for batch in batches:
            a, b = (batch.column(i).to_numpy() for i in (0, 1))
            yield batch.filter(pa.array(_holds(words, level, bits, hashes, a, b)))
    return run


def _judge(cascade: Cascade):
    def run(batches):
        for batch in batches:
            a, b = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("_a", "_b"))
            listed = pa.array(cascade.contains(a, b))
            yield pa.RecordBatch.from_arrays([*batch.columns, listed], [*batch.schema.names, "_listed"])
    return run


def filter_urls(pages: DataFrame, blocked: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every row of ``pages``.

    ``blocked`` has a column ``address`` (host and path in one string).  The longest
    rule that fits decides, see ``matching_rule``; without one, ``block`` if the page's
    address is in ``blocked``, else ``allow``.

    Null urls and urls without ``://`` have an empty host and path, which can be listed as any other.
    Repeated and null addresses in ``blocked`` do no harm, nor do addresses that no page has.
    """
    work = Workspace(pages.sparkSession, "url-filter")
    host, path = url_parts(url_col)
    rows = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    a, b = F.xxhash64(F.concat("host", "path")), F.xxhash64(F.concat("host", "path"), F.lit(1))
    listed = blocked.filter("address is not null").select(F.xxhash64("address").alias("a"), F.xxhash64("address", F.lit(1)).alias("b"), F.lit(True).alias("listed"))
    keys = work.keep(rows.select(a.alias("a"), b.alias("b"), F.lit(False).alias("listed")).unionByName(listed)
                     .groupBy("a", "b").agg(F.max("listed").alias("listed")), "keys")
    rows = rows.withColumns({"_a": a, "_b": b})
    cascade = build_cascade(keys, work)
    if cascade is None:
        # Too many listed addresses to send to every task.
        judged = rows.join(keys.select(F.col("a").alias("_a"), F.col("b").alias("_b"), F.col("listed").alias("_listed")), ["_a", "_b"])
    else:
        judged = rows.mapInArrow(_judge(cascade), rows.withColumn("_listed", F.lit(True)).schema)
    verdict = F.when(F.col("_listed"), "block").otherwise("allow")
    for rule, decision in rules:
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).select(
        F.col("_id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))


def feed_addresses(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Addresses that some page's url reaches with a feed's tracking parameter: copies spread by feeds."""
    host, path = url_parts(url_col)
    return pages.filter(F.col(url_col).contains("utm_source=")).select(F.concat(host, path).alias("address")).distinct()


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page: the rules first, then the addresses that feeds spread."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, feed_addresses(pages))
