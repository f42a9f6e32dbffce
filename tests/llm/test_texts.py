"""Language, quality, fluency and benchmark overlap."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_model
from tessera.llm.decontamination import find_benchmark_passages
from tessera.llm.hashing import text_bytes, word_hashes
from tessera.llm.language_id import identify_languages, keep_identified, learn_dictionaries
from tessera.llm.language_model import score_texts, train_model
from tessera.llm.quality import fit_quality, score_quality

from tests.llm.texts import LOWER, documents, words


def two_languages(seed, n):
    """Made-up texts of two languages that share no words."""
    rng = random.Random(seed)
    vocabularies = {"aa": words(random.Random(1), 300, "aeklmno", 7), "bb": words(random.Random(2), 300, "biprstu", 7)}
    return [(i, " ".join(rng.choices(vocabularies[lang], k=rng.randint(5, 60))), lang) for i, lang in enumerate(rng.choices(["aa", "bb"], k=n))]


def test_language_of_unseen_texts_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    known = learn_dictionaries(spark.createDataFrame(two_languages(5, 80) + [(900, None, "aa"), (901, "x", None)], schema), "doc_id", "text", "lang")
    assert sorted(known) == ["aa", "bb"]
    unseen = two_languages(6, 60)
    df = spark.createDataFrame(unseen + [(100, None, None), (101, "", None), (102, "12 !", None)], schema)
    got = {r["doc_id"]: r for r in identify_languages(df, known).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang in unseen]) > 0.95
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 and not got[i]["accepted"] for i in (100, 101, 102))
    assert {r["doc_id"] for r in keep_identified(df, known).collect()} == {i for i, r in got.items() if r["accepted"]}
    assert {r["lang_pred"] for r in identify_languages(df, {}).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    def rows(seed):
        # Bad texts are made up of shouted words.
        return [(i, t.upper() + "!!" if i % 4 == 0 else t, int(i % 4 > 0)) for i, t, _ in two_languages(seed, 160)]

    known = spark.createDataFrame(rows(7), "doc_id long, text string, quality int")
    model = fit_quality(known.drop("quality"), known.drop("text"), "doc_id", "text", "quality")
    unseen = rows(8)
    df = spark.createDataFrame([r[:2] for r in unseen] + [(500, None), (501, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_quality(df, model).collect()}
    assert np.mean([got[i]["predicted"] == good for i, _, good in unseen]) > 0.95
    assert got[500]["score"] == got[501]["score"] and 0 <= got[500]["score"] <= 1


def test_fluency_prefers_the_usual_order(spark):
    rng = random.Random(9)
    cycle = ["red", "green", "blue", "black", "white"]

    def ordered():
        start = rng.randrange(5)
        return [cycle[(start + i) % 5] for i in range(40)]

    model = train_model(spark.createDataFrame([(" ".join(ordered()),) for _ in range(3000)], "text string").repartition(2))
    shuffled = [rng.sample(ordered(), 40) for _ in range(20)]
    df = spark.createDataFrame([(i, " ".join(ordered())) for i in range(20)] + [(100 + i, " ".join(t)) for i, t in enumerate(shuffled)] + [(900, None), (901, " ")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_texts(df, model).collect()}
    assert min(got[i]["mean_log_prob"] for i in range(20)) > max(got[100 + i]["mean_log_prob"] for i in range(20))
    assert got[900]["n_words"] == got[901]["n_words"] == 0 and got[900]["mean_log_prob"] is None


@pytest.mark.parametrize("known", [1 << 18, 0])
def test_words_of_one_entry_have_their_own_probabilities(spark, monkeypatch, known):
    monkeypatch.setattr(language_model, "KNOWN", known)
    # Made-up words: 800 common ones, and three rarer ones that share an entry.
    names = [f"w{i}" for i in range(5000)]
    data, offsets = text_bytes(pa.array(names))
    entry = word_hashes(data, offsets)[0] % np.uint64(language_model.SHARED)
    often, twice, once, unseen = [names[i] for i in np.flatnonzero(entry == entry[0])[:4]]
    common = [f"c{i}" for i in range(800)]
    texts = [" ".join(common)] * 20 + [f"c1 {often} c2"] * 12 + [f"c1 {twice} c2"] * 2 + [f"c1 {once} c2"]
    model = train_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    df = spark.createDataFrame([(i, f"c1 {w} c2") for i, w in enumerate((often, twice, once, unseen))] + [(0, "c1")], "doc_id long, text string")
    got = {(r["doc_id"], r["n_words"]): r["log_prob"] for r in score_texts(df, model).collect()}
    assert len(got) == 5
    assert np.allclose([got[i, 3] - got[2, 3] for i in range(4)], np.log([12, 2, 1, 1]))


def overlap(docs, items, window=13):
    """Benchmark overlap by looking up every window at every word."""
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        own = split(text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            windows.setdefault(tuple(own[i:i + window]), set()).add(item)
    out = {}
    for doc, text in docs:
        own, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if here := windows.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= here
        ids = sorted(str(i) for i in found if i is not None)
        out[doc] = (len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), len(hit) > 0 and 20 * len(hit) >= len(own))
    return out


def test_benchmark_overlap_matches_every_window(spark):
    rng = random.Random(10)
    items = [(i, " ".join(words(rng, rng.randint(13, 40)))) for i in range(8)]
    docs = documents(11, 40, 0)
    for i in range(40):
        own = rng.choice(items)[1].split()
        at = rng.randrange(len(own) - 12)
        docs.append((1000 + i, " ".join(words(rng, 9) + own[at:at + rng.randint(11, 30)] + words(rng, rng.randint(0, 400)))))
    short = [(20, "the Cat"), (None, "one"), (21, None), (22, "..."), (20, "the Cat"), (23, "É a")]
    df = spark.createDataFrame(docs + [(2000, "É A the, cat"), (2001, "é a")], "doc_id long, text string")
    for some in (items, items + short, []):
        benchmark = spark.createDataFrame(some, "item_id long, text string")
        got = {r[0]: tuple(r)[1:] for r in find_benchmark_passages(df, benchmark).collect()}
        assert got == overlap([tuple(r) for r in df.collect()], some)


def test_benchmark_search_runs_no_python(spark, tmp_path):
    df = spark.createDataFrame(documents(), "doc_id long, text string")
    df.write.parquet(str(tmp_path / "docs"))
    found = find_benchmark_passages(spark.read.parquet(str(tmp_path / "docs")), df.select(F.col("doc_id").alias("item_id"), "text").limit(5))
    assert "Python" not in found._jdf.queryExecution().toString()
