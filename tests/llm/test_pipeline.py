"""The corpus pipeline on made-up documents: repeated rows, clashing columns, nulls and empty tables."""

import random

import pytest

import corpus_pipeline

from tests.llm.texts import words

EXTRA = ["_id", "_dropped", "id", "line", "n_lines", "n_dropped", "N_DROPPED_0", "row", "accepted", "kept", "node"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)


def stages(spark, rows, tmp_path):
    """Ids and texts after each stage, and the packed pieces."""
    folder = str(tmp_path)
    spark.createDataFrame([(1, "never seen " * 20), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA).repartition(3)
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs.write.parquet(f"{folder}/{i}")
        docs = stage(spark, spark.read.parquet(f"{folder}/{i}"), folder)
        if name != "sequences":
            assert docs.columns == [c.strip("`").split("`")[0] for c in ["doc_id", "text", "lang", "source", "n_chars", *EXTRA]]
            assert all(tuple(r)[5:] == tuple(EXTRA) for r in docs.collect())
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/{i}").collect()}, docs.collect()


def test_stages_keep_documents_once(spark, tmp_path):
    rng = random.Random(2)
    stock = {lang: words(rng, 300, letters, 9) for lang, letters in (("aa", "abcdefgh"), ("bb", "mnopqrst"))}
    texts = [(" ".join(rng.choice(stock[lang]) for _ in range(120)), lang) for lang in ("aa", "bb") for _ in range(20)]
    shared = " ".join(rng.choice(stock["aa"]) for _ in range(30))
    rows = [(i, text + ("\n" + shared if lang == "aa" else ""), lang, None, None) for i, (text, lang) in enumerate(texts)]
    rows.append((50, rows[3][1] + " more", None, "s", 5))  # a near copy
    rows += rows[:10]
    rows += [(60, None, "aa", None, None), (61, "", None, None, None), (62, "12 34", "bb", None, None)]
    kept, pieces = stages(spark, rows, tmp_path)
    # The line they share stays in the first document only.
    assert kept == {i: text + ("\n" + shared if i == 0 else "") for i, (text, _) in enumerate(texts)}
    sizes = {}
    for r in pieces:
        sizes.setdefault(r["doc_id"], [r["doc_tokens"], 0])[1] += r["length"]
    assert sizes.keys() == kept.keys() and all(whole == placed for whole, placed in sizes.values())


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_nothing_to_pack(spark, tmp_path, rows):
    assert stages(spark, rows, tmp_path) == ({}, [])
