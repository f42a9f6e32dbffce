"""Spelling variants against comparisons of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from tessera.llm import spelling

from tests.llm.texts import LOWER


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def plain_groups(words):
    found = {}
    for word, n in words.items():
        near = [other for other in words if one_apart(word, other)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        found[word] = (best if best and words[best] >= 5 * n else None, n, len(near))
    out = set()
    for word, (form, n, near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        out.add((word, form, root, n, near, words[form] if form else None))
    return out


@pytest.mark.parametrize("part", [spelling.PART, 40])
def test_variants_match_all_pairs(spark, monkeypatch, part):
    # With small parts, words that share a common half are searched in several tasks.
    monkeypatch.setattr(spelling, "PART", part)
    rng = random.Random(4)
    words = {"".join(rng.choice("abé你") for _ in range(rng.randint(1, 8))): rng.choice([5, 5, 30, 200, 3000]) for _ in range(900)}
    words |= {"prefix" + "".join(rng.choice("xyz") for _ in range(5)): rng.randint(5, 400) for _ in range(150)}
    words |= {"a" * 500: 7, "a" * 501: 70, "𝒳bcdef": 5, "𝒴bcdef": 25}
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    got = spelling.group_spellings(df).collect()
    assert len(got) == len(words) and {tuple(r) for r in got} == plain_groups(words)


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 50)
    rng = random.Random(9)
    stock = ["".join(rng.choice("abcdeÉé×") for _ in range(rng.randint(4, 9))) for _ in range(300)]
    docs = [(i, " ".join(rng.choice(stock).title() for _ in range(200)), 1) for i in range(80)]
    docs += [docs[0], (100, None, 1), (101, "", 1), (None, "Überall,überall ÜBERALL1überall-überall", 1)]
    counts = Counter()
    for i, text, _ in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            counts[word[:h % len(word)] + word[h % len(word) + 1:] if h % 199 == 0 else word] += 1
    df = spark.createDataFrame(docs, "doc_id long, text string, n int").repartition(3)
    got = {r["word"]: r["n"] for r in spelling.count_words(df).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).collect() == []
