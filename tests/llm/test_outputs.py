"""Token files, packing and url decisions."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm.packing import pack, plan_sequences
from tessera.llm.token_ids import TokenEncoder
from tessera.llm.token_store import Shard, read_token_digests, shard_bytes, write_token_shards
from tessera.llm.url_filter import RULES, filter_urls

from tests.llm.texts import documents

# Made-up texts with odd spaces and signs, or with strings that tokenizers reserve.
SPACED = ["  a  b ", "é è\n\n x  y", "it's  they're\t ok ", "Ωσ ΑΣ Σ. ", " \n", "x ́y", "你 好 12 345", "a b", "×÷ é× a", "<|endoftext|> hi", "a <|endoftext|> b", "a<|ENDOFTEXT|>b", "no <|startoftext|>\n<|endoftext|><|endoftext|>", "<|endof", "text|> c"]


def plain_ids(name, end, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array(e.ids + [end], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_cached_pieces_give_the_ids_of_whole_texts():
    texts = [t for _, t in documents()] + SPACED
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), 7)
        got = [ids[a:b].tolist() for _, _, ids, at in encoder.encode(pa.array(texts)) for a, b in zip(at[:-1], at[1:])]
        assert got == [ids.tolist() for ids in plain_ids(name, 7, texts)]


def test_index_finds_all_keys_and_no_others():
    rng = np.random.default_rng(1)
    keys = np.sort(rng.choice(10**9, 5000, replace=False)) - 10**8
    keys[1] = keys[0]
    ends = np.cumsum(rng.integers(1, 5, len(keys)))
    ids = rng.integers(0, 60_000, ends[-1])
    shard = Shard(b"".join(shard_bytes(keys, ends, [ids], 2)))
    rows = shard.find(keys)
    assert rows.tolist() == [0, 0, *range(2, 5000)]
    assert (shard.find(keys[2:] + 10**9) == -1).all()
    assert all((shard.tokens(r) == ids[ends[r] - len(shard.tokens(r)):ends[r]]).all() for r in (0, 2, 4999))


def test_token_files_round_trip(spark, tmp_path):
    docs = sorted(documents(), key=lambda r: r[0])
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    folder = str(tmp_path / "ids")
    write_token_shards(df, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1).write.parquet(str(tmp_path / "list"))
    got = sorted(tuple(r) for r in read_token_digests(spark.read.parquet(str(tmp_path / "list")), folder).collect())
    want, start = [], 0
    for (i, _), ids in zip(docs, plain_ids("word_bpe_49k.json", 1, [t for _, t in docs])):
        want.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == want


def test_packing_places_every_id_once(spark):
    docs = documents(3, 200, 50)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    ids = dict(zip([i for i, _ in docs], plain_ids("byte_bpe_50k.json", 0, [t for _, t in docs])))
    sequences, covered = {}, dict.fromkeys(ids, 0)
    for r in pack(df, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0).collect():
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own) and r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]])
        covered[r["doc_id"]] += r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert covered == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        ends = [0] + [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / 1024 + 1


def test_stock_plan_wastes_little_and_places_all():
    rng = np.random.default_rng(2)
    sizes, counts = np.unique(rng.integers(1, 129, 20_000), return_counts=True)
    places = plan_sequences(dict(zip(sizes.tolist(), counts.tolist())), 128)
    placed = {}
    for size, first, end, *_ in places:
        placed.setdefault(size, []).append((first, end))
    for size, count in zip(sizes.tolist(), counts.tolist()):
        runs = sorted(placed[size])
        assert runs[0][0] == 0 and runs[-1][1] == count and all(a[1] == b[0] for a, b in zip(runs, runs[1:]))
    used = max(seq + (end - first) // each for _, first, end, each, seq, _ in places)
    assert used <= 1.01 * (sizes * counts).sum() / 128
    assert plan_sequences({}, 128) == []


def test_url_verdicts_are_exact(spark):
    urls = [f"https://{h}/{p}/{i}{q}" for i, (h, p, q) in enumerate(
        (h, p, q) for h in ("a.example.org", "Example.ORG", "x.com", "com", "y.net", "notorg") for p in ("es", "en", "fr", "de", "") for q in ("", "?a=/b", "#c") for _ in range(8))]
    urls += [None, "", "no scheme.org/", "http://example.org", "a://b://c.org/x", "http://y.net\n/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def parts(url):
        if not url or "://" not in url:
            return "", ""
        m = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S)
        return m[1].lower(), m[2]

    listed = {"".join(parts(u)) for i, u in enumerate(urls) if i % 3 == 0} | {"elsewhere/1"}
    got = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, spark.createDataFrame([(a,) for a in listed] + [(None,)], "address string")).collect()}
    for i, url in enumerate(urls):
        host, path = parts(url)
        fits = [(r, v) for r, v in RULES if (host == r.partition("/")[0] or host.endswith("." + r.partition("/")[0])) and path.startswith("/" + r.partition("/")[2])]
        rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, "block" if host + path in listed else "allow"))
        assert got[i] == (host, path, rule, verdict)
