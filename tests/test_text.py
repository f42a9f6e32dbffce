"""Chat and dialect jobs: laws from their definitions, checked on the sf0.01 tables and small inputs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import dialogue as dg
from tessera.plans import chat, dialect


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return chat.prepared(spark, sf001)


def test_vocabulary_ids_and_order(prepared):
    v = prepared["vocab"].collect()
    for side in ("question", "answer"):
        rows = sorted((r for r in v if r.side == side), key=lambda r: r.token_id)
        assert [r.token for r in rows[:4]] == dg.RESERVED
        assert [r.token_id for r in rows] == list(range(len(rows)))
        freqs = [r.freq for r in rows[4:]]
        assert all(f >= 2 for f in freqs) and freqs == sorted(freqs, reverse=True)


def test_split_size(prepared):
    pairs = prepared["pairs"]
    n = pairs.count()
    assert pairs.filter("split = 'test'").count() == min(2500, n // 2)


def test_decode_law(spark, prepared):
    vocab = prepared["vocab"].filter("side = 'answer'")
    known = {r.token for r in vocab.collect()}
    decoded = {r.q_line_no: r.text for r in dg.decode(prepared["sequences"], vocab).collect()}
    toks = prepared["tokens"].filter("side = 'answer'").groupBy("q_line_no").agg(
        F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("s")).collect()
    for r in toks:
        want = " ".join(t.token if t.token in known else "<unk>" for t in r.s)
        assert decoded[r.q_line_no] == want


def test_bucket_distribution_and_batches(spark, sf001):
    dist = chat.bucket_distribution(spark, sf001).orderBy("bucket").collect()
    assert [r.bucket for r in dist] == list(range(7))
    shares = [r.cum_share for r in dist]
    assert shares == sorted(shares) and shares[-1] == pytest.approx(1.0)
    batches = chat.sample_batches(spark, sf001)
    assert batches.select("batch").distinct().count() == 100
    assert batches.filter(F.col("encoder").isNotNull() & (F.size("encoder") != 64)).count() == 0
    assert batches.filter(F.col("decoder").isNull() & F.col("encoder").isNull()).count() == 0


def test_route_priorities(spark, sf001):
    out = chat.route_messages(spark, sf001)
    sources = {r.source for r in out.collect()}
    assert sources <= {"correction", "learned", "intent", "rule", "default"}
    fixes = chat.extract_corrections(spark, sf001).count()
    assert out.filter("source = 'correction'").count() == fixes


@pytest.mark.parametrize("job,scale", [(dialect.linear_svm_text, "sf0.01"), (dialect.multinomial_nb_text, "sf0.1")])
def test_text_classifiers_beat_the_majority(spark, job, scale):
    """Naive Bayes over unit-length TF-IDF rows leans on its prior, so it is held to the law on the larger table."""
    pred = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    n = pred.count()
    top = pred.groupBy("actual").count().agg(F.max("count")).first()[0]
    acc = pred.filter(F.col("predicted") == F.col("actual")).count() / n
    assert acc >= top / n


def test_tfidf_rows_have_unit_norm(spark, sf001):
    w = dialect.word_tfidf(spark, sf001)
    norms = w.groupBy("post_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n")).collect()
    assert all(math.isclose(r.n, 1.0, rel_tol=1e-9) for r in norms)


def test_rule_intents_match_python_regex(spark, sf001):
    import json
    import re
    from tessera.session import read_table
    rules = read_table(spark, sf001, "intent_rules").orderBy("rule_pos").collect()
    exprs = []
    for r in rules:
        words = json.loads(r.words)
        for e in ([r.template] if not words else [r.template.replace("{w}", re.escape(w)) for w in words]):
            exprs.append((r.rule_pos, re.compile(e), r.tag, r.response))
    msgs = read_table(spark, sf001, "chat_sessions").filter("role = 'HUMAN' AND text IS NOT NULL").collect()
    got = {r.msg_id: (r.tag, r.response) for r in chat.match_rule_intents(spark, sf001).collect()}
    for m in msgs:
        hits = [(p, t, resp) for p, e, t, resp in exprs if e.search(m.text)]
        want = max(hits)[1:] if hits else ("default", "Please rephrase")
        assert got[m.msg_id] == want, m.text


def test_rules_on_odd_messages_match_the_expressions_one_by_one(spark):
    from pyspark.sql import functions as F
    from tessera.operators import intents as it
    rules = spark.createDataFrame([
        (0, "a", r".*\b{w}\b.*", '["hi", "c++", "a.b", "back\\\\b"]', "A"), (1, "b", ".*what.*your.*", "[]", "B"), (2, "c", "^(yes|no)$", "[]", "C"),
        (3, "d", r".*\b{w}\b.*\brole\b.*", '["what", "which"]', "D"), (4, "e", ".*é{w}.*", '["x", "xy"]', "E"),
    ], "rule_pos int, tag string, template string, words string, response string")
    # Made-up messages: parts in the wrong order or on two lines, inside longer words, and with special characters.
    texts = ["hi", "this", "hi_there", "say hi!", "a.b", "axb", "c++x", "what is your role", "your what", "what\nyour", "what\ryour",
             "role which", "which role", "which roles", "yes", "yes no", "éxy", "ex", "", " ", None, "HI", "x back\\b y", "whatyour", "éhi"]
    messages = spark.createDataFrame(list(enumerate(texts)), "msg_id long, text string")
    got = {r.msg_id: (r.tag, r.matched) for r in it.match_rules(messages, rules).collect()}
    pairs = messages.crossJoin(it.rule_expressions(rules)).filter(F.regexp_like("text", "expr"))
    want = {r.msg_id: (r.best.tag, True) for r in pairs.groupBy("msg_id").agg(F.max(F.struct("rule_pos", "tag")).alias("best")).collect()}
    assert len(want) > 8
    assert got == {i: want.get(i, ("default", False)) for i in range(len(texts))}
    assert it.match_rules(messages, rules.limit(0)).filter("matched").count() == 0


def test_chat_jobs_report_what_they_drop(spark, tmp_path):
    import glob
    from tessera.session import checkpoint_root
    # Made-up corpus: of three pairs one has a short answer and one a long question; one movie line and one conversation are broken.
    sep = " +++$+++ "
    chat_lines = ["how are you", "i am fine thanks", "who is it", "me", "word " * 30, "that is too long"]
    movie = [sep.join(("L1", "u0", "m0", "A", "Hi.")), sep.join(("L2", "u1", "m0", "B", "Hello.")), "broken"]
    talks = [sep.join(("u0", "u1", "m0", "['L1', 'L2']")), "broken too"]
    rows = [(kind, i, t) for kind, texts in (("chat", chat_lines), ("movie_lines", movie), ("movie_conversations", talks)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "file string, line_no long, text string").write.parquet(str(tmp_path / "corpus_lines.parquet"))
    root = checkpoint_root(spark).removeprefix("file:")

    def reported(job, pattern):
        before = set(glob.glob(f"{root}/{pattern}"))
        found = job(spark, str(tmp_path)).count()
        (path,) = set(glob.glob(f"{root}/{pattern}")) - before
        return found, spark.read.parquet(path).collect()

    for job, pattern in ((chat.alternating_pairs, "chat-pairs-report-*"), (chat.chat_corpus_prepare, "chat_corpus-*/report")):
        kept, (report,) = reported(job, pattern)
        assert (kept, report.n_pairs, report.n_length_dropped) == (1, 3, 2) and abs(report.share_dropped - 2 / 3) < 1e-9
    kept, skipped = reported(chat.movie_dialogue_pairs, "movie-pairs-report-*")
    assert kept == 1 and {r.kind: r.n_skipped for r in skipped} == {"utterance": 1, "conversation": 1}


def test_learned_replies_match_python(spark, sf001):
    from tessera.operators import intents as it
    turns = dg.dedup_turns(chat._turns(spark, sf001))
    fixes = it.corrections(turns).collect()
    msgs = turns.filter("role = 'HUMAN' AND text IS NOT NULL")
    got = {r.msg_id: r.learned for r in it.learned_replies(msgs, spark.createDataFrame(fixes)).collect()}
    for m in msgs.collect():
        earlier = [f for f in fixes if f.question == m.text and f.sent_at < m.sent_at]
        want = max(earlier, key=lambda f: (f.sent_at, f.session_id)).answer if earlier else None
        assert got[m.msg_id] == want
