"""Chat corpus preparation for a sequence-to-sequence model, movie dialogue pairs, and chat-log jobs.

``corpus_lines`` holds raw lines of three files: ``chat`` (question and answer
lines alternate), ``movie_lines`` and ``movie_conversations``.  ``chat_sessions``
is a log of user (``HUMAN``) and assistant (``BOT``) turns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import dialogue as dg
from tessera.operators import intents as it
from tessera.session import materialize, read_table, run_dir
from tessera.sources.files import write_dataset

# Contraction expansions applied to chat lines (whole tokens, case-insensitive).
CONTRACTIONS = {
    "i'm": "i am", "don't": "do not", "you're": "you are", "can't": "cannot", "it's": "it is",
    "that's": "that is", "won't": "will not", "didn't": "did not", "i've": "i have", "we're": "we are",
    "they're": "they are", "isn't": "is not", "i'll": "i will", "what's": "what is", "let's": "let us",
    "couldn't": "could not", "he's": "he is", "she's": "she is",
}


def chat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines").filter(F.col("file") == "chat").select("line_no", "text")


def clean_chat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chat line cleaned to lower-case ASCII words."""
    return chat_lines(spark, data_dir).select("line_no", dg.clean_line(F.col("text"), CONTRACTIONS).alias("text"))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat lines with contracted tokens expanded."""
    return chat_lines(spark, data_dir).select("line_no", dg.expand_contractions(F.col("text"), CONTRACTIONS).alias("text"))


def tokenize_chat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every chat line, in order."""
    return dg.tokenize(chat_lines(spark, data_dir), "line_no", "text")


def _pairs(spark, data_dir):
    pairs, stats = dg.alternating_pairs(clean_chat_lines(spark, data_dir))
    return pairs, stats


def alternating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question-answer pairs of the cleaned chat lines within the length limits.

    The share that the limits drop is reported in a one-row table ``chat-pairs-report`` in the checkpoint folder.
    """
    pairs, stats = _pairs(spark, data_dir)
    materialize(stats, spark, "chat-pairs-report")
    return pairs.select("q_line_no", "a_line_no", "question", "answer")


def prepared(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Pairs with their split, tokens, vocabularies and id sequences, each written once."""
    pairs, stats = _pairs(spark, data_dir)
    pairs = materialize(dg.test_split(materialize(pairs, spark, "chat_pairs")), spark, "chat_pairs_split")
    toks = materialize(dg.side_tokens(pairs), spark, "chat_tokens")
    train_toks = toks.join(pairs.filter(F.col("split") == "train").select("q_line_no"), "q_line_no", "left_semi")
    vocab = materialize(dg.build_vocabulary(train_toks), spark, "chat_vocab")
    seqs = materialize(dg.encode(pairs, toks, vocab), spark, "chat_sequences")
    return {"pairs": pairs, "tokens": toks, "vocab": vocab, "sequences": seqs, "stats": stats}


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question and answer vocabularies of the training pairs."""
    return prepared(spark, data_dir)["vocab"]


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id sequences of every kept pair."""
    return prepared(spark, data_dir)["sequences"]


def decode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer id sequences turned back into text."""
    p = prepared(spark, data_dir)
    return dg.decode(p["sequences"], p["vocab"].filter(F.col("side") == "answer"))


def _assigned(spark, data_dir):
    return dg.assign_buckets(prepared(spark, data_dir)["sequences"])


def assign_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first length bucket of every encoded pair that fits one."""
    return _assigned(spark, data_dir).filter(F.col("bucket").isNotNull()).select("q_line_no", "split", "bucket")


def bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and cumulative share of each bucket among training pairs."""
    return dg.bucket_distribution(_assigned(spark, data_dir).filter(F.col("split") == "train"))


def pad_and_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded encoder and decoder inputs and the answer mask of every placed pair."""
    return dg.pad_and_mask(_assigned(spark, data_dir)).drop("split")


def sample_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 training batches of 64 pairs, transposed to one row per time step."""
    assigned = materialize(_assigned(spark, data_dir), spark, "chat_buckets")
    train = assigned.filter(F.col("split") == "train")
    padded = materialize(dg.pad_and_mask(train), spark, "chat_padded")
    return dg.sample_batches(padded, dg.bucket_distribution(train))


def chat_corpus_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation; writes pairs as text, vocabularies and id sequences by split.

    A one-row table ``report`` beside them holds the share of pairs that the length limits drop.
    """
    p = prepared(spark, data_dir)
    out = run_dir(spark, "chat_corpus")
    pairs = p["pairs"]
    write_dataset(pairs.withColumn("line", F.concat_ws("\t", "question", "answer")), os.path.join(out, "pairs"),
                  ["split"], text_column="line")
    write_dataset(p["vocab"], os.path.join(out, "vocabulary"), ["side"])
    write_dataset(p["sequences"], os.path.join(out, "sequences"), ["split"])
    p["stats"].write.parquet(os.path.join(out, "report"))
    return pairs.join(p["sequences"].drop("split"), "q_line_no").select(
        "q_line_no", "split", "question", "answer", "question_ids", "answer_ids")


def movie_dialogue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent utterance pairs of the movie conversations.

    Skipped records are counted by kind in a table ``movie-pairs-report`` in the checkpoint folder.
    """
    lines = read_table(spark, data_dir, "corpus_lines")
    pairs, skipped = dg.movie_pairs(lines.filter(F.col("file") == "movie_lines"),
                                    lines.filter(F.col("file") == "movie_conversations"))
    materialize(skipped, spark, "movie-pairs-report")
    return pairs


def _turns(spark, data_dir):
    return read_table(spark, data_dir, "chat_sessions")


def adjacent_turn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chat log turn with the next one of its session."""
    return dg.adjacent_pairs(_turns(spark, data_dir))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One transcript per session; also appended to a text output."""
    t = dg.transcripts(_turns(spark, data_dir))
    t = materialize(t, spark, "chat_transcripts")
    t.orderBy("session_id").select(F.regexp_replace("transcript", "\n$", "").alias("value")).write.mode("append").text(
        run_dir(spark, "transcripts_text"))
    return t


def intent_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intent catalogue, one row per pattern."""
    return it.catalogue(read_table(spark, data_dir, "intents"))


def _user_messages(spark, data_dir):
    t = dg.dedup_turns(_turns(spark, data_dir))
    return t.filter((F.col("role") == "HUMAN") & F.col("text").isNotNull())


def match_exact_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """User messages that equal a normalised intent pattern."""
    msgs = _turns(spark, data_dir).filter((F.col("role") == "HUMAN") & F.col("text").isNotNull())
    return it.match_exact(msgs, read_table(spark, data_dir, "intents"))


def match_rule_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last matching rule of every user message, or the default reply."""
    msgs = _turns(spark, data_dir).filter((F.col("role") == "HUMAN") & F.col("text").isNotNull())
    return it.match_rules(msgs, read_table(spark, data_dir, "intent_rules")).drop("matched")


def extract_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """User corrections paired with the question they correct."""
    return it.corrections(dg.dedup_turns(_turns(spark, data_dir))).drop("msg_id")


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reply for every user message by priority; replies and learned corrections are written as tables."""
    return _routed(spark, data_dir, reuse=False)


def reuse_earlier_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``route_messages``, but a reply that the log already holds for the same question comes before the intents."""
    return _routed(spark, data_dir, reuse=True)


def _routed(spark: SparkSession, data_dir: str, reuse: bool) -> DataFrame:
    turns = dg.dedup_turns(_turns(spark, data_dir))
    fixes = materialize(it.corrections(turns), spark, "learned_corrections")
    msgs = turns.filter((F.col("role") == "HUMAN") & F.col("text").isNotNull())
    replies = it.route(msgs, fixes, read_table(spark, data_dir, "intents"), read_table(spark, data_dir, "intent_rules"),
                       it.earlier_replies(turns, msgs) if reuse else None)
    return materialize(replies, spark, "routed_replies")


# Expected results as DuckDB SQL.
_CHAT = "(SELECT line_no, text FROM corpus_lines WHERE file = 'chat')"
_MAP = "MAP {" + ", ".join("'" + k.replace("'", "''") + "': '" + v + "'" for k, v in CONTRACTIONS.items()) + "}"


def _expand_sql(expr: str) -> str:
    return (f"array_to_string(list_transform(string_split({expr}, ' '), "
            f"lambda t: coalesce({_MAP}[lower(t)], t)), ' ')")


EXPAND_CONTRACTIONS_SQL = f"SELECT line_no, {_expand_sql('text')} AS text FROM {_CHAT}"

_CLEAN = ("regexp_replace(regexp_replace(regexp_replace(regexp_replace("
          + _expand_sql("regexp_replace(lower(text), '[^\\x00-\\x7F]', '', 'g')")
          + ", '(https?://|www\\.)\\S*', '', 'g'), '-\\S*', '', 'g'), '\\^\\S*', '', 'g'), '[^0-9a-z ]', '', 'g')")
CLEAN_CHAT_LINES_SQL = f"SELECT line_no, {_CLEAN} AS text FROM {_CHAT}"

TOKENIZE_CHAT_LINES_SQL = f"""
WITH t AS (SELECT line_no, regexp_extract_all(lower(regexp_replace(text, '</?u>|\\[|\\]', '', 'g')),
                                              '[!?">''-<]|[^\\s!?">''-<]+') AS toks FROM {_CHAT})
SELECT line_no, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos,
       CASE WHEN regexp_full_match(unnest(toks), '[0-9]') THEN '#' ELSE unnest(toks) END AS token FROM t
"""

ALTERNATING_PAIRS_SQL = f"""
WITH c AS (SELECT line_no, {_CLEAN} AS text, row_number() OVER (ORDER BY line_no) - 1 AS pos FROM {_CHAT}),
p AS (SELECT q.line_no AS q_line_no, a.line_no AS a_line_no, q.text AS question, a.text AS answer, q.pos // 2 AS pair
      FROM c q JOIN c a ON a.pos = q.pos + 1 WHERE q.pos % 2 = 0),
k AS (SELECT * FROM p WHERE len(string_split(question, ' ')) BETWEEN 0 AND 20
                        AND len(string_split(answer, ' ')) BETWEEN 3 AND 20)
SELECT q_line_no, a_line_no, question, answer FROM k
QUALIFY row_number() OVER (PARTITION BY question, answer ORDER BY pair) = 1
"""

MOVIE_DIALOGUE_PAIRS_SQL = """
WITH l AS (SELECT line_no, string_split(text, ' +++$+++ ') AS f FROM corpus_lines WHERE file = 'movie_lines'),
u AS (SELECT f[1] AS lid, arg_min(f[5], line_no) AS t FROM l WHERE len(f) = 5 GROUP BY 1),
c AS (SELECT line_no, string_split(text, ' +++$+++ ') AS f FROM corpus_lines WHERE file = 'movie_conversations'),
ids AS (SELECT line_no AS conv_line_no, regexp_extract_all(f[4], '''([^'']*)''', 1) AS ids FROM c WHERE len(f) = 4),
adj AS (SELECT conv_line_no, i - 1 AS pos, ids[i] AS q, ids[i + 1] AS a
        FROM ids, range(1, len(ids)) r(i))
SELECT conv_line_no, pos::INTEGER AS pos, q AS question_id, a AS answer_id, uq.t AS question, ua.t AS answer
FROM adj JOIN u uq ON uq.lid = q JOIN u ua ON ua.lid = a
"""

_DEDUP = "(SELECT * FROM chat_sessions QUALIFY row_number() OVER (PARTITION BY session_id, turn ORDER BY msg_id) = 1)"

ADJACENT_TURN_PAIRS_SQL = f"""
SELECT * FROM (SELECT session_id, turn, role, text, lead(role) OVER w AS next_role, lead(text) OVER w AS next_text,
                      lead(turn) OVER w AS nt FROM {_DEDUP} WINDOW w AS (PARTITION BY session_id ORDER BY turn))
WHERE nt IS NOT NULL
""".replace("SELECT * FROM (SELECT session_id", "SELECT session_id, turn, role, text, next_role, next_text FROM (SELECT session_id")

CHAT_TRANSCRIPTS_SQL = f"""
SELECT session_id, count(*)::INTEGER AS n_messages,
       string_agg(role || ' ++++ ' || replace(coalesce(text, ''), chr(10), ' '), chr(10) ORDER BY turn)
       || chr(10) || repeat('=', 45) || chr(10) AS transcript
FROM {_DEDUP} GROUP BY session_id
"""

INTENT_CATALOGUE_SQL = """
SELECT intent_pos, tag, (generate_subscripts(p, 1) - 1)::INTEGER AS pattern_pos, unnest(p) AS pattern, responses
FROM (SELECT *, CAST(patterns AS VARCHAR[]) AS p FROM intents)
"""

_NORM = ("regexp_replace(trim(regexp_replace(translate(translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
         "'abcdefghijklmnopqrstuvwxyz'), '!\"#$%&''()*+,-./:;<=>?@[\\]^_`{{|}}~', ''), '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g')")

MATCH_EXACT_INTENTS_SQL = f"""
WITH p AS (SELECT intent_pos, tag, responses, {_NORM.format(x='unnest(CAST(patterns AS VARCHAR[]))')} AS n FROM intents),
m AS (SELECT msg_id, {_NORM.format(x='text')} AS n FROM chat_sessions WHERE role = 'HUMAN' AND text IS NOT NULL),
h AS (SELECT msg_id, arg_min(struct_pack(intent_pos := intent_pos, tag := tag, responses := responses), intent_pos) AS b
      FROM m JOIN p USING (n) GROUP BY msg_id)
SELECT msg_id, b.intent_pos AS intent_pos, b.tag AS tag,
       CAST(b.responses AS VARCHAR[])[1 + floor(('0x' || substr(md5('0:' || msg_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0
                                             * len(CAST(b.responses AS VARCHAR[])))::BIGINT] AS response
FROM h
"""

EXTRACT_CORRECTIONS_SQL = f"""
WITH h AS (SELECT *, lag(text) OVER w AS q, lag(turn) OVER w AS qt FROM {_DEDUP} WHERE role = 'HUMAN'
           WINDOW w AS (PARTITION BY session_id ORDER BY turn))
SELECT session_id, turn, sent_at, q AS question,
       regexp_replace(substr(text, length('That’s wrong. You should have said') + 1), '^\\s+|\\s+$', '', 'g') AS answer
FROM h WHERE starts_with(text, 'That’s wrong. You should have said') AND qt IS NOT NULL
"""

_TOK = ("list_transform(regexp_extract_all(lower(regexp_replace({x}, '</?u>|\\[|\\]', '', 'g')), "
        "'[!?\">''-<]|[^\\s!?\">''-<]+'), lambda x: CASE WHEN regexp_full_match(x, '[0-9]') THEN '#' ELSE x END)")
_PREP = f"""WITH pairs AS ({ALTERNATING_PAIRS_SQL}),
n AS (SELECT count(*) AS n FROM pairs),
sp AS (SELECT p.*, CASE WHEN row_number() OVER (ORDER BY ('0x' || substr(md5('0:' || q_line_no::VARCHAR), 1, 8))::BIGINT, q_line_no)
                            <= least(2500, n.n // 2) THEN 'test' ELSE 'train' END AS split FROM pairs p, n),
tk AS (SELECT q_line_no, split, 'question' AS side, q_line_no AS line_no, {_TOK.format(x='question')} AS toks FROM sp
       UNION ALL SELECT q_line_no, split, 'answer', a_line_no, {_TOK.format(x='answer')} FROM sp),
t AS (SELECT q_line_no, split, side, line_no, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS token FROM tk),
cnt AS (SELECT side, token, count(*) AS freq, min(line_no * 100000 + pos) AS first FROM t WHERE split = 'train'
        GROUP BY 1, 2 HAVING count(*) >= 2),
vocab AS (SELECT side, token, (row_number() OVER (PARTITION BY side ORDER BY freq DESC, first) + 3)::INTEGER AS token_id, freq
          FROM cnt
          UNION ALL SELECT s.side, r.token, r.token_id, NULL FROM (VALUES ('question'), ('answer')) s(side),
                    (VALUES ('<pad>', 0), ('<unk>', 1), ('<s>', 2), ('</s>', 3)) r(token, token_id)),
ids AS (SELECT t.q_line_no, t.side, list(coalesce(v.token_id, 1) ORDER BY t.pos) AS ids
        FROM t LEFT JOIN vocab v ON v.side = t.side AND v.token = t.token GROUP BY 1, 2),
seqs AS (SELECT sp.q_line_no, sp.split, coalesce(q.ids, []::INTEGER[]) AS question_ids,
                list_concat([2], coalesce(a.ids, []::INTEGER[]), [3]) AS answer_ids
         FROM sp LEFT JOIN ids q ON q.q_line_no = sp.q_line_no AND q.side = 'question'
                 LEFT JOIN ids a ON a.q_line_no = sp.q_line_no AND a.side = 'answer')"""

BUILD_VOCABULARY_SQL = _PREP + " SELECT side, token, token_id, freq FROM vocab"
ENCODE_SEQUENCES_SQL = _PREP + " SELECT q_line_no, split, question_ids, answer_ids FROM seqs"
ASSIGN_BUCKETS_SQL = _PREP + """, b AS (SELECT q_line_no, split, CASE
    WHEN len(question_ids) <= 19 AND len(answer_ids) <= 19 THEN 0 WHEN len(question_ids) <= 28 AND len(answer_ids) <= 28 THEN 1
    WHEN len(question_ids) <= 33 AND len(answer_ids) <= 33 THEN 2 WHEN len(question_ids) <= 40 AND len(answer_ids) <= 43 THEN 3
    WHEN len(question_ids) <= 50 AND len(answer_ids) <= 53 THEN 4 WHEN len(question_ids) <= 60 AND len(answer_ids) <= 63 THEN 5
    WHEN len(question_ids) <= 32 AND len(answer_ids) <= 285 THEN 6 END AS bucket FROM seqs)
SELECT q_line_no, split, bucket::INTEGER AS bucket FROM b WHERE bucket IS NOT NULL"""

_BUCKETED = ASSIGN_BUCKETS_SQL.rsplit("SELECT q_line_no, split, bucket::INTEGER", 1)[0]

BUCKET_DISTRIBUTION_SQL = _BUCKETED + """,
c AS (SELECT r.bucket, count(b.q_line_no) AS n FROM range(0, 7) r(bucket)
      LEFT JOIN b ON b.bucket = r.bucket AND b.split = 'train' GROUP BY 1)
SELECT bucket::INTEGER AS bucket, n,
       CASE WHEN sum(n) OVER () = 0 THEN NULL ELSE sum(n) OVER (ORDER BY bucket) / sum(n) OVER () END AS cum_share
FROM c
"""

PAD_AND_MASK_SQL = _BUCKETED + """,
sz AS (SELECT * FROM (VALUES (0, 19, 19), (1, 28, 28), (2, 33, 33), (3, 40, 43), (4, 50, 53), (5, 60, 63), (6, 32, 285)) s(bucket, qs, asz)),
p AS (SELECT b.q_line_no, b.bucket, list_reverse(list_concat(s.question_ids, list_transform(range(sz.qs - len(s.question_ids)), lambda x: 0))) AS encoder_in,
             list_concat(s.answer_ids, list_transform(range(sz.asz - len(s.answer_ids)), lambda x: 0)) AS decoder_in, sz.asz
      FROM b JOIN seqs s USING (q_line_no) JOIN sz ON sz.bucket = b.bucket WHERE b.bucket IS NOT NULL)
SELECT q_line_no, bucket::INTEGER AS bucket, encoder_in, decoder_in,
       list_transform(range(asz), lambda i: CASE WHEN i = asz - 1 OR decoder_in[i + 2] = 0 THEN 0 ELSE 1 END) AS mask
FROM p
"""

DECODE_SEQUENCES_SQL = _PREP + """,
cut AS (SELECT q_line_no, CASE WHEN answer_ids[1] = 2 THEN answer_ids[2:] ELSE answer_ids END AS body FROM seqs),
cut2 AS (SELECT q_line_no, CASE WHEN list_position(body, 3) > 0 THEN body[:list_position(body, 3) - 1] ELSE body END AS ids FROM cut),
ex AS (SELECT q_line_no, generate_subscripts(ids, 1) AS pos, unnest(ids) AS id FROM cut2)
SELECT c.q_line_no, coalesce(string_agg(v.token, ' ' ORDER BY ex.pos), '') AS text
FROM cut2 c LEFT JOIN ex ON ex.q_line_no = c.q_line_no
LEFT JOIN vocab v ON v.side = 'answer' AND v.token_id = ex.id GROUP BY c.q_line_no
"""

CHAT_CORPUS_PREPARE_SQL = _PREP + """
SELECT sp.q_line_no, sp.split, sp.question, sp.answer, seqs.question_ids, seqs.answer_ids FROM sp JOIN seqs USING (q_line_no)
"""

_RULES = r"""rx AS (SELECT rule_pos, tag, response,
             CASE WHEN w IS NULL THEN template
                  ELSE replace(template, '{w}', regexp_replace(w, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g')) END AS expr
      FROM (SELECT *, unnest(CASE WHEN len(CAST(words AS VARCHAR[])) = 0 THEN [NULL] ELSE CAST(words AS VARCHAR[]) END) AS w
            FROM intent_rules))"""

MATCH_RULE_INTENTS_SQL = "WITH " + _RULES + """,
m AS (SELECT msg_id, text FROM chat_sessions WHERE role = 'HUMAN' AND text IS NOT NULL),
h AS (SELECT msg_id, max(struct_pack(rule_pos := rule_pos, tag := tag, response := response)) AS b
      FROM m JOIN rx ON regexp_matches(m.text, rx.expr) GROUP BY msg_id)
SELECT m.msg_id, coalesce(h.b.tag, 'default') AS tag, coalesce(h.b.response, 'Please rephrase') AS response
FROM m LEFT JOIN h USING (msg_id)
"""

ROUTE_MESSAGES_SQL = f"""
WITH fx AS ({EXTRACT_CORRECTIONS_SQL}),
fxid AS (SELECT d.msg_id, fx.* FROM fx JOIN {_DEDUP} d USING (session_id, turn)),
m AS (SELECT * FROM {_DEDUP} WHERE role = 'HUMAN' AND text IS NOT NULL),
le AS (SELECT m.msg_id, arg_max(f.answer, (f.sent_at, f.session_id)) AS learned
       FROM m JOIN fx f ON f.question = m.text AND f.sent_at < m.sent_at GROUP BY 1),
ex AS ({MATCH_EXACT_INTENTS_SQL}),
ru AS ({MATCH_RULE_INTENTS_SQL})
SELECT m.msg_id,
       CASE WHEN fxid.msg_id IS NOT NULL THEN 'correction' WHEN le.learned IS NOT NULL THEN 'learned'
            WHEN ex.response IS NOT NULL THEN 'intent' WHEN ru.tag <> 'default' THEN 'rule' ELSE 'default' END AS source,
       CASE WHEN fxid.msg_id IS NOT NULL THEN 'Ok.ask me again' WHEN le.learned IS NOT NULL THEN le.learned
            WHEN ex.response IS NOT NULL THEN ex.response WHEN ru.tag <> 'default' THEN ru.response ELSE 'Please rephrase' END AS reply
FROM m LEFT JOIN fxid USING (msg_id) LEFT JOIN le USING (msg_id) LEFT JOIN ex USING (msg_id) LEFT JOIN ru USING (msg_id)
"""

REUSE_EARLIER_REPLIES_SQL = f"""
WITH d AS (SELECT * FROM {_DEDUP}), m AS (SELECT * FROM d WHERE role = 'HUMAN' AND text IS NOT NULL),
r AS (SELECT m.msg_id AS asked, m.text, b.sent_at, b.session_id, b.turn, b.text AS reply
      FROM m JOIN d b ON b.session_id = m.session_id AND b.turn = m.turn + 1 AND b.role = 'BOT' AND b.text IS NOT NULL),
h AS (SELECT m.msg_id, arg_min(r.reply, (r.sent_at, r.session_id, r.turn)) AS reply
      FROM m JOIN r ON r.text = m.text AND r.sent_at < m.sent_at AND r.asked <> m.msg_id GROUP BY 1),
o AS ({ROUTE_MESSAGES_SQL})
SELECT o.msg_id, CASE WHEN o.source NOT IN ('correction', 'learned') AND h.reply IS NOT NULL THEN 'history' ELSE o.source END AS source,
       CASE WHEN o.source NOT IN ('correction', 'learned') AND h.reply IS NOT NULL THEN h.reply ELSE o.reply END AS reply
FROM o LEFT JOIN h USING (msg_id)
"""

_DRAW = "('0x' || substr(md5({x}), 1, 8))::BIGINT / 4294967296.0"
SAMPLE_BATCHES_SQL = _BUCKETED + """,
sz AS (SELECT * FROM (VALUES (0, 19, 19), (1, 28, 28), (2, 33, 33), (3, 40, 43), (4, 50, 53), (5, 60, 63), (6, 32, 285)) s(bucket, qs, asz)),
pd AS (SELECT b.q_line_no, b.bucket, sz.qs, sz.asz,
              list_reverse(list_concat(s.question_ids, list_transform(range(sz.qs - len(s.question_ids)), lambda x: 0))) AS encoder_in,
              list_concat(s.answer_ids, list_transform(range(sz.asz - len(s.answer_ids)), lambda x: 0)) AS decoder_in
       FROM b JOIN seqs s USING (q_line_no) JOIN sz ON sz.bucket = b.bucket WHERE b.bucket IS NOT NULL AND b.split = 'train'),
pm AS (SELECT *, list_transform(range(asz), lambda i: CASE WHEN i = asz - 1 OR decoder_in[i + 2] = 0 THEN 0 ELSE 1 END) AS mask,
              row_number() OVER (PARTITION BY bucket ORDER BY q_line_no) - 1 AS row, count(*) OVER (PARTITION BY bucket) AS m FROM pd),
c AS (SELECT bucket, count(*) AS n FROM pd GROUP BY 1),
dist AS (SELECT bucket, sum(n) OVER (ORDER BY bucket) / sum(n) OVER () AS cum_share FROM c),
bt AS (SELECT b AS batch, """ + _DRAW.format(x="'0:b' || b::VARCHAR") + """ AS d FROM range(0, 100) t(b)),
pick AS (SELECT batch, min(dist.bucket) AS bucket FROM bt JOIN dist ON dist.cum_share > bt.d GROUP BY batch),
sl AS (SELECT pick.batch, pick.bucket, j AS slot,
              floor(""" + _DRAW.format(x="'0:' || pick.batch::VARCHAR || ':' || j::VARCHAR") + """ * mm.m)::BIGINT AS row
       FROM pick, range(0, 64) s(j), (SELECT DISTINCT bucket, m FROM pm) mm WHERE mm.bucket = pick.bucket),
f AS (SELECT sl.batch, sl.bucket, sl.slot, pm.encoder_in, pm.decoder_in, pm.mask, pm.qs, pm.asz
      FROM sl JOIN pm ON pm.bucket = sl.bucket AND pm.row = sl.row),
st AS (SELECT *, unnest(range(greatest(qs, asz))) AS step FROM f)
SELECT batch::INTEGER AS batch, bucket::INTEGER AS bucket, step::INTEGER AS step,
       CASE WHEN step < any_value(qs) THEN list(encoder_in[step + 1] ORDER BY slot) END AS encoder,
       CASE WHEN step < any_value(asz) THEN list(decoder_in[step + 1] ORDER BY slot) END AS decoder,
       CASE WHEN step < any_value(asz) THEN list(mask[step + 1] ORDER BY slot) END AS mask
FROM st GROUP BY batch, bucket, step
"""
