"""Intent matching and reply routing for chat messages.

The intent catalogue and the rule set are small tables that people write; they are sent
(after a size check) to the message table, which is never gathered.
"""

from __future__ import annotations

import re
import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import md5_draw
from tessera.operators.common import broadcast_if_small
from tessera.session import materialize

CORRECTION_PREFIX = "That’s wrong. You should have said"
DEFAULT_TAG, DEFAULT_REPLY = "default", "Please rephrase"
CORRECTION_REPLY = "Ok.ask me again"
MOST_EXPRESSIONS = 200_000  # rule expressions that one automaton may hold; each task builds its own

# Parts of an expression: any text of a line, a word boundary, an escaped or plain character.
_PARTS = re.compile(r"\.\*|\\b|\\[^\w\s]|.", re.DOTALL)
_SPECIAL = set(r"\^$.|?*+()[]{}")
_WITHIN_LINE = "[^\n\r\u0085\u2028\u2029]*"


def catalogue(intents: DataFrame) -> DataFrame:
    """``(intent_pos, tag, pattern_pos, pattern, responses)``: one row per pattern of each intent."""
    return intents.select(
        "intent_pos", "tag", F.posexplode(F.from_json("patterns", "array<string>")).alias("pattern_pos", "pattern"),
        "responses").withColumn("pattern_pos", F.col("pattern_pos").cast("int"))


def normalize(text):
    """Lower-case ASCII letters, delete ASCII punctuation, trim, collapse inner white space."""
    t = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    t = F.translate(t, string.punctuation, "")
    t = F.regexp_replace(t, r"^\s+|\s+$", "")
    return F.regexp_replace(t, r"\s+", " ")


def match_exact(messages: DataFrame, intents: DataFrame, seed: int = 0) -> DataFrame:
    """``(msg_id, intent_pos, tag, response)`` for messages equal to a normalised pattern; first intent wins.

    The response is element floor(d n) of the intent's n responses, d the md5
    draw of ``seed:msg_id``.
    """
    pats = catalogue(intents).select("intent_pos", "tag", "responses", normalize(F.col("pattern")).alias("_n"))
    pats = broadcast_if_small(pats)
    m = messages.select("msg_id", normalize(F.col("text")).alias("_n"))
    hits = m.join(pats, "_n").groupBy("msg_id").agg(F.min(F.struct("intent_pos", "tag", "responses")).alias("b"))
    resp = F.from_json(F.col("b.responses"), "array<string>")
    idx = F.floor(md5_draw(F.concat(F.lit(f"{seed}:"), F.col("msg_id").cast("string"))) * F.size(resp)).cast("int")
    return hits.select("msg_id", F.col("b.intent_pos").alias("intent_pos"), F.col("b.tag").alias("tag"),
                       F.get(resp, idx).alias("response"))


def rule_expressions(rules: DataFrame) -> DataFrame:
    """``(rule_pos, tag, response, expr)``: the template, or one expression per word with ``{w}`` replaced literally."""
    words = F.from_json("words", "array<string>")
    with_words = rules.select("rule_pos", "tag", "response", "template", F.explode_outer(words).alias("w"))
    quoted = F.regexp_replace(F.col("w"), r"([\\\^\$\.\|\?\*\+\(\)\[\]\{\}])", r"\\$1")
    expr = F.when(F.col("w").isNull(), F.col("template")).otherwise(F.replace(F.col("template"), F.lit("{w}"), quoted))
    return with_words.select("rule_pos", "tag", "response", expr.alias("expr"))


def _needed_text(expr: str) -> str:
    """The longest text that whatever matches ``expr`` must hold; empty if the expression has other parts than text, ``.*`` and ``\\b``."""
    found = [""]
    for part in _PARTS.findall(expr):
        if part in (".*", r"\b"):
            found.append("")
        elif part in _SPECIAL:
            return ""
        else:
            found[-1] += part[-1]
    return max(found, key=len)


def _rule_finder(rules: list[tuple]):
    """Finds the rule with the largest position for each message; ``rules`` holds ``(rule_pos, tag, response, expr)``."""
    def run(batches):
        ordered = sorted(rules, reverse=True)
        patterns = [re.compile("".join(_WITHIN_LINE if part == ".*" else part for part in _PARTS.findall(r[3]))) for r in ordered]
        by_text: dict[str, list[int]] = {}
        for i, rule in enumerate(ordered):
            by_text.setdefault(_needed_text(rule[3]), []).append(i)
        always = by_text.pop("", [])
        automaton = ahocorasick.Automaton()
        for text, places in by_text.items():
            automaton.add_word(text, places)
        automaton.make_automaton()

        def first(text):
            held = {i for _, places in automaton.iter(text) for i in places} if by_text else set()
            return next((i for i in sorted(held.union(always)) if patterns[i].search(text)), None)

        for batch in batches:
            found = [None if text is None else first(text) for text in batch.column(1).to_pylist()]
            tags, responses = ([default if i is None else ordered[i][at] for i in found] for at, default in ((1, DEFAULT_TAG), (2, DEFAULT_REPLY)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tags, pa.string()), pa.array(responses, pa.string()), pa.array([i is not None for i in found], pa.bool_())],
                ["msg_id", "tag", "response", "matched"])
    return run


def match_rules(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(msg_id, tag, response, matched)``: the matching rule with the largest position, else the default reply.

    Every task builds one automaton over a text that each rule expression needs, and reads each message once with
    it.  Only expressions whose text occurs are tried, so the work hardly grows with the number of rules.
    Messages stay where they are.  Null texts get the default reply.
    """
    found = [tuple(r) for r in rule_expressions(rules).limit(MOST_EXPRESSIONS + 1).collect()]
    if len(found) > MOST_EXPRESSIONS:
        raise ValueError(f"more than {MOST_EXPRESSIONS} rule expressions: match them in several calls")
    m = messages.select("msg_id", F.col("text").cast("string").alias("text"))
    return m.mapInArrow(_rule_finder(found), f"msg_id {dict(m.dtypes)['msg_id']}, tag string, response string, matched boolean")


def corrections(turns: DataFrame, prefix: str = CORRECTION_PREFIX) -> DataFrame:
    """``(session_id, turn, sent_at, question, answer, msg_id)`` for user messages that correct the previous answer.

    ``turns`` holds one message per (session_id, turn).  The question is the
    previous user message of the same session.
    """
    human = turns.filter(F.col("role") == "HUMAN")
    w = Window.partitionBy("session_id").orderBy("turn")
    prev = human.select("*", F.lag("text").over(w).alias("_q"), F.lag("turn").over(w).alias("_qt"))
    hit = prev.filter(F.col("text").startswith(prefix) & F.col("_qt").isNotNull())
    answer = F.regexp_replace(F.substring(F.col("text"), len(prefix) + 1, 1 << 30), r"^\s+|\s+$", "")
    return hit.select("session_id", "turn", "sent_at", F.col("_q").alias("question"), answer.alias("answer"), "msg_id")


def learned_replies(messages: DataFrame, fixes: DataFrame, slice_by: str = "hour") -> DataFrame:
    """For each message, the answer of the latest correction of the same text sent strictly earlier.

    An as-of lookup keyed by text.  A very common text would make one huge
    window partition, so the timeline is cut into ``slice_by`` slices: inside a
    (text, slice) partition messages and corrections are interleaved in time
    order (messages first at the same instant, so only strictly earlier
    corrections count) and the last answer is carried forward; the answer
    carried into a slice comes from the last correction of earlier slices, a
    table with one row per text and slice.  Ties at one instant go to the
    larger session_id.  ``(msg_id, learned)``.
    """
    m = messages.select(F.col("text").alias("_k"), "sent_at", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("session_id"),
                        "msg_id", F.lit(None).cast("string").alias("answer"))
    c = fixes.select(F.col("question").alias("_k"), "sent_at", F.lit(1).alias("_kind"), "session_id",
                     F.lit(None).cast("long").alias("msg_id"), "answer")
    both = m.unionByName(c).withColumn("_slice", F.date_trunc(slice_by, "sent_at"))
    w = Window.partitionBy("_k", "_slice").orderBy("sent_at", "_kind", "session_id").rowsBetween(Window.unboundedPreceding, 0)
    local = both.withColumn("_local", F.last("answer", ignorenulls=True).over(w))
    last_in_slice = c.withColumn("_slice", F.date_trunc(slice_by, "sent_at")).groupBy("_k", "_slice").agg(
        F.max_by("answer", F.struct("sent_at", "session_id")).alias("_slice_last"))
    slices = both.select("_k", "_slice").distinct().join(last_in_slice, ["_k", "_slice"], "left")
    ws = Window.partitionBy("_k").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("_carried", F.last("_slice_last", ignorenulls=True).over(ws)).select("_k", "_slice", "_carried")
    return local.filter(F.col("_kind") == 0).join(carried, ["_k", "_slice"], "left").select(
        "msg_id", F.coalesce("_local", "_carried").alias("learned"))


def earlier_replies(turns: DataFrame, messages: DataFrame) -> DataFrame:
    """``(msg_id, history)``: for each message, the first reply that the log holds for the same text, if sent strictly earlier.

    A reply is the assistant's next turn after the question.  The first one of all decides: if it isn't
    earlier than a message, none is.  So each text needs one minimum, however often it was asked.
    Of replies at one instant that with the smaller session_id, then turn, counts.
    """
    answers = turns.filter((F.col("role") == "BOT") & F.col("text").isNotNull()).select(
        "session_id", (F.col("turn") - 1).alias("turn"), F.col("sent_at").alias("replied_at"), F.col("text").alias("reply"))
    first = messages.select("session_id", "turn", "text", "sent_at").join(answers, ["session_id", "turn"]).filter(
        "replied_at >= sent_at").groupBy("text").agg(F.min(F.struct("replied_at", "session_id", "turn", "reply")).alias("first"))
    first = broadcast_if_small(materialize(first, turns.sparkSession, "first_replies"), 100_000)
    return messages.select("msg_id", "text", "sent_at").join(first, "text").filter(F.col("first.replied_at") < F.col("sent_at")).select(
        "msg_id", F.col("first.reply").alias("history"))


def route(messages: DataFrame, fixes: DataFrame, intents: DataFrame, rules: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """``(msg_id, source, reply)`` by priority: correction, learned, history (if given, see ``earlier_replies``), intent, rule, default."""
    is_fix = fixes.select("msg_id", F.lit(True).alias("_fix"))
    learned = learned_replies(messages, fixes)
    exact = match_exact(messages, intents).select("msg_id", F.col("response").alias("_intent"))
    rule = match_rules(messages, rules).filter("matched").select("msg_id", F.col("response").alias("_rule"))
    j = messages.select("msg_id").join(is_fix, "msg_id", "left").join(learned, "msg_id", "left").join(
        exact, "msg_id", "left").join(rule, "msg_id", "left")
    j = j.join(history, "msg_id", "left") if history is not None else j.withColumn("history", F.lit(None).cast("string"))
    source = (F.when(F.col("_fix"), "correction").when(F.col("learned").isNotNull(), "learned")
              .when(F.col("history").isNotNull(), "history").when(F.col("_intent").isNotNull(), "intent").when(F.col("_rule").isNotNull(), "rule").otherwise("default"))
    reply = (F.when(F.col("_fix"), CORRECTION_REPLY).when(F.col("learned").isNotNull(), F.col("learned"))
             .when(F.col("history").isNotNull(), F.col("history")).when(F.col("_intent").isNotNull(), F.col("_intent")).when(F.col("_rule").isNotNull(), F.col("_rule"))
             .otherwise(DEFAULT_REPLY))
    return j.select("msg_id", source.alias("source"), reply.alias("reply"))
