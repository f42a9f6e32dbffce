"""Dialogue corpus preparation: cleaning, tokenising, pairing, vocabularies, id sequences,
length buckets, padding and batch sampling, plus movie-script parsing.

Line order carries meaning in a dialogue corpus, so lines are numbered with
distributed positions; every later step is a projection, a join or a grouped
regroup ordered by explicit position columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import md5_draw
from tessera.operators.relational import global_positions

# Reserved ids at the start of every vocabulary.
RESERVED = ["<pad>", "<unk>", "<s>", "</s>"]
PAD, UNK, START, END = 0, 1, 2, 3
# Length buckets (question max, answer max), tried in order.
BUCKETS = [(19, 19), (28, 28), (33, 33), (40, 43), (50, 53), (60, 63), (32, 285)]
# One token: a single mark among ! ? " > and the code points ' (U+0027) to < (U+003C), or a run of other non-space characters.
TOKEN_PATTERN = r"(?U)[!?\">\x27-\x3c]|[^\s!?\">\x27-\x3c]+"


def expand_contractions(text, mapping: Mapping[str, str]):
    """Split on single spaces; replace a token whose lower-case form is a key by its lower-case expansion."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k.lower()), F.lit(v.lower()))])
    toks = F.split(text, " ", -1)
    return F.array_join(F.transform(toks, lambda t: F.coalesce(F.try_element_at(m, F.lower(t)), t)), " ")


def clean_line(text, mapping: Mapping[str, str]):
    """Lower-case ASCII words: drop non-ASCII, expand contractions, delete URLs and -x / ^x tokens, keep [0-9a-z ]."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"[^\x00-\x7F]", "")
    t = expand_contractions(t, mapping)
    t = F.regexp_replace(t, r"(https?://|www\.)\S*", "")
    t = F.regexp_replace(t, r"-\S*", "")
    t = F.regexp_replace(t, r"\^\S*", "")
    return F.regexp_replace(t, r"[^0-9a-z ]", "")


def tokens(text):
    """Tokens of a line: markup deleted, lower-cased, marks kept as tokens, digits masked as ``#``."""
    t = F.lower(F.regexp_replace(text, r"</?u>|\[|\]", ""))
    return F.transform(F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0), lambda x: F.when(x.rlike("^[0-9]$"), "#").otherwise(x))


def tokenize(df: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, pos, token)`` rows."""
    return df.select(key, F.posexplode(tokens(F.col(text))).alias("pos", "token")).withColumn("pos", F.col("pos").cast("int"))


def piece_count(text):
    """Pieces when splitting on single spaces, empty pieces included (an empty text has 1)."""
    return F.size(F.split(text, " ", -1))


def alternating_pairs(lines: DataFrame, key: str = "line_no", text: str = "text",
                      q_len=(0, 20), a_len=(3, 20)) -> tuple[DataFrame, DataFrame]:
    """Lines at positions 2i and 2i+1 form pair i; keep pairs in the length ranges, first copy of each text pair.

    Returns ``(pairs, stats)``: pairs ``(q_line_no, a_line_no, question, answer, pair)``
    and one stats row ``(n_pairs, n_length_dropped, share_dropped)``.
    """
    numbered = global_positions(lines.select(key, text), [key], "_pos")
    grouped = numbered.groupBy((F.col("_pos") / 2).cast("long").alias("pair")).agg(
        F.min(F.when(F.col("_pos") % 2 == 0, F.struct(F.col(key).alias("k"), F.col(text).alias("t")))).alias("q"),
        F.min(F.when(F.col("_pos") % 2 == 1, F.struct(F.col(key).alias("k"), F.col(text).alias("t")))).alias("a"))
    full = grouped.filter(F.col("a").isNotNull()).select(
        "pair", F.col("q.k").alias("q_line_no"), F.col("a.k").alias("a_line_no"),
        F.col("q.t").alias("question"), F.col("a.t").alias("answer"))
    ql, al = piece_count(F.col("question")), piece_count(F.col("answer"))
    fits = ql.between(*q_len) & al.between(*a_len)
    tagged = full.withColumn("_fits", fits)
    stats = tagged.agg(F.count("*").alias("n_pairs"), F.count_if(~F.col("_fits")).alias("n_length_dropped")).select(
        "n_pairs", "n_length_dropped", F.try_divide(F.col("n_length_dropped"), F.col("n_pairs")).alias("share_dropped"))
    kept = tagged.filter("_fits").drop("_fits")
    # the first copy of each (question, answer); a grouped minimum combines map-side, so a text pair
    # repeated in a large share of the corpus never lands whole in one task
    first = kept.groupBy("question", "answer").agg(F.min(F.struct("pair", "q_line_no", "a_line_no")).alias("f"))
    return first.select("f.pair", "f.q_line_no", "f.a_line_no", "question", "answer"), stats


def test_split(pairs: DataFrame, key: str = "q_line_no", max_test: int = 2500, seed: int = 0) -> DataFrame:
    """Adds ``split``: the min(max_test, n/2) pairs with the smallest md5 draw of ``seed:key`` are test."""
    n = pairs.count()
    n_test = min(max_test, n // 2)
    drawn = pairs.withColumn("_d", md5_draw(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))))
    ranked = global_positions(drawn, ["_d", key], "_rank")
    return ranked.withColumn("split", F.when(F.col("_rank") < n_test, "test").otherwise("train")).drop("_d", "_rank")


def side_tokens(pairs: DataFrame) -> DataFrame:
    """``(q_line_no, side, line_no, pos, token)`` for the question and the answer of every pair."""
    q = pairs.select("q_line_no", F.lit("question").alias("side"), F.col("q_line_no").alias("line_no"),
                     F.posexplode(tokens(F.col("question"))).alias("pos", "token"))
    a = pairs.select("q_line_no", F.lit("answer").alias("side"), F.col("a_line_no").alias("line_no"),
                     F.posexplode(tokens(F.col("answer"))).alias("pos", "token"))
    return q.unionByName(a).withColumn("pos", F.col("pos").cast("int"))


def build_vocabulary(toks: DataFrame, min_count: int = 2) -> DataFrame:
    """Per side: reserved ids 0-3, then tokens seen ``min_count`` times by count, ties by first occurrence.

    ``(side, token, token_id, freq)``; ids are numbered with distributed positions.
    """
    spark = toks.sparkSession
    counts = toks.groupBy("side", "token").agg(
        F.count("*").alias("freq"), F.min(F.struct("line_no", "pos")).alias("first"))
    kept = counts.filter(F.col("freq") >= min_count).select(
        "side", "token", "freq", (-F.col("freq")).alias("_neg"), F.col("first.line_no").alias("_l"), F.col("first.pos").alias("_p"))
    numbered = global_positions(kept, ["side", "_neg", "_l", "_p"], "_g")
    start = numbered.groupBy("side").agg(F.min("_g").alias("_s"))
    ids = numbered.join(F.broadcast(start), "side").select(
        "side", "token", (F.col("_g") - F.col("_s") + len(RESERVED)).cast("int").alias("token_id"), "freq")
    reserved = spark.createDataFrame(
        [(s, t, i, None) for s in ("question", "answer") for i, t in enumerate(RESERVED)],
        "side string, token string, token_id int, freq bigint")
    return reserved.unionByName(ids)


def encode(pairs: DataFrame, toks: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(q_line_no, split, question_ids, answer_ids)``: unknown tokens are 1, answers wrapped in 2 and 3."""
    ided = toks.join(vocab.select("side", "token", "token_id"), ["side", "token"], "left").withColumn(
        "token_id", F.coalesce("token_id", F.lit(UNK)))
    seqs = ided.groupBy("q_line_no", "side").agg(F.sort_array(F.collect_list(F.struct("pos", "token_id"))).alias("s"))
    seqs = seqs.select("q_line_no", "side", F.transform("s", lambda x: x["token_id"]).alias("ids"))
    wide = seqs.groupBy("q_line_no").agg(
        F.max(F.when(F.col("side") == "question", F.col("ids"))).alias("q"),
        F.max(F.when(F.col("side") == "answer", F.col("ids"))).alias("a"))
    empty = F.array().cast("array<int>")
    return pairs.select("q_line_no", "split").join(wide, "q_line_no", "left").select(
        "q_line_no", "split", F.coalesce("q", empty).alias("question_ids"),
        F.concat(F.array(F.lit(START)), F.coalesce("a", empty), F.array(F.lit(END))).alias("answer_ids"))


def decode(seqs: DataFrame, vocab: DataFrame, key: str = "q_line_no", ids: str = "answer_ids") -> DataFrame:
    """Id sequences back to text: drop a leading start id, cut at the first end id, map ids to tokens."""
    body = F.when(F.get(F.col(ids), 0) == START, F.slice(F.col(ids), 2, 1 << 30)).otherwise(F.col(ids))
    cut = F.when(F.array_position(body, END) > 0, F.slice(body, 1, F.array_position(body, END) - 1)).otherwise(body)
    exploded = seqs.select(key, F.posexplode(cut).alias("pos", "token_id"))
    named = exploded.join(vocab.select("token_id", "token"), "token_id", "left")
    text = named.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("s")).select(
        key, F.array_join(F.transform("s", lambda x: x["token"]), " ").alias("text"))
    return seqs.select(key).join(text, key, "left").select(key, F.coalesce("text", F.lit("")).alias("text"))


def assign_buckets(seqs: DataFrame, buckets: Sequence[tuple[int, int]] = BUCKETS) -> DataFrame:
    """First bucket fitting both lengths, null when none fits."""
    qn, an = F.size("question_ids"), F.size("answer_ids")
    b = F.lit(None).cast("int")
    for i, (qm, am) in reversed(list(enumerate(buckets))):
        b = F.when((qn <= qm) & (an <= am), F.lit(i)).otherwise(b)
    return seqs.withColumn("bucket", b)


def bucket_distribution(assigned: DataFrame, buckets: Sequence[tuple[int, int]] = BUCKETS) -> DataFrame:
    """``(bucket, n, cum_share)`` for every bucket, empty ones included (one row per bucket)."""
    spark = assigned.sparkSession
    counts = assigned.filter(F.col("bucket").isNotNull()).groupBy("bucket").agg(F.count("*").alias("n"))
    all_b = spark.createDataFrame([(i,) for i in range(len(buckets))], "bucket int")
    t = all_b.join(F.broadcast(counts), "bucket", "left").fillna(0, subset=["n"])
    w = Window.orderBy("bucket")
    cum = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return t.select("bucket", F.col("n").cast("long"), F.try_divide(cum.cast("double"), total).alias("cum_share"))


def _sizes(buckets, i):
    return F.element_at(F.array(*[F.lit(x[i]) for x in buckets]), F.col("bucket") + 1)


def pad_and_mask(assigned: DataFrame, buckets: Sequence[tuple[int, int]] = BUCKETS) -> DataFrame:
    """Encoder input (question padded, reversed), decoder input (answer padded) and the answer loss mask."""
    qs, as_ = _sizes(buckets, 0), _sizes(buckets, 1)
    q = F.concat("question_ids", F.array_repeat(F.lit(PAD), F.greatest(qs - F.size("question_ids"), F.lit(0))))
    a = F.concat("answer_ids", F.array_repeat(F.lit(PAD), F.greatest(as_ - F.size("answer_ids"), F.lit(0))))
    out = assigned.filter(F.col("bucket").isNotNull()).select(
        "q_line_no", "bucket", "split", F.reverse(q).alias("encoder_in"), a.alias("decoder_in"), as_.alias("_A"))
    mask = F.transform(F.sequence(F.lit(0), F.col("_A") - 1), lambda i: F.when(
        (i == F.col("_A") - 1) | (F.get(F.col("decoder_in"), i + 1) == PAD), 0).otherwise(1))
    return out.withColumn("mask", mask).drop("_A")


def sample_batches(padded: DataFrame, dist: DataFrame, n_batches: int = 100, size: int = 64, seed: int = 0,
                   buckets: Sequence[tuple[int, int]] = BUCKETS) -> DataFrame:
    """Training batches: bucket drawn by its cumulative share, rows drawn with replacement, transposed per step.

    ``(batch, bucket, step, encoder, decoder, mask)``; each array holds the
    ``size`` slots' values at that time step (null past the bucket's length).
    """
    spark = padded.sparkSession
    rows = global_positions(padded, ["bucket", "q_line_no"], "_g")
    starts = rows.groupBy("bucket").agg(F.min("_g").alias("_s"), F.count("*").alias("m"))
    rows = rows.join(F.broadcast(starts), "bucket").withColumn("row", F.col("_g") - F.col("_s"))
    batches = spark.range(n_batches).select(F.col("id").cast("int").alias("batch"))
    draw_b = md5_draw(F.concat(F.lit(f"{seed}:b"), F.col("batch").cast("string")))
    picks = batches.withColumn("_d", draw_b).join(F.broadcast(dist.filter(F.col("cum_share").isNotNull())),
                                                   F.col("cum_share") > F.col("_d"))
    picks = picks.groupBy("batch").agg(F.min("bucket").alias("bucket"))
    slots = picks.join(F.broadcast(starts), "bucket").select(
        "batch", "bucket", "m", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("slot"))
    slots = slots.withColumn("row", F.floor(md5_draw(F.concat(
        F.lit(f"{seed}:"), F.col("batch").cast("string"), F.lit(":"), F.col("slot").cast("string"))) * F.col("m")).cast("long"))
    filled = slots.join(rows.select("bucket", "row", "encoder_in", "decoder_in", "mask"), ["bucket", "row"])
    qs, as_ = _sizes(buckets, 0), _sizes(buckets, 1)
    steps = filled.withColumn("step", F.explode(F.sequence(F.lit(0), F.greatest(qs, as_) - 1)))
    cell = steps.select("batch", "bucket", "step", "slot",
                        F.get(F.col("encoder_in"), F.col("step")).alias("e"),
                        F.get(F.col("decoder_in"), F.col("step")).alias("d"),
                        F.get(F.col("mask"), F.col("step")).alias("k"))
    grouped = cell.groupBy("batch", "bucket", "step").agg(F.sort_array(F.collect_list(F.struct("slot", "e", "d", "k"))).alias("c"))
    # past a side's length the whole step array is null
    return grouped.select(
        "batch", "bucket", F.col("step").cast("int"),
        F.when(F.col("step") < qs, F.transform("c", lambda x: x["e"])).alias("encoder"),
        F.when(F.col("step") < as_, F.transform("c", lambda x: x["d"])).alias("decoder"),
        F.when(F.col("step") < as_, F.transform("c", lambda x: x["k"])).alias("mask"))


SEPARATOR = r" \+\+\+\$\+\+\+ "


def movie_pairs(lines: DataFrame, convos: DataFrame, key: str = "line_no", text: str = "text"):
    """Utterance pairs of movie conversations.

    ``lines`` records have 5 fields (line id first, text last), ``convos``
    records 4 (a bracketed list of quoted line ids last); other widths are
    skipped.  Returns ``(pairs, skipped)``: pairs ``(conv_line_no, pos,
    question_id, answer_id, question, answer)`` for adjacent ids that are both
    known, and ``(kind, n_skipped)`` counts.
    """
    lf = lines.select(key, F.split(F.col(text), SEPARATOR, -1).alias("f"))
    cf = convos.select(key, F.split(F.col(text), SEPARATOR, -1).alias("f"))
    utter = lf.filter(F.size("f") == 5).select(F.col("f")[0].alias("lid"), F.struct(key, F.col("f")[4].alias("t")).alias("s"))
    utter = utter.groupBy("lid").agg(F.min("s").alias("s")).select("lid", F.col("s.t").alias("t"))
    conv = cf.filter(F.size("f") == 4).select(
        F.col(key).alias("conv_line_no"), F.regexp_extract_all(F.col("f")[3], F.lit(r"'([^']*)'"), 1).alias("ids"))
    adj = conv.select("conv_line_no", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("ids") - 2), lambda i: F.struct(i.alias("pos"), F.col("ids")[i].alias("q"), F.col("ids")[i + 1].alias("a"))
    )).alias("p")).filter(F.size("ids") >= 2).select("conv_line_no", "p.*")
    q = utter.select(F.col("lid").alias("q"), F.col("t").alias("question"))
    a = utter.select(F.col("lid").alias("a"), F.col("t").alias("answer"))
    pairs = adj.join(q, "q").join(a, "a").select(
        "conv_line_no", F.col("pos").cast("int"), F.col("q").alias("question_id"), F.col("a").alias("answer_id"),
        "question", "answer")
    skipped = lf.filter(F.size("f") != 5).select(F.lit("utterance").alias("kind")).unionByName(
        cf.filter(F.size("f") != 4).select(F.lit("conversation").alias("kind"))).groupBy("kind").agg(
        F.count("*").alias("n_skipped"))
    return pairs, skipped


def dedup_turns(turns: DataFrame) -> DataFrame:
    """One message per (session_id, turn): the one with the smallest msg_id (a map-side grouped minimum)."""
    rest = [c for c in turns.columns if c not in ("session_id", "turn", "msg_id")]
    first = turns.groupBy("session_id", "turn").agg(F.min(F.struct("msg_id", *rest)).alias("_m"))
    return first.select("_m.msg_id", "session_id", "turn", *[F.col(f"_m.{c}").alias(c) for c in rest]).select(*turns.columns)


def adjacent_pairs(turns: DataFrame) -> DataFrame:
    """Each turn with the next turn of its session: ``(session_id, turn, role, text, next_role, next_text)``."""
    w = Window.partitionBy("session_id").orderBy("turn")
    t = dedup_turns(turns)
    return t.select("session_id", "turn", "role", "text", F.lead("role").over(w).alias("next_role"),
                    F.lead("text").over(w).alias("next_text"), F.lead("turn").over(w).alias("_next")).filter(
        F.col("_next").isNotNull()).drop("_next")


def transcripts(turns: DataFrame, rule_width: int = 45) -> DataFrame:
    """``(session_id, n_messages, transcript)``: HUMAN/BOT lines in turn order, then a rule line."""
    t = dedup_turns(turns).select(
        "session_id", "turn",
        F.concat(F.col("role"), F.lit(" ++++ "), F.regexp_replace(F.coalesce("text", F.lit("")), "\n", " ")).alias("line"))
    g = t.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("turn", "line"))).alias("s"))
    return g.select(
        "session_id", F.size("s").alias("n_messages"),
        F.concat(F.array_join(F.transform("s", lambda x: x["line"]), "\n"), F.lit("\n" + "=" * rule_width + "\n")).alias("transcript"))
