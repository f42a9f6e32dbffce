"""Language of texts by compression: the language whose sample text helps to compress a text most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tessera.llm.hashing import release_memory
from tessera.session import read_table

BLOCK = 4096  # bytes compressed at a time, so that the dictionary and not the text's own past decides
SHORT = 1024  # up to so many bytes a text is compressed with more effort
LEAD = b"\n" * 64  # before each block: a frame that saves too little is stored as it is, which would hide small savings
SHARPNESS = 60.0  # how fast the score falls with the relative difference in size
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, texts: int = 96,
                       characters: int = 8000) -> dict[str, bytes]:
    """Sample text of every language, to compress others with.

    Takes ``texts`` different texts of each language, those with the smallest hashes,
    and of each at most ``characters`` characters, so what reaches the driver is
    bounded.  Rows without text or language teach nothing.  Languages come in order of
    frequency, which decides between sizes that are equal.
    """
    rows = labelled.filter(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    different = rows.groupBy("lang", F.xxhash64("text").alias("h")).agg(F.min("id").alias("id"))
    order = Window.partitionBy("lang").orderBy("h")
    chosen = different.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= texts).select("lang", "id", "h")
    sample = rows.join(F.broadcast(chosen), ["lang", "id"]).select("lang", "h", F.substring("text", 1, characters).alias("text"))
    common = different.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    found: dict[str, list[str]] = {row["lang"]: [] for row in common}
    for row in sample.distinct().orderBy("lang", "h").collect():
        found.setdefault(row["lang"], []).append(row["text"].lower())
    return {lang: "\n".join(parts).encode("utf-8", "replace") for lang, parts in found.items()}


def _classify(dictionaries: dict[str, bytes], least_margin: float):
    langs = list(dictionaries)

    def coders(strategy):
        for content in dictionaries.values():
            effort = zstandard.ZstdCompressionParameters.from_level(
                3, dict_size=len(content), strategy=strategy, min_match=3, write_content_size=False, write_checksum=False,
                write_dict_id=False)
            content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=effort)
            yield zstandard.ZstdCompressor(dict_data=content, compression_params=effort).compress

    def run(batches):
        usual, careful = list(coders(zstandard.STRATEGY_LAZY)), list(coders(zstandard.STRATEGY_BTOPT))
        for batch in batches:
            best, scores, margins = [], [], []
            for text in batch.column(1):
                text = text.as_py()
                if not usual or not text or not any(map(str.isalpha, text)):
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    margins.append(0.0)
                    continue
                data = text.lower().encode("utf-8", "replace")
                blocks = [LEAD + data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
                sizes = np.array([sum(len(code(b)) for b in blocks) for code in (usual if len(data) > SHORT else careful)], float)
                over = sizes / sizes.min() - 1
                best.append(langs[int(sizes.argmin())])
                scores.append(float(1 / np.exp(-SHARPNESS * over).sum()))
                margins.append(float(np.sort(over)[1]) if len(over) > 1 else 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64()),
                 pa.array([b != UNKNOWN and m >= least_margin for b, m in zip(best, margins)], pa.bool_())],
                ["id", "lang_pred", "score", "margin", "accepted"])
            release_memory()
    return run


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                       least_margin: float = 0.004) -> DataFrame:
    """``(id_col, lang_pred, score, margin, accepted)`` for every row, from its whole text.

    A text is lower-cased and compressed once with each language's sample as
    the dictionary.  The smallest result names the language; ``margin`` is by how much
    the second smallest is larger, in proportion, and ``score`` (0 to 1) falls with
    all differences.  ``accepted`` is false where the margin is under ``least_margin``.

    Null texts and texts without a letter are ``und`` with score 0, and not accepted.
    With one language learned every other text is accepted; with none all are ``und``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(
        _classify(dictionaries, least_margin),
        f"id {kind}, lang_pred string, score double, margin double, accepted boolean").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", least_margin: float = 0.004) -> DataFrame:
    """Rows of ``docs`` whose language is accepted, see ``identify_languages``; all columns stay."""
    judge = _classify(dictionaries, least_margin)

    @F.arrow_udf(BooleanType())
    def accepted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for judged in judge(pa.RecordBatch.from_arrays([part, part], ["id", "text"]) for part in texts):
            yield judged["accepted"]

    return docs.filter(accepted(F.col(text_col).cast("string")))


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept out of training: a third of all rows, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(docs.filter(~held_out()), "doc_id", "text", "lang")
    return identify_languages(docs, dictionaries).withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "accepted")
