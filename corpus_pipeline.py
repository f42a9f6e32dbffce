"""From raw documents to packed training sequences, one written table per stage.

Every stage takes ``(spark, docs, data_dir)``: the documents that the one before kept, and the
folder of the other tables.  All but the last return documents with the same columns, extra ones
included.  Any column may hold nulls: documents without text go in the first stage, those without an id are never taken
for copies of others.  A document given in several rows is packed once.  Without documents every stage is empty.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import find_benchmark_passages
from tessera.llm.language_id import keep_identified, learn_dictionaries
from tessera.llm.line_duplicates import drop_repeated_lines
from tessera.llm.near_duplicates import keep_one_of_each
from tessera.llm.packing import pack
from tessera.llm.workspace import Workspace, having
from tessera.session import read_table


def _small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers in batches of at most 1,000 rows, since both sides hold a batch in memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    spark.conf.set(name, str(min(now, 1000) if now > 0 else 1000))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text and those whose language can't be told."""
    _small_batches(spark)
    return keep_identified(docs, learn_dictionaries(docs, "doc_id", "text", "lang"))


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that an earlier place has, and documents of which nothing is left."""
    _small_batches(spark)
    taken = {c.lower() for c in docs.columns}
    lines, dropped = (next(name for i in count() if (name := f"{kind}{i}") not in taken) for kind in ("n_lines_", "n_dropped_"))
    cut = F.col(dropped) > 0
    left = drop_repeated_lines(docs, counts=(lines, dropped)).filter(~cut | F.col("text").rlike(r"\S"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", F.when(cut, length).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one of rows that repeat a document."""
    _small_batches(spark)
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in the benchmark."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    dropped = Workspace(spark, "contaminated").keep(found.filter("contaminated").select("doc_id").distinct(), "documents")
    return having(docs, dropped, "doc_id", how="left_anti")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 token ids; TOKENIZER_DIR names the tokenizers' folder."""
    _small_batches(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("known language", known_language),
    ("new lines", new_lines),
    ("one of each group", one_of_each_group),
    ("without benchmarks", without_benchmarks),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
