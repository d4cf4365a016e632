"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the ``documents``
table.  Each stage takes ``(spark, docs, tables_dir)`` and returns documents
with the same columns, the last one the pieces of packed sequences.  What a
stage returns is written as Parquet before the next one reads it, so a lost
executor or a restart never goes back further than one stage.

A document without an id gets one from its text in the first two stages.  Rows
that share an id count as one document and stay or go together, but rows that
also share the text are near copies of each other, so one of them stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.co_training import score_quality
from shoplens.llm.packing import pack
from shoplens.llm.personal_data import find_personal_data, masked
from shoplens.llm.repeated_passages import remove_repeated_passages
from shoplens.llm.simhash import near_duplicates
from shoplens.llm.word_tokens import WordTokens
from shoplens.session import new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents with a lower score from the quality classifier go.
LEAST_SCORE = 0.4


def _with_text(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def _named(docs: DataFrame) -> DataFrame:
    """``COLUMNS`` with an id in every row; those made from texts lie above all others."""
    own = F.expr("shiftleft(1L, 62) + shiftrightunsigned(xxhash64(text), 2)")
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), own)).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier takes for well written and not toxic."""
    docs = _named(docs)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scores = score_quality(docs, labels, [F.col("quality") == 1, F.col("toxic") == 0])
    rejected = scores.where(F.col("score") < LEAST_SCORE).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document by id of every group that SimHash links."""
    docs = _named(docs)
    copies = near_duplicates(docs, shingle_words=3, max_bits=3).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("text_hash", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "text_hash"]).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that came earlier; those of which nothing is left go."""
    cleaned = remove_repeated_passages(docs, layout=True).where("n_removed = 0 or n_removed < n_words")
    return _with_text(cleaned, F.col("kept_text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.col("doc_id").alias("of"), "text_hash", "spans")
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    return _with_text(joined, F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("spans"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of training sequences of 4,096 tokens, with their token ids."""
    return pack(docs, WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), end_id=2, tokens=4096)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(*COLUMNS)
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
