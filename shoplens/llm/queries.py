"""The corpus operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.adaptive_quality import apply_adaptive_rules
from shoplens.llm.byte_bpe import Ranks, decode, encode
from shoplens.llm.co_training import score_quality
from shoplens.llm.language import identify
from shoplens.llm.packing import pack
from shoplens.llm.periodic_runs import RUN, find_runs
from shoplens.llm.personal_data import FORMS, find_personal_data, written
from shoplens.llm.perspectives import rotate_perspectives
from shoplens.llm.piecewise import compare_neighbours
from shoplens.llm.repeated_passages import remove_repeated_passages
from shoplens.llm.simhash import near_duplicates
from shoplens.llm.similar_vectors import similar_vectors
from shoplens.llm.source_divergence import source_divergence
from shoplens.llm.word_tokens import WordTokens


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, those removed as repeats, and a digest of what is kept."""
    cleaned = remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def piecewise_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's piecewise fingerprint against an edited self and the next document."""
    return compare_neighbours(_table(spark, tables_dir, "documents"))


def adaptive_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether it keeps to the limits of its language and source."""
    return apply_adaptive_rules(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each form a document has, and where it lies."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("base", _of_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The co-trained classifier's score of each document, and whether it is kept."""
    good = [F.col("quality") == 1, F.col("toxic") == 0]
    scores = score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), good)
    return scores.withColumn("kept", F.col("score") >= 0.4)


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation written out from every speaker's point of view."""
    return rotate_perspectives(_table(spark, tables_dir, "conversations"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of 3-word shingles and the components that 3 or fewer differing bits link."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the three quarters of ids that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    placed = pack(_table(spark, tables_dir, "documents"), WordTokens(_vocabulary("word_bpe_49k.json")), end_id=2, tokens=4096)
    digest = F.crc32("ids").alias("ids_crc32")
    return placed.select("doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset", "loss_tokens")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = Ranks(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    decoded = decode(encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs each of ``docs`` has, the one that repeats most often, and digests of all and of what is left."""
    found = find_runs(docs)
    # The most repeats first; of equally many the earliest start, then the shortest period.  Runs come in that order.
    def better(best, run):
        ahead = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast(RUN), better)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "best.*", exponent, "runs_sha256", "collapsed_sha256")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links at cosine 0.93 within its label, and whether it is the one to keep of those joined by links."""
    found = similar_vectors(_table(spark, tables_dir, "embeddings"), least=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source is from that of the others, and which terms set it apart."""
    return source_divergence(_table(spark, tables_dir, "documents"), least_docs=10, top=10)
