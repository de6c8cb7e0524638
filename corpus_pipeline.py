"""Prepare a text corpus for training, stage by stage.

Good documents are chosen, near copies and benchmark passages leave, secrets are
blanked out, and the rest is encoded to tokens.  Every stage takes the session,
the documents that its predecessor kept and the folder of the source tables; it
sees whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import bpe, quality, secrets
from ordermart.llm.decontaminate import find_passages
from ordermart.llm.jaccard_join import jaccard_components
from ordermart.llm.labelled import labelled_sample
from ordermart.llm.queries import CUT, FIT_ROWS, secret_ratios, table, tokenizer_text
from ordermart.llm.store import stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, does not reject."""
    model = quality.train(labelled_sample(docs, table(spark, source_dir, "labels"), "quality", F.lit(True), FIT_ROWS), docs)
    return quality.score(docs, model, score_col="quality_score").where(F.col("quality_score") >= CUT).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with a lasting ``row_key`` each, as ids may be missing or repeated."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; one without an id stays only if all lack one."""
    rows = _keyed(docs)
    groups = jaccard_components(rows, "row_key").join(rows.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    rows = _keyed(docs)
    leaks = find_passages(rows, table(spark, source_dir, "benchmark"), "row_key").select("row_key").distinct()
    return rows.join(leaks, "row_key", "left_anti").select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret and ``n_chars`` to match."""
    clean = secrets.redact(docs, secret_ratios(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers) and their number."""
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_text(spark))
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", blank_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
