"""The corpus operators applied to the tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import bpe, maxent_lm, quality, secrets, toxicity, warc
from ordermart.llm.decontaminate import find_passages
from ordermart.llm.embedding_dedup import link_vectors
from ordermart.llm.html_text import extract_text
from ordermart.llm.jaccard_join import jaccard_components
from ordermart.llm.labelled import is_fold, labelled_sample
from ordermart.llm.repeated_text import cut_repeats
from ordermart.llm.store import new_folder

#: Labelled rows a classifier is fitted on at most.
FIT_ROWS = 24_000
#: From this score on a text counts as toxic, or as of good quality.
CUT = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_text(spark: SparkSession, name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _classified(spark: SparkSession, source_dir: str, operator, label: str, folds: int, fold: int) -> DataFrame:
    docs, held = table(spark, source_dir, "documents"), is_fold("doc_id", folds, fold)
    sample = labelled_sample(docs, table(spark, source_dir, "labels"), label, ~held, FIT_ROWS)
    model = quality.train(sample, docs) if operator is quality else operator.train(sample)
    scored = operator.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to measure it."""
    return _classified(spark, source_dir, toxicity, "toxic", 4, 2)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure it."""
    return _classified(spark, source_dir, quality, "quality", 5, 0)


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as counts and digests."""
    tokenizer = tokenizer_text(spark)
    coded = bpe.encode(table(spark, source_dir, "documents").select("doc_id", "text"), tokenizer)
    coded = coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode(coded, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage like a benchmark item."""
    return find_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93; the first of each is kept."""
    return link_vectors(table(spark, source_dir, "embeddings"))


def shingle_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by five-word shingle sets that are at least 75 % alike."""
    return jaccard_components(table(spark, source_dir, "documents"))


def secret_ratios(docs: DataFrame, id_col: str = "doc_id") -> list[float]:
    """Character models trained on the pattern secrets of all documents and the words of about ``secrets.FIT_ROWS``, chosen by the hash of their id."""
    share = -(-docs.count() // secrets.FIT_ROWS) or 1
    return secrets.train(secrets.labelled_strings(docs, F.pmod(F.xxhash64(id_col), F.lit(share)) == 0))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds secrets: counts per kind and all spans."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secret_ratios(docs)).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    counts = [secrets.count_of_kind(name).alias(f"n_{name}") for name in secrets.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(base).cast("binary"), 256).alias("base_sha256"), secrets.span_text(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in an earlier one, and a digest of what is left."""
    found = cut_repeats(table(spark, source_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_text(table(spark, source_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    folder = new_folder(spark, "archives")
    warc.write_archives(table(spark, source_dir, "pages"), folder, "2024-01-01T00:00:00Z")
    found = warc.read_archives(spark, folder, payloads=False)
    return found.select(warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_number("refers_to").alias("refers_to"), "valid")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is to a language model; a seventh of them is held out to measure it."""
    held = is_fold("doc_id", 7, 2)
    return maxent_lm.score_texts(table(spark, source_dir, "documents"), ~held).withColumn("held_out", held)
