"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.store import stored


def is_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text leaves remainder ``fold`` by ``folds``."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Up to about ``most`` labelled texts, as ``id``, ``text`` and ``y`` (0 or 1), written once.

    ``usable`` is a condition on the labels' rows.  The rows are those with the
    smallest hashes of their ids, so the sample depends on nothing else; a
    sample of bounded size is broadcast to the scan of the documents.
    """
    known = labels.where(usable & F.col(f"`{label}`").isin(0, 1) & F.col(f"`{id_col}`").isNotNull())
    known = known.groupBy(F.col(f"`{id_col}`").cast("long").alias("id")).agg(F.max(F.col(f"`{label}`")).cast("int").alias("y"))
    picked = known.orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(picked), "id"), "labelled")
