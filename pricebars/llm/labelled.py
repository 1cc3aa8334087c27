"""Labelled samples for training classifiers, and the split into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold, 0 to folds - 1, that a document belongs to: CRC-32 of its number as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learning: Column, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents that ``learning`` admits.

    They are taken in the order of a hash of doc_id, so they are the same in every run and spread over
    all sources. The numbers and labels of the sample, ``limit`` small rows at most, are broadcast to
    the documents.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & learning)
    rows = rows.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "label")
