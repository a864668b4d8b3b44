"""Labelled documents for training classifiers: a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold number of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of up to ``rows`` labelled documents.

    Labels other than 0 and 1, and documents without id or text, are left out. Which
    documents are taken depends on their ids alone. Only ids are sorted; the chosen
    ones, of bounded number, are then looked up in ``docs``.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    one_each = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
