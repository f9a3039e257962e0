"""Labelled documents to learn from, and those held out to measure with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """One id in five, by its checksum, is never learned from. A null id is not held out."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def training_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """``id`` and ``label`` (0 or 1) of the documents to learn from.

    Rows without an id or a label teach nothing. If an id has several labels, the largest counts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(id_col))
    return known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
