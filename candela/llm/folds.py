"""Splits of documents into learning and held-out rows, by a checksum of their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int, doc_id: str = "doc_id") -> Column:
    """Whether the CRC-32 of the id, written as text, falls into one of ``folds`` equal parts."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold
