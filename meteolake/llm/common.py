"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\f\r"


def whole_text(text_col: str) -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into smaller ones, so that what Python builds for a batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sized_batches(batches: Iterator[pa.RecordBatch], text_at: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where the texts of column ``text_at`` reach ``max_bytes``; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text_at)).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
