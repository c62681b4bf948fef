"""Detection of text that repeats itself: runs of words with a short period.

Short periods are found by comparing the words with themselves, shifted by every short distance.  For longer ones a
synchronising set is picked at every scale 8, 16, 32 and so on: the positions where the hash of the next ``scale``
words is the least nearby.  Whether a position is picked depends only on the ``2 * scale`` words after it, so a run
has picks one period apart with equal words after them.  Such a pair proposes its distance as a period, and only
proposed periods are compared word by word.  Stretches that repeat within a quarter of the scale are left out of the
hashes, which keeps the picks sparse; their runs are known from the smaller scales.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import sized_batches, whole_text
from meteolake.session import spread_for_parallelism

MIN_REPEATS = 4  # the synchronising sets find every run of at least four periods
_FIRST_SCALE = 8
_LEFT_OUT = np.uint64(0xFFFFFFFFFFFFFFFF)
_BATCH_BYTES = 1 << 20


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes over the whole range."""
    codes = codes * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(29)


@lru_cache(maxsize=10_000)
def _divisors(period: int) -> tuple[int, ...]:
    return tuple(d for d in range(1, period // 2 + 1) if period % d == 0)


def _runs_of_period(words: np.ndarray, period: int, min_length: int) -> list[tuple[int, int, int]]:
    """Start, length and period of the runs of ``words`` whose smallest period is ``period``."""
    breaks = np.flatnonzero(words[:-period] != words[period:])
    edges = np.concatenate(([-1], breaks, [len(words) - period]))
    lengths = np.diff(edges) - 1 + period
    found = np.flatnonzero(lengths >= max(min_length, MIN_REPEATS * period))
    runs = []
    for start, length in zip((edges[found] + 1).tolist(), lengths[found].tolist()):
        root = words[start:start + period]
        if not any(np.array_equal(root, words[start + d:start + d + period]) for d in _divisors(period)):
            runs.append((start, length, period))
    return runs


def _synchronising_set(codes: np.ndarray, scale: int) -> np.ndarray:
    """Positions i where the least of codes[i] to codes[i + scale] is the first or the last of them."""
    least, width = codes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    at_edge = (codes[:len(least)] == least) | (codes[scale:] == least)
    return np.flatnonzero(at_edge & (least != _LEFT_OUT))


def find_runs(words: np.ndarray, starts: np.ndarray, min_length: int = 6) -> list[tuple[int, int, int]]:
    """All runs in several texts, as sorted (start, length, period).

    ``words`` holds word numbers; the texts begin at ``starts``, and each ends with a number that occurs only once.
    A run is a stretch of at least ``min_length`` words and four of its smallest periods that no neighbouring word
    extends.
    """
    runs = [run for period in range(1, _FIRST_SCALE) for run in _runs_of_period(words, period, min_length)]
    ends = np.append(starts[1:], len(words))
    longest = int((ends - starts).max(initial=0))
    codes, scale = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while MIN_REPEATS * scale < longest:
        following = _mixed(codes[:-scale] * np.uint64(3) + codes[scale:])  # the next 2 * scale words
        if scale >= _FIRST_SCALE:
            sparse = codes.copy()
            for start, length, period in runs:
                if MIN_REPEATS * period <= scale <= length:
                    sparse[start:start + length - scale + 1] = _LEFT_OUT
            picked = _synchronising_set(sparse, scale)
            picked = picked[np.argsort(following[picked], kind="stable")]
            distance = np.diff(picked)
            equal = following[picked[1:]] == following[picked[:-1]]
            proposed = np.flatnonzero(equal & (distance >= scale) & (distance < 2 * scale))
            texts = np.searchsorted(starts, picked[proposed], side="right") - 1
            for text, period in sorted(set(zip(texts.tolist(), distance[proposed].tolist()))):
                first = int(starts[text])
                runs += [(first + start, length, period) for start, length, period in
                         _runs_of_period(words[first:ends[text]], period, min_length)]
        codes, scale = following, 2 * scale
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _scan(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    texts = [text.as_py().split() for text in batch.column(1)]
    sizes = np.array([len(text) for text in texts])
    codes = pa.array([word for text in texts for word in text], pa.binary()).dictionary_encode()
    after = np.cumsum(sizes)
    separators = len(codes.dictionary) + np.arange(len(texts))
    words = np.insert(codes.indices.to_numpy(zero_copy_only=False).astype(np.int64), after, separators)
    starts = after - sizes + np.arange(len(texts))
    runs = np.array(find_runs(words, starts, min_length), dtype=np.int64).reshape(-1, 3)
    text_of = np.searchsorted(starts, runs[:, 0], side="right") - 1

    dropped = np.zeros(len(words), dtype=bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    collapsed = []
    for text, start in zip(texts, starts.tolist()):
        gone = dropped[start:start + len(text)]
        collapsed.append(b" ".join([text[i] for i in np.flatnonzero(~gone)] if gone.any() else text))
    offsets = np.searchsorted(text_of, np.arange(len(texts) + 1))
    columns = [runs[:, 0] - starts[text_of], runs[:, 1], runs[:, 2]]
    spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
         pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6) -> DataFrame:
    """Find where whole texts repeat themselves, and take the repeats out.

    Returns doc_id, ``runs`` (start, length and period in words, sorted by start and period) and ``collapsed``, the
    text with only the first period of every run left and its words joined by single spaces.  Words are split at
    ASCII white space and numbered from 0.  A run has at least ``min_length`` words and four periods.

    NULL and empty texts have no runs and an empty collapsed text.  Rows that repeat are scanned each, other columns
    are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.make_valid_utf8(whole_text(text_col)).cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, 1, _BATCH_BYTES):
            yield _scan(batch, min_length)

    id_type = docs.schema[id_col].dataType.simpleString()
    return spread_for_parallelism(texts).mapInArrow(
        scan, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
