"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found in two steps.  First they are grouped by what is left when a
few of their eight bytes are blanked out: two fingerprints that differ in ``k`` bits agree outside some ``k`` bytes,
so every pair meets in a group, and a group never holds more than ``256 ** k`` different fingerprints, however often
texts repeat.  Within a group a pivot table holds the Hamming distance of every fingerprint to many reference
fingerprints.  By the triangle inequality two fingerprints can only be close if these distances differ by no more
than the limit at every reference, which discards nearly all pairs; the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import small_batches, whole_text
from meteolake.operators.components import connected_components
from meteolake.session import spread_for_parallelism
from meteolake.sources.store import stored

HASH_SEED = 42
N_REFERENCES = 32
_CHUNK = 1 << 15


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text over its word shingles, repeats included.

    A-Z is lower-cased and words are split at ASCII white space.  A text with fewer words than a shingle has one
    shingle, one without words has fingerprint 0.  A bit is 1 if it is set in more than half of the shingle hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [words]
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start:start + _CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every document; a NULL text counts as empty."""
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return spread_for_parallelism(texts).mapInArrow(scan, f"doc_id {id_type}, fingerprint long")


def close_pairs(prints: np.ndarray, references: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i < j) of all fingerprints that differ in at most ``max_bits`` bits."""
    table = np.bitwise_count(prints[:, None] ^ references).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    table, first = table[order], table[order, 0]
    left, right = [], []
    start = 0
    while start < len(prints):
        # Rows are sorted by their distance to the first reference, so only a run of later rows can be close.
        stop = min(len(prints), start + 256)
        end = int(np.searchsorted(first, first[stop - 1] + max_bits, side="right"))
        i, j = np.nonzero(np.triu(_may_be_close(table[start:stop], table[start:end], max_bits), 1))
        i, j = order[start + i], order[start + j]
        close = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        left.append(i[close])
        right.append(j[close])
        start = stop
    return np.concatenate(left), np.concatenate(right)


def _may_be_close(rows: np.ndarray, columns: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the distances of two table rows differ by at most ``max_bits`` at every reference."""
    if len(rows) * len(columns) <= 4096:
        return (np.abs(rows[:, None] - columns[None]) <= max_bits).all(axis=2)
    near = np.ones((len(rows), len(columns)), dtype=bool)
    for left, right in zip(rows.T, columns.T):
        near &= np.abs(left[:, None] - right[None]) <= max_bits
    return near


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a, b) of different values in column ``fingerprint`` that differ in at most ``max_bits`` bits."""
    masks = []
    for blanked in combinations(range(8), max_bits):
        keep = (1 << 64) - 1
        for byte in blanked:
            keep &= ~(0xFF << (8 * byte))
        masks.append(keep - (1 << 64) if keep >> 63 else keep)
    keys = F.explode(F.array(*[F.struct(F.lit(n).alias("blanked"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias(
        "rest")) for n, m in enumerate(masks)])).alias("key")
    groups = (prints.select("fingerprint").distinct().select("fingerprint", keys)
              .groupBy("key.blanked", "key.rest").agg(F.collect_list("fingerprint").alias("members"))
              .where(F.size("members") > 1).select("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, N_REFERENCES, dtype=np.uint64)
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 2]
            for members in batch.column(0):
                values = members.values.to_numpy()
                i, j = close_pairs(values.view(np.uint64), references, max_bits)
                found.append((values[i], values[j]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, at ``max_bits`` or fewer bits.

    Returns doc_id, fingerprint (signed long) and component_id, the smallest doc_id of the group.

    NULL and empty texts share fingerprint 0.  Equal fingerprints are one node of the link graph, so copies are
    never paired with each other.  Rows that repeat an id are returned each; a NULL id is only a component_id where
    no row of the group has one.  An empty table gives an empty result.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    parts = connected_components(fingerprint_links(nodes, max_bits))
    labelled = nodes.join(parts, nodes["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(labelled.join(firsts, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
