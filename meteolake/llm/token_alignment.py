"""Alignment of two tokenizers over a corpus.

Every text is encoded by a byte-level tokenizer and by a piece tokenizer.  Where tokens of both end at the same byte,
the text is cut into groups, and the two tokens that end there are linked.  How often each pair of token ids is linked
in the whole corpus tells which byte-level token is the best match of a piece.

Pairs are counted by spilled runs.  Each run covers some megabytes of text: its records (pair, document, number) are
sorted by pair, dealt by the low digits of the piece id, and compressed.  Only the pairs and their numbers travel: runs
are merged through a heap, up to ``fan_in`` at a time, until one is left.  Pairs are sorted by piece first, so the
highest count of a piece is known once its pairs have passed.  The counts go back the same way to the runs that hold
the documents.  A pair has one record in a run however common it is, so no task gets all links of a common pair.
"""

from __future__ import annotations

import heapq
import itertools
import json
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.byte_bpe import SPLIT_PATTERN
from meteolake.llm.common import sized_batches, whole_text
from meteolake.session import spread_for_parallelism
from meteolake.sources.store import stored

N_RADIX = 64
_RUN_BYTES = 4 << 20
_ID_BITS = 24
_DOC_BITS = 16
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_ranks(tokenizer_json: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer file, whose ids must follow the order of its merges."""
    model = json.loads(tokenizer_json)["model"]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids do not follow the order of the merges")
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}


class TokenizerPair:
    """Both tokenizers with the length and the text form of each token."""

    def __init__(self, tokenizer_json: bytes, pieces: bytes):
        ranks = byte_level_ranks(tokenizer_json)
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.a_sizes[i] = len(token)
        n_b = self.b.get_piece_size()
        # Byte pieces are written <0x41>.
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(n_b)]
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        # A token's id and what follows it within a group and at the end of its side.
        self.written = [f"{i}{mark}" for n, marks in ((len(self.a_sizes), ",|"), (n_b, ",;"))
                        for i in range(n) for mark in marks]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for a space and the text, or None if the pieces stand for other bytes."""
        spaced = " " + text
        pieces = self.b.encode(text)
        if not text or b"".join(map(self.b_bytes.__getitem__, pieces)) != spaced.encode():
            return None  # byte-level tokens always join to the text
        return self.a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64), np.array(pieces, dtype=np.int64)


@lru_cache(maxsize=1)
def _loaded(tokenizer_json: bytes, pieces: bytes) -> TokenizerPair:
    """The pair last used by this Python worker, so that later tasks find it ready."""
    return TokenizerPair(tokenizer_json, pieces)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, the first of them sorted, as one compressed value."""
    table = np.array(columns, dtype="<i8")
    table[0, 1:] = np.diff(table[0])
    return zstandard.compress(table.tobytes())


def _unpacked(packed: bytes, n_columns: int) -> np.ndarray:
    table = np.frombuffer(zstandard.decompress(packed), dtype="<i8").reshape(n_columns, -1).copy()
    table[0] = np.cumsum(table[0])
    return table


def _align(pair: TokenizerPair, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Token, group and link counts of every text, its groups in writing, and all links as sorted numbers.

    A link is written as radix, piece id, byte-level id and position of the text, from the highest bits down.
    """
    encoded = [pair.encode(text) for text in texts]
    counts = np.zeros((len(texts), len(_COUNTS)), dtype=np.int64)
    groups = [""] * len(texts)
    valid = [n for n, ids in enumerate(encoded) if ids is not None]
    if not valid:
        return counts, groups, np.zeros(0, dtype=np.uint64)
    a, b = (np.concatenate([encoded[n][side] for n in valid]) for side in (0, 1))
    a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    is_end = np.zeros((2, int(a_ends[-1]) + 1), dtype=bool)
    is_end[0, a_ends] = is_end[1, b_ends] = True
    a_last, b_last = is_end[1, a_ends], is_end[0, b_ends]  # the tokens at the ends of groups
    a_cuts, b_cuts = np.flatnonzero(a_last), np.flatnonzero(b_last)

    # Both sides of a group are written one after the other: a token moves behind the other side's earlier ones.
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    written = np.empty(len(a) + len(b), dtype=np.int64)
    written[np.arange(len(a)) + np.append(0, b_cuts + 1)[a_group]] = 2 * a + a_last
    written[np.arange(len(b)) + (a_cuts + 1)[b_group]] = 2 * (len(pair.a_sizes) + b) + b_last

    sizes = np.array([[len(side) for side in encoded[n]] for n in valid])
    a_stop, b_stop = np.cumsum(sizes, axis=0).T
    n_links = np.diff(np.searchsorted(a_cuts, a_stop), prepend=0)
    counts[valid] = np.column_stack([sizes, n_links, n_links])
    stops = (a_stop + b_stop).tolist()
    for n, start, stop in zip(valid, [0, *stops], stops):
        groups[n] = "".join(map(pair.written.__getitem__, written[start:stop].tolist()))[:-1]

    a_id, b_id = a[a_cuts].astype(np.uint64), b[b_cuts].astype(np.uint64)
    radix, side = b_id % np.uint64(N_RADIX), b_id // np.uint64(N_RADIX)
    links = (radix << np.uint64(_ID_BITS - 6) | side) << np.uint64(_ID_BITS) | a_id
    links = links << np.uint64(_DOC_BITS) | np.repeat(np.array(valid), n_links).astype(np.uint64)
    links.sort()
    return counts, groups, links


def _spill(links: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """For each radix: its pairs with their numbers of links, and its records (pair, document, number)."""
    first = np.flatnonzero(np.diff(links, prepend=~links[:1]) != 0)
    numbers = np.diff(np.append(first, len(links)))
    pairs = (links[first] >> np.uint64(_DOC_BITS)).astype(np.int64)
    documents = (links[first] & np.uint64((1 << _DOC_BITS) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(pairs, prepend=-1))
    ordinal = np.cumsum(np.diff(pairs, prepend=-1) != 0) - 1
    keys, totals = pairs[new], np.add.reduceat(numbers, new)
    radix = keys >> 2 * _ID_BITS - 6
    for value in np.unique(radix).tolist():
        start, stop = np.searchsorted(radix, [value, value + 1])
        low, high = np.searchsorted(ordinal, [start, stop])
        yield (value, _packed(keys[start:stop], totals[start:stop], totals[start:stop]),
               _packed(ordinal[low:high] - start, documents[low:high], numbers[low:high]))


def _merge(runs: pa.Table) -> pa.Table:
    """Merge runs of one radix into one: pairs, their counts, and the highest count of their piece."""
    streams = [zip(*_unpacked(run.as_py(), 3)[:2].tolist()) for run in runs["pairs"]]
    keys, totals = [], []
    for key, same in itertools.groupby(heapq.merge(*streams), itemgetter(0)):
        keys.append(key)
        totals.append(sum(number for _, number in same))
    keys, totals = np.array(keys), np.array(totals)
    pieces = np.flatnonzero(np.diff(keys >> _ID_BITS, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(totals, pieces), np.diff(np.append(pieces, len(keys))))
    return pa.table({"radix": runs["radix"][:1], "run": runs["parent"][:1],
                     "pairs": pa.array([_packed(keys, totals, highest)], pa.binary())})


def _hand_back(runs: pa.Table, merged: pa.Table) -> pa.Table:
    """The runs that were merged, with the counts of the merged one."""
    keys, *found = _unpacked(merged["pairs"][0].as_py(), 3)
    updated = []
    for run in runs["pairs"]:
        own = _unpacked(run.as_py(), 3)[0]
        at = np.searchsorted(keys, own)
        updated.append(_packed(own, *(column[at] for column in found)))
    return pa.table({"radix": runs["radix"], "run": runs["run"], "pairs": pa.array(updated, pa.binary())})


def corpus_counts(runs: DataFrame, fan_in: int) -> DataFrame:
    """Replace the counts in runs (radix, run, pairs) by those of all runs together."""
    schema = "radix int, run long, pairs binary"
    n_parents = -(-runs.select("run").distinct().count() // fan_in) or 1
    placed = runs.withColumn("parent", F.pmod(F.xxhash64("run"), F.lit(n_parents)).cast("long"))
    merged = stored(placed.groupBy("radix", "parent").applyInArrow(_merge, schema), "merged-pairs")
    if n_parents > 1:
        merged = corpus_counts(merged, fan_in)
    return placed.groupBy("radix", "parent").cogroup(merged.groupBy("radix", "run")).applyInArrow(_hand_back, schema)


def _score(run: pa.Table, counted: pa.Table) -> pa.Table:
    """The documents of a run with the sum of their links' counts and the number of best links."""
    documents = run.filter(pa.compute.is_null(run["radix"])).sort_by("position")
    n_best, count_sum = np.zeros((2, documents.num_rows), dtype=np.int64)
    counts = dict(zip(counted["radix"].to_pylist(), counted["pairs"]))
    spilled = run.filter(pa.compute.is_valid(run["radix"]))
    for radix, records in zip(spilled["radix"].to_pylist(), spilled["records"]):
        pair, document, number = _unpacked(records.as_py(), 3)
        _, total, highest = _unpacked(counts[radix].as_py(), 3)
        np.add.at(count_sum, document, number * total[pair])
        np.add.at(n_best, document, number * (total == highest)[pair])
    return documents.select(["doc_id", *_COUNTS, "groups"]).append_column(
        "n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
                 text_col: str = "text", keep: Column | None = None, fan_in: int = 512) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and a piece tokenizer (b) in whole texts.

    Returns for each row: doc_id, n_a, n_b, n_groups, n_links, groups, n_best and count_sum.  ``groups`` lists the ids
    of both sides, ``a1,a2|b1;a3|b2,b3``.  A link's count is how many links of the corpus join the same two ids; n_best
    counts the links whose count no other pair of the same piece exceeds, and count_sum adds up the counts.

    Texts are encoded with a space before them and without special tokens.  NULL and empty texts have no tokens, nor
    have texts that the piece tokenizer changes: their numbers are 0 and their groups empty.  Rows that repeat count
    each, an empty table gives an empty result, and other columns are ignored.

    Groups take several times the space of the text.  ``keep``, an expression over the column ``groups``, is what is
    stored and returned in their place.  The tokenizer files are read on the driver and sent to the executors.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            files.append(context.broadcast(file.read()))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.make_valid_utf8(whole_text(text_col)).alias("text"))
    fields = ["run", "position", "doc_id", *_COUNTS, "groups", "radix", "pairs", "records"]
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"run long, position int, doc_id {id_type}, {', '.join(f'{c} long' for c in _COUNTS)}, groups string, "
              "radix int, pairs binary, records binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, run = _loaded(*(file.value for file in files)), TaskContext.get().partitionId() << 32
        for batch in sized_batches(batches, 1, _RUN_BYTES):
            counts, groups, links = _align(pair, batch.column(1).to_pylist())
            n = batch.num_rows
            empty = [pa.nulls(n, t) for t in (pa.int32(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, run)), pa.array(np.arange(n, dtype=np.int32)), batch.column(0),
                 *(pa.array(c) for c in counts.T), pa.array(groups, pa.string()), *empty], fields)
            spilled = list(zip(*_spill(links))) if len(links) else []
            if spilled:
                n = len(spilled[0])
                empty = [pa.nulls(n, t) for t in (pa.int32(), batch.column(0).type, *[pa.int64()] * 4, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, run)), *empty, pa.array(spilled[0], pa.int32()),
                     *(pa.array(s, pa.binary()) for s in spilled[1:])], fields)
            run += 1

    encoded = spread_for_parallelism(texts).mapInArrow(encode, schema)
    if keep is not None:
        encoded = encoded.withColumn("groups", keep)
    runs = stored(encoded, "token-runs")
    counted = corpus_counts(runs.where("radix IS NOT NULL").select("radix", "run", "pairs"), fan_in)
    kept_type = runs.schema["groups"].dataType.simpleString()
    scored = runs.drop("pairs").groupBy("run").cogroup(counted.groupBy("run")).applyInArrow(
        _score, f"doc_id {id_type}, {', '.join(f'{c} long' for c in _COUNTS)}, groups {kept_type}, "
                "n_best long, count_sum long")
    return scored
