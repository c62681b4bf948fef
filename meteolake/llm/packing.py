"""Packing of token sequences into training sequences of several permitted lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from meteolake.llm.common import small_batches, whole_text
from meteolake.session import spread_for_parallelism
from meteolake.sources.store import stored

SEQUENCE_SIZES = (1024, 2048, 4096, 8192)


def sequence_cost(size: int) -> float:
    """Relative cost of training on one sequence: a part that grows with its length and attention with its square."""
    return size + size * size / 65536


def token_lengths(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and n_tokens, the number of byte-level BPE tokens of every whole text.

    A NULL or empty text has none.  Rows that repeat are counted each, and other columns are ignored.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.make_valid_utf8(whole_text(text_col)).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("lengths", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks.value),
                                   special_tokens={}).encode_to_numpy
        for batch in small_batches(batches):
            lengths = [len(encode(text.as_py(), disallowed_special=())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return spread_for_parallelism(texts).mapInArrow(scan, f"doc_id {id_type}, n_tokens long")


def _fill(room: int, waiting: Counter, present: int) -> int:
    """Tokens that the waiting items put into a room if the longest that still fits always goes first.

    Bit n of ``present`` is set if an item of n tokens waits.
    """
    filled = 0
    while fitting := present & (2 << room) - 1:
        length = fitting.bit_length() - 1
        taken = length * min(waiting[length], room // length)
        filled += taken
        room -= taken
        present = fitting ^ 1 << length
    return filled


def best_fit(lengths: list[int], sizes: tuple[int, ...], cost=sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """Place items, longest first as given, into bins; no item may be longer than the largest size.

    An item goes to the open bin that it fills best.  If it fits none, the size with the least cost for each token
    that the items still waiting can put into it is opened.  In the end every bin shrinks to the smallest size that holds its
    contents.  Returns the bin and the offset of every item, and the size of every bin.
    """
    waiting = Counter(lengths)
    present = sum(1 << n for n in waiting if n)
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some open bin has room for r tokens
    bins, offsets, used, opened = [], [], [], []
    for length in lengths:
        waiting[length] -= 1
        if length and not waiting[length]:
            present ^= 1 << length
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((s for s in sizes if s >= length), key=lambda s: (
                cost(s) / max(1, length + _fill(s - length, waiting, present)), s))
            chosen = len(used)
            used.append(0)
            opened.append(room)
        bins.append(chosen)
        offsets.append(used[chosen])
        used[chosen] += length
        with_room.setdefault(room - length, []).append(chosen)
        rooms |= 1 << room - length
    return bins, offsets, [min(s for s in sizes if s >= u) for u in used]


def pack_sequences(docs: DataFrame, length: Column, id_col: str = "doc_id", sizes: tuple[int, ...] = SEQUENCE_SIZES,
                   shard_rows: int = 20_000) -> DataFrame:
    """Pack documents of ``length`` tokens into sequences of the permitted ``sizes``.

    Returns one row per piece of a document: doc_id, start (its first token in the document), length, bin_id,
    bin_offset and bin_size.  Documents longer than the largest size are cut into pieces; none is dropped.

    Pieces are numbered and dealt by hash into shards of about ``shard_rows`` pieces that are packed independently, which
    costs at most a few open bins per shard.  NULL and negative lengths count as 0; documents without tokens have
    one piece of length 0.  Rows that repeat an id are packed each; an empty table gives an empty result.
    """
    largest = max(sizes)
    tokens = F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0))
    counted = docs.select(F.col(id_col).alias("doc_id"), tokens.alias("tokens"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(largest).cast("long"))
    pieces = stored(counted.select("doc_id", "tokens", F.explode(starts).alias("start"))
                    .select("doc_id", "start", F.least(F.col("tokens") - F.col("start"), F.lit(largest)).alias("length"),
                            F.monotonically_increasing_id().alias("number")),
                    "packing-pieces")
    n_shards = -(-pieces.count() // shard_rows) or 1
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("number"), F.lit(n_shards)))

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets, bin_sizes = best_fit(shard["length"].to_pylist(), sizes)
        bins = np.array(bins, dtype=np.int64)
        first = shard["shard"][0].as_py() << 32
        return pa.table({"doc_id": shard["doc_id"], "start": shard["start"], "length": shard["length"],
                         "bin_id": first + bins, "bin_offset": np.array(offsets, dtype=np.int64),
                         "bin_size": np.array(bin_sizes, dtype=np.int64)[bins]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return sharded.groupBy("shard").applyInArrow(
        pack, f"doc_id {id_type}, start long, length long, bin_id long, bin_offset long, bin_size long")
