"""Packed sequences: every token once, no overlap, and bins no larger than they need to be."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from meteolake.llm.byte_bpe import encode_texts
from meteolake.llm.packing import SEQUENCE_SIZES, best_fit, pack_sequences, token_lengths

SCHEMA = "doc_id long, n long, shard string, start string, length string, tokens string"


def check(rows, lengths):
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        bins[r["bin_id"]].append((r["bin_offset"], r["length"], r["bin_size"]))
    for doc_id, n in lengths.items():
        at = 0
        for start, length in sorted(pieces.pop(doc_id)):
            assert start == at
            at += length
        assert at == max(0, n or 0)
    assert not pieces
    for contents in bins.values():
        at = 0
        for offset, length, _ in sorted(contents):
            assert offset == at
            at += length
        assert {size for _, _, size in contents} == {min(s for s in SEQUENCE_SIZES if s >= at)}
    return sum(c[0][2] for c in bins.values())


def test_every_token_is_packed_once(spark):
    rng = random.Random(8)
    lengths = {n: rng.choice([rng.randrange(3000), rng.randrange(200), 8192, 25_000]) for n in range(1500)}
    lengths |= {5000: None, 5001: 0, 5002: -4, 5003: 1_000_000}
    docs = spark.createDataFrame([(d, n, *"abcd") for d, n in lengths.items()], SCHEMA)
    for shard_rows, most in ((100, 1.06), (20_000, 1.01)):  # each shard leaves a few bins half empty
        total = check(pack_sequences(docs, F.col("n"), shard_rows=shard_rows).collect(), lengths)
        assert total < most * sum(max(0, n or 0) for n in lengths.values())


def test_items_fill_the_tightest_bin():
    bins, offsets, sizes = best_fit([700, 600, 400, 300], (1000,), cost=float)
    assert (bins, offsets, sizes) == ([0, 1, 1, 0], [0, 0, 600, 700], [1000, 1000])


def test_cheapest_size_is_opened_and_shrinks_to_its_contents():
    # A bin of 4 costs more for each token than two of 2, so the small size is opened.
    assert best_fit([2, 2], (2, 4), cost=lambda s: s * s)[2] == [2, 2]
    assert best_fit([2, 1], (2, 4, 8), cost=lambda s: 1)[2] == [4]


def test_items_over_half_of_the_smallest_size_share_larger_bins():
    bins, _, sizes = best_fit([600] * 1300, SEQUENCE_SIZES)
    assert len(bins) == 1300 and sum(sizes) < 1.15 * 600 * 1300


def test_empty_table(spark):
    assert pack_sequences(spark.createDataFrame([], SCHEMA), F.col("n")).collect() == []


def test_token_lengths_match_the_encoder(spark, ranks_path):
    texts = ["one two", "", None, "naïve 日本語 <|endoftext|>", "x" * 5000, "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lengths = {r.doc_id: r.n_tokens for r in token_lengths(docs, ranks_path).collect()}
    assert lengths == {r.doc_id: r.n_tokens for r in encode_texts(docs, ranks_path).collect()}
    assert lengths[1] == lengths[2] == 0


def test_documents_without_an_id_are_dealt_over_all_shards(spark):
    docs = spark.createDataFrame([(None, 5)] * 400, "doc_id long, n long")
    packed = pack_sequences(docs, F.col("n"), shard_rows=50)
    assert packed.select((F.col("bin_id") / (1 << 32)).cast("int")).distinct().count() == 8
