"""Document lengths in token files that the test writes."""

from __future__ import annotations

import random
import tempfile

import numpy as np

from meteolake.llm.token_counts import count_tokens, read_token_blocks

END = 50256


def test_documents_that_span_blocks(spark):
    rng = random.Random(6)
    root = tempfile.mkdtemp(prefix="token-files-")
    expected = []
    for name in ("a.bin", "b.bin", "empty.bin"):
        lengths = [] if name == "empty.bin" else [rng.choice([0, 1, 5, 700]) for _ in range(200)]
        ids = [t for n in lengths for t in [*([7] * n), END]]
        if name == "b.bin":
            ids, lengths = [*ids, 1, 2, 3], [*lengths, 3]
        np.array(ids, "<u2").tofile(f"{root}/{name}")
        expected += [(name, n, length) for n, length in enumerate(lengths)]
    for block_bytes in (2, 64, 1 << 20):
        if block_bytes == 2:  # one token in each block
            blocks = read_token_blocks(spark, f"{root}/b.bin", block_bytes)
            wanted = [e for e in expected if e[0] == "b.bin"]
        else:
            blocks, wanted = read_token_blocks(spark, root, block_bytes), expected
        found = count_tokens(blocks, END).collect()
        assert sorted((r["file"].rsplit("/", 1)[1], r["doc_index"], r["n_tokens"]) for r in found) == sorted(wanted)


def test_files_larger_than_one_value_may_be(spark):
    root = tempfile.mkdtemp(prefix="token files %-")
    lengths = [n % 7 for n in range(3000)]  # one token in a block, so the blocks fill several groups
    np.array([t for n in lengths for t in [*([7] * n), END]], "<u2").tofile(f"{root}/large.bin")
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "1000")
    try:
        found = count_tokens(read_token_blocks(spark, root, block_bytes=2), END).collect()
    finally:
        spark.conf.unset(limit)
    assert [r["n_tokens"] for r in sorted(found, key=lambda r: r["doc_index"])] == lengths


def test_null_and_empty_blocks_and_clashing_columns(spark):
    rows = [("f", 0, np.array([1, END, 2], "<u4").tobytes(), 5), ("f", 1, None, 5), ("f", 2, b"", 5),
            ("f", 3, np.array([3, END], "<u4").tobytes(), 5)]
    blocks = spark.createDataFrame(rows, "file string, block int, tokens binary, lengths int")
    found = count_tokens(blocks, END, token_bytes=4).collect()
    assert sorted(map(tuple, found)) == [("f", 0, 1), ("f", 1, 2)]
    assert count_tokens(blocks.limit(0), END).collect() == []
