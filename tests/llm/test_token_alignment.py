"""Token alignment against the public tokenizer libraries and plain counting."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from meteolake.llm import token_alignment
from meteolake.llm.token_alignment import align_tokens

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = ["Hello wonderful world, hello again!", "naïve café 日本語 \U0001f600", "<|endoftext|> and <s> are text", None, "",
         "two  spaces", " leading", "trailing ", "tab\tand\nline", "The rain in Spain stays mainly in the plain.",
         "aaaa" * 300, "Hello wonderful world, hello again!", "▁odd", "1234567 + 89 = 1234656"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in (BYTE_LEVEL, PIECES)]


def aligned_plainly(texts, paths) -> list[tuple]:
    a, b = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    alphabet = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    alphabet |= {chr(256 + n): c for n, c in enumerate(c for c in range(256) if chr(c) not in alphabet)}
    documents = []
    for text in texts:
        encoded = a.encode(" " + (text or ""), add_special_tokens=False)
        left = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                  else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in left) != whole or b"".join(t for _, t in right) != whole:
            documents.append(([], [], [], ""))
            continue
        ends = []
        for side in (left, right):
            at, found = 0, {}
            for n, (i, token) in enumerate(side):
                at += len(token)
                found[at] = (n, i)
            ends.append(found)
        links, groups, starts = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            stops = [side[end][0] + 1 for side in ends]
            groups.append("|".join(",".join(str(i) for i, _ in side[start:stop])
                                   for side, start, stop in zip((left, right), starts, stops)))
            links.append((ends[0][end][1], ends[1][end][1]))
            starts = stops
        documents.append((left, right, links, ";".join(groups)))
    counts = Counter(link for _, _, links, _ in documents for link in links)
    highest = Counter()
    for (_, piece), n in counts.items():
        highest[piece] = max(highest[piece], n)
    return [(n, len(left), len(right), len(links), len(links), groups, sum(counts[x] == highest[x[1]] for x in links),
             sum(counts[x] for x in links)) for n, (left, right, links, groups) in enumerate(documents)]


@pytest.mark.parametrize("run_bytes,fan_in", [(1 << 22, 512), (40, 2)])
def test_matches_plain_counting(spark, paths, monkeypatch, run_bytes, fan_in):
    monkeypatch.setattr(token_alignment, "_RUN_BYTES", run_bytes)
    docs = spark.createDataFrame([(n, t, 5) for n, t in enumerate(TEXTS)], "doc_id long, text string, run int")
    found = align_tokens(docs.coalesce(2), *paths, fan_in=fan_in)
    assert sorted(tuple(r) for r in found.collect()) == aligned_plainly(TEXTS, paths)


def test_repeated_rows_empty_tables_and_kept_digests(spark, paths):
    docs = spark.createDataFrame([("x", "one two"), ("x", "one two"), (None, "one")], "doc_id string, text string")
    rows = align_tokens(docs, *paths, keep=F.length("groups")).orderBy("doc_id", "n_links").collect()
    assert [r.doc_id for r in rows] == [None, "x", "x"]
    assert rows[1] == rows[2] and rows[1].groups > 0 and rows[1].count_sum == 3 + 2
    assert align_tokens(docs.limit(0), *paths).collect() == []


def test_documents_table(spark, paths, sf_tiny):
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).orderBy("doc_id")
    rows = docs.select("doc_id", "text").collect()
    expected = [(rows[n].doc_id, *rest) for n, *rest in aligned_plainly([r.text for r in rows], paths)]
    assert sorted(tuple(r) for r in align_tokens(docs, *paths).collect()) == sorted(expected)
