"""Byte-level BPE against a public tokenizer library, and round trips."""

from __future__ import annotations

import random

import numpy as np

from meteolake.llm.byte_bpe import BpeTransducer, decode_ids, decode_stream, encode_texts, parse_ranks

SCHEMA = "doc_id long, text string, ids int, n_tokens string"
TEXTS = [None, "", " ", "Hello world, it's 2024!\n\n  Indented", "naïve Übermut – 日本語テキスト 🦊👩‍👩‍👧", "a" * 3000,
         "<|endoftext|>", "x\x00y", "  \r\n\t", "ab" * 2000 + "?!" * 500, "مرحبا بالعالم", "   \n   tail "]


def test_ids_match_the_library_and_decode_to_the_text(spark, ranks_path, library):
    docs = spark.createDataFrame([(n, t, 1, "x") for n, t in enumerate(TEXTS)], SCHEMA)
    found = decode_ids(encode_texts(docs, ranks_path), ranks_path).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["n_tokens"], row["text"]) == (len(ids), text)


def test_transducer_matches_repeated_merging(ranks_path):
    with open(ranks_path, "rb") as file:
        transducer = BpeTransducer(parse_ranks(file.read()))
    rng = random.Random(4)
    for _ in range(1500):
        letters = rng.choice(["ab", "the inga", "aeiounrst", "日本é\n", "\x00\xff 1"])
        piece = "".join(rng.choices(letters, k=rng.randrange(1, 30))).encode()
        assert transducer.encode(piece) == transducer.merge(piece)


def test_tokens_of_long_pieces_are_emitted_on_the_way(ranks_path, library):
    with open(ranks_path, "rb") as file:
        transducer = BpeTransducer(parse_ranks(file.read()))
    rng = random.Random(5)
    for letters in ("ab", "etaoinshr", "日本é"):
        piece = "".join(rng.choices(letters, k=5000))
        assert transducer.encode(piece.encode()) == library.encode_ordinary(piece)


def test_decoding_joins_characters_that_are_cut():
    data = "a日🦊é".encode()
    for size in range(1, 6):
        assert "".join(decode_stream(data[i:i + size] for i in range(0, len(data), size))) == "a日🦊é"
    assert "".join(decode_stream([b"ok\xe6\x97"])) == "ok�"


def test_empty_table(spark, ranks_path):
    docs = spark.createDataFrame([], SCHEMA)
    assert decode_ids(encode_texts(docs, ranks_path), ranks_path).collect() == []
