"""Shared lines against a count in plain Python."""

from __future__ import annotations

import random
import string
from collections import defaultdict

from meteolake.llm.line_dedup import drop_bitmaps, without_dropped_lines

SCHEMA = "doc_id long, pos string, text string, dropped int, n_dropped int, word int"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def frame(spark, rows):
    return spark.createDataFrame([(d, "p", t, 1, 2, 3) for d, t in rows], SCHEMA)


def by_hand(rows, min_docs):
    docs_of = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(FOLD)

    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_of[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        rest = [x for x in lines if not key(x) or len(docs_of[key(x)]) < min_docs]
        out.append((doc_id, "\n".join(rest), len(lines) - len(rest)))
    return sorted(out)


def check(spark, rows, min_docs):
    docs = frame(spark, rows)
    kept = without_dropped_lines(docs, drop_bitmaps(docs, min_docs=min_docs), count_col="gone")
    assert kept.columns == [*docs.columns, "gone"]
    assert sorted((r["doc_id"], r["text"] or "", r["gone"]) for r in kept.collect()) == by_hand(rows, min_docs)


def test_random_texts(spark):
    rng = random.Random(5)
    lines = ["Shared", " shared\t", "", "   ", "\x0b", "Ünique", "ünique", "b\r", "c", *map(str, range(30))]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.choice([1, 3, 70, 200])))) for n in range(40)]
    check(spark, rows + [(100, None), (101, ""), (102, "\n\n")], 4)


def test_repeats_within_one_document_count_once(spark):
    check(spark, [(1, "x\nx\nx"), (2, "x\ny"), (3, "y")], 3)


def test_every_line_of_a_long_document_can_go(spark):
    shared = "\n".join(f"line {n}" for n in range(5000))
    check(spark, [(1, shared), (2, shared), (3, "own\n" + shared)], 3)


def test_empty_table(spark):
    docs = frame(spark, [])
    assert without_dropped_lines(docs, drop_bitmaps(docs)).collect() == []


def test_a_null_text_stays_null(spark):
    docs = frame(spark, [(1, None), (None, "a"), (2, "a"), (3, "a")])
    kept = without_dropped_lines(docs, drop_bitmaps(docs, min_docs=2))
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == [(1, None), (2, ""), (3, ""), (None, "a")]


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    rows = [(n, f"shared\nline {n}") for n in range(10)] + [(99, "shared\nown"), (99, "precious\nshared")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = without_dropped_lines(docs, drop_bitmaps(docs, min_docs=10))
    assert sorted(r.text for r in kept.where("doc_id = 99").collect()) == ["own", "precious"]
