"""Runs of repeated words against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteolake.llm.periodic_runs import find_runs, periodic_runs


def runs_by_brute_force(words) -> list[tuple[int, int, int]]:
    """Every stretch with its smallest period that cannot be extended, tried one period at a time."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)  # smaller periods come first
            start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def runs_of(texts: list[list[int]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, with all texts searched together."""
    words, starts = [], []
    for n, text in enumerate(texts):
        starts.append(len(words))
        words += [*text, 1_000_000 + n]
    found = find_runs(np.array(words, dtype=np.int64), np.array(starts))
    owner = [np.searchsorted(starts, s, side="right") - 1 for s, _, _ in found]
    return [[(s - starts[n], length, p) for (s, length, p), o in zip(found, owner) if o == n]
            for n in range(len(texts))]


@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4))
@settings(max_examples=300, deadline=None)
def test_small_alphabets_match_brute_force(texts):
    assert runs_of(texts) == [runs_by_brute_force(t) for t in texts]


@pytest.mark.parametrize("seed", range(40))
def test_nested_and_long_periods_match_brute_force(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(3):
        text = []
        while len(text) < 700:
            root = [rng.randrange(3) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 40, 64, 90]))]
            if rng.random() < 0.5:  # a root that is itself partly periodic
                root = root[:3] * rng.randrange(2, 9) + root
            text += root * rng.choice([1, 2, 4, 5]) + root[:rng.randrange(len(root))]
        texts.append(text)
    assert runs_of(texts) == [runs_by_brute_force(t) for t in texts]


def test_texts_are_collapsed(spark):
    rows = [(1, "go " * 6 + "home", 9), (2, None, 9), (3, "", 9), (4, "x\ty z\n x", 9),
            (5, "a " + "b c " * 4 + "b d", 9), (5, "a " + "b c " * 4 + "b d", 9), (None, "one two", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()),
                 key=str)
    assert got == sorted([
        (1, [(0, 6, 1)], "go home"), (2, [], ""), (3, [], ""), (4, [], "x y z x"),
        (5, [(1, 9, 2)], "a b c d"), (5, [(1, 9, 2)], "a b c d"), (None, [], "one two")], key=str)
    assert periodic_runs(docs.limit(0)).collect() == []


def test_long_text(spark):
    words = [str(n) for n in range(5000)]
    docs = spark.createDataFrame([(1, " ".join(words * 5))], "doc_id long, text string")
    row = periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 25000, 5000)]
    assert row.collapsed == " ".join(words)
