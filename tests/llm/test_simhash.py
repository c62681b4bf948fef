"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from meteolake.llm.simhash import close_pairs, fingerprint_links, simhash_groups, text_fingerprint

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def slow_fingerprint(text: str, n: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_of_odd_texts():
    for text in ["", " \t\n", "One", "one two", "A b C d a B c", "İ ß \x1c x\x85y   z", "é " * 9000, "a\x00b c"]:
        assert text_fingerprint(text.encode(), 3) == slow_fingerprint(text)


def test_groups_match_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = [(90, None), (91, ""), (92, "  "), (93, "word"), (94, "WORD")]
    for base in range(6):
        words = [str(rng.randrange(10_000)) for _ in range(400)]
        for copy in range(8):
            changed = list(words)
            for _ in range(copy % 4):
                changed[rng.randrange(400)] = "other"
            rows.append((base * 10 + copy, " ".join(changed)))
    docs = spark.createDataFrame([(*r, "f", "c") for r in rows], SCHEMA)
    found = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash_groups(docs).collect()}
    prints = {d: slow_fingerprint(t or "") for d, t in rows}
    label = slow_components(prints, 2)
    assert found == {d: (prints[d], label[d]) for d in prints}
    assert len(set(label.values())) < len(label) - 6


def test_links_at_the_limit_are_found_and_none_beyond(spark):
    rng = random.Random(1)
    values = [0, (1 << 64) - 1]
    for _ in range(60):
        base = rng.getrandbits(64)
        for flips in range(4):
            values.append(base ^ sum(1 << b for b in rng.sample(range(64), flips)))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    found = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2).collect()
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {(min(r), max(r)) for r in found} == expected


def test_pivot_table_loses_no_pair_in_a_large_group():
    rng = np.random.default_rng(0)
    prints = np.unique(rng.integers(0, 1 << 11, 1500, dtype=np.uint64))
    references = rng.integers(0, 1 << 64, 32, dtype=np.uint64)
    i, j = close_pairs(prints, references, 2)
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1))
    assert {(min(p), max(p)) for p in zip(i.tolist(), j.tolist())} == set(map(tuple, near.tolist()))


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []
