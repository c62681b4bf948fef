"""Quality scores: accuracy on documents the classifier has not seen, and the pull of their sites."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from meteolake.llm.quality import fit_quality, quality_scores

DOCS = "doc_id long, text string, site string, part string, evidence string, score string"


def made_up_text(rng, good):
    """Sentences for good documents and strings of signs for poor ones; made up for the test."""
    words = ["river", "stone", "walks", "under", "bright", "morning", "and", "slowly", "the"]
    if good:
        return " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(rng.randrange(3, 30)))
    return " ".join(rng.choice(["$$$", "CLICK", "|", "000", "!!!", "buy"]) for _ in range(rng.randrange(5, 90)))


def corpus(spark, n=400, seed=1):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        host = rng.choice(["clean", "mixed", "spam"])
        good = rng.random() < {"clean": 0.95, "mixed": 0.5, "spam": 0.05}[host]
        rows.append((i, made_up_text(rng, good), host, rng.choice("ab"), "e", "s"))
        labels.append((i, int(good), "x"))
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, text string")


def test_held_out_documents(spark):
    docs, labels = corpus(spark)
    model = fit_quality(docs, labels.where("doc_id % 2 = 0"))
    scores = quality_scores(docs, model, F.col("site"), F.col("part")).join(labels, "doc_id").where("doc_id % 2 = 1")
    assert np.mean([(r["score"] > 0.5) == r["quality"] for r in scores.collect()]) > 0.95


def test_sparse_sites_shrink_towards_their_host_and_hosts_towards_all(spark):
    docs, labels = corpus(spark)
    model = fit_quality(docs, labels)
    good = made_up_text(random.Random(3), True)
    more = spark.createDataFrame([(9001, good, "new", "a", "e", "s"), (9002, good, "spam", "new", "e", "s"),
                                  (9003, None, None, None, "e", "s"), (9003, "", None, None, "e", "s"),
                                  (None, good * 500, "clean", "a", "e", "s")], DOCS)
    rows = quality_scores(docs.unionByName(more), model, F.col("site"), F.col("part")).collect()
    assert len(rows) == 405
    assert all(0 <= r["score"] <= 1 for r in rows)
    site = {(r["host"], r["path"]): r["site_quality"] for r in rows}
    assert site["spam", "a"] < site["spam", "new"] < site["new", "a"] < site["clean", "a"]
    assert 0.3 < site["new", "a"] < 0.7


def test_without_labels_or_documents(spark):
    docs, labels = corpus(spark, 20)
    untrained = fit_quality(docs, labels.limit(0))
    assert {round(r["score"], 6) for r in quality_scores(docs, untrained, F.col("site"), F.col("part")).collect()} == {0.5}
    empty = quality_scores(docs.limit(0), fit_quality(docs.limit(0), labels), F.col("site"), F.col("part"))
    assert empty.collect() == []
    assert empty.columns == ["doc_id", "host", "path", "evidence", "site_quality", "score"]
