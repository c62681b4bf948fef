"""Toxicity scores on documents the classifier has not seen.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from meteolake.llm.toxicity import feature_counts, fit_risk, fit_toxicity, token_features, toxicity_scores

DOCS = "doc_id long, text string, toxic string, score string, positive string"
BAD = ["grumbleworm", "snotgoblin", "dunderhead", "muckspout"]


def made_up(spark, n=1200, seed=2):
    rng = random.Random(seed)
    usual = [f"word{chr(97 + a)}{chr(97 + b)}" for a in range(20) for b in range(20)]
    rows, labels = [], []
    for i in range(n):
        toxic = rng.random() < 0.15
        words = rng.choices(usual, k=rng.randrange(5, 120))
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(BAD) + rng.choice(["", "s", "!"]))
        rows.append((i, " ".join(words), "t", "s", "p"))
        labels.append((i, int(toxic), "x"))
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int, text string")


def test_held_out_documents(spark):
    docs, labels = made_up(spark)
    model = fit_toxicity(docs.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 0"))
    known = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    rows = [r for r in toxicity_scores(docs, model).collect() if r["doc_id"] % 2]
    assert np.mean([(r["score"] >= 0.7) == known[r["doc_id"]] for r in rows]) > 0.98


def test_whole_texts_and_odd_rows(spark):
    docs, labels = made_up(spark)
    model = fit_toxicity(docs, labels)
    odd = spark.createDataFrame([(1, None, *"tsp"), (2, "", *"tsp"), (2, "", *"tsp"), (None, "calm words", *"tsp"),
                                 (3, "calm " * 100_000 + "Snotgoblin dunderhead", *"tsp")], DOCS)
    scores = sorted((r["doc_id"] or 0, r["score"]) for r in toxicity_scores(odd, model).collect())
    assert [d for d, _ in scores] == [0, 1, 2, 2, 3]
    assert all(s < 0.1 for _, s in scores[:4]) and scores[4][1] >= 0.7


def test_without_confirmed_texts_or_documents(spark):
    docs, labels = made_up(spark, 30)
    for model in (fit_toxicity(docs, labels.limit(0)), fit_toxicity(docs.limit(0), labels)):
        assert all(r["score"] < 0.1 for r in toxicity_scores(docs, model).collect())
        assert toxicity_scores(docs.limit(0), model).collect() == []


def test_unlabelled_toxic_rows_do_not_count_as_harmless():
    rng = np.random.default_rng(0)
    toxic = np.arange(2000) < 600
    rows = [np.flatnonzero(np.append(rng.random(3) < (0.9 if t else 0.02), rng.random(3) < 0.5)) for t in toxic]
    confirmed = np.arange(2000) < 150
    prior = 450 / 1850
    weights, bias = fit_risk(rows, confirmed, prior, np.zeros(6))
    predicted = np.array([weights[r].sum() + bias > 0 for r in rows])
    assert (predicted == toxic)[150:].mean() > 0.97


def test_a_word_too_rare_for_the_sample_is_learned_from_all_texts(spark):
    docs, labels = made_up(spark, 4000)
    rare = [(10_000 + i, f"wordaa wordab fizzlewart wordac{chr(97 + i)}", "t", "s", "p") for i in range(12)]
    more = spark.createDataFrame([(r[0], 1, "x") for r in rare], "doc_id long, toxic int, text string")
    model = fit_toxicity(docs.union(spark.createDataFrame(rare, DOCS)), labels.union(more), max_positive=40,
                         max_unlabelled=300)
    odd = spark.createDataFrame([(1, "wordba fizzlewart wordbb", *"tsp"), (2, "wordba wordbb", *"tsp")], DOCS)
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(odd, model).collect()}
    assert scores[1] > 0.3 > 0.1 > scores[2]


def test_feature_counts_match_the_features_of_each_token(spark):
    texts = {1: "Ärger, ärger! don't anger42angered", 2: None, 3: "x anger", 4: "ANGERS"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    toxic = spark.createDataFrame([(1, True)], "doc_id long, is_toxic boolean")
    expected = {}
    for doc_id, text in texts.items():
        for bucket in set().union(*map(token_features, (text or "").lower().split())):
            known = expected.setdefault(bucket, [0, 0])
            known[0] += doc_id == 1
            known[1] += 1
    found = {r.bucket: [r.n_toxic, r.n_docs] for r in feature_counts(docs, toxic, "doc_id", "text").collect()}
    assert found == expected
