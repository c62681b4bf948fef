"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifier is trained on positive and unlabelled texts.  The risk
that it minimises counts the unlabelled texts as harmless, takes out the part that the share of toxic texts among
them explains, and never lets the rest fall below zero.  Features are words and their first letters, which also
catch inflected forms that no example contains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import small_batches, whole_text
from meteolake.session import spread_for_parallelism

N_BUCKETS = 1 << 20
_PREFIXES = (4, 5, 6)
_WORD = regex.compile(r"\p{L}+")
_MAX_TOKENS = 200_000


@dataclass
class ToxicityModel:
    """Weights of the feature buckets that speak for or against toxicity, and the log-odds without any of them."""

    bias: float = -4.0
    weights: dict[int, float] = field(default_factory=dict)


def token_features(token: str) -> set[int]:
    """Buckets of the words in a lower-case token and of their first letters."""
    names = set()
    for word in _WORD.findall(token):
        names.add(word)
        names.update(f"{word[:n]}*" for n in _PREFIXES if len(word) >= n)
    return {zlib.crc32(name.encode()) % N_BUCKETS for name in names}


class _TokenHits(dict):
    """For each token the features that a model knows; most tokens have none."""

    def __init__(self, known):
        super().__init__()
        self.known = known

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) > _MAX_TOKENS:
            self.clear()
        hits = self[token] = tuple(f for f in token_features(token) if self.known is None or f in self.known)
        return hits


def _text_features(text: str, hits: _TokenHits) -> set[int]:
    return set().union(*map(hits.__getitem__, set(text.lower().split())))


def fit_risk(rows: list[np.ndarray], positive: np.ndarray, prior: float, start: np.ndarray, steps: int = 400,
             rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Fit a linear classifier by the non-negative risk for positive and unlabelled rows.

    ``rows`` holds the feature numbers of each row, counted from 0, and ``start`` the weights to begin with, towards
    which they are held.  Returns the weights and the bias.
    """
    sizes = np.array([len(r) for r in rows])
    row_of, columns = np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows).astype(np.int64)
    n_features = len(start)
    params = np.append(start, np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    share_positive = positive / positive.sum()
    share_unlabelled = ~positive / (~positive).sum()
    for step in range(1, steps + 1):
        z = params[-1] + np.bincount(row_of, weights=params[columns], minlength=len(rows))
        probability = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_negative = np.logaddexp(0, z)
        negative_risk = share_unlabelled @ as_negative - prior * (share_positive @ as_negative)
        negative_slope = (share_unlabelled - prior * share_positive) * probability
        if negative_risk >= 0:
            slope = prior * share_positive * (probability - 1) + negative_slope
        else:
            slope = -negative_slope  # the classifier has begun to memorise: step back
        gradient = np.append(np.bincount(columns, weights=slope[row_of], minlength=n_features), slope.sum())
        gradient[:-1] += decay * (params[:-1] - start)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return params[:-1], float(params[-1])


def feature_counts(docs: DataFrame, toxic_ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """bucket, n_toxic and n_docs: how many confirmed toxic texts and how many texts of all have each feature.

    Features are those of ``token_features``, over whole texts and all rows.
    """
    words = F.filter(F.array_distinct(F.split(F.lower(whole_text(text_col)), r"\P{L}+")), lambda w: w != "")
    starts = [F.transform(F.filter("words", lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))
              for n in _PREFIXES]
    buckets = F.array_distinct(F.transform(F.concat("words", *starts), lambda name: F.crc32(name) % N_BUCKETS))
    # A merge join at every size: the toxic ids grow with the labels, so they are not to be broadcast.
    found = docs.join(toxic_ids.hint("merge"), id_col, "left").select("is_toxic", words.alias("words")).select(
        "is_toxic", F.explode(buckets).alias("bucket"))
    return found.groupBy("bucket").agg(F.count("is_toxic").alias("n_toxic"), F.count(F.lit(1)).alias("n_docs"))


def choose_features(counts: DataFrame, n_toxic: int, n_docs: int, min_z: float, min_docs: int,
                    min_ratio: float) -> dict[int, float]:
    """Features that speak for toxicity, with the logarithm of how much more frequent they are in toxic texts."""
    in_toxic, in_any = F.col("n_toxic") / n_toxic, F.col("n_docs") / n_docs
    pooled = (F.col("n_toxic") + F.col("n_docs")) / (n_toxic + n_docs)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_docs))
    chosen = counts.where((F.col("n_toxic") >= min_docs) & (in_toxic >= min_ratio * in_any)
                          & (in_toxic - in_any >= min_z * error))
    # At most one row for each of the N_BUCKETS buckets.
    return {r.bucket: r.ratio for r in chosen.select("bucket", F.log(in_toxic / in_any).alias("ratio")).collect()}


def fit_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float | None = None, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", max_positive: int = 4000,
                 max_unlabelled: int = 8000, min_z: float = 5.0, min_docs: int = 5,
                 min_ratio: float = 2.0) -> ToxicityModel:
    """Learn which features speak for toxicity from all texts, and their weights from a sample.

    ``confirmed`` holds ids and labels; label 1 confirms that a text is toxic.  ``prior`` is the share of toxic
    texts in ``docs``; by default it is taken to be the share of label 1 among the labels that are not NULL.

    Features are counted over all confirmed toxic texts and all of ``docs``.  They enter if they are ``min_ratio``
    times as frequent in toxic texts, by at least ``min_z`` standard errors, and occur in ``min_docs`` of them.  Their
    weights are fitted on about ``max_positive`` confirmed toxic texts and ``max_unlabelled`` texts of ``docs``; those
    of words too rare for the sample start from the counts.
    Without any confirmed text the model scores every text alike, near 0.
    """
    labels = confirmed.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    toxic_ids = labels.where(F.col(label_col) == 1).select(id_col, F.lit(True).alias("is_toxic")).distinct()
    n_labels, n_positive = labels.agg(F.count(F.lit(1)), F.count_if(F.col(label_col) == 1)).first()
    texts = docs.select(id_col, text_col)
    n_docs, n_toxic = texts.select(id_col).join(toxic_ids, id_col, "left").agg(
        F.count(F.lit(1)), F.count("is_toxic")).first()
    if not n_toxic:
        return ToxicityModel()
    prior = min(0.5, max(1e-4, n_positive / n_labels if prior is None else prior))
    ratios = choose_features(feature_counts(texts, toxic_ids, id_col, text_col), n_toxic, n_docs, min_z, min_docs,
                             min_ratio)

    def part(ids: DataFrame, size: int, wanted: int) -> DataFrame:
        chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < min(1.0, wanted / size) * (1 << 20)
        return ids.where(chance).select(F.col(id_col).alias("sample_id"))

    sample = (part(toxic_ids, n_toxic, max_positive).withColumn("positive", F.lit(True))
              .unionByName(part(docs, n_docs, max_unlabelled).withColumn("positive", F.lit(False))))
    sampled = docs.select(id_col, F.make_valid_utf8(whole_text(text_col)).alias("_text")).join(
        F.broadcast(sample), F.col(id_col) == F.col("sample_id")).select("positive", "_text")
    number = {bucket: n for n, bucket in enumerate(sorted(ratios))}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = _TokenHits(number)
        for batch in small_batches(batches):
            found = [[number[f] for f in _text_features(t.as_py(), hits)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             ["positive", "features"])

    table = sampled.mapInArrow(scan, "positive boolean, features array<int>").toArrow()
    positive = table["positive"].to_numpy(zero_copy_only=False).astype(bool)
    if not positive.any() or positive.all():
        return ToxicityModel()
    rows = [np.array(f, dtype=np.int64) for f in table["features"].to_pylist()]
    # Only features that the sample hardly holds keep what their counts say.  A word and its beginnings share it.
    in_sample = np.bincount(np.concatenate([r for r, p in zip(rows, positive) if p]), minlength=len(number))
    from_counts = np.array([ratios[bucket] for bucket in number]) / (1 + len(_PREFIXES))
    start = np.where(in_sample < min_docs, from_counts, 0.0)
    weights, bias = fit_risk(rows, positive, prior, start)
    return ToxicityModel(bias, dict(zip(number, weights.tolist())))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id and score, the probability that a whole text is toxic, for every row.

    NULL and empty texts get the score of a text without any known feature.  Repeated rows are scored each; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.make_valid_utf8(whole_text(text_col)).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, weight = _TokenHits(model.weights), model.weights.__getitem__
        for batch in small_batches(batches):
            z = np.array([model.bias + sum(map(weight, _text_features(t.as_py(), hits))) for t in batch.column(1)])
            scores = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return spread_for_parallelism(texts).mapInArrow(scan, f"doc_id {id_type}, score double")
