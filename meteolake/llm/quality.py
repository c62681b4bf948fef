"""Quality scores that combine a document classifier with what is known about its site.

A logistic classifier on the make-up of the text gives each document's own evidence.  Sites add theirs: the mean
quality of a host is shrunk towards the mean of all documents, and that of a path within the host towards its host,
the more the fewer documents there are.  How strongly is estimated from how much the hosts differ.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import small_batches, whole_text
from meteolake.session import spread_for_parallelism
from meteolake.sources.store import stored

# Byte classes whose shares describe a text; bytes of other letters count as lower case.
_CLASSES = [string.ascii_uppercase, string.digits, " ", "\n", ".,;:'\"()-?", "|", "!", "#$%&*+/<=>@[\\]^_`{}~"]
_BYTE_CLASS = np.full(256, len(_CLASSES))
for _n, _chars in enumerate(_CLASSES):
    _BYTE_CLASS[list(_chars.encode())] = _n
N_FEATURES = len(_CLASSES) + 3


@dataclass
class QualityModel:
    """Weights of the standardised text features; without training every text has even odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float = 0.0


def text_features(text: bytes) -> np.ndarray:
    """Shares of the byte classes, share of different words, mean word length and number of words."""
    counts = np.bincount(_BYTE_CLASS[np.frombuffer(text, np.uint8)], minlength=len(_CLASSES) + 1)
    words = text.split()
    n_words = max(1, len(words))
    return np.array([*np.sqrt(counts[:-1] / max(1, len(text))), len(set(words)) / n_words ** 0.9,
                     np.log1p(len(text) / n_words), np.log1p(len(words))])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = 20_000, steps: int = 30) -> QualityModel:
    """Fit the classifier on a sample of about ``max_rows`` labelled documents (1 good, 0 poor)."""
    untrained = QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES))
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    n_known = known.count()
    if not n_known:
        return untrained
    chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < min(1.0, max_rows / n_known) * (1 << 20)
    sample = known.where(chance).select(F.col(id_col).alias("sample_id"), F.col(label_col).cast("int").alias("label"))
    texts = docs.select(id_col, whole_text(text_col).cast("binary").alias("_text")).join(
        F.broadcast(sample), F.col(id_col) == F.col("sample_id")).select("label", "_text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array([text_features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["label", "features"])

    table = texts.mapInArrow(scan, "label int, features array<double>").toArrow()
    y = table["label"].to_numpy().astype(float)
    if not 0 < y.sum() < len(y):
        return untrained
    x = table["features"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    design = np.column_stack([(x - mean) / scale, np.ones(len(y))])
    penalty = np.append(np.full(N_FEATURES, 1.0), 1e-6)
    w = np.zeros(N_FEATURES + 1)
    for _ in range(steps):  # Newton steps for the penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + penalty * w
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        w -= np.linalg.solve(curve, slope)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def text_evidence(docs: DataFrame, model: QualityModel, id_col: str, text_col: str, host: Column,
                  path: Column) -> DataFrame:
    """doc_id, host, path and the classifier's log-odds of good quality for every document."""
    texts = docs.select(F.col(id_col).alias("doc_id"), host.cast("string").alias("host"),
                        path.cast("string").alias("path"), whole_text(text_col).cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x = np.array([text_features(t.as_py()) for t in batch.column(3)])
            odds = np.clip((x - model.mean) / model.scale @ model.weights + model.bias, -30, 30)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(odds)],
                                             ["doc_id", "host", "path", "evidence"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return spread_for_parallelism(texts).mapInArrow(
        scan, f"doc_id {id_type}, host string, path string, evidence double")


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def quality_scores(docs: DataFrame, model: QualityModel, host: Column, path: Column, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every document: doc_id, host, path, evidence, site_quality and score (0 to 1, higher is better).

    ``site_quality`` is the posterior mean quality of the document's path.  The score adds to the evidence what the
    path's log-odds differ from those of all documents.  Rows with a NULL host or path form a site of their own.
    NULL texts count as empty.  Repeated rows are scored each; an empty table gives an empty result.
    """
    rows = stored(text_evidence(docs, model, id_col, text_col, host, path), "quality-evidence")
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    paths = stored(rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("good")),
                   "quality-sites")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total, good, n_hosts, squares = hosts.agg(
        F.sum("host_n"), F.sum("host_good"), F.count(F.lit(1)),
        F.sum(F.col("host_good") ** 2 / F.col("host_n"))).first()
    if not total:
        return rows.select("*", F.lit(0.5).alias("site_quality"), F.lit(0.5).alias("score"))
    prior = min(1 - 1e-6, max(1e-6, good / total))
    # Moment estimate of the variance between hosts, beyond what chance within hosts explains.
    noise = prior * (1 - prior)
    between = max(0.0, squares - good * good / total - (n_hosts - 1) * noise) / total
    strength = min(1e6, max(10.0, noise / between - 1)) if between > 0 else 1e6

    host_mean = (F.col("host_good") + strength * prior) / (F.col("host_n") + strength)
    path_mean = (F.col("good") + strength * host_mean) / (F.col("n") + strength)
    sites = stored(paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host"))).select(
        F.col("p.host").alias("site_host"), F.col("path").alias("site_path"), path_mean.alias("site_quality")),
        "quality-posteriors")
    same_site = rows["host"].eqNullSafe(sites["site_host"]) & rows["path"].eqNullSafe(sites["site_path"])
    shifted = F.col("evidence") + _log_odds(F.col("site_quality")) - float(np.log(prior / (1 - prior)))
    return rows.join(sites, same_site).select("doc_id", "host", "path", "evidence", "site_quality",
                                              (1 / (1 + F.exp(-shifted))).alias("score"))
