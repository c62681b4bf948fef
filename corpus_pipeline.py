"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the session, the documents that are left and the folder of the tables, and returns a DataFrame.
``run`` writes each result as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.byte_bpe import installed_ranks
from meteolake.llm.common import whole_text
from meteolake.llm.line_dedup import drop_bitmaps, without_dropped_lines
from meteolake.llm.packing import pack_sequences, token_lengths
from meteolake.llm.quality import fit_quality, quality_scores
from meteolake.llm.simhash import simhash_groups
from meteolake.llm.toxicity import fit_toxicity, toxicity_scores
from meteolake.session import read_table
from meteolake.sources.store import stored

TOXIC_FROM = 0.7
POOR_BELOW = 0.3


def content_key(*columns: str) -> Column:
    """Digest of the columns that a score depends on; unlike an id it is never NULL and never names another text."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def without_rejected(docs: DataFrame, key: Column, rejected: DataFrame, name: str) -> DataFrame:
    """The documents whose key is not among the ``doc_id`` values of ``rejected``."""
    keys = stored(rejected.select(F.col("doc_id").alias("key")).distinct(), name)
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("row_key"))
    return rows.join(keys, F.col("row_key") == F.col("key"), "left_anti").select("row.*")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, also rows that repeat or have a NULL id."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    key = content_key("text")
    scores = toxicity_scores(docs.select(key.alias("key"), "text"), model, id_col="key")
    return without_rejected(docs, key, scores.where(F.col("score") >= TOXIC_FROM), "toxic-keys")


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3, also rows that repeat or have a NULL id."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    key = content_key("text", "source", "lang")
    scores = quality_scores(docs.select(key.alias("key"), "text", "source", "lang"), model, host=F.col("source"),
                            path=F.col("lang"), id_col="key")
    return without_rejected(docs, key, scores.where(F.col("score") < POOR_BELOW), "poor-keys")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that ten or more documents share, and count the characters again.

    Repeated rows count once and rows that share only an id are kept apart.  Documents without an id or text stay as
    they are, and an empty table stays empty.
    """
    kept = without_dropped_lines(docs, drop_bitmaps(docs, min_docs=10, min_length=1))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id.

    A document without an id is kept only if its whole group has none.  Of rows that repeat an id and text, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id",
                   F.sha2(whole_text("text"), 256).alias("digest"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    groups = simhash_groups(keyed.select("key", "row.text"), id_col="key", shingle_words=3, max_bits=2)
    copies = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id.*")).distinct()
    copies = stored(copies.select("digest", F.col("doc_id").alias("copy_id")), "near-duplicate-keys")
    same = (F.col("key.digest") == F.col("digest")) & F.col("key.doc_id").eqNullSafe(F.col("copy_id"))
    return keyed.join(copies, same, "left_anti").dropDuplicates(["key"]).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences by their byte-level BPE tokens.

    Empty and NULL texts and rows that repeat get places of their own; an empty table gives no sequences.
    """
    return pack_sequences(token_lengths(docs, installed_ranks()), F.col("n_tokens"))


STAGES = [
    ("toxicity", reject_toxic),
    ("quality", reject_poor),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
