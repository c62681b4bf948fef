"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet`` and the other corpus tables.  Results
carry ids, counts and digests; the operators themselves return the full outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.byte_bpe import decode_ids, encode_texts, installed_ranks
from meteolake.llm.embedding_dedup import similar_vectors
from meteolake.llm.exact_dedup import exact_duplicates
from meteolake.llm.line_dedup import drop_bitmaps, split_lines, without_dropped_lines
from meteolake.llm.packing import pack_sequences, token_lengths
from meteolake.llm.quality import fit_quality, quality_scores
from meteolake.llm.simhash import simhash_groups
from meteolake.llm.token_alignment import align_tokens
from meteolake.llm.toxicity import fit_toxicity, toxicity_scores
from meteolake.llm.vector_search import top_inner_products
from meteolake.session import read_table


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal documents: doc_id, keep_id, group_size, kept, text_sha256."""
    docs = read_table(spark, sf_dir, "documents")
    row_in_file = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    return exact_duplicates(docs, locator=row_in_file).withColumnRenamed("digest", "text_sha256")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped because ten or more documents share them: doc_id, n_lines, n_dropped, kept_sha256."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    bitmaps = drop_bitmaps(docs, min_docs=10, min_length=1)
    counted = docs.withColumn("n_lines", F.size(split_lines("text")).cast("long"))
    kept = without_dropped_lines(counted, bitmaps, count_col="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents encoded to byte-level BPE tokens and decoded again: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The rank file is that of ``installed_ranks``.
    """
    ranks_path = installed_ranks()
    decoded = decode_ids(encode_texts(read_table(spark, sf_dir, "documents"), ranks_path), ranks_path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked at two or fewer fingerprint bits: doc_id, fingerprint, component_id."""
    groups = simhash_groups(read_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    Documents with a checksum remainder of 1 are held out: the model learns nothing from their labels or texts.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs.where(~held_out), read_table(spark, sf_dir, "labels").where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, its source being the host and its language the path: see ``quality_scores``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source", "lang")
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_scores(docs, model, host=F.col("source"), path=F.col("lang"))


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences by their byte-level BPE tokens: see ``pack_sequences``."""
    return pack_sequences(token_lengths(read_table(spark, sf_dir, "documents"), installed_ranks()), F.col("n_tokens"))


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectors linked at a cosine of 0.95 or more: vec_id, n_links, component_id, kept."""
    linked = similar_vectors(read_table(spark, sf_dir, "embeddings"), min_cosine=0.95)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level and piece tokens of every document aligned: see ``align_tokens``; the groups come as a digest.

    The tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"), keep=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def vector_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector: query_id, rank, vec_id, score."""
    return top_inner_products(read_table(spark, sf_dir, "embeddings"), "vec_id % 100 = 0", k=10)
