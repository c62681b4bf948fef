"""Removal of lines that many documents share.

Lines are reduced to hashes.  The hashes are range-partitioned together with document and position, so the rows of
one very common line spread over many partitions, and each sorted partition is read as a stream that picks the first
occurrence in every document.  The result is a compressed bitmap per document instead of rewritten text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.common import ASCII_SPACE, fold_ascii, whole_text
from meteolake.sources.store import stored


def split_lines(text_col: str) -> Column:
    """The lines of a text, split at line feeds; a NULL or empty text has one empty line."""
    return F.split(whole_text(text_col), "\n", -1)


def text_hash(text_col: str) -> Column:
    """Tells the texts of rows that share an id apart."""
    return F.xxhash64(whole_text(text_col))


def line_key(line: Column) -> Column:
    """A line without ASCII white space at both ends and with A-Z in lower case."""
    return fold_ascii(F.btrim(line, F.lit(ASCII_SPACE)))


def drop_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                 min_length: int = 1) -> DataFrame:
    """Mark every line whose key occurs in at least ``min_docs`` documents.

    Returns doc_id, text_hash, n_dropped and ``dropped``, a map from word number to 64-bit word in which bit ``p % 64`` of word
    ``p div 64`` is set if line ``p`` goes.  Only words with a set bit are stored, and only documents that lose a
    line have a row.

    Keys shorter than ``min_length`` characters are never dropped.  A line that repeats within a document counts
    once for it.  A document is known by its id and its text, so rows that repeat both count
    once and rows that share only the id are kept apart; rows with a NULL id are ignored here and so keep
    all their lines.  Other columns of the input are ignored.
    """
    document = ["doc_id", "text_hash"]
    # Hashed before the lines are spread: beside the generator the whole text would be hashed again for each line.
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), text_hash(text_col).alias("text_hash"), split_lines(text_col).alias("lines"))
    lines = texts.select(*document, F.posexplode("lines").alias("pos", "line"))
    keys = lines.select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_length)
    # Two hashes with different seeds make 128 bits.
    hashed = stored(keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"),
                                "doc_id", "text_hash", "pos"), "line-hashes")

    ordered = hashed.repartitionByRange("h1", "h2", *document).sortWithinPartitions("h1", "h2", *document, "pos")
    in_document = Window.partitionBy("h1", "h2", *document).orderBy("pos")
    first_in_document = ordered.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    common = stored(first_in_document.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"))
                    .where(F.col("n_docs") >= min_docs).select("h1", "h2"), "common-lines")

    words = (hashed.join(common, ["h1", "h2"], "left_semi")
             .groupBy(*document, F.expr("pos div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")))
    return words.groupBy(*document).agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def without_dropped_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """``docs`` with the lines that ``bitmaps`` marks taken out of the text; other lines stay, joined by line feeds.

    All columns are returned under their names, and ``count_col``, if given, with the number of lines taken out.
    Documents without a bitmap keep their text as it is, NULL included.
    """
    highest = F.array_max(F.map_keys("dropped"))
    words = F.transform(F.sequence(F.lit(0), highest),
                        lambda w: F.coalesce(F.try_element_at("dropped", w), F.lit(0).cast("long")))
    marks = bitmaps.select(F.col("doc_id").alias("_marked_id"), F.col("text_hash").alias("_marked_text"), words.alias("_marked_words"),
                           F.col("n_dropped").alias("_marked_count"))
    joined = docs.join(marks, (docs[id_col] == marks["_marked_id"]) & (text_hash(text_col) == marks["_marked_text"]),
                       "left")

    def stays(_, pos):
        word = F.get(F.col("_marked_words"), F.shiftright(pos, 6))
        return F.coalesce(F.getbit(word, pos % 64), F.lit(0)) == 0

    rest = F.array_join(F.filter(split_lines(text_col), stays), "\n")
    text = F.when(F.col("_marked_id").isNull(), F.col(text_col)).otherwise(rest)
    count = [F.coalesce("_marked_count", F.lit(0)).alias(count_col)] if count_col else []
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns], *count)
