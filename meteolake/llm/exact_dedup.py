"""Exact duplicate removal with keyed streaming state.

Every text is reduced to a digest.  A stream folds the digests into state kept in RocksDB, which has no expiry: for
each digest it holds how many texts arrived, and the identifier and content locator of the one that stays.  Texts
that share a digest are hits; their full bytes are compared before they count as copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import fold_ascii, whole_text
from meteolake.session import work_dir
from meteolake.sources.store import stored

# State on disk, for many partitions: each store is closed after its batch and reserves no space ahead for its log.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256_hex(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def update_digest_state(arrivals: DataFrame, state_dir: str) -> None:
    """Fold a stream of (digest, doc_id, locator) rows into the state at ``state_dir`` and stop when it is drained.

    Calling it again with the same folder continues from the stored state and reads only files that are new.
    """
    spark = arrivals.sparkSession
    state = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (state.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", state_dir).trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def read_digest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state as a table: digest, keep (doc_id, locator), group_size."""
    state = spark.read.format("statestore").load(state_dir)
    return state.select("key.digest", F.col("value.max").alias("keep"), F.col("value.count").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     locator: Column | None = None,
                     digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Find texts that are equal after lower-casing A-Z; of equal texts the row with the largest id stays.

    ``locator`` says where a row's content lies and must differ between rows; the id is used when it is not given.
    Returns one row per input row: doc_id, keep_id (id of the row that stays), group_size, kept, digest.

    NULL texts count as empty.  A NULL id is lower than any other.  Rows that repeat an id stay apart by their
    locator, so exactly one row of a group is kept.  An empty table gives an empty result.  Other columns of the
    input are ignored, whatever their names.
    """
    spark = docs.sparkSession
    where = (F.col(id_col) if locator is None else locator).cast("string")
    texts = docs.select(F.col(id_col).alias("doc_id"), where.alias("locator"),
                        fold_ascii(whole_text(text_col)).alias("text"))
    path = work_dir(spark, "text-digests")
    texts.select(digest(F.col("text")).alias("digest"), "doc_id", "locator").write.parquet(path)
    rows = spark.read.schema(f"digest string, doc_id {docs.schema[id_col].dataType.simpleString()}, locator string") \
        .parquet(path)
    if rows.isEmpty():
        return _result(rows.withColumns({"keep": F.struct("doc_id", "locator"), "group_size": F.lit(0).cast("long")}))

    state_dir = work_dir(spark, "digest-state")
    update_digest_state(spark.readStream.schema(rows.schema).parquet(path), state_dir)
    state = read_digest_state(spark, state_dir)
    grouped = rows.join(state, "digest")

    hits = grouped.where("group_size > 1").select("digest", "locator")
    hit_texts = texts.join(hits, "locator")
    clashes = stored(hit_texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                     .where("low <> high").select("digest"), "digest-clashes")
    if clashes.isEmpty():
        return _result(grouped)
    # Different texts under one digest: their groups are formed by the text itself.
    apart = hit_texts.join(clashes, "digest", "left_semi")
    by_text = apart.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "locator")).alias("keep"),
                                                  F.count(F.lit(1)).alias("group_size"))
    return _result(grouped.join(clashes, "digest", "left_anti").unionByName(
        apart.join(by_text, ["digest", "text"]).select(*grouped.columns)))


def _result(grouped: DataFrame) -> DataFrame:
    return grouped.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                          F.col("locator").eqNullSafe(F.col("keep.locator")).alias("kept"), "digest")
