"""Document lengths in flat token files that have no index.

A token file is nothing but token ids, with an end-of-document id after each document.  Files are cut into blocks that
tasks read by themselves, so a file may be of any size.  Each block is searched for that id with one vectorised
comparison and reports only the lengths between separators.  A running sum over the separator counts, first within
groups of blocks and then over the groups, numbers the documents and joins those that span several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.sources.store import stored

_TASK_BYTES = 128 << 20
_GROUP_BLOCKS = 1024


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """The files below ``path`` as blocks: file, block and tokens (up to ``block_bytes`` bytes).

    Spark only lists the files; tasks read the byte range of each block through ``pyarrow.fs``, which must know the
    store (local or mounted folders, HDFS, S3, GCS and others).  ``block_bytes`` must hold whole tokens.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), "length")
    total = files.agg(F.sum("length")).first()[0] or 0
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))
    ranges = files.select("file", F.posexplode(starts).alias("block", "start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    store, place = FileSystem.from_uri(quote(row["file"], safe=":/@"))
                    name, file = row["file"], store.open_input_file(place)
                tokens = file.read_at(block_bytes, row["start"])
                yield pa.RecordBatch.from_pylist([{"file": name, "block": row["block"], "tokens": tokens}], schema)

    schema = pa.schema([("file", pa.string()), ("block", pa.int32()), ("tokens", pa.binary())])
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // _TASK_BYTES))
    return ranges.repartition(tasks).mapInArrow(read, "file string, block int, tokens binary")


def count_tokens(blocks: DataFrame, separator: int, token_bytes: int = 2) -> DataFrame:
    """Length of every document in token files: file, doc_index (from 0, in file order) and n_tokens.

    ``blocks`` has file, block (rising within the file) and tokens, little-endian unsigned ids of ``token_bytes``
    bytes each.  The separator does not count.  Tokens after the last separator of a file form a document of their
    own; an empty document has length 0.  NULL and empty blocks hold no tokens.
    """
    kind = np.dtype(f"<u{token_bytes}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = []
            for tokens in batch.column(2):
                ids = np.frombuffer(tokens.as_py() or b"", kind)
                ends = np.concatenate([[-1], np.flatnonzero(ids == separator), [len(ids)]])
                lengths.append(np.diff(ends) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lengths, pa.list_(pa.int64()))],
                ["file", "block", "lengths"])

    found = stored(blocks.select("file", F.col("block").cast("long").alias("block"), "tokens").mapInArrow(
        scan, "file string, block long, lengths array<long>"), "block-lengths")
    # A block with n separators has n + 1 lengths: the first continues the document before, the last goes on.
    group = F.floor(F.col("block") / _GROUP_BLOCKS).alias("group")
    counts = found.select("file", group, "block", (F.size("lengths") - 1).cast("long").alias("n"))

    def before(order: str, *keys: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    groups = counts.groupBy("file", "group").agg(F.sum("n").alias("n")).select(
        F.col("file").alias("in_file"), F.col("group").alias("in_group"), before("group", "file").alias("before_group"))
    firsts = counts.withColumn("in_group_before", before("block", "file", "group")).join(
        groups, F.col("file").eqNullSafe(F.col("in_file")) & (F.col("group") == F.col("in_group"))).select(
        "in_file", F.col("block").alias("in_block"),
        (F.col("before_group") + F.col("in_group_before")).alias("first_index"))
    same_block = F.col("file").eqNullSafe(F.col("in_file")) & (F.col("block") == F.col("in_block"))
    parts = found.join(firsts, same_block).select(
        "file", "first_index", F.posexplode("lengths").alias("nth", "length"),
        (F.size("lengths") - 1).alias("separators"))
    documents = parts.groupBy("file", (F.col("first_index") + F.col("nth")).alias("doc_index")).agg(
        F.sum("length").alias("n_tokens"), F.max(F.col("nth") < F.col("separators")).alias("ended"))
    return documents.where("ended OR n_tokens > 0").select("file", "doc_index", "n_tokens")
