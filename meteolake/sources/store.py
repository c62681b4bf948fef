"""The daily store: Parquet partitioned by a calendar column.

Writes overwrite only the partitions present in the written rows (dynamic
partition overwrite), so rewriting one year leaves the others untouched.
Range reads add a predicate on the partition column, which Spark turns into
partition pruning: only the folders of the needed years are listed and read.
"""

from __future__ import annotations

import uuid
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.session import work_dir
from meteolake.sources.schemas import CALENDAR_COLUMNS, DAILY_COLUMNS


def write_parts(report, out_dir: str) -> None:
    """Write every DataFrame of a report (a dataclass) to a folder named like its field."""
    for field in fields(report):
        getattr(report, field.name).write.mode("overwrite").parquet(f"{out_dir}/{field.name}")


def write_daily_store(df: DataFrame, path: str, partition_col: str = "year") -> None:
    """Write rows partitioned by ``partition_col``, replacing only the partitions written.

    Rows are brought together by partition first, so that a partition gets a few files instead of one from every
    task; a large partition is still split between tasks.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path))


def append_daily_store(df: DataFrame, path: str, partition_col: str = "year") -> None:
    """Append rows to the store, partitioned by ``partition_col``."""
    df.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def read_daily_range(spark: SparkSession, path: str, start: str, end: str,
                     columns=tuple(DAILY_COLUMNS + CALENDAR_COLUMNS), schema=None) -> DataFrame:
    """Stored rows dated in [start, end], both inclusive, touching only the needed years.

    Give ``schema`` when the store may hold no data files yet.
    """
    d0, d1 = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    df = read_written(spark, path, schema) if schema is not None else spark.read.parquet(path)
    return (df.where(F.col("year").between(F.year(d0), F.year(d1)))
            .where(F.col("date").between(d0, d1))
            .select(*columns))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling function wrote itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def latest_per_key(df: DataFrame, key, order) -> DataFrame:
    """One row per ``key``: the row greatest in the ``order`` columns.

    Done as one aggregation with ``max_by`` over a struct, which has a partial
    step on the map side; a key with very many rows never gathers them in one
    task.
    """
    cols = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_w"))
    return agg.select(*key, *[F.col("_w")[c].alias(c) for c in cols])


def merge_into_store(spark: SparkSession, updates: DataFrame, path: str, key, order,
                     partition_col: str, batch_id: int | str | None = None) -> None:
    """Upsert ``updates`` into the partitioned table at ``path``.

    For every key the row greatest in ``order`` wins, whether it is already
    stored or new.  Only partitions that receive updates are read and
    rewritten: the merged rows go to a staging folder first, then replace
    those partitions by dynamic overwrite.

    With a ``batch_id`` (of a streaming micro-batch, and unique to its stream)
    the staging folder is named by it and kept until the table is rewritten.  A replay after a failure
    that left the staging folder complete re-applies it instead of merging
    against a half-rewritten table, so a batch is applied exactly once.  A
    staging folder is removed only by the call that wrote it; one left by a
    failed run stays behind after it has been re-applied.
    """
    schema = updates.schema
    tag = f"batch-{batch_id}" if batch_id is not None else uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}_staging/{tag}"
    wrote_staging = False
    if not _path_exists(spark, f"{staging}/_SUCCESS"):
        if updates.isEmpty():
            return
        if _path_exists(spark, path):
            touched = updates.select(partition_col).distinct()
            low, high = updates.agg(F.min(partition_col), F.max(partition_col)).first()
            current = spark.read.schema(schema).parquet(path).where(F.col(partition_col).between(low, high)).join(
                touched, partition_col, "left_semi")
            merged = latest_per_key(current.unionByName(updates), key, order)
        else:
            merged = latest_per_key(updates, key, order)
        merged.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(staging)
        wrote_staging = True
    write_daily_store(spark.read.schema(schema).parquet(staging), path, partition_col)
    if wrote_staging:
        _delete_own_folder(spark, staging)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table a job wrote, with its known schema.

    A job whose input was empty may have written no data files (or nothing at
    all); the result is then an empty DataFrame instead of a schema error.
    """
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared working folder and read it back.

    Later steps then start from the written rows: nothing is computed twice, a lost executor takes no results with
    it, and Spark knows the size of the table when it plans a join.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return read_written(df.sparkSession, path, df.schema)
