"""Exact duplicates against a grouping in plain Python."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

from pyspark.sql import functions as F

from meteolake.llm.exact_dedup import exact_duplicates, read_digest_state, update_digest_state

SCHEMA = "doc_id long, text string, digest int, keep string, group_size string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ROWS = [(1, "Same text"), (2, "same TEXT"), (9, "same text"), (3, None), (4, ""), (5, "Ä"), (6, "ä"), (7, "same text "),
        (8, "long " * 50_000), (10, "Long " * 50_000), (11, "\n"), (12, "alone")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)


def by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    return sorted((d, max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for d in ids)


def test_groups_match_plain_grouping(spark):
    assert sorted(map(tuple, exact_duplicates(frame(spark, ROWS)).collect())) == by_hand(ROWS)


def test_texts_that_share_a_digest_are_told_apart(spark):
    found = exact_duplicates(frame(spark, ROWS), digest=lambda text: F.substring(F.sha2(text, 256), 1, 0))
    assert sorted(tuple(r)[:4] for r in found.collect()) == [r[:4] for r in by_hand(ROWS)]


def test_one_of_the_rows_that_repeat_an_id_stays(spark):
    docs = frame(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")]).withColumn("row", F.monotonically_increasing_id())
    path = f"{spark.conf.get('spark.checkpoint.dir')}/repeated-ids"
    docs.write.mode("overwrite").parquet(path)
    found = exact_duplicates(spark.read.parquet(path), locator=F.col("row")).collect()
    assert sorted((r["group_size"], r["kept"]) for r in found) == [(1, True), (3, False), (3, False), (3, True)]


def test_empty_table(spark):
    found = exact_duplicates(frame(spark, []))
    assert found.collect() == []
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "digest"]


def test_state_continues_with_files_that_arrive_later(spark):
    root = f"{spark.conf.get('spark.checkpoint.dir')}/arrivals-{spark.sparkContext.startTime}"
    schema = "digest string, doc_id long, locator string"
    for arrived in ([("d", 1, "1"), ("e", 5, "5")], [("d", 3, "3")]):
        spark.createDataFrame(arrived, schema).write.mode("append").parquet(f"{root}/in")
        update_digest_state(spark.readStream.schema(schema).parquet(f"{root}/in"), f"{root}/state")
    state = {r["digest"]: (r["keep"]["doc_id"], r["group_size"]) for r in read_digest_state(spark, f"{root}/state").collect()}
    assert state == {"d": (3, 2), "e": (5, 1)}
