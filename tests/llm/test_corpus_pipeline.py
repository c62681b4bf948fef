"""The pipeline over the smallest tables: each stage keeps the columns and only ever removes."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from meteolake.llm import queries
from meteolake.session import read_table
from meteolake.sources.store import stored


def test_stages_take_effect(spark, sf_tiny, library):
    docs = read_table(spark, sf_tiny, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, sf_tiny), f"test-{name}")
        assert kept.schema == docs.schema
        counts.append(kept.count())
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs = kept
    toxicity, quality, lines, near = (a - b for a, b in zip(counts, counts[1:]))
    assert toxicity > 0 and quality > 0 and lines == 0 and near > 0

    packed = corpus_pipeline.pack(spark, docs, sf_tiny)
    tokens = sum(len(library.encode_ordinary(r["text"] or "")) for r in docs.select("text").collect())
    assert packed.agg({"length": "sum"}).first()[0] == tokens
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_sequences_are_measured_in_tokens(spark, library):
    # Made-up texts: one long run without spaces, and words with punctuation.
    texts = {1: "数据表格天气观测" * 3000, 2: "well, (yes): no! " * 50, 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    root = f"{spark.conf.get('spark.checkpoint.dir')}/long-run"
    docs.write.mode("overwrite").parquet(f"{root}/documents.parquet")
    for packed in (corpus_pipeline.pack(spark, docs, root), queries.packing(spark, root)):
        rows = packed.collect()
        for doc_id, text in texts.items():
            assert sum(r["length"] for r in rows if r["doc_id"] == doc_id) == len(library.encode_ordinary(text or ""))
        assert sum(r["doc_id"] == 1 for r in rows) > 1
        assert all(r["bin_offset"] + r["length"] <= r["bin_size"] for r in rows)


def test_repeated_rows_and_null_ids(spark, sf_tiny):
    docs = read_table(spark, sf_tiny, "documents")
    nameless = docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    for stage in (corpus_pipeline.reject_toxic, corpus_pipeline.reject_poor):
        # The ids stay in the table, so the model learns the same; each text comes once more without its id.
        kept = stored(stage(spark, docs.unionByName(nameless), sf_tiny), "test-nameless")
        texts = [sorted(r["text"] or "" for r in kept.where(which).select("text").collect())
                 for which in ("doc_id IS NULL", "doc_id IS NOT NULL")]
        assert texts[0] == texts[1] and 0 < len(texts[0]) < docs.count()

    once = corpus_pipeline.drop_near_duplicates(spark, docs, sf_tiny).collect()
    more = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs).union(nameless), sf_tiny).collect()
    assert sorted(more) == sorted(once)


def test_odd_and_empty_tables(spark, odd_dir, sf_tiny, ranks_path):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    root = f"{spark.conf.get('spark.checkpoint.dir')}/empty-corpus"
    for table in ("documents", "labels"):
        read_table(spark, sf_tiny, table).limit(0).write.mode("overwrite").parquet(f"{root}/{table}.parquet")
    assert corpus_pipeline.run(spark, root).collect() == []


def test_columns_with_names_that_stages_use_are_kept(spark, sf_tiny):
    docs = read_table(spark, sf_tiny, "documents").withColumns({n: F.lit(n) for n in ("_key", "key", "digest", "row", "copy_id")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_tiny)
        assert kept.columns == docs.columns
        assert [tuple(r) for r in kept.select("_key", "key", "digest", "row", "copy_id").distinct().collect()] == [
            ("_key", "key", "digest", "row", "copy_id")]
