"""The whole pipeline on made-up documents, and columns whose names clash with its own."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents


def prose(n: int, words: int = 80) -> str:
    return " ".join(f"w{n}x{i}{'.' if i % 9 == 8 else ''}" for i in range(words))


def test_every_decision_takes_effect(spark, scratch_dir):
    leak = " ".join(f"question{i}" for i in range(12))
    rows = [
        *ODD_TEXTS, (20, prose(1)), (21, prose(1)), (21, prose(1)), (22, prose(2) + " " + leak), (23, "a | b | c\n" * 40),
        (24, prose(3) + " password=made-up-value "), (25, prose(4) + "\nAll rights reserved."),
    ]
    docs = documents(spark, rows)
    for name in ("row", "doc", "_row", "quality", "found", "matches", "n_words", "fp", "shard"):
        docs = docs.withColumn(name, F.lit("x"))
    docs.coalesce(2).write.parquet(f"{scratch_dir}/documents.parquet")
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    items.write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert got == {20: prose(1), 24: prose(3) + " [SECRET] ", 25: prose(4)}
    stored, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), None
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, stored, scratch_dir)
        assert kept.columns == stored.columns and kept.where("row = 'x' and matches = 'x'").count() == kept.count()


def test_empty_table(spark, scratch_dir):
    documents(spark, []).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
