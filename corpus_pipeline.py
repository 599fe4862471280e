"""From raw documents to token ids: clean, deduplicate, decontaminate, redact, encode.

Each stage is a function of (spark, documents, folder of tables) and returns a
DataFrame with the columns of ``documents``; the last returns token ids. Stages
are written as Parquet and read back, so a lost executor never repeats more than
the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.llm import decontaminate, pieces, quality, secrets, simhash
from flowlake.llm.tokenizer_files import tokenizer_path
from flowlake.session import checkpoint_dir, run_id
from flowlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that are short, repetitive or mostly failing lines."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_representatives(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a phrase of the benchmark items."""
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs)


def sentencepiece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they decode to."""
    return pieces.round_trip(docs, tokenizer_path("piece_bpe_32k.model")).select("doc_id", "ids", "text")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", benchmark_decontamination),
    ("secrets", secret_scan),
    ("sentencepiece", sentencepiece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; results lie in a new folder under the checkpoint folder."""
    docs, base = read_table(spark, folder, "documents"), f"{checkpoint_dir(spark)}/corpus-{run_id()}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{base}/stage-{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
