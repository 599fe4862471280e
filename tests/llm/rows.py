"""Small made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Nulls, empty and blank texts, repeated rows and ids, marks and wide characters; all invented.
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "Two words"), (5, "Two words"), (5, "other text, same id"), (None, "no id"),
    (None, None), (6, "  leading  and   double  "), (7, "▁mark ▁▁ a▁b"), (8, "naïve ÉTÉ ﬁ 🙂　wide\x00nul\x1fend"),
    (9, "a\r\nb\x0bc\x0cd \n e"), (10, "<|endoftext|> <s> x</s> it's"), (11, "word " * 3000), (12, "x" * 5000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text) rows as a documents table."""
    full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def by_key(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
