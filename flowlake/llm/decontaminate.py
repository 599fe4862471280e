"""Benchmark passages in training documents, by a positional inverted index.

The index stores where each benchmark word occurs in the documents. A phrase is
looked up from its rarest words: their posting lists, moved back by the word's
place in the phrase, are intersected to find possible starts. Those starts are
then checked word by word against the document, for an exact phrase or for one
whose words stand within a few places of their own. All of it is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.quality import bind
from flowlake.session import checkpoint_dir, materialize, run_id
from flowlake.sources.tables import read_table

PHRASE_WORDS = 10
BROADCAST_ROWS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case; none for null."""
    # For a text of ASCII alone, lower() changes the same letters and is much faster.
    ascii_only = F.octet_length(text) == F.length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    parts = F.split(F.coalesce(folded, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return bind(parts, lambda p: F.slice(p, F.when(p[0] == "", 2).otherwise(1), F.size(p) - _blank_ends(p)))


def _blank_ends(parts: Column) -> Column:
    last = F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.when(parts[0] == "", 1).otherwise(0) + last


def _if_small(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A broadcast hint for a table of at most ``limit`` short rows; larger ones are joined by shuffle."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def phrases_of(items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Distinct phrases of ``length`` consecutive words (a shorter item is one phrase), with ids of their items.

    Columns: ``phrase`` (a 64-bit hash), ``words``, ``item_ids`` (as strings). Null ids are left out of the lists.
    """
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))), lambda i: F.slice("words", i, length))
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("words"))
    windows = rows.where(F.size("words") > 0).select("item_id", F.explode(cut).alias("words"))
    grouped = windows.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
    return materialize(grouped.select(F.xxhash64("words").alias("phrase"), "words", "item_ids"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def write_index(documents: DataFrame, terms: DataFrame, path: str) -> None:
    """Store the postings (``term``, ``doc``, ``place``) of all ``terms`` in ``documents`` as Parquet under ``path``.

    ``doc`` is a hash of the row's doc_id and text, so repeated rows share it.
    """
    places = documents.select(_row_key().alias("doc"), F.posexplode(plain_words(F.col("text"))).alias("place", "word"))
    places.join(_if_small(terms), "word").select("term", "doc", "place").write.parquet(path)


def find_starts(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Possible starts (``doc``, ``phrase``, ``start``): where the two rarest words of a phrase are in place.

    With ``slop``, where the rarest word is at most that many places from its own.
    """
    lists = 1 if slop else 2
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    spots = phrases.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word"))
    spots = spots.select("phrase", "size", "offset", F.xxhash64("word").alias("term")).join(counts, "term", "left")
    ranked = spots.groupBy("phrase", "size").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset"))).alias("by"))
    # A phrase with a word that no document holds occurs nowhere.
    rare = ranked.where(F.col("by")[0]["n"] > 0).select("phrase", F.explode(F.slice("by", 1, lists)).alias("s"), F.least("size", F.lit(lists)).alias("need"))
    rare = materialize(rare.select("phrase", "need", "s.term", "s.offset"))
    start, spots = F.col("place") - F.col("offset"), index.join(_if_small(rare), "term")
    if slop:
        spots = spots.where(start + slop >= 0)
        start = F.explode(F.sequence(F.greatest(start - slop, F.lit(0)), start + slop))
    moved = spots.select("doc", "phrase", "need", start.alias("start"))
    # Repeated rows give the same posting more than once, so at least ``need`` are asked for; starts are checked later.
    met = moved.where("start >= 0").groupBy("doc", "phrase", "start").agg(F.count("*").alias("n"), F.first("need").alias("need"))
    return met.where("n >= need").select("doc", "phrase", "start")


def match_phrases(documents: DataFrame, items: DataFrame, length: int = PHRASE_WORDS, slop: int = 0) -> DataFrame:
    """``documents`` with ``n_words`` and ``matches``: (``start``, ``size``, ``item_ids``) of every phrase of ``items``.

    ``slop=0`` finds exact phrases. With a larger ``slop`` every word may stand
    up to that many places from its own, in any order; every start for which that
    holds is a match. Without items or words there are no matches. The two new columns replace any of the same names.
    """
    phrases = phrases_of(items, length)
    terms = phrases.select(F.explode("words").alias("word")).distinct().select("word", F.xxhash64("word").alias("term"))
    path = f"{checkpoint_dir(documents.sparkSession)}/postings-{run_id()}"
    write_index(documents, materialize(terms), path)
    index = documents.sparkSession.read.schema("term long, doc long, place int").parquet(path)
    starts = find_starts(index, phrases, slop)
    found = starts.join(_if_small(phrases, BROADCAST_ROWS // 10), "phrase")
    by_doc = found.groupBy("doc").agg(F.collect_set(F.struct("start", "words", "item_ids")).alias("possible"))

    def holds(words: Column, at: Column) -> Column:
        size = F.size(at["words"])
        if not slop:
            return F.slice(words, at["start"] + 1, size) == at["words"]

        def near(word: Column, i: Column) -> Column:
            low = F.greatest(at["start"] + i - slop, F.lit(0))
            return F.array_contains(F.slice(words, low + 1, at["start"] + i + slop + 1 - low), word)

        return F.forall(F.transform(at["words"], near), lambda x: x)

    def checked(words: Column) -> Column:
        kept = F.filter(F.coalesce("possible", F.array()), lambda at: holds(words, at))
        short = F.transform(kept, lambda at: F.struct(at["start"].alias("start"), F.size(at["words"]).alias("size"), at["item_ids"].alias("item_ids")))
        return F.struct(F.size(words).cast("long").alias("n_words"), short.alias("matches"))

    rows = documents.select("text", F.struct("*").alias("row"), _row_key().alias("doc"))
    joined = rows.join(by_doc, "doc", "left")
    result = joined.withColumn("found", bind(plain_words(F.col("text")), checked))
    own = [F.col(f"row.`{c}`") for c in documents.columns if c not in ("n_words", "matches")]
    return result.select(*own, "found.n_words", "found.matches")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of ``<folder>/benchmark.parquet`` found in every document of ``<folder>/documents.parquet``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    matched = match_phrases(documents, read_table(spark, folder, "benchmark"))
    places = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["size"] - 1)))
    items = F.array_sort(F.array_distinct(F.flatten("matches.item_ids")))
    told = matched.select("doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"), items.alias("items"))
    return told.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no phrase of ``items``, unchanged."""
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    return match_phrases(rows, items).where(F.size("matches") == 0).select("row.*")
