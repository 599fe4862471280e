"""Line-first quality rules, in DataFrame functions only.

Each line of a text is judged first: by its punctuation (mostly symbols or
shouting), as navigation (cells between bars or arrows) and as boilerplate
(cookie, copyright, licence and log-in notices). Failing lines are removed, and
a document that loses too much of its text that way is rejected. Very short and
very repetitive documents are rejected outright.

Everything happens inside one row, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
NOTICE_CHARS = 200

#: Lower-case phrases of notices that are not part of a page's own text.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "cookie policy", "enable javascript", "licensed under", "log in to",
    "privacy policy", "sign up for", "subscribe to our", "terms of service", "terms of use", "this site uses cookies",
)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def words_of(text: Column) -> Column:
    """Words between ASCII white space; an empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column, n: int = 3) -> Column:
    """Number of words inside ``n``-word windows that occur at least twice in ``words``.

    Windows are compared by a 64-bit hash. Each hash gives its low bits to the
    window's place, and sorting these numbers puts equal windows side by side,
    so the cost grows as n log n with the text.
    """

    def shifted(name: str, value: Column, bits: Column) -> Column:
        return F.call_function(name, value, bits)

    def hashes(w: Column) -> Column:
        heads = F.slice(w, 1, F.greatest(F.size(w) - (n - 1), F.lit(0)))
        return F.transform(heads, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, n))))

    def pairs(s: Column) -> Column:
        found, placed = s["hashes"], s["placed"]

        def place(x: Column) -> Column:
            return (x - shifted("shiftleft", shifted("shiftright", x, s["bits"]), s["bits"])).cast("int")

        def same(a: Column, b: Column) -> Column:
            close = shifted("shiftright", a.bitwiseXOR(b), s["bits"]) == 0
            return F.when(close & (F.get(found, place(a)) == F.get(found, place(b))), F.array(place(a), place(b)))

        return F.array_compact(F.zip_with(placed, F.slice(placed, 2, F.greatest(F.size(placed), F.lit(1))), same))

    def with_places(h: Column) -> Column:
        def sort(bits: Column) -> Column:
            high = F.transform(
                h, lambda x, i: shifted("shiftleft", shifted("shiftright", x, bits), bits).bitwiseOR(i.cast("long"))
            )
            return F.struct(h.alias("hashes"), bits.alias("bits"), F.sort_array(high).alias("placed"))

        return bind(F.length(F.bin(F.size(h))), sort)

    def covered(equal: Column) -> Column:
        places = F.sort_array(F.array_distinct(F.flatten(equal)))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))

        def step(seen: Column, at: Column) -> Column:
            return F.struct((seen["total"] + at + n - F.greatest(at, seen["end"])).alias("total"), (at + n).alias("end"))

        return F.aggregate(places, start, step, lambda seen: seen["total"])

    def count(h: Column) -> Column:
        # Most texts repeat no window, and need no sorting.
        plain = F.size(F.array_distinct(h)) == F.size(h)
        return F.when(plain, F.lit(0)).otherwise(covered(bind(with_places(h), pairs)))

    return bind(bind(words, hashes), count)


def line_fails(line: Column) -> Column:
    """Whether a line is mostly symbols, shouting, navigation or boilerplate."""
    size = F.length(line)
    symbols = F.regexp_count(line, F.lit(r"[#*$%&|<>{}\[\]\\^~=_]"))
    # After an opening quotation mark, the arrow closes a quotation.
    bars = F.regexp_count(line, F.lit(" [|>] ")) + F.when(line.contains("«"), 0).otherwise(_count(line, " » "))
    notice = (size < NOTICE_CHARS) & F.lower(line).rlike("|".join(BOILERPLATE))
    return (symbols * 8 > size) | ((bars >= 2) & (bars * 30 > size)) | (_count(line, "!!") * 20 > size) | notice


def quality_columns(
    text: Column, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.5
) -> dict[str, Column]:
    """Measures and verdict of a text, by name; ``clean_text`` holds the lines that pass.

    A null text has no words and is rejected. Limits are shares of the words
    (``max_repeated``) and of the characters (``max_lost``).
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.split(whole, "\n", -1)
    clean = F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n")
    filled = F.filter(lines, lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = bind(words_of(text), lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("repeated")
    ))
    return {
        "counted": counted,
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": clean,
        "length": F.length(whole),
        "limits": F.struct(F.lit(min_words).alias("words"), F.lit(max_repeated).alias("repeated"), F.lit(max_lost).alias("lost")),
    }


def judge(documents: DataFrame, **limits: float) -> DataFrame:
    """``documents`` with a struct ``quality``: measures, ``base_failed``, ``kept`` and ``clean_text``."""
    parts = quality_columns(F.col("text"), **limits)

    def verdict(q: Column) -> Column:
        n, repeated = q["counted"]["n"].cast("long"), q["counted"]["repeated"].cast("long")
        failed = (n < q["limits"]["words"]) | (repeated > q["limits"]["repeated"] * n)
        chars = q["counted"]["chars"].cast("long")
        # Spaces are lost with their lines, so whole lengths are compared.
        left = F.length(q["clean_text"])
        return F.struct(
            n.alias("n_words"), chars.alias("word_chars"), q["n_symbols"].alias("n_symbols"),
            q["n_dup_lines"].alias("n_dup_lines"), repeated.alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (left >= (1 - q["limits"]["lost"]) * q["length"])).alias("kept"),
            q["clean_text"].alias("clean_text"),
        )

    return documents.withColumn("quality", bind(F.struct(*(c.alias(k) for k, c in parts.items())), verdict))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document in ``<folder>/documents.parquet``."""
    judged = judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *(F.col(f"quality.{n}") for n in names))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines removed from their texts; same columns as ``documents``."""
    # The row travels as one value, so that no column of it can clash with the verdict.
    judged = judge(documents.select("text", F.struct("*").alias("row")))
    # Unlike a filter, explode does not make Spark compute the verdict again for the columns taken from it.
    judged = judged.select("row", F.explode(F.filter(F.array("quality"), lambda q: q["kept"])).alias("quality"))
    changed = {"text": F.col("quality.clean_text"), "n_chars": F.length("quality.clean_text").cast("long")}
    return judged.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))
