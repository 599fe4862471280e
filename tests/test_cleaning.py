"""Cell cleaning and parsing, one case per row."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlake.functions import cleaning, paths

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

CASES = [
    ("1,234", Decimal("1234")),
    (" 56.5* ", Decimal("56.5")),
    ("12 *", Decimal("12")),
    ("\t7 ", Decimal("7")),
    ("-3.5", Decimal("-3.5")),
    ("0.0", Decimal("0")),
    ("1e-05", Decimal("0.00001")),
    ("0E100", Decimal("0")),
    ("-0.00e-5", Decimal("0")),
    ("1,5", Decimal("15")),
    ("0.07012631524227958", Decimal("0.070126315242")),
    ("   8 　", Decimal("8")),
    ("\x1c9\x1f", Decimal("9")),
    ("", None),
    ("N/A", None),
    ("N/*A", None),
]
NOT_NUMBERS = ["N/A *", "n/a", "#N/A", "..", "NaN", "1 2", "1e400", "1000000000000000"]


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    cleaned = df.withColumn("cleaned", cleaning.clean_figure("raw"))
    valued = cleaned.withColumn("value", cleaning.figure_value("cleaned"))
    return valued.withColumn("ok", cleaning.figure_ok("cleaned", "value")).collect()


@pytest.mark.parametrize("text,value", CASES)
def test_numbers_and_blanks(spark, text, value):
    (row,) = _parse(spark, [text])
    assert row.ok
    assert (row.value is None and value is None) or row.value == value


def test_not_numbers(spark):
    rows = _parse(spark, NOT_NUMBERS)
    assert [r.ok for r in rows] == [False] * len(NOT_NUMBERS)
    assert [r.value for r in rows] == [None] * len(NOT_NUMBERS)
    assert rows[0].cleaned == " "


def test_strict_value_raises_with_context(spark):
    df = spark.createDataFrame([("n/a",)], "raw string")
    cleaned = cleaning.clean_figure("raw")
    with pytest.raises(Exception, match="cell is not a number: here"):
        df.select(cleaning.strict_figure(cleaned, F.lit("here")).alias("v")).collect()


def test_measure_and_year_come_from_the_stem(spark):
    df = spark.createDataFrame(
        [("migration/remittance2012.xlsx",), ("a/b/bilateral_migration_matrix_rev1_2013.csv",), ("notes.txt",)],
        "p string",
    )
    rows = df.select(
        paths.measure_of(paths.file_stem("p")).alias("m"),
        paths.year_of(paths.file_stem("p")).alias("y"),
        paths.folder("p").alias("f"),
    ).collect()
    assert [tuple(r) for r in rows] == [("remittance", 2012, "migration/"), ("migration", 2013, "a/b/"), (None, None, "")]


def _reference_parse(raw: str):
    """The cleaning rules stated in plain Python: strip, drop ',', '*', 'N/A', then read a number."""
    import re
    from decimal import ROUND_HALF_UP, InvalidOperation

    cleaned = raw.strip().replace(",", "").replace("*", "").replace("N/A", "")
    if cleaned == "":
        return cleaned, None, True
    text = cleaned.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return cleaned, None, False
    try:
        value = Decimal(text).quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return cleaned, None, False
    if abs(value) >= Decimal(10) ** 15:
        return cleaned, None, False
    return cleaned, value, True


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789.,*-+eE N/A\t\n\u00a0\u2003\x1c", max_size=12), min_size=1, max_size=30))
def test_cleaning_matches_the_stated_rules(spark, texts):
    rows = _parse(spark, texts)
    for text, row in zip(texts, rows):
        cleaned, value, ok = _reference_parse(text)
        assert (row.cleaned, row.ok) == (cleaned, ok), text
        assert row.value == value, text
