"""Quality measures against plain Python, and verdicts on made-up pages."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from flowlake.llm import quality
from tests.llm.rows import ODD_TEXTS, by_key, documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit), failed


def test_measures(spark):
    mixed = "a b c a b c d e a b c\nx y\nx y\n \n|# $\n" * 2 + " ".join(map(str, range(60)))
    rows = [(i, t) for i, t in ODD_TEXTS if len(t or "") < 6000] + [(50, mixed), (51, " ".join(map(str, range(50))))]
    got = quality.judge(documents(spark, rows)).select("doc_id", "quality.*").drop("kept", "clean_text").collect()
    assert by_key(got) == by_key([(i, *measures(t)) for i, t in rows])


def test_lines_are_cleaned_before_documents_are_judged(spark):
    prose = "\n".join(" ".join(f"word{i * j}" for j in range(3, 11)) + "." for i in range(12))
    menu = "\n".join(f"Home{i} | News{i} | Sport{i} | About{i} | Contact{i}" for i in range(12))
    rows = [
        (1, prose), (2, f"{menu[:60]}\n{prose}\nAll rights reserved."), (3, menu),
        (4, " ".join(f"word{i}$$$ other{i}%%%" for i in range(40))), (5, " ".join(f"LOUD{i}!!" for i in range(80))), (6, None),
    ]
    kept = {r.doc_id: r for r in quality.keep_good(documents(spark, rows)).collect()}
    assert set(kept) == {1, 2}
    assert kept[1].text == kept[2].text == prose
    assert kept[2].n_chars == len(prose)


def test_menus_fail_with_each_separator(spark):
    lines = [*(f" {mark} ".join(["Home", "News", "Sport", "About"]) for mark in "|»>"), "Home | News » Sport", "« Oui » ou « non » ?", "It is true that 2 > 1."]
    got = documents(spark, list(enumerate(lines))).select("doc_id", quality.line_fails(F.col("text"))).collect()
    assert by_key(got) == [(0, True), (1, True), (2, True), (3, True), (4, False), (5, False)]


def test_empty_table(spark):
    assert quality.keep_good(documents(spark, [])).count() == 0
