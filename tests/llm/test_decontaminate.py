"""Phrase matches against a plain search through every document."""

from __future__ import annotations

import random
import re

import pytest

from flowlake.llm import decontaminate
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def search(text: str | None, items: list[tuple]) -> tuple:
    own, hit, ids = words(text), set(), set()
    for item, phrase in items:
        w = words(phrase)
        for i in range(max(1, len(w) - 9) if w else 0):
            part = w[i : i + 10]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    ids.add(str(item))
    return len(own), len(hit), sorted(ids)


def test_matches_equal_a_plain_search(spark):
    rng = random.Random(11)
    pick = lambda n: " ".join(rng.choices(["the", "of", "É", "é", "it's", "x1", "rare", "word", "a", "B"], k=n))
    items = [(i, pick(rng.randint(8, 25))) for i in range(12)] + [(50, "Two, WORDS"), (51, ""), (52, None), (53, "x1")]
    rows = ODD_TEXTS + [(100 + i, f"{pick(20)} {rng.choice(items)[1] or ''}\n{pick(9)}".upper() if i % 3 else pick(40)) for i in range(60)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.match_phrases(documents(spark, rows), bench).collect()
    found = []
    for r in got:
        hit = {p for m in r.matches for p in range(m.start, m.start + m.size)}
        found.append((r.doc_id, r.text, r.n_words, len(hit), sorted({i for m in r.matches for i in m.item_ids})))
    assert sorted(found, key=repr) == sorted(((i, t, *search(t, items)) for i, t in rows), key=repr)
    clean = decontaminate.drop_leaks(documents(spark, rows), bench)
    assert clean.count() == sum(search(t, items)[1] == 0 for _, t in rows)


def test_proximity_allows_moved_words(spark):
    bench = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    docs = documents(spark, [(1, "so alpha gamma beta delta"), (2, "alpha x x x beta gamma delta"), (3, "alpha beta gamma")])
    for slop, want in ((0, set()), (1, {1})):
        got = decontaminate.match_phrases(docs, bench, slop=slop).collect()
        assert {r.doc_id for r in got if r.matches} == want


@pytest.mark.parametrize("rarest", ["alpha", "beta", "gamma", "delta"])
def test_proximity_holds_whichever_word_is_rarest(spark, rarest):
    bench = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    others = " ".join(w for w in ("alpha", "beta", "gamma", "delta") if w != rarest)
    docs = documents(spark, [(1, "so alpha gamma beta delta"), (2, "beta alpha gamma delta"), (3, f"{others} " * 5), (4, "gamma alpha beta delta")])
    got = decontaminate.match_phrases(docs, bench, slop=1).collect()
    assert {r.doc_id for r in got if r.matches} == {1, 2}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_leaks(documents(spark, [(1, "a b")]), none).count() == 1
    assert decontaminate.match_phrases(documents(spark, []), none).count() == 0
