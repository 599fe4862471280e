"""Spelling variants against a plain search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from flowlake.llm import spellings
from tests.llm.rows import ODD_TEXTS, by_key, documents


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(rows: list[tuple]) -> list[tuple]:
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    form, near = {}, {}
    for w, n in words.items():
        found = [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(w, v)]
        near[w], best = len(found), min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * n else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, near[w], words.get(form[w])))
    return out


def made_up_texts() -> list[tuple]:
    """Invented words in skewed numbers, with slips of one and two letters, wide letters and very long runs."""
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdeéß", k=rng.randint(6, 9))) for _ in range(60)]
    words = []
    for i, w in enumerate(base):
        words += [w] * (400 // (i + 1) + 1)
        for _ in range(6):
            k = rng.randrange(len(w))
            slip = w[:k] + rng.choice(["", w[k] + "a", "b"]) + w[k + 1 :]
            words += [slip] * rng.choice([1, 2, 30])
    words += ["chained"] * 300 + ["chainex"] * 25 + ["chianex"] * 2 + ["chaixex"] * 2  # two steps to the most frequent
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)]
    long_run = "Xy" * 40_000
    return [*enumerate(texts, 100), (7, long_run), (8, f"{long_run}, {long_run}!"), (9, "ÀÉÎàéî×÷ÿ " * 40)]


def test_as_a_plain_search(spark):
    rows = [*ODD_TEXTS, *made_up_texts()]
    got = spellings.spelling_variants(documents(spark, rows)).select("word", "form", "root", "n", "n_near", "form_n")
    expected = plain(rows)
    assert by_key(got.collect()) == by_key(expected)
    assert sum(r[1] is not None for r in expected) > 20 and any(r[1] and r[2] != r[1] for r in expected)


def test_blocks_of_any_size_give_the_same_pairs(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(7, 8))) for _ in range(500)})
    table = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    expected = {w: sum(one_edit(w, v) for v in words) for w in words}
    for groups, part in ((2, 40), (5, 4096)):
        pairs = spellings.block_pairs(spellings.blocks_of(table, groups, part), groups)
        near = spellings.near_words(pairs).groupBy("word").sum("n_near").collect()
        assert dict(map(tuple, near)) == {w: n for w, n in expected.items() if n}


def test_checksums_of_joined_parts():
    runs = [b"a", b"word", "é".encode() * 40, b"x" * 64]
    owner, at = np.array([0, 1, 2, 2]), np.array([0, 1, 2, 3])
    got = spellings.run_hashes([12, None, -3], owner, runs, at)
    assert got.tolist() == [crc32(b"12:a"), crc32(b":word"), crc32(b"-3:" + runs[2]), crc32(b"-3:" + runs[3])]


def test_no_documents(spark):
    assert spellings.spelling_variants(documents(spark, [])).collect() == []
