"""Removed passages against a plain search of all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from flowlake.llm import substrings
from flowlake.llm.batches import split_words
from tests.llm.rows import ODD_TEXTS, by_key, documents


def plain(rows: list[tuple], window: int) -> list[tuple]:
    late = float("inf")
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, float] = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, late), late if i is None else i)
    out = []
    for i, words in split:
        starts = [k for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < (late if i is None else i)]
        gone = {p for k in starts for p in range(k, k + window)}
        out.append((i, len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone).decode()))
    return out


@pytest.mark.parametrize("window", [3, 13])
@pytest.mark.parametrize(("bucket_bytes", "crowd_bytes"), [(300, 400), (1 << 20, 1 << 30)])
def test_equal_to_a_plain_search(spark, monkeypatch, window, bucket_bytes, crowd_bytes):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(substrings, "CROWD_BYTES", crowd_bytes)
    rng = random.Random(window)
    pieces = [" ".join(rng.choices(["of", "the", "stone", "rivers", "é", "q", "mountain"], k=rng.randint(5, 40))) for _ in range(25)]
    rows = ODD_TEXTS[:-2] + [(rng.randint(20, 90), "\n".join(rng.sample(pieces, rng.randint(1, 4)))) for _ in range(70)]
    rows += [(i, "a hot copy of one single text that a large part of all documents repeat word by word") for i in range(200, 260)]
    got = substrings.remove_repeated_passages(documents(spark, rows).repartition(5), window).collect()
    assert by_key(got) == by_key(plain(rows, window))


def test_windows_of_a_crowded_pair_are_dealt_on():
    # Every text holds one pair of long words that comes first in the hash order of its windows.
    rng = np.random.default_rng(1)
    first = min(range(2000), key=lambda k: substrings._pair_order(pa.array(["crowded", f"minimiser{k}"]))[0])
    texts = [" ".join(["crowded", f"minimiser{first}", *(f"w{k:05}" for k in rng.integers(0, 10**5, 11))]) for _ in range(3000)]
    words, counts = split_words(pa.array(texts))
    value = substrings.packed_runs(words, counts, 13)[3]
    crowded, n = np.unique(value, return_counts=True)
    crowded = crowded[n > 100]
    assert len(crowded) == 1 and n.max() > 100
    dealt = substrings.packed_runs(words, counts, 13, crowded)[3]
    assert np.unique(dealt, return_counts=True)[1].max() < n.max() / 5
    assert np.array_equal(dealt[~np.isin(value, crowded)], value[~np.isin(value, crowded)])


def test_empty_table(spark):
    assert substrings.remove_repeated_passages(documents(spark, [])).count() == 0
