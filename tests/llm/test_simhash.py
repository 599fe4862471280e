"""SimHash components against all pairs of brute-force fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from flowlake.llm import simhash
from tests.llm.rows import ODD_TEXTS, by_key, documents


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int], distance: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def made_up(n: int) -> list[tuple]:
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 60))) for _ in range(n)]
    return [(i, rng.choice([t, t.upper(), t + " q"])) for i, t in enumerate(texts + texts[: n // 2])]


def test_components_match_all_pairs(spark):
    rows = ODD_TEXTS + [(i + 100, t) for i, t in made_up(60)]
    prints = [fingerprint(t) for _, t in rows]
    groups = components(prints, 2)
    least = {g: min((i for (i, _), h in zip(rows, groups) if h == g and i is not None), default=None) for g in groups}
    want = [(i, p - 2**64 if p >> 63 else p, least[g]) for (i, _), p, g in zip(rows, prints, groups)]
    got = simhash.near_duplicates(documents(spark, rows)).select("doc_id", "fp", "component_id").collect()
    assert by_key(got) == by_key(want)
    kept = simhash.keep_representatives(documents(spark, rows).coalesce(1)).collect()
    assert len(kept) == len(set(groups))
    assert {r.doc_id for r in kept} == set(least.values())


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("crowded", [2, 10_000])
def test_links_connect_every_close_pair(spark, distance, crowded):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 12)
    flips = [int(b) ^ (1 << int(rng.integers(0, 63))) ^ (1 << int(rng.integers(0, 63))) for b in np.repeat(base, 12)]
    values = sorted({*map(int, base), *flips})
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    found = [(values.index(r.a), values.index(r.b)) for r in simhash.links(prints, distance, crowded=crowded).collect()]
    group = list(range(len(values)))
    for a, b in found:
        assert (values[a] ^ values[b]).bit_count() <= distance
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    assert group == components(values, distance)


def test_thresholds_are_unequal_and_sum_to_the_rule():
    both = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    parts = simhash.correlated_parts(1000, both, 2)
    assert sorted(b for p in parts for b in p) == list(range(64))
    assert sorted(simhash.allocate_thresholds(1000, both, parts, 2)) == [0, 1]


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
