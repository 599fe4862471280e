"""The largest distinct values against a plain sort, with ties, repeated rows and few or many values."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from flowlake.operators import topk

DDL = "g string, a int, b int, v decimal(27,12)"


def plain(rows: list[tuple], k: int) -> list[tuple]:
    def first(x):
        return (x is not None, x or 0)

    best: dict = {}
    for g, a, b, v in set(rows):
        if v is not None:
            best.setdefault(g, []).append((a, b, v, v.quantize(Decimal("0.01"), ROUND_HALF_UP)))
    ranked = {g: sorted(r, key=lambda t: (-t[3], first(t[0]), first(t[1]), -t[2]))[:k] for g, r in best.items()}
    return [(g, *row, n) for g, some in ranked.items() for n, row in enumerate(some, 1)]


def made_up(kind: str) -> list[tuple]:
    rng = random.Random(kind)
    value = {
        "few values": lambda: rng.choice(["7", "7.004999", "7.005", "-3"]),
        "many values": lambda: f"{rng.uniform(-50, 50):.6f}",
        "negative": lambda: f"-{rng.choice(['0.005', '0.0049', '0.015', '2'])}",
    }[kind]
    ids = [None, *range(12)]
    rows = [(rng.choice(["x", "y", None]), rng.choice(ids), rng.choice(ids), rng.choice([None, *[Decimal(value())] * 9])) for _ in range(900)]
    return rows + rows[:200] + [("small", 1, 2, Decimal(5))] * 3 + [("empty", 1, 2, None)]


@pytest.mark.parametrize("kind", ["few values", "many values", "negative"])
@pytest.mark.parametrize("cells", [3, 4096])
def test_equal_to_a_plain_sort(spark, monkeypatch, kind, cells):
    monkeypatch.setattr(topk, "CELLS", cells)
    rows = made_up(kind)
    df = spark.createDataFrame(rows, DDL)
    by_group = topk.top_k_distinct(df, "v", ["a", "b"], 6, group_cols=["g"]).collect()
    assert sorted(map(tuple, by_group), key=repr) == sorted(plain(rows, 6), key=repr)
    overall = topk.top_k_distinct(df, "v", ["a", "b"], 6).collect()
    assert sorted(map(tuple, overall), key=lambda r: r[-1]) == [r[1:] for r in plain([(1, *r[1:]) for r in rows], 6)]


def test_only_rows_near_the_best_are_read_again(spark, scratch_dir):
    spark.range(100_000).selectExpr("int(id) a", "int(id) b", "cast(id as decimal(27,12)) v").write.parquet(f"{scratch_dir}/t")
    plan = topk.top_k_distinct(spark.read.parquet(f"{scratch_dir}/t"), "v", ["a", "b"], 10)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(v," in plan and "MapInArrow" not in plan
