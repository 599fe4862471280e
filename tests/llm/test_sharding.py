"""Shards of equal bytes: exact sizes, gapless slots, whole records."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from flowlake.llm import sharding
from tests.llm.rows import ODD_TEXTS, documents


def test_every_row_gets_a_slot_and_bytes_are_even(spark, scratch_dir):
    rng = random.Random(5)
    rows = [(i, "hot copy " * 5 if i % 3 == 0 else "x" * rng.randint(0, 90)) for i in range(3000)] + ODD_TEXTS[:-2]
    docs = documents(spark, rows)
    got = sharding.assign_shards(docs, shards=8, ranges=40).collect()
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    stored = f"{scratch_dir}/documents"
    docs.write.parquet(stored)
    sharding.write_shards(spark.read.parquet(stored), f"{scratch_dir}/shards", shards=8)
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter(rows)


@pytest.mark.parametrize("ranges", [None, 12])
def test_equal_texts_share_a_shard_unless_they_fill_it(spark, ranges):
    rng = random.Random(8)
    texts = [f"{k} {'y' * rng.randint(0, 80)}" for k in range(2499)] + ["z" * 300]
    rows = [(i, texts[i % 2500] if i % 3 else "one text that a third of all rows hold") for i in range(6000)]
    got = sharding.assign_shards(documents(spark, rows), shards=8, ranges=ranges).collect()
    shards, sizes = defaultdict(set), Counter()
    for r in got:
        shards[r.text_crc32].add(r.shard)
        sizes[r.shard] += r["size"]
    hot = shards.pop(zlib.crc32(b"one text that a third of all rows hold"))
    assert len(hot) > 1 and all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 8


def test_small_tables(spark):
    assert sharding.assign_shards(documents(spark, [])).count() == 0
    (row,) = sharding.assign_shards(documents(spark, [(7, None)])).collect()
    assert (row.doc_id, row["size"], row.slot) == (7, 16, 0)
