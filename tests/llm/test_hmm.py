"""Language model: base scores and likelihoods against plain computations, and held-out gain."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowlake.llm import hmm
from tests.llm.rows import ODD_TEXTS, documents


def test_likelihood_and_counts_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(0)
    draw = lambda *shape: (x := rng.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = hmm.Model(draw(2), draw(2, 2), draw(2, 5))
    sequences = [np.array(s) for s in ([0, 3, 1, 1], [4], [2, 2, 0])]
    starts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 5))
    for i, s in enumerate(sequences):
        paths = {}
        for path in product(range(2), repeat=len(s)):
            p = model.start[path[0]] * model.emit[path[0], s[0]]
            for t in range(1, len(s)):
                p *= model.move[path[t - 1], path[t]] * model.emit[path[t], s[t]]
            paths[path] = p
        total = sum(paths.values())
        assert hmm.log_likelihood(model, sequences)[i] == pytest.approx(log10(total))
        for path, p in paths.items():
            starts[path[0]] += p / total
            for t, k in enumerate(path):
                emitted[k, s[t]] += p / total
                if t:
                    moves[path[t - 1], k] += p / total
    for got, want in zip(hmm.expected_counts(model, sequences), (starts, moves, emitted)):
        assert np.allclose(got, want)


def test_cut_texts_are_learned_like_whole_ones():
    rng = np.random.default_rng(3)
    move = np.array([[0.9, 0.1], [0.2, 0.8]])
    emit = np.array([[0.4, 0.3, 0.2, 0.1], [0.1, 0.1, 0.3, 0.5]])
    model = hmm.Model(np.array([0.7, 0.3]), move, emit)
    texts = [rng.integers(0, 4, n) for n in (3, 512, 513, 5000, 1)]
    whole, cut = hmm.expected_counts(model, texts), hmm.expected_counts(model, *hmm.cut_segments(texts))
    for got, want in zip(cut, whole):
        assert np.allclose(got, want, rtol=1e-6)
    assert cut[0].sum() == pytest.approx(len(texts)) and cut[1].sum() == pytest.approx(sum(map(len, texts)) - len(texts))


def test_a_block_is_numbered_in_a_few_times_its_texts_memory():
    texts = [" ".join(f"W{i * j % 5003}" for j in range(1, 2000)) for i in range(1, 1200)] + [None, "", " a\nb "]
    part = pa.record_batch({"text": texts})
    usual, own = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(own)
    try:
        hmm.number_tokens(part)  # the result must not outlive its pool
    finally:
        pa.set_memory_pool(usual)
    assert own.max_memory() < 3 * part.nbytes
    words, ids, counts = hmm.number_tokens(part)
    assert counts.tolist() == [len((t or "").split()) for t in texts]
    tokens = [w for t in texts for w in [*(t or "").lower().split(), hmm.END]]
    assert words.take(pa.array(ids)).to_pylist() == tokens
    packed = hmm.pack_ids(ids)
    assert len(packed) < 2 * len(ids) and (hmm.unpack_ids(pa.py_buffer(packed), len(ids)) == ids).all()


def test_one_long_text_among_short_ones_takes_little_memory():
    import tracemalloc

    model = hmm.Model(np.ones(2) / 2, np.ones((2, 2)) / 2, np.ones((2, 4)) / 4)
    texts = [np.zeros(20, dtype="<u2")] * 1500 + [np.zeros(200_000, dtype="<u2")]
    tracemalloc.start()
    scores = hmm.log_likelihood(model, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6 and np.allclose(scores, [log10(1 / 4) * len(t) for t in texts])


def test_word_classes_grow_with_the_corpus():
    assert [hmm.classes_for(v)[0] for v in (10, 10**6, 10**8, 10**10)] == [4096, 4096, 40_000, 400_000]


def test_scores(spark):
    rng = random.Random(2)
    tongues = [[f"{a}{i}" for i in range(60)] for a in ("la", "de", "su")]
    rows = ODD_TEXTS + [(i + 100, " ".join(rng.choices(rng.choice(tongues), k=80)) + f" New{i}") for i in range(300)]
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    got = hmm.score_texts(documents(spark, rows), held, states=3, rounds=6).collect()
    split = lambda t: ["".join(c.lower() if c.isascii() else c for c in w.decode()) for w in (t or "").encode().split()] + ["\n"]
    out = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    counts = Counter(w for (_, t), h in zip(rows, out) if not h for w in split(t))
    n, v = sum(counts.values()), len(counts)
    want = []
    for (i, t), h in zip(rows, out):
        base = sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in split(t))
        want.append((i, h, len(split(t)), sum(w in counts for w in split(t)), n, round(base, 6)))
    assert sorted(((*r[:5], round(r.base_score, 6)) for r in got), key=repr) == sorted(want, key=repr)
    new = [r for r in got if r.held_out and (r.doc_id or 0) >= 100]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 20 * len(new)


def test_empty_table(spark):
    assert hmm.score_texts(documents(spark, []), F.lit(False), rounds=1).count() == 0
