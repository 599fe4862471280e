"""Personal data in made-up texts; no name, address or number here belongs to anyone."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from flowlake.llm import pii, tagger
from tests.llm.rows import ODD_TEXTS, by_key, documents

#: The same patterns, written plainly.
PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= sum(c.isdigit() for c in t) <= 19 and luhn(t)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= sum(c.isdigit() for c in t) <= 15),
]


def luhn(text: str) -> bool:
    total = 0
    for k, c in enumerate(reversed([int(c) for c in text if c.isdigit()])):
        total += c if k % 2 == 0 else (2 * c if c < 5 else 2 * c - 9)
    return total % 10 == 0


def plain(text: str) -> list[tuple]:
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(PATTERNS) for m in re.finditer(p, text) if ok(m[0]))


def card(rng: random.Random) -> str:
    head = "".join(rng.choices("0123456789", k=15))
    return next(head + c for c in "0123456789" if luhn(head + c))


def sentence(rng: random.Random) -> str:
    """Invented words around one invented item of each kind."""
    items = [
        f"{rng.choice(['kim', 'lee.w', 'a_b'])}.{rng.randint(10, 99)}@mail{rng.randint(1, 9)}.example.com", ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        card(rng), f"+{rng.randint(1, 99)} ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
    ]
    rng.shuffle(items)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(40)]
    for k, item in enumerate(items):
        words.insert(10 * k + rng.randint(1, 7), item)
    return " ".join(words)


def test_patterns_as_written_plainly():
    rng = random.Random(3)
    pieces = ["@", ".", "a", "b-c", "+", "1", "22", "256", "0", " ", "-", "(", ")", "é", "x.y@z.w", "1.2.3.4", "4539578763621486"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        assert pii.known_spans(text) == plain(text), text
    assert pii.known_spans("1" * 300_000 + "@" * 300_000 + "+1" * 100_000) == []


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    model = tagger.Tagger(*(a.astype(np.float64) + rng.normal(0, 0.1, a.shape) for a in tagger.new_tagger(2, 4).arrays()))
    symbols, labels = rng.integers(32, 100, (5, 9)), rng.integers(0, 5, (5, 9))
    for array, slope in zip(model.arrays(), tagger.gradients(model, symbols, labels)[1]):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, losses = array[at], []
        for step in (0.01, -0.01):
            array[at] = old + step
            losses.append(tagger.gradients(model, symbols, labels)[0])
        array[at] = old
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[at], rel=0.01)


def test_windows_are_reconciled():
    cut = [(30, 0, 80, 5.0, False, True), (40, 0, 95, 6.0, True, False), (60, 1, 70, 2.0, False, False), (100, 2, 116, 3.0, False, False)]
    assert pii.choose_spans([*cut, (100, 3, 108, 2.5, False, False), (108, 3, 116, 2.5, False, False)]) == [(30, 0, 95), (100, 3, 108), (108, 3, 116)]
    assert pii.choose_spans([]) == []


def test_held_out_accuracy_and_tables(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng)) for i in range(1000, 1500)]
    numbers = [f"In {rng.randint(1900, 2020)} they sold {pii.harmless(rng)} of {rng.randint(1, 99)},000 at {rng.randint(1, 12)}:30 or so." for _ in range(200)]
    hidden = []  # held out: what the patterns miss, written in other ways
    for k in range(200):
        text = sentence(rng)
        start, kind, end = next(s for s in plain(text) if s[1] == k % 4)
        hidden.append((kind, text[:start] + pii.rewrite(kind, text[start:end], rng) + text[end:]))
    table = [*ODD_TEXTS, *rows, *enumerate(numbers, 2000), *((3000 + i, t) for i, (_, t) in enumerate(hidden)), (9000, ("na " * 400_000) + "kim @ mail2.example.com")]
    found = {(r.doc_id, r.known is not None): r for r in pii.personal_spans(documents(spark, table)).collect() if r.doc_id}
    text_of = dict(t for t in table if t[0])
    for (i, _), row in found.items():
        assert [(s.start, s.kind, s.stop) for s in row.known] == plain(text_of[i] or "") or i == 5
    false_alarms = sum(len(found[i, True].added) for i in range(2000, 2200)) + sum(len(found[i, True].added) for i in range(1000, 1500))
    caught = sum(any(s.kind == kind for s in found[3000 + i, True].added) for i, (kind, _) in enumerate(hidden))
    assert false_alarms <= 10 and caught >= 150, (false_alarms, caught)
    assert [text_of[9000][s.start : s.stop] for s in found[9000, True].added] == ["kim @ mail2.example.com"]


def test_redaction_keeps_all_rows(spark):
    rows = [*ODD_TEXTS, (70, "mail kim@example.com, 10.0.0.1"), (70, "é +1 (499) 555-6503!"), (None, "kim@example.com")]
    got = pii.redact_personal(documents(spark, rows)).select("doc_id", "text").collect()
    assert by_key(got) == by_key([*ODD_TEXTS, (70, "mail [EMAIL], [IP]"), (70, "é [PHONE]!"), (None, "[EMAIL]")])
    assert pii.personal_spans(documents(spark, [])).collect() == []


def test_counts_are_by_kind(spark, tmp_path):
    mixed = "kim@example.com, lee@example.com, ana@example.com; 10.0.0.1 and 10.0.0.2; 4539578763621486; no phone"
    rows = [(1, mixed), (2, "+1 (499) 555-6503 kim@example.com"), (3, None), (4, "nothing")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = pii.document_personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert by_key(got) == [(1, 3, 2, 1, 0), (2, 1, 0, 0, 1), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0)]
