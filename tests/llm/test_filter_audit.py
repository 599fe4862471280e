"""The filter audit against a plain run of all 120 orders over small made-up documents."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from flowlake.llm import filter_audit
from tests.llm.rows import ODD_TEXTS, by_key, documents

LABELS = [(20, 1, 0), (21, 0, 1), (22, 1, 1), (None, 1, 1), (5, 1, None), (5, None, 1), (33, 1, 0)]
TEXTS = [
    *ODD_TEXTS, *((i, " ".join(f"word{k % (i * 3)}" for k in range(60 + i))) for i in range(20, 40)),
    (41, "LOUD " * 70), (42, "a|b " + " ".join(map(str, range(80)))), *((i, "copied text") for i in (51, 50, 52, 50, None)), (60, "x" * 1_200_000),
]


def plain(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    """``rows``: (doc_id, part, text)."""
    first: dict[str, float] = {}
    rows = [(float("inf") if i is None else i, part or "", text or "") for i, part, text in rows]
    for i, _, text in rows:
        first[text] = min(first.get(text, i), i)
    fails = []
    for i, _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), first[text] < i]
        fails.append({f for f, bad in zip("ABCDE", tests) if bad})
    good, toxic = ({d for d, *v in labels if v[k] == 1 and d is not None} for k in (0, 1))
    out, shapley = [], defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for part in {r[1] for r in rows}:
            own = [k for k, r in enumerate(rows) if r[1] == part]
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if f in fails[k]}
                redundant = sum(f in fails[k] for k in own if k not in left)
                left -= gone
                shapley[part, f] += len(gone)
                lost = [sum(rows[k][0] in labelled for k in gone) for labelled in (good, toxic)]
                out.append([part, order, step, len(left), len(gone), redundant, sum(fails[k] == {f} for k in own), *lost])
    return [(*r, shapley[r[0], r[1][r[2] - 1]]) for r in out]


def test_as_a_plain_run(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "BUCKET_WORDS", 100)
    parts = ["one", "two", None, ""]
    rows = [(i, parts[k % 4], text) for k, (i, text) in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, part string, text string").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert by_key(filter_audit.audit_filters(table, labels).collect()) == by_key(plain(rows, LABELS))


def test_a_word_has_one_column_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "BUCKET_WORDS", 3)
    texts = ["a b a c", "c d", "", "b b e f g h"]
    rows = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, part string, text string").repartition(4)
    import numpy as np

    column, cells = {}, {}
    for shard in filter_audit.document_terms(rows).collect():
        ends, terms, counts = (np.frombuffer(shard[c], dtype="<i8") for c in ("ends", "terms", "counts"))
        for row, start, end in zip(shard.rows, [0, *ends], ends):
            cells[row.doc_id] = dict(zip(terms[start:end].tolist(), counts[start:end].tolist()))
    for i, text in enumerate(texts):
        assert sorted(cells[i].values()) == sorted(text.split().count(w) for w in set(text.split()))
    for w in "cb":  # each is in two texts, with one column in common
        shared = [set(cells[i]) for i, t in enumerate(texts) if w in t.split()]
        column[w] = set.intersection(*shared)
        assert len(column[w]) == 1
    assert column["c"] != column["b"] and len(set().union(*cells.values())) == 8


def test_no_documents(spark):
    empty = documents(spark, []).withColumnRenamed("source", "part")
    assert filter_audit.audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
