"""Connected components against a union-find over the same edges."""

from __future__ import annotations

from flowlake import jobs
from flowlake.operators import graph
from tests.helpers import duck


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return sorted((n, c, sizes[c]) for n, c in comp.items())


EDGE_SQL = """
SELECT country_origin_id, country_destination_id FROM migration_staged
WHERE country_origin_id IS NOT NULL AND country_destination_id IS NOT NULL
  AND country_origin_id <> country_destination_id AND migration > 0
UNION
SELECT country_origin_id, country_destination_id FROM remittance_staged
WHERE country_origin_id IS NOT NULL AND country_destination_id IS NOT NULL
  AND country_origin_id <> country_destination_id AND remittance > 0
"""


def test_flow_components_match_union_find(spark, sf001):
    edges = duck(sf001, ["migration_staged", "remittance_staged"]).execute(EDGE_SQL).fetchall()
    got = sorted(tuple(r) for r in jobs.flow_components(spark, sf001).collect())
    assert got == union_find_components(edges)


def test_chain_and_separate_pieces(spark):
    # A long chain (many hops) plus two separate pairs and a self loop.
    chain = [(i, i + 1) for i in range(1, 40)]
    rows = chain + [(100, 101), (103, 102), (7, 7)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    got = sorted(tuple(r) for r in graph.connected_components(edges).collect())
    want = [(n, c) for n, c, _ in union_find_components([e for e in rows if e[0] != e[1]])]
    assert got == want
