"""Approximate answers within their error bounds, publishing rules, and the end-to-end run against SQL."""

from __future__ import annotations

import os

import pytest

from flowlake import jobs
from flowlake.operators import rankings
from flowlake.sources import catalog
from tests.helpers import duck, norm_rows

EXACT_PAIRS_SQL = """
WITH v AS (
  SELECT 'migration' AS measure, date, country_origin_id o, country_destination_id d, migration AS value FROM migration_staged
  UNION ALL SELECT 'remittance', date, country_origin_id, country_destination_id, remittance FROM remittance_staged
)
SELECT measure, date, count(DISTINCT o::VARCHAR || ',' || d::VARCHAR)
  FILTER (WHERE o IS NOT NULL AND d IS NOT NULL AND value IS NOT NULL AND value <> 0)
FROM v GROUP BY ALL
"""

QUANTILE_BOUNDS_SQL = """
WITH v AS (
  SELECT 'migration' AS measure, date, migration::DOUBLE AS value FROM migration_staged WHERE migration IS NOT NULL
  UNION ALL SELECT 'remittance', date, remittance::DOUBLE FROM remittance_staged WHERE remittance IS NOT NULL
)
SELECT measure, date,
       quantile_disc(value, [0.49, 0.51, 0.89, 0.91, 0.98, 1.0]) AS q
FROM v GROUP BY ALL
"""


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {(m, d): n for m, d, n in duck(sf001, ["migration_staged", "remittance_staged"]).execute(EXACT_PAIRS_SQL).fetchall()}
    got = jobs.approx_distinct_corridors(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.measure, r.date)]
        assert abs(r.n_pairs - want) <= 0.05 * want, (r, want)


def test_approx_quantiles_within_rank_error(spark, sf001):
    bounds = {(m, d): q for m, d, q in duck(sf001, ["migration_staged", "remittance_staged"]).execute(QUANTILE_BOUNDS_SQL).fetchall()}
    got = jobs.approx_value_quantiles(spark, sf001).collect()
    assert len(got) == len(bounds)
    for r in got:
        q = bounds[(r.measure, r.date)]
        assert q[0] <= r.p50 <= q[1] and q[2] <= r.p90 <= q[3] and q[4] <= r.p99 <= q[5], (r, q)


def test_end_to_end_report_matches_sql_over_its_own_tables(spark, sf001):
    report = jobs.end_to_end_report(spark, sf001).collect()
    con = duck("", [])
    for name in ("migration", "remittance", "country"):
        stored = catalog.stored_path(spark, "staging", name)
        con.execute(f"CREATE VIEW {name}_t AS SELECT * FROM read_parquet('{stored}/*.parquet')")
    con.execute("CREATE VIEW m AS SELECT date, country_origin_id::BIGINT country_origin_id, country_destination_id::BIGINT country_destination_id, migration FROM migration_t")
    con.execute("CREATE VIEW r AS SELECT date, country_origin_id::BIGINT country_origin_id, country_destination_id::BIGINT country_destination_id, remittance FROM remittance_t")
    con.execute("CREATE VIEW c AS SELECT id::BIGINT id, country FROM country_t")
    for name in rankings.RANKINGS:
        want = con.execute(rankings.ranking_sql(name, migration="m", remittance="r", countries="c")).fetchall()
        rows = sorted((r for r in report if r.query == name), key=lambda r: r.rank)
        shape = rankings.RANKINGS[name].shape
        if shape == "corridors":
            got = [(r.country_origin, r.country_destination, r.value) for r in rows]
        elif shape == "receivers":
            got = [(r.country_destination, r.value) for r in rows]
        else:
            got = [(r.country_origin, r.value) for r in rows]
        assert norm_rows(got) == norm_rows(want), name


def test_jdbc_round_trip_counts(spark, sf0001):
    counts = {r.table_name: r.n_rows for r in jobs.write_staging_jdbc(spark, sf0001).collect()}
    con = duck(sf0001, ["country_ref", "migration_staged", "remittance_staged"])
    assert counts == {
        "STAGING_COUNTRY": con.execute("SELECT count(*) FROM country_ref").fetchone()[0],
        "STAGING_MIGRATION": con.execute("SELECT count(*) FROM migration_staged").fetchone()[0],
        "STAGING_REMITTANCE": con.execute("SELECT count(*) FROM remittance_staged").fetchone()[0],
    }
