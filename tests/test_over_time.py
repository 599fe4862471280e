"""Extending a warehouse, the history of figures and live totals, against plain Python over the parsed cells."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlake import jobs
from flowlake.operators import history, inventory, matrix
from flowlake.sources import catalog, tables
from flowlake.streaming import live
from tests.helpers import as_multiset


def parsed_sheets(spark, folder):
    """{source: (folder, measure, date, [(origin, destination, value)])} and {source: (received_at, n_records, n)}."""
    every = inventory.with_delivery(tables.matrix_rows(spark, folder), tables.revision_rows(spark, folder))
    cells = matrix.parse_cells(matrix.matrix_cells(every)).select("source", "origin", "destination", "value").collect()
    sheets = {r.source: (r.source.rpartition("/")[0] + "/", r.measure, r.date, []) for r in matrix.route(every.select("source").distinct()).collect() if r.measure}
    for r in cells:
        sheets[r.source][3].append((r.origin, r.destination, r.value))
    counts = dict(map(tuple, every.groupBy("source").count().collect()))
    arrivals = {r.source: (r.received_at or datetime.datetime.min, r.n_records, counts.get(r.source, 0)) for r in jobs.sheet_arrivals(spark, folder).collect()}
    return sheets, arrivals


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_history_gives_the_sheets_current_at_any_time(spark, sf0001):
    sheets, arrivals = parsed_sheets(spark, sf0001)
    got = jobs.figure_history(spark, sf0001)
    rows = got.collect()
    assert len({tuple(r)[:6] + (r.valid_from,) for r in rows}) == len(rows)
    first = datetime.datetime.min
    times = sorted({arrivals.get(s, (first,))[0] for s in sheets} - {first})
    for moment in [times[0] - datetime.timedelta(days=1), times[len(times) // 2], times[-1]]:
        current = {}
        for source, (folder, measure, date, _) in sheets.items():
            at = arrivals.get(source, (first,))[0]
            if at <= moment:
                current[folder, measure, date] = max(current.get((folder, measure, date), (first, "")), (at, source))
        want = []
        for series, (_, source) in current.items():
            pairs = defaultdict(list)
            for o, d, v in sheets[source][3]:
                pairs[o, d].append(v)
            want += [(*series, o, d, total(v)) for (o, d), v in pairs.items()]
        assert as_multiset(history.figures_at(got, F.lit(moment).cast("timestamp_ntz")).collect()) == as_multiset(want)


def plain_totals(spark, folder):
    sheets, arrivals = parsed_sheets(spark, folder)
    best = {}
    for source, (place, measure, date, _) in sheets.items():
        at, wanted, n = arrivals.get(source, (None, 1, 0))
        if n >= wanted:
            best[place, measure, date] = max(best.get((place, measure, date), (datetime.datetime.min, "")), (at, source))
    out = defaultdict(lambda: [0, 0, set()])
    for (_, measure, date), (_, source) in best.items():
        for o, d, v in sheets[source][3]:
            for area, side in ((o, 0), (d, 1)):
                out[measure, date, area][side] += v or 0
                out[measure, date, area][2].add(source)
    return [(*key, a, b, len(s)) for key, (a, b, s) in out.items()], [(s, a[1] - a[2]) for s, a in arrivals.items() if a[1] > a[2]]


def test_live_totals_do_not_depend_on_batches_or_restarts(spark, sf0001, scratch_dir):
    want, waiting = plain_totals(spark, sf0001)
    assert waiting
    got = jobs.live_area_totals(spark, sf0001)
    assert as_multiset(got.collect()) == as_multiset(want)
    assert as_multiset(jobs.live_area_totals(spark, sf0001).collect()) == as_multiset(want)
    assert as_multiset(catalog.read_published(spark, "live", "incomplete").collect()) == as_multiset(waiting)
    # Records split over batches out of order, with one batch replayed after a stop.
    totals = live.LiveTotals(spark, f"{scratch_dir}/state", jobs.sheet_arrivals(spark, sf0001))
    first, revised = (t.withColumn("revised", F.lit(r)) for t, r in ((tables.matrix_rows(spark, sf0001), False), (tables.revision_rows(spark, sf0001), True)))
    records = first.unionByName(revised)
    for batch, part in enumerate((2, 0, 0, 1)):
        totals.take_in(records.where(F.col("row_no") % 3 == part), min(batch, 1) if batch < 3 else 2)
    assert as_multiset(totals.totals().collect()) == as_multiset(want)


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_an_extended_warehouse_keeps_its_ids(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    country = tables.country_ref(spark, folder)
    old = {m: f.collect() for m, f in zip(("migration", "remittance"), tables.staged_facts(spark, folder))}
    ids: dict[str, int] = {}
    for r in country.where("id IS NOT NULL").collect():
        ids[r.country or ""] = min(ids.get(r.country or "", r.id), r.id)
    grid = tables.matrix_rows(spark, folder)
    sheets = matrix.parse_cells(matrix.matrix_cells(grid)).collect()
    known = [r.id for r in country.collect()] + [x for rows in old.values() for r in rows for x in r[1:3]]
    last = max(x for x in known if x is not None)
    origins = {r.label for r in matrix.origin_labels(grid).collect()}
    ids.update({label: last + k for k, label in enumerate(sorted(origins - ids.keys()), 1)})
    routed = {r.source: (r.measure, r.date) for r in matrix.route(grid.select("source").distinct()).collect()}
    cut = defaultdict(lambda: 10**9)
    for r in matrix.destination_labels(matrix.layout(grid)).collect():
        if r.destination not in ids:
            cut[r.source] = min(cut[r.source], r.col_no)
    want = [(m, *r) for m, rows in old.items() for r in rows]
    want += [(*routed[c.source], ids[c.origin], ids[c.destination], c.value) for c in sheets if c.ok and c.col_no < cut[c.source]]
    got = jobs.extend_warehouse(spark, folder)
    assert as_multiset(got.collect()) == as_multiset(want)
    stored = catalog.read_published(spark, "extended", "country").collect()
    assert len(stored) == country.count() + sum(i > last for i in ids.values())
    assert catalog.read_published(spark, "extended_dwh", "corridor").count() > 0
