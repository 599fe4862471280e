"""Structural edge cases of sheets, keys and dimensions, on small made-up rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from flowlake.operators import corridor, dimension, inventory, labels, matrix, totals
from tests.sheets import GRID_DDL, grid_rows


def _grid(spark, sheets):
    return spark.createDataFrame(grid_rows(sheets), GRID_DDL)


def test_labels_are_exact_text_and_blank_is_a_member(spark):
    sheet = [
        ["World", "", "", "", ""],
        ["", "Chad", "chad", "Chad ", "World"],
        ["Chad", "1", "2", "3", "6"],
        ["Chad ", "1", "2", "3", "6"],
        ["chad", "1", "2", "3", "6"],
        ["", "1", "2", "3", "6"],
        ["WORLD", "1", "2", "3", "6"],
        ["Unidentified", "1", "2", "3", "6"],
        ["World", "", "", "", ""],
    ]
    dim = dimension.build_country_dimension(_grid(spark, {"x/remittance2014.csv": sheet}))
    got = [tuple(r) for r in dim.orderBy("id").collect()]
    assert got == [(1, None), (2, "Chad"), (3, "Chad "), (4, "Unidentified"), (5, "WORLD"), (6, "chad")]


def test_dropped_columns_are_compared_with_the_origins_of_every_sheet(spark):
    sheets = {
        "a/remittance2010.csv": [["t", "", ""], ["", "Aland", "Borvia"], ["Aland", "5", "5"]],
        "a/other.csv": [["t", ""], ["", "x"], ["Borvia", "3"]],  # routed to no measure
    }
    flags = {r.source: r.drops_area_column for r in matrix.source_catalog(_grid(spark, sheets)).collect()}
    assert flags == {"a/remittance2010.csv": True, "a/other.csv": None}


def test_repeated_keys_multiply_in_the_corridor(spark):
    m = spark.createDataFrame(
        [("2010-01-01", 1, 2, "1.0"), ("2010-01-01", 1, 2, "2.0"), ("2010-01-01", None, 2, "4.0")],
        "date string, country_origin_id long, country_destination_id long, migration string",
    ).selectExpr("cast(date as date) date", "country_origin_id", "country_destination_id", "cast(migration as decimal(27,12)) migration")
    r = spark.createDataFrame(
        [("2010-01-01", 1, 2, "5.0"), ("2010-01-01", 1, 2, "6.0"), ("2010-01-01", None, 2, "7.0")],
        "date string, country_origin_id long, country_destination_id long, remittance string",
    ).selectExpr("cast(date as date) date", "country_origin_id", "country_destination_id", "cast(remittance as decimal(27,12)) remittance")
    rows = corridor.corridor(m, r).collect()
    assert len(rows) == 6
    cov = corridor.corridor_coverage(m, r).collect()[0]
    assert (cov.n_migration_only, cov.n_both, cov.n_remittance_only) == (1, 4, 1)
    totals = {row.id: row for row in corridor.country_flow_totals(m, r).collect()}
    # Each migration row of the key appears twice, once per matching remittance row.
    assert float(totals[1].out_migration) == 6.0
    assert float(totals[1].out_remittance) == 22.0
    assert float(totals[2].in_migration) == 10.0


def test_width_and_sentinel_catalog(spark):
    sheets = {"s/migration2010.csv": [["t", "", "", ""], ["", "A", "U", "T"], ["A", "1", "0", "1"], ["TOTAL", "", "", ""], ["Note", "", "", ""]]}
    (row,) = matrix.source_catalog(_grid(spark, sheets)).collect()
    assert (row.measure, row.year, row.n_records, row.width, row.sentinel_row_no, row.n_origin_rows) == (
        "migration", 2010, 5, 4, 3, 1
    )
    assert row.dropped_labels == ["U", "T"]
    assert row.drops_area_column is False


def test_label_variants_fold_case_and_outer_space(spark):
    sheets = {"x/remittance2010.csv": [["t", "", ""], ["", "Straße", "World"], ["STRASSE ", "1", "1"], ["Other", "1", "1"]]}
    (row,) = labels.label_variants(_grid(spark, sheets)).collect()
    assert (row.folded, row.labels, row.n_labels) == ("strasse", ["STRASSE ", "Straße"], 2)


def test_revision_changes_pair_cells_by_labels(spark):
    header = ["", "Aland", "Borvia", "World"]
    original = [["t", "", "", ""], header, ["Aland", "1", "2", "3"], ["Borvia", "4", "N/A", "4"]]
    revised = [["t", "", "", ""], header, ["Aland", "1", "2.5", "3.5"], ["Borvia", "4", "6", "10"]]
    other = [["t", "", "", ""], header, ["Aland", "9", "9", "18"]]
    sheets = {
        "f/bilateral_remittance_matrix_2014.xlsx": original,
        "f/bilateral_remittance_matrix_rev2_2014.csv": revised,
        "g/bilateral_remittance_matrix_2014.csv": other,
    }
    rows = inventory.revision_changes(_grid(spark, sheets)).collect()
    got = sorted((r.original, r.origin, r.destination, r.old_value, r.new_value) for r in rows)
    assert [(o, a, b, None if x is None else float(x), float(y)) for o, a, b, x, y in got] == [
        ("f/bilateral_remittance_matrix_2014.xlsx", "Aland", "Borvia", 2.0, 2.5),
        ("f/bilateral_remittance_matrix_2014.xlsx", "Borvia", "Borvia", None, 6.0),
    ]


def test_revision_impact_sums_both_sheets_per_area(spark):
    sheets = {
        "a/remittance_2010.csv": [["t"], ["", "Aland", "Borvia", "World"], ["Aland", "1", "2", "3"], ["Borvia", "", "x", "0"]],
        "a/remittance_rev2_2010.xlsx": [["t"], ["", "Aland", "Cedia", "World"], ["Aland", "1", "9", "10"], ["Aland", "1", "0", "1"]],
        "a/remittance_rev2_2011.csv": [["t"], ["", "Aland", "World"], ["Aland", "1", "1"]],  # no original
    }
    rows = inventory.revision_impact(_grid(spark, sheets)).collect()
    assert {(r.revision, r.original, r.measure, r.year) for r in rows} == {
        ("a/remittance_rev2_2010.xlsx", "a/remittance_2010.csv", "remittance", 2010)
    }
    assert sorted((r.area, *map(int, (r.old_out, r.new_out, r.out_change, r.old_in, r.new_in, r.in_change))) for r in rows) == [
        ("Aland", 3, 11, 8, 1, 2, 1), ("Borvia", 0, 0, 0, 2, 0, -2), ("Cedia", 0, 0, 0, 0, 9, 9)
    ]


def test_stated_totals_beside_the_sums_of_cells(spark):
    sheet = [["t"], ["", "Aland", "Borvia", "World"], ["Aland", "1", "2", "3"], ["Borvia", "4", "#", "9"],
             ["Unidentified*", "1", "", "1"], ["TOTAL", "6", "N/A", "13"], ["note", "5"]]
    grid = _grid(spark, {"a/remittance2010.csv": sheet, "a/remittance2011.csv": sheet[:3] + [["Cedia"]], "a/other.csv": sheet})
    rows = totals.check_sheet_totals(grid).collect()

    def of(source):
        def number(v):
            return None if v is None else int(v)

        return sorted((r.axis, r.position, r.label, number(r.stated), int(r.computed), number(r.difference), r.n_unreadable)
                      for r in rows if r.source == source)

    assert of("a/remittance2010.csv") == [
        ("column", 1, "Aland", 6, 6, 0, 0), ("column", 2, "Borvia", None, 2, None, 1), ("column", 3, "World", 13, 13, 0, 0),
        ("record", 2, "Aland", 3, 3, 0, 0), ("record", 3, "Borvia", 9, 4, 5, 1),
    ]
    assert of("a/remittance2011.csv") == [("record", 2, "Aland", 3, 3, 0, 0), ("record", 3, "Cedia", None, 0, None, 0)]
    assert of("a/other.csv") == []


def test_late_arrivals_and_inventory(spark):
    listing = spark.createDataFrame(
        [
            ("a/bilateral_remittance_matrix_2010.csv", "2013-01-01 00:00:00", "csv"),
            ("a/bilateral_remittance_matrix_2011.csv", "2012-01-01 00:00:00", "csv"),
            ("a/bilateral_remittance_matrix_2012.csv", "2012-06-01 00:00:00", "csv"),
            ("a/bilateral_migration_matrix_2013.csv", "2011-01-01 00:00:00", "csv"),
            ("b/bilateral_remittance_matrix_2009.csv", None, "xls"),
        ],
        "path string, received_at string, format string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    late = sorted(tuple(r) for r in inventory.late_arrivals(listing).collect())
    assert late == [("a/bilateral_remittance_matrix_2010.csv", 2010, 2012, 2)]
    grid = spark.createDataFrame(
        [("a/bilateral_remittance_matrix_2010.csv", 0, ["x"]), ("c/unlisted.csv", 0, ["y"])], GRID_DDL
    )
    issues = sorted((r.path, r.issue, r.format) for r in inventory.file_inventory_check(listing, grid).collect())
    assert ("c/unlisted.csv", "unlisted", None) in issues
    assert ("b/bilateral_remittance_matrix_2009.csv", "no_records", "xls") in issues
    assert len(issues) == 5


@pytest.mark.parametrize("hot_key_rows, cells", [(0, None), (1, 3), (4, None)])
def test_hot_keys_are_cut_into_parts_and_give_the_same_corridor(spark, odd, hot_key_rows, cells):
    from flowlake.sources import tables

    m, r = tables.staged_facts(spark, odd)
    plain = corridor.corridor(m, r, hot_key_rows=10**12)
    cut = corridor.corridor(m, r, hot_key_rows=hot_key_rows, cells=cells)
    assert "m_part" in cut._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_hot_keys_are_found_by_exact_counts(spark):
    ddl = "date string, country_origin_id long, country_destination_id long"
    m = spark.createDataFrame([("a", 1, 2)] * 5 + [("a", 3, 4)] * 30 + [("a", None, 2)] * 40, ddl)
    r = spark.createDataFrame([("a", 1, 2)] * 6 + [("a", 5, 6)] * 3, ddl)
    hot = corridor.hot_keys(m, r, hot_key_rows=25).collect()
    # However many keys share a hash cell, the same ones are found.
    assert {tuple(x) for x in corridor.hot_keys(m, r, hot_key_rows=25, cells=1).collect()} == {tuple(x) for x in hot}
    assert sorted(map(tuple, hot)) == [("a", 1, 2, 1, 2), ("a", 3, 4, 6, 0)]


def test_totals_beyond_sixteen_digits_multiply_exactly(spark):
    keys = "date '2010-01-01' date, 1L country_origin_id, 2L country_destination_id"
    m = spark.range(12).selectExpr(*keys.split(", "), "cast('900000000000000.123456789012' as decimal(27,12)) migration").select("date", "country_origin_id", "country_destination_id", "migration")
    r = spark.range(2).selectExpr(*keys.split(", "), "cast(1 as decimal(27,12)) remittance").select("date", "country_origin_id", "country_destination_id", "remittance")
    totals = {row.id: row for row in corridor.country_flow_totals(m, r).collect()}
    assert str(totals[1].out_migration) == "21600000000000002.962962936288"
