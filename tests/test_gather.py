"""Rows of rare keys travel as they are, and rows that match nothing take no part in the search for matches."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flowlake.operators import corridor, history, partners, totals, trends
from flowlake.schemas import GRID, fact_schema
from flowlake.session import session_conf
from flowlake.sources import tables

A, B, C = date(2010, 1, 1), date(2011, 1, 1), date(2012, 1, 1)


@pytest.fixture()
def facts(spark):
    m = spark.createDataFrame([(A, 1, 2, 5), (A, 1, 2, 6), (A, None, 2, 7), (B, 1, 2, 8)], "date date, o long, d long, v int")
    r = spark.createDataFrame([(A, 1, 2, 1), (A, 3, 2, 2), (C, 1, 2, 3), (C, 1, None, None)], "date date, o long, d long, v int")
    return [
        f.selectExpr("date", "o AS country_origin_id", "d AS country_destination_id", f"CAST(v AS decimal(27,12)) AS {name}").to(fact_schema(name))
        for name, f in (("migration", m), ("remittance", r))
    ]


def test_rows_are_split_by_shared_dates(facts):
    matching, alone = corridor.split_by_match(*facts)
    assert [sorted(int(row[3]) for row in f.collect()) for f in matching] == [[5, 6], [1, 2]]
    assert [sorted(-1 if row[3] is None else int(row[3]) for row in f.collect()) for f in alone] == [[7, 8], [-1, 3]]


def test_rows_without_a_match_are_read_once(facts):
    for fact in corridor.split_by_match(*facts)[1]:
        assert "Union" not in plan_of(fact)


def test_keys_are_counted_in_fewer_cells_than_rows():
    # A cell of some hundred rows lets each task sum before the shuffle, and is far from holding a crowded key by chance.
    for rows in (10**8, 10**9, 10**10):
        assert rows / 1000 < corridor.cells_for(rows) < rows / 100


def test_totals_join_both_parts(facts):
    got = {r.id: [None if v is None else int(v) for v in r[1:]] for r in corridor.country_flow_totals(*facts).collect()}
    # The remittance of a key with two stocks counts twice.
    assert got == {1: [19, None, 5, None], 2: [None, 26, None, 7], 3: [None, None, 2, None]}
    assert corridor.corridor(*facts).count() == 2 + 1 + 1 + 1 + 2


@pytest.mark.parametrize("query", [
    trends.corridor_year_changes, partners.corridor_concentration, partners.remittances_with_latest_stock,
    corridor.key_stats,
])
def test_no_sums_before_the_first_shuffle(facts, query):
    plan = query(*facts)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.split("Exchange hashpartitioning", plan)[1:]
    assert shuffles and not any("Aggregate" in below.split("\n")[1] for below in shuffles), plan


def test_factsheet_sums_a_row_once_for_each_end(facts):
    countries = facts[0].sparkSession.createDataFrame([(1, "A"), (1, "B"), (None, "C"), (2, None)], "id long, country string")
    plan = plan_of(partners.area_factsheet(*facts, countries))
    assert "Expand" in plan and "Generate" not in plan, plan
    assert re.search(r"NOT \(.* = 0", plan), plan  # partners are sought among figures other than zero


def test_factsheet_of_odd_rows(spark):
    m = [(A, 1, 2, 5), (A, 1, 2, 5), (A, 1, 3, 0), (A, 1, 4, 7), (A, 1, 4, -7), (A, 1, None, 2), (A, None, 2, 1), (A, 5, 1, None), (A, 6, 7, 0), (B, 3, 1, 4), (B, 2, 1, 4)]
    r = [(A, 8, 1, 3), (A, None, None, 1)]
    given = [spark.createDataFrame([(*k, None if v is None else Decimal(v)) for *k, v in rows], "date date, o long, d long, v decimal(27,12)").toDF(*fact_schema(name).names) for name, rows in (("migration", m), ("remittance", r))]
    countries = spark.createDataFrame([(1, "Z"), (1, "A"), (2, None), (None, "C")], "id long, country string")
    got = {(x.date, x.id): tuple(v if v is None or isinstance(v, (str, list)) else int(v) for v in x[2:]) for x in partners.area_factsheet(*given, countries).collect()}
    assert got == {
        (A, 1): ("A", 12, None, None, 3, ["2"], []),
        (A, 2): ("2", None, 11, None, None, [], ["A"]),
        (A, 3): ("3", None, 0, None, None, [], []),
        (A, 4): ("4", None, 0, None, None, [], []),
        (A, 6): ("6", 0, None, None, None, [], []),
        (A, 7): ("7", None, 0, None, None, [], []),
        (A, 8): ("8", None, None, 3, None, [], []),
        (B, 1): ("A", None, 8, None, None, [], ["2", "3"]),
        (B, 2): ("2", 4, None, None, None, ["A"], []),
        (B, 3): ("3", 4, None, None, None, ["A"], []),
    }


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sheet(spark):
    rows = [("a/x_migration_2010", i, cells) for i, cells in enumerate([["t"], ["", "A", "B", "Other", "TOTAL"], ["A", "1", "2", "0", "3"], ["TOTAL", "1", "2", "0", "3"]])]
    return spark.createDataFrame(rows, GRID)


def test_shuffle_partitions_grow_with_the_tables_and_never_shrink(spark, scratch_dir):
    spark.range(500_000).select(F.rand(1).alias("remittance")).write.parquet(f"{scratch_dir}/remittance_staged.parquet")
    for before, low in (("1", 2), ("5000", 5000)):
        with session_conf(spark, "spark.sql.shuffle.partitions", before):
            tables.remittance_staged(spark, scratch_dir)
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= low


def test_gathered_partitions_are_not_merged(facts):
    assert "REPARTITION_BY_NUM" in plan_of(corridor.key_stats(*facts))


def test_an_area_is_found_in_few_partitions(spark):
    pairs = spark.range(3600).selectExpr("DATE'2010-01-01' AS date", "id DIV 60 AS country_origin_id", "id % 60 AS country_destination_id", "CAST(id AS decimal(27,12)) AS v")
    with session_conf(spark, "spark.sql.shuffle.partitions", "64"):
        placed = corridor.key_stats(pairs.withColumnRenamed("v", "migration"), pairs.withColumnRenamed("v", "remittance")).withColumn("part", F.spark_partition_id())
        for area in ("country_origin_id", "country_destination_id"):
            spread = placed.groupBy(area).agg(F.count_distinct("part").alias("parts"), F.sum("rows").alias("rows")).collect()
            assert len(spread) == 60 and all(r.parts <= 16 and r.rows == 60 for r in spread)


def test_money_per_migrant_needs_no_full_corridor(facts, monkeypatch):
    monkeypatch.delattr(corridor, "hot_keys")  # the search for crowded keys, which a full corridor starts with
    rows = trends.remittance_per_migrant(*facts)
    assert "FullOuter" not in plan_of(rows)
    assert sorted(int(r.migration) for r in rows.collect()) == [5, 6]


def test_sums_of_cells_need_no_sort(sheet):
    found = totals.check_sheet_totals(sheet)
    assert not [line for line in plan_of(found).split("\n") if "SortAggregate" in line and "is_total" in line]
    assert {(r.axis, r.position, r.label, int(r.stated), int(r.computed)) for r in found.collect()} == {
        ("record", 2, "A", 3, 3), ("column", 1, "A", 1, 1), ("column", 2, "B", 2, 2), ("column", 3, "Other", 0, 0), ("column", 4, "TOTAL", 3, 3)}


def test_cells_of_a_pair_meet_once(spark, sheet):
    arrivals = spark.createDataFrame([], "source string, received_at timestamp")
    plan = plan_of(history.figure_history(sheet, arrivals))
    assert plan.count("Exchange hashpartitioning(folder") == 1, plan
