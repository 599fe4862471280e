"""Incremental, streaming and revision loads end in the same facts as the one-shot load."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flowlake import jobs
from flowlake.plans import  landing, revisions
from flowlake.sources import catalog, tables
from flowlake.streaming import ingest as streams
from tests.helpers import as_multiset, duck


def test_stream_sender_totals_match_sql(spark, sf001, scratch_dir):
    got = streams.stream_sender_totals(
        spark, sf001, f"{scratch_dir}/totals", f"{scratch_dir}/ckpt", file_glob="remittance_staged.parquet"
    )
    again = streams.stream_sender_totals(
        spark, sf001, f"{scratch_dir}/totals", f"{scratch_dir}/ckpt", file_glob="remittance_staged.parquet"
    )
    want = duck(sf001, ["remittance_staged"]).execute(
        "SELECT country_origin_id, sum(remittance), count(*) FROM remittance_staged GROUP BY 1"
    ).fetchall()
    assert as_multiset(got.collect()) == as_multiset(want)
    assert as_multiset(again.collect()) == as_multiset(want)


def test_upsert_keeps_latest_revision(spark, scratch_dir):
    # Made-up sheets: an original and a later revision of one remittance year.
    header = ["", "Aland", "Borvia", "World"]
    original = [["Remittances", "", "", ""], header, ["Aland", "1", "2", "3"], ["Borvia", "4", "5", "9"], ["World", "", "", ""]]
    revision = [["Remittances", "", "", ""], header, ["Aland", "1", "7", "8"], ["Borvia", "4", "5", "9"], ["World", "", "", ""]]
    rows = [("f/bilateral_remittance_matrix_2014.csv", i, r) for i, r in enumerate(original)]
    rows += [("f/bilateral_remittance_matrix_rev1_2014.csv", i, r) for i, r in enumerate(revision)]
    grid = spark.createDataFrame(rows, "source string, row_no int, cells array<string>")
    listing = spark.createDataFrame(
        [
            ("f/bilateral_remittance_matrix_2014.csv", "2015-01-01 00:00:00"),
            ("f/bilateral_remittance_matrix_rev1_2014.csv", "2016-01-01 00:00:00"),
        ],
        "path string, received_at string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    spark.conf.set("spark.flowlake.output.dir", scratch_dir)
    try:
        first = revisions.upsert_revised_matrices(spark, grid, listing, layer="upsert_case").collect()
        second = revisions.upsert_revised_matrices(spark, grid, listing, layer="upsert_case").collect()
        assert len(os.listdir(f"{scratch_dir}/upsert_case")) == 1  # a merge without news writes nothing
    finally:
        spark.conf.unset("spark.flowlake.output.dir")
    values = sorted((r.country_origin_id, r.country_destination_id, int(r.value)) for r in first)
    assert values == [(1, 1, 1), (1, 2, 7), (2, 1, 4), (2, 2, 5)]
    assert as_multiset(second) == as_multiset(first)


def test_late_sentinel_replaces_a_sheets_earlier_facts_and_labels(spark, scratch_dir):
    store = landing.LandingStore(spark, f"{scratch_dir}/store")
    ddl = "source string, row_no int, cells array<string>"
    # Made-up sheet whose sentinel arrives last and closes the origin list before any origin.
    first = [("s/remittance2010.csv", 0, ["t", "", ""]), ("s/remittance2010.csv", 1, ["", "Aland", "World"]),
             ("s/remittance2010.csv", 3, ["Aland", "1", "1"])]
    other = [("o/remittance2011.csv", 0, ["t", "", ""]), ("o/remittance2011.csv", 1, ["", "Borvia", "World"]),
             ("o/remittance2011.csv", 2, ["Borvia", "2", "2"])]
    store.land(spark.createDataFrame(first + other, ddl), 0)
    assert store.publish("late_case").count() == 2
    tables_before = catalog.stored_path(spark, "late_case", "migration")
    store.publish("late_case")
    assert catalog.stored_path(spark, "late_case", "migration") == tables_before  # nothing new, nothing written
    store.land(spark.createDataFrame([("s/remittance2010.csv", 2, ["World", "", ""])], ddl), 1)
    rows = [tuple(r) for r in store.publish("late_case").select("country_origin_id", "country_destination_id").collect()]
    # Only the other sheet is left: Borvia to Borvia, renumbered after Aland dropped out.
    assert rows == [(1, 1)]
    assert [r.country for r in catalog.read_published(spark, "late_case", "country").collect()] == ["Borvia"]


def test_sender_totals_stream_a_table_stored_as_a_folder(spark, sf0001, scratch_dir):
    facts = spark.read.parquet(f"{sf0001}/remittance_staged.parquet")
    facts.repartition(2).write.parquet(f"{scratch_dir}/remittance_staged.parquet")
    got, want = jobs.stream_sender_totals(spark, scratch_dir), jobs.stream_sender_totals(spark, sf0001)
    assert got.count() > 0 and as_multiset(got.collect()) == as_multiset(want.collect())
