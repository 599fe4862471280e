"""Facts stored batch by batch equal a load of all sheets at once, and only new rows are written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowlake.plans import fact_store, incremental
from flowlake.sources import files, tables

DDL = "source string, row_no int, cells array<string>"


@pytest.fixture()
def root(spark, scratch_dir):
    spark.conf.set("spark.flowlake.output.dir", scratch_dir)
    yield scratch_dir
    spark.conf.unset("spark.flowlake.output.dir")


def sheet(source: str, origins: list[str], destinations: list[str], figure: str) -> list[tuple]:
    """A made-up remittance sheet with one figure in all cells."""
    body = [[o, *[figure] * len(destinations), "0"] for o in origins]
    return [(source, i, cells) for i, cells in enumerate([["t"], ["", *destinations, "World"], *body, ["World"]])]


def stored_files(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_a_stop_before_the_rename_leaves_no_file_loaded_twice(spark, root, monkeypatch):
    rows = [sheet(f"f/remittance201{k}.csv", ["Aland"], ["Aland"], str(k)) for k in range(3)]
    grid = spark.createDataFrame(sum(rows, []), DDL)
    times = ["2015-01-02", "2015-01-03", "2015-01-04"]
    listing = [(f"f/remittance201{k}.csv", t, "csv") for k, t in enumerate(times)]

    def listed(more=()):
        df = spark.createDataFrame([*listing, *more], "path string, received_at string, format string")
        return df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(files, "move_new", stop)
    with pytest.raises(KeyboardInterrupt):
        incremental.ingest_new_files(spark, grid, listed(), f"{root}/state", layer="fs_stop", batch_size=1)
    monkeypatch.undo()
    # Before the restart an older file is listed, so the next batch holds other files than the stopped one.
    older = [("f/migration2010.xlsx", "2014-01-01", "xls")]
    got = incremental.ingest_new_files(spark, grid, listed(older), f"{root}/state", layer="fs_stop", batch_size=1)
    assert sorted(int(r.value) for r in got.collect()) == [0, 1, 2]
    store = fact_store.FactStore(spark, f"{root}/state", "fs_stop")
    assert {r.path for r in store.files().where("status = 'rejected'").collect()} == {"f/migration2010.xlsx"}


def test_two_runs_at_once_store_a_batch_once(spark, root):
    store = fact_store.FactStore(spark, f"{root}/state", "fs_race")
    grid = spark.createDataFrame(sheet("f/remittance2010.csv", ["Aland"], ["Aland"], "1"), DDL)
    late = fact_store.FactStore(spark, f"{root}/state", "fs_race")
    late.batches = lambda seen=store.batches(): seen  # looked before the other run stored its batch
    assert store.add(grid) and not late.add(grid)
    store.publish()
    assert store.facts().count() == 1
