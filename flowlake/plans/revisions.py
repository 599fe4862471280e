"""Taking in revised sheets: a later file of the same folder, measure and year replaces the earlier one.

A merge adds the facts of new sheets to a store and hides those they replace. The refresh of a
warehouse builds staging tables for it, which are published with a ``sheets`` table, which lists every
sheet's size and checksum and whether it was loaded. A merge that finds its own
sheets there writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators import dimension, inventory
from flowlake.plans import fact_store, report, staging, warehouse
from flowlake.session import materialize, output_root
from flowlake.sources import catalog

SHEETS, REVISED = "sheets", "revised"


def sheet_versions(grid: DataFrame, chosen: DataFrame) -> DataFrame:
    """``source, n_records, checksum, loaded`` of every sheet."""
    versions = fact_store.sheet_versions(grid)
    return versions.join(chosen.select("source", F.lit(True).alias("loaded")), "source", "left").fillna(False, ["loaded"])


def _is_loaded(spark: SparkSession, versions: DataFrame, layer: str) -> bool:
    """Whether the layer's current tables were built from exactly these sheets."""
    facts, sheets = (catalog.stored_path(spark, layer, name) for name in ("migration", SHEETS))
    if not facts or not sheets or facts.rsplit("/", 1)[0] != sheets.rsplit("/", 1)[0]:
        return False
    stored = spark.read.parquet(sheets)
    return stored.count() == versions.count() and versions.exceptAll(stored).isEmpty()


def load_chosen(spark: SparkSession, grid: DataFrame, chosen: DataFrame, mode: str, layer: str) -> DataFrame:
    """Staging tables with the facts of the ``chosen`` sheets; the dimension takes the labels of all, so ids do not
    depend on the choice. Returns the stored facts, tagged by measure."""
    versions = materialize(sheet_versions(grid, chosen))
    if mode != "overwrite" or not _is_loaded(spark, versions, layer):
        loaded = versions.where("loaded").select("source")
        dim = materialize(dimension.derived_dimension(grid))
        build = staging.plan_staging(grid.join(loaded, "source", "left_semi"), dim=dim)
        build.publish(layer, mode, more={SHEETS: versions})
    return staging.stored_facts(spark, layer)


def upsert_revised_matrices(
    spark: SparkSession,
    grid: DataFrame,
    files_listing: DataFrame,
    mode: str = "overwrite",
    layer: str = REVISED,
) -> DataFrame:
    """Facts from the latest arrival of each (folder, measure, year); other files contribute no rows.

    Only sheets that are new or changed since the last call are stored; the facts of sheets they replace are hidden,
    and all others stay as they are. ``layer`` holds the area dimension, which has the labels of all sheets.
    """
    if mode == "errorifexists" and catalog.table_exists(spark, layer, "country"):
        raise catalog.TableExistsError(f"facts already exist in {layer}; request overwrite to merge into them")
    store = fact_store.FactStore(spark, f"{output_root(spark)}/facts/{layer}", layer)
    versions = materialize(sheet_versions(grid, inventory.latest_files(files_listing, grid)))
    news = versions.join(store.newest_sheets(), ["source", "n_records", "checksum"], "left_anti").select("source")
    if not news.isEmpty():
        store.add(grid.join(news, "source", "left_semi"))
    store.publish(versions)
    return store.facts()


def refresh_warehouse(
    spark: SparkSession,
    grid: DataFrame,
    delivery: DataFrame,
    staging_layer: str = staging.STAGING,
    warehouse_layer: str = warehouse.WAREHOUSE,
    report_layer: str = report.REPORTS,
) -> DataFrame:
    """Take a delivery of revised sheets into existing staging, warehouse and report tables; returns the corridor.

    ``grid`` holds the sheets delivered before. Of the sheets of one folder,
    measure and year, the one with the highest revision number counts. A
    new label may renumber the areas, so the tables are replaced as a whole.
    """
    every = inventory.with_delivery(grid, delivery)
    load_chosen(spark, every, inventory.highest_revisions(every), "overwrite", staging_layer)
    report.warehouse_report(spark, "overwrite", staging_layer, warehouse_layer, report_layer)
    return catalog.read_published(spark, warehouse_layer, "corridor")
