"""Loading delivered files as they arrive, in arrival order, resumable after a stop.

Each run takes the listed files not yet settled, oldest arrival first (files
without an arrival time last, then by path), and stores their facts; earlier
facts are not touched. Legacy binary workbooks are recorded as rejected and give
no rows. Only the names of one batch of files reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.plans.fact_store import FILES, FactStore

REJECTED_REASON = "legacy binary workbook (xls content); supply it as xlsx or csv"


def pending_files(files_listing: DataFrame, store: FactStore) -> DataFrame:
    """Listed files that no stored batch has settled, in order of arrival."""
    pending = files_listing.join(store.files().select("path"), "path", "left_anti")
    return pending.orderBy(F.asc_nulls_last("received_at"), F.asc("path"))


def ingest_next_batch(spark: SparkSession, grid: DataFrame, files_listing: DataFrame, store: FactStore, batch_size: int) -> bool:
    """Store one batch of pending files; returns False when nothing was pending."""
    batch_files = pending_files(files_listing, store).select("path", "format").limit(batch_size).collect()
    if not batch_files:
        return False
    rejected = {r.path for r in batch_files if r.format == "xls"}
    settled = [(r.path, *(("rejected", REJECTED_REASON) if r.path in rejected else ("loaded", None))) for r in batch_files]
    loadable = [r.path for r in batch_files if r.path not in rejected]
    # If another run stored a batch meanwhile, the next turn looks at what is left.
    store.add(grid.where(F.col("source").isin(loadable)), spark.createDataFrame(settled, FILES))
    return True


def ingest_new_files(
    spark: SparkSession,
    grid: DataFrame,
    files_listing: DataFrame,
    state_dir: str,
    layer: str = "arrivals",
    batch_size: int = 1000,
    max_batches: int | None = None,
) -> DataFrame:
    """Run batches until no listed file is pending (or ``max_batches`` ran); returns all facts with their current ids.

    A batch that was not completed before a stop leaves no trace; its files are pending again. ``layer`` gets the
    area dimension and the tables that lead from stored labels to ids.
    """
    store = FactStore(spark, state_dir, layer)
    ran = 0
    while max_batches is None or ran < max_batches:
        if not ingest_next_batch(spark, grid, files_listing, store, batch_size):
            break
        ran += 1
    store.publish()
    return store.facts()
