"""A durable landing store for streamed sheet records, published as staging tables.

The records of a sheet arrive in any order and over several batches. Layout under
``state_dir`` (all Parquet):

* ``landed/batch=<n>/``  records exactly as they arrived in batch ``n``;
* ``published/``  the last batch in the staging tables, and the folder of those tables.

Landing a batch writes that batch and reads nothing else, so its cost does not
grow with the store. A replay after a crash replaces the batch's folder and
never duplicates rows. Ids number all labels in order, so a new label may
renumber every fact: the staging tables are therefore built once after a run
of batches, by the same plan as a load of all sheets at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.plans import staging
from flowlake.schemas import GRID
from flowlake.sources import catalog, files


class LandingStore:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        return self.spark.read.parquet(self.path(name)) if files.exists(self.spark, self.path(name)) else None

    def landed(self) -> DataFrame:
        """All records landed so far."""
        df = self._read("landed")
        return self.spark.createDataFrame([], GRID) if df is None else df.select(GRID.names)

    def last_batch(self, name: str) -> int:
        """Highest batch number stored under ``name``, or -1; read from folder names only."""
        if not files.exists(self.spark, self.path(name)):
            return -1
        folders = (d.rstrip("/").rsplit("/", 1)[-1] for d in files.list_dirs(self.spark, self.path(name)))
        return max((int(f.removeprefix("batch=")) for f in folders if f.startswith("batch=")), default=-1)

    def land(self, records: DataFrame, batch: int) -> None:
        """Store one batch of records (replaces that batch if it was landed before)."""
        writer = records.select(*GRID.names, F.lit(batch).alias("batch")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path("landed"))

    def publish(self, layer: str) -> DataFrame:
        """Bring the staging tables of ``layer`` up to date with the landed records; returns their facts.

        Nothing is written when the tables already hold every landed batch.
        """
        batch, done = self.last_batch("landed"), self._read("published")
        current = (batch, catalog.stored_path(self.spark, layer, "migration"))
        if done is None or current not in [tuple(row) for row in done.select("batch", "tables").limit(1).collect()]:
            staging.ingest_to_staging(self.spark, self.landed(), mode="overwrite", layer=layer)
            marker = [(batch, catalog.stored_path(self.spark, layer, "migration"))]
            self.spark.createDataFrame(marker, "batch int, tables string").write.mode("overwrite").parquet(self.path("published"))
        return staging.stored_facts(self.spark, layer)
