"""Facts that grow by what is new: each batch of sheets is stored once and never rewritten.

Ids number all labels in order, so a new label renumbers many areas. Stored cells therefore
carry permanent label *keys*, given once in order of arrival. A small table, published anew
after each run, leads from keys to the ids of the moment. It also tells from which column on
a sheet is cut (its first destination that no sheet has as origin: a later sheet may change
that), and which sheets are hidden because a newer version or a revision replaced them.

A batch is one folder with these Parquet tables:

* ``cells``: every body cell with its keys and value, split by measure and validity;
* ``headers`` and ``origins``: destination keys by column and origin keys of each sheet;
* ``labels``: the keys of labels not seen before;
* ``sheets``: size and checksum of each sheet; ``files``: delivered files, loaded or rejected.

It is written beside the store and takes its place by one rename. A stop at any moment
leaves it in the store as a whole or not at all, and unfinished folders are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators import dimension, matrix
from flowlake.schemas import MEASURE_TYPE, MEASURES
from flowlake.session import materialize, run_id, session_conf
from flowlake.sources import catalog, files

FILES = "path string, status string, reason string"
SHEETS = "source string, n_records long, checksum decimal(38,0), batch int"


def sheet_versions(grid: DataFrame) -> DataFrame:
    """``source, n_records, checksum`` of every sheet; the checksum does not depend on the order of records."""
    content = F.sum(F.xxhash64("row_no", "cells").cast("decimal(38,0)")).cast("decimal(38,0)").alias("checksum")
    return grid.groupBy("source").agg(F.count(F.lit(1)).alias("n_records"), content)


class FactStore:
    """Batches under ``state_dir``; the current ids, cuts and hidden sheets are the tables of ``layer``, a layer of its own."""

    def __init__(self, spark: SparkSession, state_dir: str, layer: str):
        self.spark, self.root, self.layer = spark, state_dir.rstrip("/"), layer

    def batches(self) -> list[str]:
        """Folders of the stored batches, in order."""
        folder = f"{self.root}/batches"
        names = files.list_dirs(self.spark, folder) if files.exists(self.spark, folder) else []
        return [f"{folder}/{name}" for name in sorted(n.rstrip("/").rsplit("/", 1)[-1] for n in names)]

    def read(self, table: str, ddl: str, batches: list[str] | None = None) -> DataFrame:
        """One table of all batches, or of the given ones."""
        paths = [f"{b}/{table}" for b in (self.batches() if batches is None else batches)]
        return self.spark.read.schema(ddl).parquet(*paths) if paths else self.spark.createDataFrame([], ddl)

    def files(self) -> DataFrame:
        return self.read("files", FILES)

    def add(self, grid: DataFrame, listed: DataFrame | None = None) -> bool:
        """Store the sheets of ``grid`` as one batch, with the delivered files that it settles (``path, status, reason``).

        False if another run stored a batch meanwhile; then nothing was added.
        """
        spark, number, draft = self.spark, len(self.batches()), f"{self.root}/drafts/{run_id()}"
        index = materialize(matrix.record_index(grid))
        lay = materialize(matrix.layout(grid, index))
        origins, headers = matrix.origin_rows(grid, index, lay), matrix.destination_labels(lay)
        known = self.read("labels", "key long, label string")
        new = origins.select("label").union(headers.select("destination")).distinct().join(known, "label", "left_anti")
        last = known.agg(F.max("key")).first()[0] or 0
        numbered = dimension.number_in_order(new, "label", "key")
        numbered.select((F.col("key") + F.lit(last)).cast("long").alias("key"), "label").write.parquet(f"{draft}/labels")
        keys = known.unionByName(self.read("labels", "key long, label string", [draft]))
        mapping = keys.select("label", F.col("key").alias("id"))
        cells = facts.parse_cells(facts.encoded_cells(grid, mapping, lay=lay, index=index)).withColumn("batch", F.lit(number))
        # Two measures times two outcomes: four open files a task, so the cells need no sort before the write.
        with session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", "4"):
            cells.write.partitionBy("measure", "ok").parquet(f"{draft}/cells")
        of_sheet = F.lit(number).alias("batch")
        headers.withColumnRenamed("destination", "label").join(keys, "label").select("source", "col_no", "key", of_sheet).write.parquet(f"{draft}/headers")
        origins.select("source", "label").distinct().join(keys, "label").select("source", "key", of_sheet).write.parquet(f"{draft}/origins")
        sheet_versions(grid).withColumn("batch", of_sheet).write.parquet(f"{draft}/sheets")
        (spark.createDataFrame([], FILES) if listed is None else listed.select("path", "status", "reason")).write.parquet(f"{draft}/files")
        if files.move_new(spark, draft, f"{self.root}/batches/{number:08d}"):
            return True
        files.remove_own_folder(spark, draft)
        return False

    def newest_sheets(self) -> DataFrame:
        """The last stored version of every sheet: ``source, batch, n_records, checksum``."""
        version = F.max(F.struct("batch", "n_records", "checksum")).alias("v")
        return self.read("sheets", SHEETS).groupBy("source").agg(version).select("source", "v.*")

    def publish(self, chosen: DataFrame | None = None) -> None:
        """Bring ids, cuts and hidden sheets up to date with the stored batches; the work does not grow with the cells.

        ``chosen`` (``source, loaded``) names the sheets whose labels count, and of them those whose facts do; by
        default all. Nothing is written when the tables already say the same.
        """
        spark, batches = self.spark, self.batches()
        every = self.newest_sheets()
        current = every.withColumn("loaded", F.lit(True)) if chosen is None else every.join(chosen.select("source", "loaded"), "source")
        current = materialize(current.select("source", "batch", "loaded"))
        choice = current.agg(F.sum(F.xxhash64("source", "batch", "loaded").cast("decimal(38,0)"))).first()[0]
        state = (len(batches), str(choice))
        if catalog.stored_path(spark, self.layer, "state") and tuple(catalog.read_published(spark, self.layer, "state").first()) == state:
            return
        own = ["source", "batch"]
        origin_keys = materialize(self.read("origins", "source string, key long, batch int").join(current, own, "left_semi").select("key").distinct())
        labels = self.read("labels", "key long, label string").join(origin_keys, "key")
        ids = materialize(dimension.label_dimension(labels).join(labels, "label"))
        headers = self.read("headers", "source string, col_no int, key long, batch int").join(current.where("loaded"), own, "left_semi")
        frames = {
            "country": dimension.country_table(ids),
            "keys": ids.select("key", "id"),
            "cuts": headers.join(origin_keys, "key", "left_anti").groupBy(*own).agg(F.min("col_no").alias("cut")),
            "hidden": self.read("sheets", SHEETS).select(*own).join(current.where("loaded"), own, "left_anti"),
            "state": spark.createDataFrame([state], "batches int, choice string"),
        }
        catalog.publish(spark, self.layer, frames, mode="overwrite")

    def _cells(self, ok: bool) -> DataFrame:
        """Cells of the sheets that count, as far as the published ids know the batches."""
        known = catalog.read_published(self.spark, self.layer, "state").first().batches
        ddl = (
            f"date date, source string, row_no int, col_no int, origin_id long, dest_id long, raw string, "
            f"value {MEASURE_TYPE.simpleString()}, batch int"
        )

        def of(measure: str) -> DataFrame:
            # Folders are named one by one: one scan then reads any number of batches.
            folder = f"cells/measure={measure}/ok={str(ok).lower()}"
            filled = [b for b in self.batches()[:known] if files.exists(self.spark, f"{b}/{folder}")]
            return self.read(folder, ddl, filled).withColumn("measure", F.lit(measure))

        cells = of(MEASURES[0]).unionByName(of(MEASURES[1]))
        return cells.join(catalog.read_published(self.spark, self.layer, "hidden"), ["source", "batch"], "left_anti")

    def facts(self) -> DataFrame:
        """All fact rows with the current ids: ``measure, date, country_origin_id, country_destination_id, value``."""
        cuts, keys = (catalog.read_published(self.spark, self.layer, name) for name in ("cuts", "keys"))
        kept = self._cells(True).join(cuts, ["source", "batch"], "left").where("cut IS NULL OR col_no < cut")
        for name, key in (("country_origin_id", "origin_id"), ("country_destination_id", "dest_id")):
            kept = kept.join(keys.select(F.col("key").alias(key), F.col("id").alias(name)), key)
        return kept.select("measure", "date", "country_origin_id", "country_destination_id", "value")

    def country(self) -> DataFrame:
        return catalog.read_published(self.spark, self.layer, "country")

    def quarantine(self) -> DataFrame:
        """Cells that are not numbers: ``source, row_no, col_no, raw``."""
        return self._cells(False).select("source", "row_no", "col_no", "raw")
