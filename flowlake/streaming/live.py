"""Yearly area totals that stay current while sheets stream in.

Records of a sheet arrive in any order. Each micro-batch stores its records, finds the
sheets that it completes, and stores their totals by area, once; earlier sheets are not
read again. Which sheets count is decided on the small table of sheets whenever totals are
asked for, so revisions take over without touching what is stored.

Everything a batch writes lies in folders of its number and is replaced if it is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions import paths
from flowlake.operators import matrix
from flowlake.schemas import GRID, TOTAL_TYPE
from flowlake.session import materialize
from flowlake.sources import files

SHEET = ["source", "revised"]
COUNTS = "source string, revised boolean, n long, batch int"
RECORDS = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in GRID)}, revised boolean, batch int"
TOTALS = f"source string, revised boolean, area string, outbound {TOTAL_TYPE.simpleString()}, inbound {TOTAL_TYPE.simpleString()}, batch int"


class LiveTotals:
    """Totals under ``state_dir`` of the sheets announced in ``arrivals`` (``source, received_at, n_records``)."""

    def __init__(self, spark: SparkSession, state_dir: str, arrivals: DataFrame):
        self.spark, self.root = spark, state_dir.rstrip("/")
        latest = F.max(F.struct("received_at", "n_records")).alias("a")
        self.arrivals = arrivals.groupBy("source").agg(latest).select("source", "a.*")

    def _read(self, table: str, ddl: str) -> DataFrame:
        path = f"{self.root}/{table}"
        return self.spark.read.schema(ddl).parquet(path) if files.exists(self.spark, path) else self.spark.createDataFrame([], ddl)

    def _write(self, rows: DataFrame, table: str, batch: int) -> None:
        writer = rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch").parquet(f"{self.root}/{table}")

    def _progress(self, batches: str = "TRUE") -> DataFrame:
        """Announced sheets of which records have come: ``source, revised, n, received_at, n_records``."""
        return self._read("counts", COUNTS).where(batches).groupBy(*SHEET).agg(F.sum("n").alias("n")).join(self.arrivals, "source")

    def take_in(self, records: DataFrame, batch: int) -> None:
        """Store a batch of records (``source, row_no, cells, revised``) and the totals of the sheets that it completes."""
        self._write(records, "records", batch)
        arrived = self._read("records", RECORDS).where(F.col("batch") == batch)
        self._write(arrived.groupBy(*SHEET).agg(F.count("*").alias("n")), "counts", batch)
        before = self._progress(f"batch < {batch}").where("n >= n_records").select(*SHEET)
        complete = self._progress(f"batch <= {batch}").where("n >= n_records").join(before, SHEET, "left_anti").select(*SHEET)
        complete = materialize(complete)
        grid = self._read("records", RECORDS).where(F.col("batch") <= batch).join(complete, SHEET, "left_semi")
        ends = F.array(
            F.struct(F.col("origin").alias("area"), F.col("value").alias("out"), F.lit(None).cast(TOTAL_TYPE).alias("in")),
            F.struct(F.col("destination").alias("area"), F.lit(None).cast(TOTAL_TYPE).alias("out"), F.col("value").alias("in")),
        )
        for revised in (False, True):  # a path can be in both deliveries, and its sheets are apart
            cells = matrix.parse_cells(matrix.matrix_cells(grid.where(F.col("revised") == revised).select(GRID.names)))
            sums = cells.select("source", F.inline(ends)).where("area IS NOT NULL").groupBy("source", "area").agg(
                *(F.coalesce(F.sum(side), F.lit(0)).cast(TOTAL_TYPE).alias(name) for side, name in (("out", "outbound"), ("in", "inbound")))
            )
            self._write(sums.withColumn("revised", F.lit(revised)), f"totals-{'revised' if revised else 'first'}", batch)

    def _sheets(self) -> DataFrame:
        """Announced sheets, one for each path: a path of both deliveries is taken from the revised one."""
        last = F.max(F.struct("revised", "n", "received_at", "n_records")).alias("s")
        return self._progress().groupBy("source").agg(last).select("source", "s.*")

    def totals(self) -> DataFrame:
        """``measure, date, area, outbound, inbound, n_sheets`` of the sheets that count now.

        Of the complete sheets of one folder, measure and date that is the last to arrive; then the greatest path.
        """
        routed = matrix.route(self._sheets().where("n >= n_records")).where("measure IS NOT NULL")
        best = F.max(F.struct("received_at", "source", "revised")).alias("best")
        counting = routed.groupBy(paths.folder("source").alias("folder"), "measure", "date").agg(best).select("measure", "date", "best.source", "best.revised")
        stored = self._read("totals-first", TOTALS).unionByName(self._read("totals-revised", TOTALS))
        return stored.join(counting, SHEET).groupBy("measure", "date", "area").agg(
            F.sum("outbound").cast(TOTAL_TYPE).alias("outbound"), F.sum("inbound").cast(TOTAL_TYPE).alias("inbound"), F.count("*").alias("n_sheets")
        )

    def incomplete(self) -> DataFrame:
        """Announced sheets that still wait: ``source`` and how many records are ``missing``."""
        come = self.arrivals.join(self._sheets().select("source", "n"), "source", "left")
        missing = F.col("n_records") - F.coalesce("n", F.lit(0))
        return come.select("source", missing.alias("missing")).where("missing > 0")


def stream_area_totals(
    spark: SparkSession, first: str, revised: str, arrivals: DataFrame, state_dir: str, checkpoint: str, max_files_per_trigger: int = 1000
) -> LiveTotals:
    """Take in all records that have arrived at the paths ``first`` and ``revised``; a restart resumes where it stopped."""
    live = LiveTotals(spark, state_dir, arrivals)

    def records(path: str, is_revised: bool) -> DataFrame:
        stream = spark.readStream.schema(GRID).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
        return stream.withColumn("revised", F.lit(is_revised))

    both = records(first, False).unionByName(records(revised, True))
    query = both.writeStream.foreachBatch(live.take_in).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return live
