"""Structured Streaming loads: sheet records into staging facts, and running sender totals.

Both read a folder of Parquet files as a stream and keep their progress in a
checkpoint location, so a restarted query resumes where it stopped and
replays at most the last unfinished micro-batch, whose writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.plans.landing import LandingStore
from flowlake.schemas import GRID, TOTAL_TYPE, fact_schema


def _stream(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def stream_ingest_matrices(
    spark: SparkSession,
    folder: str,
    state_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1000,
    layer: str = "streamed",
) -> DataFrame:
    """Land all sheet records that have arrived, then publish the staging tables of ``layer``; returns their facts.

    A sheet's records may arrive in any order and across micro-batches, so
    the tables are built once the available records have landed.
    """
    store = LandingStore(spark, state_dir)
    records = _stream(spark, folder, file_glob, GRID, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.land(batch, batch_id)

    query = (
        records.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.publish(layer)


def stream_sender_totals(
    spark: SparkSession,
    folder: str,
    out_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Running remittance total and row count per sending area, kept in the state store.

    The complete result (one row per origin, NULL its own row) replaces
    ``out_path`` after every micro-batch, so a replayed batch counts nothing twice.
    """
    rows = _stream(spark, folder, file_glob, fact_schema("remittance"), max_files_per_trigger)
    totals = rows.groupBy("country_origin_id").agg(
        F.sum("remittance").cast(TOTAL_TYPE).alias("total"), F.count(F.lit(1)).alias("n_rows")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_path)
