"""Reading the delivered tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.session import allow_shuffles


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_figures(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table that may be large, read in a session that has enough shuffle partitions for it."""
    allow_shuffles(spark, f"{folder.rstrip('/')}/{name}.parquet")
    return read_table(spark, folder, name)


def matrix_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_figures(spark, folder, "matrix_rows")


def revision_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_figures(spark, folder, "revision_rows")


def matrix_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "matrix_files")


def country_ref(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_ref")


def migration_staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_figures(spark, folder, "migration_staged")


def remittance_staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_figures(spark, folder, "remittance_staged")


def staged_facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The two staged facts: (migration, remittance)."""
    return migration_staged(spark, folder), remittance_staged(spark, folder)
