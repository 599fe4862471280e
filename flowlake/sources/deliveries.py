"""A folder of delivered sheets in mixed formats, read as one set of sheet records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowlake.sources import grid_csv, workbooks


@dataclass
class Deliveries:
    records: DataFrame  # source, row_no, cells
    rejected: DataFrame  # path, reason


def scan_deliveries(spark: SparkSession, folder: str, max_cols: int = 1024) -> Deliveries:
    """Quoted CSV matrices and ``.xlsx`` workbooks under ``folder``, unioned into one grid.

    Each file is decoded by its format's reader (CSV in one task per file,
    workbooks in Arrow batches); ``source`` is the relative path without
    extension in both, so the union can feed the staging load directly.
    Files that cannot be decoded are listed in ``rejected``.
    """
    csv_records = grid_csv.scan_matrix_csv(spark, folder, max_cols=max_cols)
    books = workbooks.scan_workbooks(spark, folder)
    return Deliveries(csv_records.unionByName(books.records), books.rejected)
