"""Label quality: near-duplicate labels, sheet labels versus a supplied dimension, unknown destinations.

The load compares labels as exact text. These reports show where that
matters: labels that differ only by outer white space or case, labels that
exist only in the sheets or only in the supplied dimension, and sheets whose
header names a destination the dimension lacks (the load then drops that
column and every column to its right).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions import cleaning
from flowlake.operators import dimension, matrix


def _casefold(batches):
    import pyarrow as pa

    for batch in batches:
        labels = batch.column(0).to_pylist()
        folded = [None if s is None else s.casefold() for s in labels]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(folded, pa.string())], ["label", "folded"])


def all_labels(grid: DataFrame) -> DataFrame:
    """Distinct origin and destination labels of every routed sheet (totals excluded)."""
    lay = matrix.layout(grid)
    origins = matrix.origin_rows(grid, lay=lay).select("label")
    dests = matrix.destination_labels(lay).select(F.col("destination").alias("label"))
    return origins.unionByName(dests).distinct()


def label_variants(grid: DataFrame) -> DataFrame:
    """Folded values (outer white space removed, Unicode full case folding) reached by several labels.

    Full case folding (``ß`` -> ``ss``) has no Spark SQL built-in, so it runs
    as a small Arrow-batched step over the distinct labels only.
    """
    stripped = all_labels(grid).select(F.col("label"), cleaning.strip_outer_space("label").alias("_stripped"))
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("folded", T.StringType())])
    folded_only = stripped.select("_stripped").distinct().mapInArrow(_casefold, schema)
    folded = stripped.join(folded_only.withColumnRenamed("label", "_stripped"), "_stripped").select("label", "folded")
    grouped = folded.groupBy("folded").agg(
        F.sort_array(F.collect_set("label")).alias("labels"),
    )
    return grouped.select("folded", "labels", F.size("labels").cast("int").alias("n_labels")).where(
        F.col("n_labels") >= 2
    )


def dimension_reconciliation(grid: DataFrame, country_ref: DataFrame) -> DataFrame:
    """Labels in exactly one of: the sheets' origin labels, the supplied dimension's non-NULL labels."""
    derived = matrix.origin_labels(grid).select("label", F.lit(True).alias("_sheets"))
    supplied = (
        country_ref.where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("label"))
        .agg(F.sort_array(F.collect_set("id")).alias("supplied_ids"))
        .withColumn("_supplied", F.lit(True))
    )
    both = derived.join(supplied, "label", "full")
    return both.where(F.col("_sheets").isNull() | F.col("_supplied").isNull()).select(
        "label",
        F.when(F.col("_sheets").isNotNull(), F.lit("sheets_only")).otherwise(F.lit("supplied_only")).alias("side"),
        F.when(F.col("_sheets").isNull(), F.col("supplied_ids").cast("array<bigint>")).alias("supplied_ids"),
    )


def unknown_destination_report(grid: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Sheets whose header holds a label missing from the dimension, and what the load loses there."""
    lay = matrix.layout(grid)
    dim = dimension.derived_dimension(grid) if dim is None else dim
    dests = matrix.destination_labels(lay)
    unknown = dests.join(dim.select(F.col("label").alias("destination")), "destination", "left_anti")
    first = unknown.groupBy("source").agg(F.min(F.struct("col_no", "destination")).alias("_first"))
    width = dests.groupBy("source").agg(F.max("col_no").alias("_n_dest"))
    n_origin = matrix.origin_rows(grid, lay=lay).groupBy("source").agg(F.count(F.lit(1)).alias("_n_origin"))
    joined = first.join(width, "source").join(n_origin, "source", "left")
    n_cols = F.col("_n_dest") - F.col("_first.col_no") + 1
    return joined.select(
        "source",
        F.col("_first.col_no").cast("int").alias("first_col_no"),
        F.col("_first.destination").alias("label"),
        n_cols.cast("int").alias("n_columns_lost"),
        (n_cols * F.coalesce("_n_origin", F.lit(0))).cast("bigint").alias("n_cells_lost"),
    )
