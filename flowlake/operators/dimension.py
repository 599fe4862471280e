"""The area dimension: labels numbered 1..N in code-point order, and label -> id encoding.

Labels are compared as exact text (no trimming, case folding or Unicode
normalisation), so ``"Chad"`` and ``"Chad "`` are two members, and the empty
label is a member whose stored name is NULL. Ids follow the ascending binary
(code-point) order of the labels, without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.operators import matrix
from flowlake.session import materialize


def number_in_order(values: DataFrame, col: str, id_col: str = "id") -> DataFrame:
    """Number the distinct values of ``col`` 1..N in ascending order, without gaps, in parallel.

    A global ``row_number()`` window would pull every value into one task.
    Instead the values are range-partitioned and sorted, each row takes its
    position inside its partition, and partitions are offset by the counts of
    the partitions before them (one small row per partition). The sorted,
    tagged rows are checkpointed so that counts and positions come from the
    same materialisation.
    """
    ordered = values.select(col).distinct().orderBy(F.asc_nulls_first(col))
    tagged = materialize(
        ordered.select(
            col,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a proven bound, so it is broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("int").alias(id_col), col
    )


def label_dimension(labels: DataFrame, label_col: str = "label") -> DataFrame:
    """Internal dimension ``id int, label string`` (exact text, '' kept) from a column of labels."""
    return number_in_order(labels, label_col).select("id", F.col(label_col).alias("label"))


def country_table(dim: DataFrame) -> DataFrame:
    """Stored form of a label dimension: ``id int, country string``, the empty label as NULL."""
    return dim.select("id", F.nullif(F.col("label"), F.lit("")).alias("country"))


def derived_dimension(grid: DataFrame) -> DataFrame:
    """Label dimension of the origin labels of every routed sheet (``id, label``)."""
    return label_dimension(matrix.origin_labels(grid))


def build_country_dimension(grid: DataFrame) -> DataFrame:
    return country_table(derived_dimension(grid))


def supplied_mapping(country_ref: DataFrame) -> DataFrame:
    """Label -> id from a supplied dimension; ``ambiguous`` marks labels with a NULL id or several ids."""
    return (
        country_ref.where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("label"))
        .agg(
            F.min("id").alias("id"),
            F.countDistinct("id").alias("_ids"),
            F.count(F.when(F.col("id").isNull(), F.lit(1))).alias("_null_ids"),
        )
        .select("label", "id", ((F.col("_ids") > 1) | (F.col("_null_ids") > 0)).alias("ambiguous"))
    )
