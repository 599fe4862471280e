"""Every delivered figure with the time span in which it was the current one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import paths
from flowlake.operators import matrix
from flowlake.schemas import TOTAL_TYPE
from flowlake.session import gather, stored

SERIES = ["folder", "measure", "date"]


def sheet_spans(grid: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``source``, its series, its number in it, and from when until when it was the current sheet.

    A series is what one folder delivers for a measure and date. Sheets without an arrival time come first; of sheets
    that arrived at the same time only the greatest path counts.
    """
    routed = matrix.route(grid.select("source").distinct()).where("measure IS NOT NULL")
    timed = routed.join(arrivals.groupBy("source").agg(F.max("received_at").alias("valid_from")), "source", "left")
    single = timed.groupBy(paths.folder("source").alias("folder"), "measure", "date", "valid_from").agg(F.max("source").alias("source"))
    order = Window.partitionBy(*SERIES).orderBy(F.asc_nulls_first("valid_from"))
    return single.select("*", F.row_number().over(order).alias("number"), F.lead("valid_from").over(order).alias("valid_to"))


def figure_history(grid: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row for each unbroken span in which the current sheets of a series give a pair of labels the same figure.

    The figure is the sum of the pair's cells in a sheet, NULL if none has a value. ``valid_from`` is NULL if the
    arrival is unknown, ``valid_to`` if the figure is still current. Work is per pair and series, whatever their number:
    the cells of a pair meet once, and are summed, ordered and merged there.
    """
    spans = stored(sheet_spans(grid, arrivals), "sheet-spans")
    cells = matrix.parse_cells(matrix.matrix_cells(grid.join(spans.select("source"), "source", "left_semi"))).where("destination IS NOT NULL")
    pair, span = [*SERIES, "origin", "destination"], ["number", "valid_from", "valid_to"]
    placed = cells.select("source", "origin", "destination", "value").join(spans, "source").select(*pair, *span, "value")
    held = gather(placed, pair).groupBy(*pair, *span).agg(F.sum("value").cast(TOTAL_TYPE).alias("value"))
    order = Window.partitionBy(*pair).orderBy("number")
    goes_on = (F.lag("number").over(order) == F.col("number") - 1) & F.lag("value").over(order).eqNullSafe(F.col("value"))
    marked = held.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    numbered = marked.withColumn("span", F.sum("starts").over(order))
    merged = numbered.groupBy(*pair, "span").agg(
        F.first("value").alias("value"), F.min(F.struct("number", "valid_from")).alias("head"), F.max(F.struct("number", "valid_to")).alias("tail")
    )
    return merged.select(*pair, "value", "head.valid_from", "tail.valid_to")


def figures_at(history: DataFrame, moment: Column) -> DataFrame:
    """The figures that were current at a moment; those of unknown arrival count as current from the beginning."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).drop("valid_from", "valid_to")
