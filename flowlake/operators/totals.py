"""Totals printed in the sheets, compared with the sums of their cells.

A difference points to a doubled record, a lost figure or a misread cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.operators import matrix
from flowlake.schemas import MEASURE_TYPE, NET_TYPE, TOTAL_TYPE
from flowlake.session import stored

# Labels of the record that holds the column totals.
TOTALS_RECORD = ("World", "TOTAL")


def check_sheet_totals(grid: DataFrame) -> DataFrame:
    """One row per origin record and per column of a sheet: the total it states and the sum of its cells.

    Axis ``record``: the last cell against all cells between it and the label.
    Axis ``column``, for sheets with a totals record: that record's cell against
    the column's cells above it. ``n_unreadable`` counts cells that are not
    numbers. Each cell counts for its record and its column; both are summed
    inside the scan's partitions before anything is shuffled. Where each sheet ends is stored first, in one small row a
    sheet that is sent to the records, which then need no shuffle or sort.
    """
    index = matrix.record_index(grid)
    totals_row = F.min(F.when((F.col("row_no") >= 2) & F.col("label").isin(*TOTALS_RECORD), F.col("row_no")))
    lay = matrix.layout(grid, index).where(F.col("measure").isNotNull()).select("source", "stop", "header")
    ends = stored(lay.drop("header").join(index.groupBy("source").agg(totals_row.alias("totals_row")), "source"), "sheet-ends")
    records = grid.where(F.col("row_no") >= 2).join(ends, "source")
    cells = records.select(
        "source",
        "row_no",
        "stop",
        "totals_row",
        (F.size("cells") - 1).alias("last"),
        F.posexplode_outer(F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(0)))).alias("pos", "raw"),
    )
    col_no = F.col("pos") + 1
    in_record = matrix.in_origin_list(F.col("row_no"), F.col("stop"))
    in_column = F.col("pos").isNotNull() & F.coalesce(F.col("row_no") <= F.col("totals_row"), F.lit(False))
    places = F.array(
        F.when(in_record, F.struct(F.lit("record").alias("axis"), F.col("row_no").alias("position"),
                                   (col_no == F.col("last")).alias("is_total"))),
        F.when(in_column, F.struct(F.lit("column").alias("axis"), col_no.alias("position"),
                                   (F.col("row_no") == F.col("totals_row")).alias("is_total"))),
    )
    placed = matrix.parse_cells(cells).select("source", "value", "ok", F.explode(places).alias("place")).where("place IS NOT NULL")
    part = ~F.col("place.is_total")
    sums = placed.groupBy("source", "place.axis", "place.position").agg(
        F.max(F.when(F.col("place.is_total"), F.col("value"))).cast(MEASURE_TYPE).alias("stated"),
        F.coalesce(F.sum(F.when(part, F.col("value"))), F.lit(0)).cast(TOTAL_TYPE).alias("computed"),
        F.count_if(part & ~F.col("ok")).alias("n_unreadable"),
        F.count_if("place.is_total").alias("_totals"),
    )
    # Labels are looked up afterwards: with text among the sums, Spark would sort all cells to form them.
    labels = index.where("row_no >= 2").groupBy("source", F.col("row_no").alias("position")).agg(F.max("label").alias("_label"))
    named = sums.where((F.col("axis") == "record") | (F.col("_totals") > 0)).join(lay.drop("stop"), "source").join(labels, ["source", "position"], "left")
    return named.select(
        "source",
        "axis",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("axis") == "record", F.col("_label")).otherwise(F.get("header", "position")).alias("label"),
        "stated",
        "computed",
        (F.col("stated") - F.col("computed")).cast(NET_TYPE).alias("difference"),
        "n_unreadable",
    )
