"""Delivery bookkeeping: file listing versus decoded sheets, late arrivals, and revision sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import paths
from flowlake.operators import matrix
from flowlake.schemas import NET_TYPE, TOTAL_TYPE


def file_inventory_check(files: DataFrame, grid: DataFrame) -> DataFrame:
    """Listed files without records (``no_records``) and record sources without a listing (``unlisted``)."""
    sources = grid.select(F.col("source").alias("path")).distinct()
    listed = files.select("path", "format", "received_at")
    no_records = listed.join(sources, "path", "left_anti").select(
        "path", F.lit("no_records").alias("issue"), "format", "received_at"
    )
    unlisted = sources.join(listed.select("path"), "path", "left_anti").select(
        "path",
        F.lit("unlisted").alias("issue"),
        F.lit(None).cast("string").alias("format"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    return no_records.unionByName(unlisted)


def _micros(ts: F.Column) -> F.Column:
    """Microseconds since 1970 of a timestamp without zone (exact, no session time zone involved)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def late_arrivals(files: DataFrame) -> DataFrame:
    """Files overtaken by a file of a later year from the same folder and measure.

    Each file asks, for every later year delivered to its folder, how many of
    that year's files arrived before it: a running count over the arrivals of
    one folder, measure and year. The work grows with files times years, not
    with pairs of files.
    """
    stem = paths.file_stem("path")
    routed = files.where(F.col("received_at").isNotNull()).select(
        "path",
        paths.folder("path").alias("folder"),
        paths.measure_of(stem).alias("measure"),
        paths.year_of(stem).alias("year"),
        _micros(F.col("received_at")).alias("_t"),
    ).where(F.col("measure").isNotNull() & F.col("year").isNotNull())
    group = ["folder", "measure"]
    years = routed.groupBy(*group).agg(F.collect_set("year").alias("_years"))
    questions = routed.join(years, group).select(
        *group, "path", "year", "_t", F.explode(F.filter("_years", lambda y: y > F.col("year"))).alias("later_year")
    )
    arrivals = routed.select(*group, "_t", F.col("year").alias("later_year"))
    before = Window.partitionBy(*group, "later_year").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    counted = questions.unionByName(arrivals, allowMissingColumns=True).withColumn(
        "_n", F.count(F.when(F.col("path").isNull(), 1)).over(before)
    )
    return counted.where(F.col("path").isNotNull() & (F.col("_n") > 0)).groupBy("path", "year").agg(
        F.max("later_year").alias("later_year"), F.sum("_n").cast("int").alias("n_overtaken")
    )


def original_key(source: F.Column) -> F.Column:
    """Folder + stem with ``_rev`` and the digits after it removed: the key of a revision's original."""
    return F.concat(paths.folder(source), F.regexp_replace(paths.file_stem(source), r"_rev[0-9]*", ""))


def revision_pairs(grid: DataFrame) -> DataFrame:
    """``revision, original``: each revision sheet beside the sheets of the same folder and stem without ``_rev``."""
    sheets = grid.select("source").distinct().withColumn("_key", original_key(F.col("source")))
    is_revision = paths.file_stem("source").contains("_rev")
    revised = sheets.where(is_revision).withColumnRenamed("source", "revision")
    return revised.join(sheets.where(~is_revision).withColumnRenamed("source", "original"), "_key").drop("_key")


def with_delivery(grid: DataFrame, delivery: DataFrame) -> DataFrame:
    """Records of both tables; a sheet found in both is taken from ``delivery``."""
    return grid.join(delivery.select("source").distinct(), "source", "left_anti").unionByName(delivery)


def revision_impact(grid: DataFrame) -> DataFrame:
    """Per revision, original and area: outbound and inbound totals in both sheets, and their changes.

    Cells are summed per sheet and area before revisions meet their originals.
    """
    pairs = revision_pairs(grid)
    sides = F.array(F.struct(F.lit("old").alias("side"), F.col("original").alias("source")),
                    F.struct(F.lit("new").alias("side"), F.col("revision").alias("source")))
    roles = pairs.select("revision", "original", F.inline(sides))
    cells = matrix.parse_cells(matrix.matrix_cells(grid.join(roles.select("source").distinct(), "source", "left_semi")))
    ends = F.array(F.struct(F.lit(True).alias("out"), F.col("origin").alias("area")),
                   F.struct(F.lit(False).alias("out"), F.col("destination").alias("area")))
    sums = cells.select("source", "value", F.inline(ends)).where(F.col("area").isNotNull()).groupBy("source", "area").agg(
        F.sum(F.when(F.col("out"), F.col("value"))).cast(TOTAL_TYPE).alias("out"),
        F.sum(F.when(~F.col("out"), F.col("value"))).cast(TOTAL_TYPE).alias("in"),
    )

    def total(side: str, direction: str) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("side") == side, F.col(direction))), F.lit(0)).cast(TOTAL_TYPE)

    totals = roles.join(sums, "source").groupBy("revision", "original", "area").agg(
        *[total(side, direction).alias(f"{side}_{direction}") for direction in ("out", "in") for side in ("old", "new")]
    )
    stem = paths.file_stem("revision")

    def change(direction: str) -> F.Column:
        return (F.col(f"new_{direction}") - F.col(f"old_{direction}")).cast(NET_TYPE).alias(f"{direction}_change")

    return totals.select(
        "revision", "original", "area", paths.measure_of(stem).alias("measure"), paths.year_of(stem).alias("year"),
        "old_out", "new_out", change("out"), "old_in", "new_in", change("in"),
    )


def revision_changes(grid: DataFrame) -> DataFrame:
    """Cells of each revision sheet whose value differs from its original's (NULL-safe, numbers only).

    Only revisions and their originals are unpivoted; they are found by sheet names first.
    """
    compared = revision_pairs(grid).select(F.explode(F.array("revision", "original")).alias("source")).distinct()
    cells = matrix.parse_cells(matrix.matrix_cells(grid.join(compared, "source", "left_semi"))).where(F.col("ok"))
    stem = paths.file_stem("source")
    is_revision = stem.contains("_rev")
    revised = cells.where(is_revision).select(
        F.col("source").alias("revision"),
        original_key(F.col("source")).alias("_key"),
        "origin",
        "destination",
        F.col("value").alias("new_value"),
    )
    originals = cells.where(~is_revision).select(
        F.col("source").alias("original"),
        F.concat(paths.folder("source"), stem).alias("_key"),
        "origin",
        "destination",
        F.col("value").alias("old_value"),
    )
    paired = revised.join(originals, ["_key", "origin", "destination"])
    return paired.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "revision", "original", "origin", "destination", "old_value", "new_value"
    )


def latest_files(files: DataFrame, grid: DataFrame) -> DataFrame:
    """Per (folder, measure, year) of the routed sheets, the one file to load: latest arrival, then greatest path.

    A file with no arrival time counts as the earliest. Output: ``source``.
    """
    sources = matrix.route(grid.select("source").distinct()).where(F.col("measure").isNotNull())
    arrivals = sources.join(files.select(F.col("path").alias("source"), "received_at"), "source", "left")
    grouped = arrivals.groupBy(paths.folder("source").alias("_folder"), "measure", "date").agg(
        F.max(F.struct(F.col("received_at"), F.col("source"))).alias("_best")
    )
    return grouped.select(F.col("_best.source").alias("source"))


def highest_revisions(grid: DataFrame) -> DataFrame:
    """Per (folder, measure, year) of the routed sheets, the one with the highest revision number, then the greatest path.

    The number follows ``_rev`` in the file stem; a sheet without one has 0. Output: ``source``.
    """
    sources = matrix.route(grid.select("source").distinct()).where(F.col("measure").isNotNull())
    number = F.coalesce(F.regexp_extract("stem", "_rev([0-9]+)", 1).try_cast("decimal(38,0)"), F.lit(0)).alias("number")
    best = F.max(F.struct(number, F.col("source"))).alias("_best")
    return sources.groupBy(paths.folder("source").alias("_folder"), "measure", "date").agg(best).select("_best.source")


# Reference SQL (DuckDB dialect) over matrix_files and matrix_rows.
FILE_INVENTORY_SQL = """
WITH sources AS (SELECT DISTINCT source AS path FROM matrix_rows)
SELECT path, 'no_records' AS issue, format, received_at FROM matrix_files
WHERE path NOT IN (SELECT path FROM sources)
UNION ALL
SELECT path, 'unlisted', NULL, NULL FROM sources WHERE path NOT IN (SELECT path FROM matrix_files)
"""

LATE_ARRIVALS_SQL = r"""
WITH f AS (
  SELECT path, received_at,
         regexp_extract(path, '^(.*/)?[^/]*$', 1) AS folder,
         regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS stem
  FROM matrix_files WHERE received_at IS NOT NULL
),
g AS (
  SELECT path, received_at, folder,
         CASE WHEN stem LIKE '%migration%' THEN 'migration' WHEN stem LIKE '%remittance%' THEN 'remittance' END AS measure,
         CASE WHEN regexp_matches(right(stem, 4), '^[0-9]{4}$') THEN right(stem, 4)::INTEGER END AS year
  FROM f
)
SELECT a.path, a.year, max(b.year) AS later_year, count(*)::INTEGER AS n_overtaken
FROM g a JOIN g b ON a.folder = b.folder AND a.measure = b.measure AND b.year > a.year AND b.received_at < a.received_at
WHERE a.measure IS NOT NULL AND a.year IS NOT NULL
GROUP BY a.path, a.year
"""
