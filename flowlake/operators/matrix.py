"""Reading bilateral matrices out of sheet records (``source, row_no, cells``).

Layout of a sheet: record 0 is a title; record 1 names the destinations (from
cell 1); then one record per origin, label in cell 0, up to a sentinel record
that closes the list (anything after it is footnotes). The last cells of every
record are totals: two for migration sheets, one for remittance sheets. A
sheet's measure and year come from its file stem.

Everything here is per-record or per-source work expressed as joins and
aggregations: per-source facts (where the origin list stops, the header) are
aggregated map-side, never by pulling a whole sheet into one task, and body
cells are unpivoted with ``posexplode`` after joining each record to its
sheet's header, so no cell-level shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions import cleaning, paths

# Row labels that close the origin list (exact, case-sensitive).
SENTINELS = ("World", "TOTAL", "Unidentified*")
# Total columns at the right end of each record, by measure.
TRAILING_TOTALS = {"migration": 2, "remittance": 1}


def trailing_totals(measure: Column | str) -> Column:
    m = F.col(measure) if isinstance(measure, str) else measure
    out = F.lit(None).cast("int")
    for name, n in TRAILING_TOTALS.items():
        out = F.when(m == name, F.lit(n)).otherwise(out)
    return out


def route(grid: DataFrame) -> DataFrame:
    """Adds ``stem``, ``measure``, ``year``, ``date`` and ``trailing`` (totals per record) from the path."""
    stem = paths.file_stem("source")
    return grid.withColumn("stem", stem).select(
        "*",
        paths.measure_of("stem").alias("measure"),
        paths.year_of("stem").alias("year"),
        paths.date_of("stem").alias("date"),
    ).withColumn("trailing", trailing_totals("measure"))


def record_index(grid: DataFrame) -> DataFrame:
    """A narrow view of the records: ``source, row_no, label`` (cell 0), ``width``, and ``header`` (record 1 only).

    Sheet layout and labels need only these, so a plan that uses them several
    times can checkpoint this view (about one value per record) instead of
    rescanning the full records.
    """
    return grid.select(
        "source",
        "row_no",
        F.get(F.col("cells"), 0).alias("label"),
        F.size("cells").alias("width"),
        F.when(F.col("row_no") == 1, F.col("cells")).alias("header"),
    )


def labelled_totals(header: Column) -> Column:
    """Number of cells in the unbroken run of total labels at the right end of a header."""
    areas = F.transform(header, lambda label, i: F.when(F.coalesce(label, F.lit("")).isin(*SENTINELS), 0).otherwise(i + 1))
    return F.size(header) - F.array_max(areas)


def layout(grid: DataFrame, index: DataFrame | None = None, own_totals: bool = False) -> DataFrame:
    """One row per source: routing, record count, width, where the origin list stops, and the header.

    Columns: ``source, stem, measure, year, date, trailing, n_records, width,
    stop`` (first row_no >= 2 with a sentinel label, NULL when none), ``header``
    (record 1's cells, NULL when the sheet has no record 1). Computed from
    ``index`` (see :func:`record_index`) when given. ``trailing``, the number of total
    columns, is fixed per measure, or read from each sheet's header with ``own_totals``.
    """
    idx = record_index(grid) if index is None else index
    stats = idx.groupBy("source").agg(
        F.count(F.lit(1)).cast("int").alias("n_records"),
        F.max("width").cast("int").alias("width"),
        F.min(F.when((F.col("row_no") >= 2) & F.col("label").isin(*SENTINELS), F.col("row_no"))).alias("stop"),
    )
    headers = idx.where(F.col("row_no") == 1).select("source", "header")
    routed = route(stats.join(headers, "source", "left"))
    return routed.withColumn("trailing", labelled_totals(F.col("header"))) if own_totals else routed


def in_origin_list(row_no: Column, stop: Column) -> Column:
    return (row_no >= 2) & (stop.isNull() | (row_no < stop))


def origin_records(grid: DataFrame, lay: DataFrame | None = None, routed_only: bool = True) -> DataFrame:
    """Records of the origin lists, with their sheet's layout columns and ``label`` (cell 0).

    Only sheets routed to a measure are kept unless ``routed_only`` is false.
    """
    lay = layout(grid) if lay is None else lay
    if routed_only:
        lay = lay.where(F.col("measure").isNotNull())
    body = grid.where(F.col("row_no") >= 2).select("source", "row_no", "cells")
    joined = body.join(lay.drop("n_records", "width"), "source")
    return joined.where(in_origin_list(F.col("row_no"), F.col("stop"))).withColumn(
        "label", F.get(F.col("cells"), 0)
    )


def body_width(cells: Column, trailing: Column) -> Column:
    """Number of body cells of a record: all but cell 0 and the totals (never negative)."""
    return F.greatest(F.size(cells) - 1 - trailing, F.lit(0))


def body_slice(cells: Column, trailing: Column) -> Column:
    return F.slice(cells, 2, body_width(cells, trailing))


def destination_labels(lay: DataFrame) -> DataFrame:
    """One row per destination cell of each routed header: ``source, col_no, destination``."""
    routed = lay.where(F.col("measure").isNotNull() & F.col("header").isNotNull())
    return routed.select(
        "source", F.posexplode(body_slice(F.col("header"), F.col("trailing"))).alias("pos", "destination")
    ).select("source", (F.col("pos") + 1).cast("int").alias("col_no"), "destination")


def matrix_cells(grid: DataFrame) -> DataFrame:
    """One row per body cell of every routed sheet, before any label lookup.

    Columns: ``source, row_no, col_no`` (index in the record, from 1),
    ``origin`` (cell 0), ``destination`` (the header's cell col_no), ``raw``.
    """
    records = origin_records(grid)
    cells = records.select(
        "source",
        "row_no",
        "label",
        "header",
        F.posexplode(body_slice(F.col("cells"), F.col("trailing"))).alias("pos", "raw"),
    )
    return cells.select(
        "source",
        "row_no",
        (F.col("pos") + 1).cast("int").alias("col_no"),
        F.col("label").alias("origin"),
        F.get(F.col("header"), F.col("pos") + 1).alias("destination"),
        "raw",
    )


def parse_cells(cells: DataFrame) -> DataFrame:
    """Adds ``cleaned``, ``value`` (exact decimal or NULL) and ``ok`` (false for text that is not a number)."""
    cleaned = cells.withColumn("cleaned", cleaning.clean_figure("raw"))
    valued = cleaned.withColumn("value", cleaning.figure_value("cleaned"))
    return valued.withColumn("ok", cleaning.figure_ok("cleaned", "value"))


def parse_matrix_cells(grid: DataFrame) -> DataFrame:
    return parse_cells(matrix_cells(grid)).select(
        "source", "row_no", "col_no", "raw", "cleaned", "value", "ok"
    )


def bad_cells(grid: DataFrame) -> DataFrame:
    """Body cells whose cleaned text is not a number (truncated columns included)."""
    return parse_cells(matrix_cells(grid)).where(~F.col("ok")).select(
        "source", "row_no", "col_no", "origin", "destination", "raw"
    )


def origin_rows(
    grid: DataFrame, index: DataFrame | None = None, lay: DataFrame | None = None, routed_only: bool = True
) -> DataFrame:
    """``source, row_no, label`` of every origin record, read from the narrow index.

    Only sheets routed to a measure are kept unless ``routed_only`` is false.
    """
    idx = record_index(grid) if index is None else index
    lay = layout(grid, idx) if lay is None else lay
    routed = (lay.where(F.col("measure").isNotNull()) if routed_only else lay).select("source", "stop")
    body = idx.where(F.col("row_no") >= 2).select("source", "row_no", "label").join(routed, "source")
    return body.where(in_origin_list(F.col("row_no"), F.col("stop"))).select("source", "row_no", "label")


def origin_labels(grid: DataFrame, index: DataFrame | None = None, lay: DataFrame | None = None) -> DataFrame:
    """Distinct origin labels (exact text) of all routed sheets."""
    return origin_rows(grid, index, lay).select("label").distinct()


def source_catalog(grid: DataFrame) -> DataFrame:
    """Describes each sheet: measure, year, shape, where the origin list stops and which totals are dropped."""
    lay = layout(grid)
    body = grid.where(F.col("row_no") >= 2).select("source", "row_no").join(
        lay.select("source", "stop"), "source"
    )
    n_origin = body.where(in_origin_list(F.col("row_no"), F.col("stop"))).groupBy("source").agg(
        F.count(F.lit(1)).cast("int").alias("n_origin_rows")
    )
    dropped = F.when(
        F.col("measure").isNotNull() & F.col("header").isNotNull(),
        F.slice(
            F.col("header"),
            F.greatest(F.size("header") - F.col("trailing") + 1, F.lit(1)),
            F.least(F.col("trailing"), F.size("header")),
        ),
    )
    cat = lay.join(n_origin, "source", "left").select(
        "source",
        "measure",
        "year",
        "n_records",
        "width",
        F.col("stop").cast("int").alias("sentinel_row_no"),
        F.coalesce("n_origin_rows", F.lit(0)).alias("n_origin_rows"),
        dropped.alias("dropped_labels"),
    )
    labels = origin_rows(grid, lay=lay, routed_only=False).select(F.col("label").alias("_dropped")).distinct()
    exploded = cat.select("source", F.explode("dropped_labels").alias("_dropped")).join(
        labels, "_dropped", "left_semi"
    )
    hits = exploded.select("source").distinct().withColumn("_hit", F.lit(True))
    return cat.join(hits, "source", "left").select(
        *[c for c in cat.columns],
        F.when(F.col("measure").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce("_hit", F.lit(False)))
        .alias("drops_area_column"),
    )


# Reference SQL (DuckDB dialect) over matrix_rows, used to test the plans above.
# White space stripped from cells: Python's str.isspace() set.
_SQL_OUTER_SPACE = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

MATRIX_BODY_CTE_SQL = r"""
src AS (
  SELECT source, row_no, cells,
         regexp_replace(regexp_extract(source, '([^/]*)$', 1), '\.[^.]*$', '') AS stem
  FROM matrix_rows
),
routed AS (
  SELECT *,
         CASE WHEN stem LIKE '%migration%' THEN 'migration' WHEN stem LIKE '%remittance%' THEN 'remittance' END AS measure,
         CASE WHEN stem LIKE '%migration%' THEN 2 WHEN stem LIKE '%remittance%' THEN 1 END AS n_totals
  FROM src
),
stops AS (
  SELECT source,
         min(row_no) FILTER (WHERE row_no >= 2 AND cells[1] IN ('World', 'TOTAL', 'Unidentified*')) AS stop
  FROM routed GROUP BY source
),
headers AS (SELECT source, cells AS header FROM routed WHERE row_no = 1),
body AS (
  SELECT r.source, r.row_no, r.cells, r.measure, r.n_totals, r.stem, h.header
  FROM routed r JOIN stops s ON r.source = s.source LEFT JOIN headers h ON r.source = h.source
  WHERE r.measure IS NOT NULL AND r.row_no >= 2 AND (s.stop IS NULL OR r.row_no < s.stop)
),
cells AS (
  SELECT source, row_no, measure, stem, cells[1] AS origin, header, col_no, cells[col_no + 1] AS raw
  FROM (SELECT *, unnest(range(1, greatest(len(cells) - n_totals, 1))) AS col_no FROM body)
),
parsed AS (
  SELECT *, CASE WHEN cleaned = '' THEN NULL
                 WHEN regexp_full_match(num, '[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?') THEN 0::DECIMAL(27,12)
                 WHEN regexp_full_match(num, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(num AS DECIMAL(27,12)) END AS value
  FROM (
    SELECT *, regexp_replace(cleaned, '^[ \t\n\x0b\x0c\r]+|[ \t\n\x0b\x0c\r]+$', '', 'g') AS num
    FROM (
      SELECT *, replace(replace(replace(
                  regexp_replace(raw, '^SPACE+|SPACE+$', '', 'g'), ',', ''), '*', ''), 'N/A', '') AS cleaned
      FROM cells
    )
  )
),
labels AS (SELECT DISTINCT cells[1] AS label FROM body),
dim AS (SELECT row_number() OVER (ORDER BY label) AS id, label FROM labels),
routed_headers AS (
  SELECT h.source, h.header, r.n_totals
  FROM headers h JOIN (SELECT DISTINCT source, n_totals FROM routed WHERE measure IS NOT NULL) r ON h.source = r.source
),
dests AS (
  SELECT x.source, x.col_no, d.id AS dest_id
  FROM (SELECT source, header, unnest(range(1, greatest(len(header) - n_totals, 1))) AS col_no FROM routed_headers) x
  LEFT JOIN dim d ON d.label = x.header[x.col_no + 1]
),
cuts AS (SELECT source, min(col_no) FILTER (WHERE dest_id IS NULL) AS cut, max(col_no) AS n_dest FROM dests GROUP BY source)
""".replace("SPACE", _SQL_OUTER_SPACE)

MATRIX_CELLS_SQL = f"""
WITH {MATRIX_BODY_CTE_SQL.strip()}
SELECT source, row_no, col_no::INTEGER AS col_no, origin, header[col_no + 1] AS destination, raw FROM cells
"""

PARSE_MATRIX_CELLS_SQL = f"""
WITH {MATRIX_BODY_CTE_SQL.strip()}
SELECT source, row_no, col_no::INTEGER AS col_no, raw, cleaned, value, (cleaned = '' OR value IS NOT NULL) AS ok
FROM parsed
"""

BAD_CELLS_SQL = f"""
WITH {MATRIX_BODY_CTE_SQL.strip()}
SELECT source, row_no, col_no::INTEGER AS col_no, origin, header[col_no + 1] AS destination, raw
FROM parsed WHERE NOT (cleaned = '' OR value IS NOT NULL)
"""

COUNTRY_DIMENSION_SQL = f"""
WITH {MATRIX_BODY_CTE_SQL.strip()}
SELECT id::INTEGER AS id, nullif(label, '') AS country FROM dim
"""

FACT_SQL = """
WITH {body}
SELECT make_date(right(p.stem, 4)::INTEGER, 1, 1) AS date, o.id::INTEGER AS country_origin_id,
       x.dest_id::INTEGER AS country_destination_id,
       CASE WHEN p.cleaned = '' OR p.value IS NOT NULL THEN p.value
            ELSE error('cell is not a number: ' || p.source || ' ' || p.raw) END AS {measure}
FROM parsed p JOIN dim o ON o.label = p.origin
JOIN dests x ON x.source = p.source AND x.col_no = p.col_no
JOIN cuts k ON k.source = p.source
WHERE p.measure = '{measure}' AND x.dest_id IS NOT NULL AND (k.cut IS NULL OR p.col_no < k.cut)
"""


def fact_sql(measure: str) -> str:
    """Reference SQL of one measure's fact built from the sheets with the derived dimension."""
    return FACT_SQL.format(body=MATRIX_BODY_CTE_SQL.strip(), measure=measure)


UNKNOWN_DESTINATION_SQL = f"""
WITH {MATRIX_BODY_CTE_SQL.strip()},
n_origin AS (SELECT source, count(*) AS n FROM body GROUP BY source)
SELECT k.source, k.cut::INTEGER AS first_col_no, h.header[k.cut + 1] AS label,
       (k.n_dest - k.cut + 1)::INTEGER AS n_columns_lost,
       ((k.n_dest - k.cut + 1) * COALESCE(n.n, 0))::BIGINT AS n_cells_lost
FROM cuts k JOIN headers h ON h.source = k.source LEFT JOIN n_origin n ON n.source = k.source
WHERE k.cut IS NOT NULL
"""

DIMENSION_RECONCILIATION_SQL = f"""
WITH {MATRIX_BODY_CTE_SQL.strip()},
supplied AS (
  SELECT country AS label, COALESCE(list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL)), []) AS ids
  FROM country_ref WHERE country IS NOT NULL GROUP BY country
)
SELECT COALESCE(d.label, s.label) AS label,
       CASE WHEN d.label IS NOT NULL THEN 'sheets_only' ELSE 'supplied_only' END AS side,
       CASE WHEN d.label IS NULL THEN s.ids END AS supplied_ids
FROM labels d FULL OUTER JOIN supplied s ON d.label = s.label
WHERE d.label IS NULL OR s.label IS NULL
"""
