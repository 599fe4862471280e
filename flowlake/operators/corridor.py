"""The corridor: both measures per (date, origin, destination), and statistics derived from it.

The corridor is the full outer join of the two facts on the three keys. Keys
are not unique, so a key held by ``a`` migration rows and ``b`` remittance rows
gives ``a * b`` corridor rows. Materialising that product is only needed when
the corridor table itself is asked for (:func:`corridor`). Every per-area sum
and count the rankings need can be had from per-key statistics of each fact,
joined once (:func:`key_stats`): a migration row of a matched key appears
``b`` times, so its contribution is multiplied by ``b``. This keeps the work
linear in the input even when one key repeats very often.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.schemas import KEYS, MEASURE_TYPE, MEASURES, NET_TYPE, TOTAL_TYPE
from flowlake.session import checkpoint_dir, gather, materialize, run_id

# Keys whose corridor product (migration rows x remittance rows) exceeds this are spread over several tasks.
HOT_KEY_ROWS = 1_000_000


def _any_null_key() -> Column:
    return F.col(KEYS[0]).isNull() | F.col(KEYS[1]).isNull() | F.col(KEYS[2]).isNull()


def split_by_match(migration: DataFrame, remittance: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Both facts' rows on dates that the two share, and their other rows.

    Rows with a NULL key part are among the others, which match nothing and so need no join. Stocks are known for few
    years, so these are often most rows. Only the distinct dates are gathered, from a scan of one column.
    """
    dates = migration.select("date").distinct().join(remittance.select("date").distinct(), "date")
    dates = materialize(dates)
    common, marked = F.broadcast(dates), F.broadcast(dates.withColumn("_shared", F.lit(True)))
    facts = (migration, remittance)
    shared = [f.where(~_any_null_key()).join(common, "date", "left_semi") for f in facts]
    return shared, [f.join(marked, "date", "left").where(_any_null_key() | F.col("_shared").isNull()).select(*f.columns) for f in facts]


def _crowded_cells(both: DataFrame, hot_key_rows: int, cells: int) -> DataFrame:
    """Hash cells of keys that could hold a hot key: a cell has at least the rows of each of its keys."""
    sums = both.groupBy(_cell(cells)).agg(F.sum("m").alias("m"), F.sum("r").alias("r"))
    return sums.where(_product() > hot_key_rows).select("cell")


def _cell(cells: int) -> Column:
    return F.pmod(F.xxhash64(*KEYS), F.lit(cells)).alias("cell")


def _product() -> Column:
    return F.greatest("m", F.lit(1)).cast("double") * F.greatest("r", F.lit(1))


def cells_for(rows: int) -> int:
    """Number of hash cells in which to count that many rows."""
    return min(max(1 << 16, rows // 256), 1 << 26)


def hot_keys(migration: DataFrame, remittance: DataFrame, hot_key_rows: int = HOT_KEY_ROWS, cells: int | None = None) -> DataFrame:
    """Keys with more than ``hot_key_rows`` corridor rows, and into how many parts each fact's rows are to be cut.

    Rows are first counted in hash cells, which costs one pass and a shuffle of counts; only the keys of cells
    that could hold a hot one are then counted exactly, so no hot key is missed. ``cells`` grows with the rows, from
    65 thousand to 64 million: a cell holds some hundred rows, so that each task can sum many of them before the
    shuffle, and cells without a hot key stay far below the limit. ``m_parts`` and ``r_parts`` are such that one part of each fact gives about
    ``hot_key_rows`` rows; a fact without the key has no parts. The result is written under the checkpoint folder:
    later plans know its size.
    """
    spark = migration.sparkSession
    both = (
        migration.select(*KEYS, F.lit(1).alias("m"), F.lit(0).alias("r"))
        .unionByName(remittance.select(*KEYS, F.lit(0).alias("m"), F.lit(1).alias("r")))
        .where(~_any_null_key())
    )
    if cells is None:
        cells = cells_for(migration.count() + remittance.count())
    path = f"{checkpoint_dir(spark)}/hot-keys-{run_id()}"
    _crowded_cells(both, hot_key_rows, cells).write.parquet(f"{path}/cells")
    crowded = spark.read.schema("cell long").parquet(f"{path}/cells")
    parts = "date date, country_origin_id long, country_destination_id long, m_parts int, r_parts int"
    if crowded.isEmpty():
        return spark.createDataFrame([], parts)
    counts = both.withColumn("cell", _cell(cells)).join(crowded, "cell", "left_semi").groupBy(*KEYS).agg(F.sum("m").alias("m"), F.sum("r").alias("r"))
    rows_in_part = max(1, int(hot_key_rows**0.5))
    counts.where(_product() > hot_key_rows).select(
        *KEYS, *(F.ceil(F.col(side) / rows_in_part).cast("int").alias(f"{side}_parts") for side in ("m", "r"))
    ).write.parquet(f"{path}/keys")
    return spark.read.parquet(f"{path}/keys")


def corridor(
    migration: DataFrame, remittance: DataFrame, hot_key_rows: int = HOT_KEY_ROWS, cells: int | None = None
) -> DataFrame:
    """Full outer join of the facts on the three keys; a NULL key part never matches.

    Keys are coalesced from whichever side has them; repeated keys multiply,
    so a key held by ``a`` migration and ``b`` remittance rows gives ``a*b``
    rows. Adaptive execution cannot split a full outer join, so only keys of
    modest size go through one. The rows of a hot key (see :func:`hot_keys`)
    are cut into parts on both sides, and every pair of parts is joined on its
    own. Rows that cannot match are passed on without a join.

    The facts are read more than once and should be stored tables or checkpoints.
    """
    m = migration.select(*KEYS, F.col("migration").cast(MEASURE_TYPE).alias("migration"))
    r = remittance.select(*KEYS, F.col("remittance").cast(MEASURE_TYPE).alias("remittance"))
    # All rows are counted, not only those that can match: stored tables know their number without a scan.
    cells = cells or cells_for(m.count() + r.count())
    (m, r), alone = split_by_match(m, r)
    hot = hot_keys(m, r, hot_key_rows, cells)
    some_hot = not hot.isEmpty()

    def modest(fact: DataFrame) -> DataFrame:
        return fact.join(hot, KEYS, "left_anti") if some_hot else fact

    out = modest(m).join(modest(r), KEYS, "full").select(*KEYS, "migration", "remittance")
    if some_hot:
        m_hot, r_hot = m.join(hot, KEYS), r.join(hot, KEYS)
        alone += [m_hot.where("r_parts = 0").drop("m_parts", "r_parts"), r_hot.where("m_parts = 0").drop("m_parts", "r_parts")]
        both = F.expr("m_parts > 0 AND r_parts > 0")

        def cut(rows: DataFrame, side: str, other: str) -> DataFrame:
            # A row takes its own part first, and is then copied once for each part of the other fact. The numbers
            # depend on the order of rows, so they are stored: a repeated task must not deal the rows anew.
            placed = materialize(rows.where(both).withColumn(f"{side}_part", F.monotonically_increasing_id() % F.col(f"{side}_parts")))
            copies = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1))
            return placed.withColumn(f"{other}_part", copies).drop("m_parts", "r_parts")

        pairs = cut(m_hot, "m", "r").join(cut(r_hot, "r", "m"), [*KEYS, "m_part", "r_part"])
        out = out.unionByName(pairs.select(*out.columns))
    for rows in alone:
        out = out.unionByName(rows, allowMissingColumns=True)
    return out


def _times(total: Column, factor: Column) -> Column:
    """``total * factor`` with all 12 decimals, exact wherever the product fits ``decimal(37,12)``.

    Whole and fractional parts are multiplied apart, as one product of both would lose decimals or overflow.
    """
    whole, count = total.cast(T.DecimalType(25, 0)), factor.cast(T.DecimalType(12, 0))
    rest = (total - whole).cast(T.DecimalType(13, 12))
    product = (whole * count).cast(TOTAL_TYPE) + (rest * count).cast(TOTAL_TYPE)
    return F.when(factor == 1, total.cast(NET_TYPE)).otherwise(product.cast(NET_TYPE))


def _gather_pairs(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Bring the rows of an origin and destination into one partition; also returns the columns that it goes by.

    Pairs are dealt to the squares of a board, with origins on its lines and destinations on its columns, four squares
    to a partition. So an area is found in few partitions, and sums by area that follow need few rows from each. If
    keys were dealt freely, every partition would hold nearly every area, and those rows would grow with the square of
    the tables.
    """
    side = isqrt(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    board = {"_line": "country_origin_id", "_column": "country_destination_id"}
    placed = rows.withColumns({name: F.pmod(F.xxhash64(c), F.lit(side)) for name, c in board.items()})
    return gather(placed, list(board)), list(board)


def key_stats(
    migration: DataFrame, remittance: DataFrame, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """One row per distinct key of either fact, with what the corridor would hold for it.

    Columns: the keys; ``matched`` (both facts hold the key); ``has_migration``;
    ``rows`` (corridor rows of the key); for each of ``measures``, ``<m>_nn``
    (corridor rows with a non-NULL value) and ``<m>_sum`` (their sum, NULL
    when none).

    Both facts are tagged and unioned, then aggregated once on the keys: one
    shuffle and a hash aggregation, instead of two aggregations feeding a
    sort-merge full outer join. Most keys are rare, so rows travel as they are
    (see :func:`flowlake.session.gather`). A key with a NULL part never
    matches, so such rows are grouped apart per fact.
    """
    from_m = F.lit(True).alias("_from_m")
    from_r = F.lit(False).alias("_from_m")
    m = migration.select(
        *KEYS, from_m, F.col("migration").alias("_mv"), F.lit(None).cast(MEASURE_TYPE).alias("_rv")
    )
    r = remittance.select(
        *KEYS, from_r, F.lit(None).cast(MEASURE_TYPE).alias("_mv"), F.col("remittance").alias("_rv")
    )
    any_null = F.col(KEYS[0]).isNull()
    for k in KEYS[1:]:
        any_null = any_null | F.col(k).isNull()
    side = F.when(any_null, F.col("_from_m")).alias("_side")
    aggs = [
        F.count(F.when(F.col("_from_m"), F.lit(1))).alias("m_rows"),
        F.count(F.when(~F.col("_from_m"), F.lit(1))).alias("r_rows"),
    ]
    if "migration" in measures:
        aggs += [F.count("_mv").alias("m_nn"), F.sum("_mv").alias("m_sum")]
    if "remittance" in measures:
        aggs += [F.count("_rv").alias("r_nn"), F.sum("_rv").alias("r_sum")]
    rows, board = _gather_pairs(m.unionByName(r))
    ks = rows.groupBy(*board, *KEYS, side).agg(*aggs)
    matched = (F.col("m_rows") > 0) & (F.col("r_rows") > 0)
    m_mult = F.when(matched, F.col("r_rows")).otherwise(F.lit(1))
    r_mult = F.when(matched, F.col("m_rows")).otherwise(F.lit(1))
    cols = [
        *KEYS,
        matched.alias("matched"),
        (F.col("m_rows") > 0).alias("has_migration"),
        F.when(matched, F.col("m_rows") * F.col("r_rows")).otherwise(F.col("m_rows") + F.col("r_rows")).alias("rows"),
    ]
    if "migration" in measures:
        cols += [(F.col("m_nn") * m_mult).alias("migration_nn"), _times(F.col("m_sum"), m_mult).alias("migration_sum")]
    if "remittance" in measures:
        cols += [(F.col("r_nn") * r_mult).alias("remittance_nn"), _times(F.col("r_sum"), r_mult).alias("remittance_sum")]
    return ks.select(*cols)


def corridor_row_stats(corridor_rows: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Statistics in the form of :func:`key_stats` for an already materialised corridor (one row each)."""
    cols = [F.lit(1).cast("bigint").alias("rows")]
    for m in measures:
        cols.append(F.col(m).isNotNull().cast("bigint").alias(f"{m}_nn"))
        cols.append(F.col(m).cast(NET_TYPE).alias(f"{m}_sum"))
    return corridor_rows.select(*KEYS, *cols)


def country_flows(
    migration: DataFrame, remittance: DataFrame, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Per area id (NULL is a group of its own): outbound and inbound corridor statistics.

    ``out_rows``/``in_rows`` count corridor rows with the id as origin/destination;
    ``out_<m>``/``in_<m>`` sum measure m over them (NULL when no value), and
    ``out_<m>_nn``/``in_<m>_nn`` count the non-NULL values, for each of ``measures``.
    """
    matching, alone = split_by_match(migration, remittance)
    stats = key_stats(*matching, measures)
    for m, rows in zip(MEASURES, alone):
        own = corridor_row_stats(rows, tuple(x for x in measures if x == m))
        stats = stats.unionByName(own, allowMissingColumns=True)
    return flows_from_stats(stats, measures)


def flows_from_stats(ks: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Per-id statistics from key (or corridor row) statistics.

    Each row is emitted once per side and aggregated in a single shuffle on
    the id, after map-side partial aggregation.
    """
    stats = ["rows"] + [f"{m}_{s}" for m in measures for s in ("nn", "sum")]
    sides = ks.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("out"), F.col("country_origin_id").alias("id"), *stats),
                F.struct(F.lit(False).alias("out"), F.col("country_destination_id").alias("id"), *stats),
            )
        ).alias("s")
    ).select("s.*")
    aggs = []
    for side, flag in (("out", F.col("out")), ("in", ~F.col("out"))):
        aggs.append(F.coalesce(F.sum(F.when(flag, F.col("rows"))), F.lit(0)).alias(f"{side}_rows"))
        for m in measures:
            aggs.append(F.sum(F.when(flag, F.col(f"{m}_sum"))).cast(TOTAL_TYPE).alias(f"{side}_{m}"))
            aggs.append(F.coalesce(F.sum(F.when(flag, F.col(f"{m}_nn"))), F.lit(0)).alias(f"{side}_{m}_nn"))
    return sides.groupBy("id").agg(*aggs)


def country_flow_totals(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """Outbound and inbound totals per non-NULL area id on the corridor, unrounded."""
    flows = country_flows(migration, remittance)
    return flows.where(
        F.col("id").isNotNull() & ((F.col("out_rows") > 0) | (F.col("in_rows") > 0))
    ).select(
        F.col("id").cast("bigint").alias("id"),
        "out_migration",
        "in_migration",
        "out_remittance",
        "in_remittance",
    )


def net_sides(measure: str) -> tuple[Column, Column]:
    """Presence of an id on the (outbound, inbound) side of a net balance of ``measure``.

    Inbound sums run over rows with a non-NULL value. Outbound remittance does
    too, but outbound migration runs over every corridor row of the origin, so
    an origin whose rows all lack migration is present with a NULL total.
    """
    out_present = (F.col("out_rows") > 0) if measure == "migration" else (F.col(f"out_{measure}_nn") > 0)
    in_present = F.col(f"in_{measure}_nn") > 0
    return out_present, in_present


def net_balance(measure: str, sign: int = 1) -> Column:
    """(outbound - inbound) * sign, unrounded; NULL when a side is missing or outbound is NULL."""
    out_present, in_present = net_sides(measure)
    diff = (F.col(f"out_{measure}") - F.col(f"in_{measure}")) if sign > 0 else (
        F.col(f"in_{measure}") - F.col(f"out_{measure}")
    )
    return F.when(out_present & in_present, diff.cast(NET_TYPE))


def country_balances(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """Net migration and remittance (outbound - inbound) of every area with both sides of a measure."""
    flows = country_flows(migration, remittance)
    has_both = None
    for m in MEASURES:
        out_present, in_present = net_sides(m)
        both = out_present & in_present
        has_both = both if has_both is None else (has_both | both)
    return flows.where(F.col("id").isNotNull() & has_both).select(
        F.col("id").cast("bigint").alias("id"),
        net_balance("migration").alias("net_migration"),
        net_balance("remittance").alias("net_remittance"),
    )


def corridor_coverage(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """Per corridor date: rows from migration only, from a match of both facts, and remittance only."""
    ks = key_stats(migration, remittance, measures=())
    one_sided = ~F.col("matched")
    return ks.groupBy("date").agg(
        F.coalesce(F.sum(F.when(one_sided & F.col("has_migration"), F.col("rows"))), F.lit(0)).alias(
            "n_migration_only"
        ),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("rows"))), F.lit(0)).alias("n_both"),
        F.coalesce(F.sum(F.when(one_sided & ~F.col("has_migration"), F.col("rows"))), F.lit(0)).alias(
            "n_remittance_only"
        ),
    )


# Reference SQL (DuckDB dialect) over migration_staged and remittance_staged, used to test
# the key-statistics plans above against a plain materialised corridor.
CORRIDOR_CTE_SQL = """
corridor AS (
  SELECT COALESCE(m.date, r.date) AS date,
         COALESCE(m.country_origin_id, r.country_origin_id) AS country_origin_id,
         COALESCE(m.country_destination_id, r.country_destination_id) AS country_destination_id,
         m.migration, r.remittance, m.date IS NOT NULL AS from_m, r.date IS NOT NULL AS from_r
  FROM migration_staged m FULL OUTER JOIN remittance_staged r
    ON m.date = r.date AND m.country_origin_id = r.country_origin_id
   AND m.country_destination_id = r.country_destination_id
)"""

COUNTRY_FLOW_TOTALS_SQL = f"""
WITH {CORRIDOR_CTE_SQL.strip()},
sides AS (
  SELECT country_origin_id AS id, migration AS out_m, NULL::DECIMAL(27,12) AS in_m,
         remittance AS out_r, NULL::DECIMAL(27,12) AS in_r FROM corridor
  UNION ALL
  SELECT country_destination_id, NULL, migration, NULL, remittance FROM corridor
)
SELECT id, sum(out_m) AS out_migration, sum(in_m) AS in_migration,
       sum(out_r) AS out_remittance, sum(in_r) AS in_remittance
FROM sides WHERE id IS NOT NULL GROUP BY id
"""

COUNTRY_BALANCES_SQL = f"""
WITH {CORRIDOR_CTE_SQL.strip()},
mo AS (SELECT country_origin_id AS id, sum(migration) AS t FROM corridor GROUP BY 1),
mi AS (SELECT country_destination_id AS id, sum(migration) AS t FROM corridor WHERE migration IS NOT NULL GROUP BY 1),
ro AS (SELECT country_origin_id AS id, sum(remittance) AS t FROM corridor WHERE remittance IS NOT NULL GROUP BY 1),
ri AS (SELECT country_destination_id AS id, sum(remittance) AS t FROM corridor WHERE remittance IS NOT NULL GROUP BY 1),
nm AS (SELECT mo.id, mo.t - mi.t AS net FROM mo JOIN mi ON mo.id = mi.id),
nr AS (SELECT ro.id, ro.t - ri.t AS net FROM ro JOIN ri ON ro.id = ri.id)
SELECT COALESCE(nm.id, nr.id) AS id, nm.net AS net_migration, nr.net AS net_remittance
FROM nm FULL OUTER JOIN nr ON nm.id = nr.id
"""

CORRIDOR_SQL = f"""
WITH {CORRIDOR_CTE_SQL.strip()}
SELECT date, country_origin_id, country_destination_id, migration, remittance FROM corridor
"""

CORRIDOR_COVERAGE_SQL = f"""
WITH {CORRIDOR_CTE_SQL.strip()}
SELECT date,
       count(*) FILTER (WHERE from_m AND NOT from_r) AS n_migration_only,
       count(*) FILTER (WHERE from_m AND from_r) AS n_both,
       count(*) FILTER (WHERE from_r AND NOT from_m) AS n_remittance_only
FROM corridor GROUP BY date
"""
