"""The k largest distinct values per group, without sorting or shuffling most rows.

Duplicates would crowd out the k places of a plain ``orderBy().limit()``, and
``distinct()`` before it shuffles every distinct row. So a first pass finds a
value that at least k distinct rows reach: rows are dealt into hash cells by
their content, and the largest values of k different cells belong to k
different rows. Almost always this is the k-th largest value itself. The second
pass reads only rows that come near it; no other row can be in the answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.session import checkpoint_dir, run_id

CELLS = 4096


def _near_the_best(rows: DataFrame, value: str, k: int, groups: list[str], margin: Decimal) -> DataFrame:
    """The rows whose ``value`` is at most ``margin`` below one that k distinct rows of their group reach."""
    cell = F.pmod(F.xxhash64(*rows.columns), F.lit(CELLS)).alias("_cell")
    best = rows.groupBy(*groups, cell).agg(F.max(value).alias("_best"))
    if not groups:
        reached = [r[0] for r in best.orderBy(F.desc("_best")).limit(k).select("_best").collect()]
        # A literal, so that the scan can skip blocks by their statistics.
        return rows.where(F.col(value) >= F.lit(reached[-1] - margin).cast(rows.schema[value].dataType)) if len(reached) == k else rows
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("_best")))
    reached = best.withColumn("_place", place).where(F.col("_place") == k)
    # Written, so that the plan of the second pass knows how few groups there are.
    path = f"{checkpoint_dir(rows.sparkSession)}/reached-{run_id()}"
    reached.select(*(F.col(g).alias(f"_{g}") for g in groups), (F.col("_best") - F.lit(margin)).alias("_reached")).write.parquet(path)
    limits = rows.sparkSession.read.parquet(path)
    joined = rows.join(limits, [rows[g].eqNullSafe(limits[f"_{g}"]) for g in groups], "left")
    return joined.where(F.col("_reached").isNull() | (F.col(value) >= F.col("_reached"))).select(*rows.columns)


def top_k_distinct(
    df: DataFrame,
    value: str,
    ids: Sequence[str],
    k: int,
    group_cols: Sequence[str] = (),
    places: int = 2,
    rank_col: str = "rank",
) -> DataFrame:
    """The k distinct (``ids``, ``value``) rows with the largest decimal ``value``, per group, with a 1-based ``rank_col``.

    Rows rank by the value rounded to ``places``, then by ids, ascending and
    NULLs first, then by the exact value; NULL values are left out. Output:
    the groups, the ids, the exact value, ``rounded`` and the rank.
    """
    groups = list(group_cols)
    rows = df.where(F.col(value).isNotNull()).select(*groups, *ids, value)
    # Values that round alike differ by at most one unit of the last place kept.
    near = _near_the_best(rows, value, k, groups, Decimal(1).scaleb(-places)).distinct()
    near = near.withColumn("rounded", F.round(value, places))
    order = [F.desc("rounded"), *(F.asc_nulls_first(c) for c in ids), F.desc(value)]
    if not groups:
        # TakeOrderedAndProject merges per-partition top-k lists; the window then sees k rows.
        return near.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    # row_number() <= k plans a partial WindowGroupLimit before the exchange.
    window = Window.partitionBy(*groups).orderBy(*order)
    return near.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
