"""Per measure and year profiles of the staged facts: counts, totals, sketches and top corridors.

All of these are grouped aggregations with map-side partial aggregation;
the approximate ones use mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so their shuffles carry one
small state per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.operators.topk import top_k_distinct
from flowlake.schemas import MEASURE_TYPE, TOTAL_TYPE


def tagged_values(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """Both staged facts as ``measure, date, country_origin_id, country_destination_id, value``."""
    parts = [
        fact.select(
            F.lit(m).alias("measure"),
            "date",
            F.col("country_origin_id").cast("bigint").alias("country_origin_id"),
            F.col("country_destination_id").cast("bigint").alias("country_destination_id"),
            F.col(m).cast(MEASURE_TYPE).alias("value"),
        )
        for m, fact in (("migration", migration), ("remittance", remittance))
    ]
    return parts[0].unionByName(parts[1])


def _active_pair() -> F.Column:
    active = (
        F.col("country_origin_id").isNotNull()
        & F.col("country_destination_id").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("value") != 0)
    )
    return F.when(active, F.struct("country_origin_id", "country_destination_id"))


def fact_year_profile(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """Rows, missing and zero cells, total and distinct active corridors per measure and date."""
    values = tagged_values(migration, remittance)
    return values.groupBy("measure", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_null"),
        F.count(F.when(F.col("value") == 0, F.lit(1))).alias("n_zero"),
        F.sum("value").cast(TOTAL_TYPE).alias("total"),
        F.countDistinct(_active_pair()).alias("n_pairs"),
    )


def approx_distinct_corridors(migration: DataFrame, remittance: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of active corridors per measure and date (relative std. error ``rsd``)."""
    values = tagged_values(migration, remittance)
    return values.groupBy("measure", "date").agg(
        F.approx_count_distinct(_active_pair(), rsd).cast("double").alias("n_pairs")
    )


def approx_value_quantiles(migration: DataFrame, remittance: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90, p99 of non-NULL values per measure and date (rank error about 1/accuracy)."""
    values = tagged_values(migration, remittance).where(F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("measure", "date").agg(q.alias("_q")).select(
        "measure",
        "date",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_corridors_by_year(migration: DataFrame, remittance: DataFrame, k: int = 10) -> DataFrame:
    """The k largest distinct corridor values per measure and date, rounded to 2 places.

    Only rows that come near the k-th largest value of their group are
    shuffled (see :mod:`flowlake.operators.topk`), so a year holding most of
    the rows does not end up in one task.
    """
    ids = ["country_origin_id", "country_destination_id"]
    top = top_k_distinct(tagged_values(migration, remittance), "value", ids, k, group_cols=["measure", "date"])
    return top.select("measure", "date", F.col("rank").cast("int").alias("rank"), *ids, F.col("rounded").alias("value"))


def distinct_corridor_values(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """Distinct (origin, destination, unrounded value) per measure over non-NULL values, years ignored."""
    values = tagged_values(migration, remittance).where(F.col("value").isNotNull())
    return values.select("measure", "country_origin_id", "country_destination_id", "value").distinct()


# Reference SQL (DuckDB dialect) over migration_staged and remittance_staged.
TAGGED_VALUES_CTE_SQL = """
v AS (
  SELECT 'migration' AS measure, date, country_origin_id AS o, country_destination_id AS d, migration AS value
  FROM migration_staged
  UNION ALL
  SELECT 'remittance', date, country_origin_id, country_destination_id, remittance FROM remittance_staged
)"""

FACT_YEAR_PROFILE_SQL = f"""
WITH {TAGGED_VALUES_CTE_SQL.strip()}
SELECT measure, date, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value = 0) AS n_zero,
       sum(value) AS total,
       count(DISTINCT o::VARCHAR || ',' || d::VARCHAR)
         FILTER (WHERE o IS NOT NULL AND d IS NOT NULL AND value IS NOT NULL AND value <> 0) AS n_pairs
FROM v GROUP BY measure, date
"""

DISTINCT_CORRIDOR_VALUES_SQL = f"""
WITH {TAGGED_VALUES_CTE_SQL.strip()}
SELECT DISTINCT measure, o AS country_origin_id, d AS country_destination_id, value
FROM v WHERE value IS NOT NULL
"""

TOP_CORRIDORS_BY_YEAR_SQL = f"""
WITH {TAGGED_VALUES_CTE_SQL.strip()},
t AS (SELECT DISTINCT measure, date, o, d, value FROM v WHERE value IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY measure, date
    ORDER BY round(value, 2) DESC, o ASC NULLS FIRST, d ASC NULLS FIRST, value DESC) AS rank
  FROM t
)
SELECT measure, date, rank::INTEGER AS rank, o AS country_origin_id, d AS country_destination_id,
       round(value, 2) AS value
FROM r WHERE rank <= 10
"""
