"""Corridor trends: how corridors change between delivered years, and money sent per migrant.

Both work per corridor, so their windows and joins are keyed by (origin,
destination) and never gather a whole year or measure in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.operators.profiles import tagged_values
from flowlake.schemas import KEYS, MEASURE_TYPE, MEASURES, TOTAL_TYPE
from flowlake.session import gather

# Remittances are in USD millions, migration in persons.
USD_PER_MILLION = 1_000_000
# Labels of the hub members that stand for the rest of the South and of the North.
HUB_LABELS = ("Other South", "Other North")


def corridor_year_changes(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """Per measure and corridor (both ids non-NULL), each delivered year's total and its change from the previous one.

    ``total`` sums the staged rows of that year (NULL when none has a
    value); ``prev_date``/``prev_total`` come from the corridor's previous
    delivered year of the same measure and are NULL for its first year;
    ``change`` is ``total - prev_total``.
    """
    pair = ["country_origin_id", "country_destination_id"]
    window = Window.partitionBy(*pair).orderBy("date")
    parts = []
    for measure, fact in zip(MEASURES, (migration, remittance)):
        rows = fact.dropna(subset=pair).select(*(F.col(c).cast("bigint").alias(c) for c in pair), "date", F.col(measure).cast(MEASURE_TYPE).alias("value"))
        yearly = gather(rows, pair).groupBy(*pair, "date").agg(F.sum("value").cast(TOTAL_TYPE).alias("total"))
        parts.append(yearly.select(
            F.lit(measure).alias("measure"), *pair, "date", "total",
            F.lag("date").over(window).alias("prev_date"), F.lag("total").over(window).alias("prev_total"),
        ))
    return parts[0].unionByName(parts[1]).withColumn("change", (F.col("total") - F.col("prev_total")).cast("decimal(38,12)"))


def remittance_per_migrant(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """USD sent per migrant for every corridor row that has both a remittance and a positive migration stock.

    Such rows come from matching keys only, so each fact is cut to its usable rows before an inner join, which adaptive
    execution can split where a key has many rows.
    """
    stocks = migration.where("migration > 0").select(*KEYS, F.col("migration").cast(MEASURE_TYPE).alias("migration"))
    sent = remittance.where("remittance IS NOT NULL").select(*KEYS, F.col("remittance").cast(MEASURE_TYPE).alias("remittance"))
    return stocks.join(sent, KEYS).select(
        *KEYS,
        "migration",
        "remittance",
        (F.col("remittance").cast("double") * F.lit(USD_PER_MILLION) / F.col("migration").cast("double")).alias(
            "usd_per_migrant"
        ),
    )


def hub_share(migration: DataFrame, remittance: DataFrame, countries: DataFrame) -> DataFrame:
    """Per measure, year and origin: outbound total, the part going to hub members, and its share.

    Hub ids are the ids of dimension rows labelled exactly as a hub member.
    ``share`` is NULL when the outbound total is NULL or zero.
    """
    hubs = countries.where(F.col("country").isin(*HUB_LABELS) & F.col("id").isNotNull()).select(
        F.col("id").cast("bigint").alias("country_destination_id"), F.lit(True).alias("_hub")
    ).distinct()
    values = tagged_values(migration, remittance).where(F.col("country_origin_id").isNotNull())
    flagged = values.join(hubs, "country_destination_id", "left")
    out = flagged.groupBy("measure", "date", "country_origin_id").agg(
        F.sum("value").cast(TOTAL_TYPE).alias("total"),
        F.sum(F.when(F.col("_hub"), F.col("value"))).cast(TOTAL_TYPE).alias("to_hubs"),
    )
    return out.withColumn(
        "share",
        F.when(F.col("total") != 0, F.coalesce(F.col("to_hubs"), F.lit(0)).cast("double") / F.col("total").cast("double")),
    )


# Reference SQL (DuckDB dialect) over migration_staged and remittance_staged.
CORRIDOR_YEAR_CHANGES_SQL = """
WITH v AS (
  SELECT 'migration' AS measure, date, country_origin_id AS o, country_destination_id AS d, migration AS value FROM migration_staged
  UNION ALL
  SELECT 'remittance', date, country_origin_id, country_destination_id, remittance FROM remittance_staged
),
y AS (SELECT measure, o, d, date, sum(value) AS total FROM v WHERE o IS NOT NULL AND d IS NOT NULL GROUP BY ALL)
SELECT measure, o AS country_origin_id, d AS country_destination_id, date, total,
       lag(date) OVER w AS prev_date, lag(total) OVER w AS prev_total, total - lag(total) OVER w AS change
FROM y WINDOW w AS (PARTITION BY measure, o, d ORDER BY date)
"""

REMITTANCE_PER_MIGRANT_SQL = """
SELECT m.date, m.country_origin_id, m.country_destination_id, m.migration, r.remittance,
       r.remittance::DOUBLE * 1000000 / m.migration::DOUBLE AS usd_per_migrant
FROM migration_staged m JOIN remittance_staged r
  ON m.date = r.date AND m.country_origin_id = r.country_origin_id AND m.country_destination_id = r.country_destination_id
WHERE r.remittance IS NOT NULL AND m.migration IS NOT NULL AND m.migration > 0
"""

HUB_SHARE_SQL = """
WITH v AS (
  SELECT 'migration' AS measure, date, country_origin_id AS o, country_destination_id AS d, migration AS value FROM migration_staged
  UNION ALL
  SELECT 'remittance', date, country_origin_id, country_destination_id, remittance FROM remittance_staged
),
hubs AS (SELECT DISTINCT id FROM country_ref WHERE country IN ('Other South', 'Other North') AND id IS NOT NULL),
t AS (
  SELECT measure, date, o, sum(value) AS total, sum(value) FILTER (WHERE d IN (SELECT id FROM hubs)) AS to_hubs
  FROM v WHERE o IS NOT NULL GROUP BY ALL
)
SELECT measure, date, o AS country_origin_id, total, to_hubs,
       CASE WHEN total <> 0 THEN COALESCE(to_hubs, 0)::DOUBLE / total::DOUBLE END AS share
FROM t
"""
