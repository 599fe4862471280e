"""Areas and their partners: yearly fact sheets, concentration of inflows, and remittances beside known stocks.

Values are summed per corridor and year first. After that no group holds more
rows than there are areas or years, however often a key repeats in a fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.operators.profiles import tagged_values
from flowlake.schemas import MEASURE_TYPE, MEASURES, TOTAL_TYPE
from flowlake.session import gather

CORRIDOR = ["country_origin_id", "country_destination_id"]


def _total(value: Column) -> Column:
    return F.sum(value).cast(TOTAL_TYPE)


def corridor_concentration(migration: DataFrame, remittance: DataFrame, largest: int = 5) -> DataFrame:
    """Per measure, year and destination: inbound total, and the part and share of its ``largest`` origins.

    Only rows with a value and both ids count. The share is NULL unless the total is above zero.
    """
    group = ["date", "country_destination_id"]
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("part")))
    both = []
    for measure, fact in zip(MEASURES, (migration, remittance)):
        rows = fact.dropna(subset=[measure, *CORRIDOR]).select("date", *(F.col(c).cast("bigint").alias(c) for c in CORRIDOR), F.col(measure).cast(MEASURE_TYPE).alias("value"))
        parts = gather(rows, group).groupBy(*group, "country_origin_id").agg(_total(F.col("value")).alias("part"))
        totals = parts.withColumn("place", place).groupBy(*group).agg(
            F.count("*").alias("n_origins"),
            _total(F.col("part")).alias("inbound_total"),
            _total(F.when(F.col("place") <= largest, F.col("part"))).alias(f"top{largest}_total"),
        )
        both.append(totals.select(F.lit(measure).alias("measure"), "*"))
    share = F.col(f"top{largest}_total").cast("double") / F.col("inbound_total").cast("double")
    return both[0].unionByName(both[1]).withColumn(f"top{largest}_share", F.when(F.col("inbound_total") > 0, share))


def remittances_with_latest_stock(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """Each year's remittances of a corridor, with the latest migrant stock known by then and its date.

    A stock needs a value and both ids; later stocks are never used. A corridor
    with a NULL id keeps its row, without a stock.
    """
    stocks = migration.dropna(subset=["migration", *CORRIDOR])
    both = (
        remittance.select("date", *CORRIDOR, "remittance", F.lit(None).cast("decimal(27,12)").alias("migration"), F.lit(True).alias("sent"))
        .unionByName(stocks.select("date", *CORRIDOR, "migration", F.lit(False).alias("sent")), allowMissingColumns=True)
    )
    rows = gather(both, CORRIDOR).groupBy("date", *CORRIDOR).agg(
        _total(F.col("remittance")).alias("remittance"), _total(F.col("migration")).alias("migration"), F.max("sent").alias("sent")
    )
    stock = F.when(F.col("migration").isNotNull(), F.struct("date", "migration"))
    so_far = Window.partitionBy(*CORRIDOR).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("stock", F.last(stock, ignorenulls=True).over(so_far)).where("sent").select(
        "date",
        *(F.col(c).cast("bigint").alias(c) for c in CORRIDOR),
        "remittance",
        F.col("stock.date").alias("stock_date"),
        F.col("stock.migration").alias("migration"),
    )


def area_factsheet(migration: DataFrame, remittance: DataFrame, countries: DataFrame, partners: int = 10) -> DataFrame:
    """Per year and area: people and money leaving and arriving, and the main destinations and sources of migrants.

    A total without rows is NULL. Partners need a sum above zero and come
    largest first, ties by id. An area is named by its first label, or by its
    id if it has none.
    """
    names = countries.dropna().groupBy(F.col("id").cast("bigint").alias("id")).agg(F.min("country").alias("name"))
    people, leaving = F.col("people"), F.col("out")
    values = tagged_values(migration, remittance).dropna(subset=["value"]).withColumn("people", F.col("measure") == "migration")
    # Each row is summed once as leaving and once as arriving; only these sums are then set side by side.
    origin, destination = CORRIDOR
    by_end = values.groupingSets([["people", "date", origin], ["people", "date", destination]], "people", "date", *CORRIDOR).agg(
        (F.grouping(origin) == 0).alias("out"), _total(F.col("value")).alias("total")
    )
    ends = by_end.withColumn("id", F.when(leaving, F.col(origin)).otherwise(F.col(destination)))
    sums = ends.select("people", "out", "date", "id", "total").where(F.col("id").isNotNull())
    totals = sums.groupBy("date", "id").agg(
        _total(F.when(people & leaving, F.col("total"))).alias("emigrants"),
        _total(F.when(people & ~leaving, F.col("total"))).alias("immigrants"),
        _total(F.when(~people & leaving, F.col("total"))).alias("remittances_sent"),
        _total(F.when(~people & ~leaving, F.col("total"))).alias("remittances_received"),
    )
    # Ids come first in the sort, as they tell most rows apart and years do not.
    place = F.row_number().over(Window.partitionBy("id", "date").orderBy(F.desc("total"), "partner"))
    # Zeros change no sum, and a pair that has nothing else is no partner.
    pairs = values.where(people & (F.col("value") != 0)).dropna(subset=CORRIDOR)
    sides = []
    for out, own, other in ((True, *CORRIDOR), (False, *reversed(CORRIDOR))):
        rows = gather(pairs.select("date", F.col(own).alias("id"), F.col(other).alias("partner"), "value"), ["date", "id"])
        stocks = rows.groupBy("date", "id", "partner").agg(_total(F.col("value")).alias("total")).where("total > 0")
        sides.append(stocks.withColumn("place", place).where(F.col("place") <= partners).withColumn("out", F.lit(out)))
    top = (
        sides[0].unionByName(sides[1])
        .join(names.withColumnRenamed("id", "partner"), "partner", "left")
        .withColumn("entry", F.struct("place", F.coalesce("name", F.col("partner").cast("string")).alias("name")))
        .groupBy("date", "id")
        .agg(
            F.sort_array(F.collect_list(F.when(leaving, F.col("entry")))).alias("destinations"),
            F.sort_array(F.collect_list(F.when(~leaving, F.col("entry")))).alias("sources"),
        )
    )
    none = F.array().cast("array<string>")
    return totals.join(top, ["date", "id"], "left").join(names, "id", "left").select(
        "date",
        "id",
        F.coalesce("name", F.col("id").cast("string")).alias("country"),
        "emigrants",
        "immigrants",
        "remittances_sent",
        "remittances_received",
        F.coalesce("destinations.name", none).alias("top_destinations"),
        F.coalesce("sources.name", none).alias("top_sources"),
    )


# Reference SQL (DuckDB dialect) over migration_staged, remittance_staged and country_ref.
VALUES_SQL = """v AS (
  SELECT 'migration' AS measure, date, country_origin_id AS o, country_destination_id AS d, migration AS value FROM migration_staged
  UNION ALL
  SELECT 'remittance', date, country_origin_id, country_destination_id, remittance FROM remittance_staged
)"""

CORRIDOR_CONCENTRATION_SQL = f"""
WITH {VALUES_SQL},
p AS (SELECT measure, date, d, o, sum(value) AS part FROM v WHERE value IS NOT NULL AND o IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY measure, date, d ORDER BY part DESC) AS place FROM p),
t AS (SELECT measure, date, d, count(*) AS n, sum(part) AS total, sum(part) FILTER (WHERE place <= 5) AS top FROM n GROUP BY ALL)
SELECT measure, date, d, n, total, top, CASE WHEN total > 0 THEN top::DOUBLE / total::DOUBLE END FROM t
"""

REMITTANCES_WITH_LATEST_STOCK_SQL = """
WITH r AS (
  SELECT date, country_origin_id AS o, country_destination_id AS d, sum(remittance) AS sent FROM remittance_staged GROUP BY ALL
),
s AS (
  SELECT date, country_origin_id AS o, country_destination_id AS d, sum(migration) AS stock FROM migration_staged
  WHERE migration IS NOT NULL AND country_origin_id IS NOT NULL AND country_destination_id IS NOT NULL GROUP BY ALL
)
SELECT r.date, r.o, r.d, r.sent, s.date, s.stock FROM r ASOF LEFT JOIN s ON r.o = s.o AND r.d = s.d AND r.date >= s.date
"""

AREA_FACTSHEET_SQL = f"""
WITH {VALUES_SQL},
e AS (
  SELECT measure, date, true AS out, o AS id, d AS partner, value FROM v WHERE value IS NOT NULL AND o IS NOT NULL
  UNION ALL
  SELECT measure, date, false, d, o, value FROM v WHERE value IS NOT NULL AND d IS NOT NULL
),
names AS (SELECT id, min(country) AS name FROM country_ref WHERE country IS NOT NULL GROUP BY id),
p AS (
  SELECT date, id, out, partner, sum(value) AS total FROM e
  WHERE measure = 'migration' AND partner IS NOT NULL GROUP BY ALL HAVING sum(value) > 0
),
top AS (
  SELECT p.date, p.id, p.out, list(coalesce(n.name, p.partner::VARCHAR) ORDER BY p.total DESC, p.partner)[1:10] AS partners
  FROM p LEFT JOIN names n ON n.id = p.partner GROUP BY ALL
),
t AS (
  SELECT date, id, sum(value) FILTER (WHERE measure = 'migration' AND out) AS emigrants,
         sum(value) FILTER (WHERE measure = 'migration' AND NOT out) AS immigrants,
         sum(value) FILTER (WHERE measure = 'remittance' AND out) AS sent,
         sum(value) FILTER (WHERE measure = 'remittance' AND NOT out) AS received
  FROM e GROUP BY ALL
)
SELECT t.date, t.id, coalesce(n.name, t.id::VARCHAR), emigrants, immigrants, sent, received,
       coalesce(a.partners, []), coalesce(b.partners, [])
FROM t LEFT JOIN names n ON n.id = t.id
LEFT JOIN top a ON a.date = t.date AND a.id = t.id AND a.out LEFT JOIN top b ON b.date = t.date AND b.id = t.id AND NOT b.out
"""
