"""The ten ranking answers: top corridors, senders, receivers and net balances for each measure.

All rankings span every year and follow the corridor's rules (see
:mod:`flowlake.operators.corridor`). Each answer ranks on ids first and cuts
to ``k`` before names are attached; the name join then pairs each ranked id
with every dimension row holding it, so a repeated id yields a row per label
and a NULL or unknown id drops out. Values are rounded to 2 places, halves
away from zero. Ties go to the smaller id (NULL first), and NULL nets rank
before all numbers in the migration net queries, whose outbound side is not
filtered for NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.operators.corridor import (
    corridor_row_stats,
    country_flows,
    flows_from_stats,
    net_balance,
    net_sides,
)
from flowlake.operators.topk import top_k_distinct
from flowlake.schemas import KEYS
from flowlake.session import materialize

REPORT_VALUE = T.DecimalType(29, 2)


@dataclass(frozen=True)
class Ranking:
    """One of the ten ranking questions."""

    name: str
    shape: str  # corridors | senders | receivers | net_senders | net_receivers
    measure: str

    @property
    def value_col(self) -> str:
        if self.shape == "corridors":
            return self.measure
        if self.shape in ("senders", "receivers"):
            return f"total_{self.measure}"
        return f"net_{self.measure}"

    @property
    def name_col(self) -> str:
        return "country_destination" if self.shape == "receivers" else "country_origin"


RANKINGS: dict[str, Ranking] = {
    f"top_{shape}_{m}": Ranking(f"top_{shape}_{m}", shape, m)
    for shape in ("corridors", "senders", "receivers", "net_senders", "net_receivers")
    for m in ("migration", "remittance")
}


def top_corridor_ids(fact: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """The k largest distinct (origin, destination, value) triples of a fact, by rounded value.

    Every fact row with a non-NULL value appears in the corridor at least once
    and nothing else carries that measure, so the distinct triples of the
    corridor are those of the fact itself; the corridor join is not needed.
    Output: ``pos``, ``country_origin_id``, ``country_destination_id``, ``<measure>``.
    """
    ids = ["country_origin_id", "country_destination_id"]
    top = top_k_distinct(fact, measure, ids, k, rank_col="pos")
    return top.select("pos", *ids, F.col("rounded").alias(measure))


def _rank_ids(flows: DataFrame, value: Column, present: Column, value_name: str, k: int, nulls_first: bool) -> DataFrame:
    candidates = flows.where(present).select(F.col("id"), value.alias(value_name))
    order = [
        F.desc_nulls_first(value_name) if nulls_first else F.desc_nulls_last(value_name),
        F.asc_nulls_first("id"),
    ]
    top = candidates.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def top_country_ids(flows: DataFrame, ranking: Ranking, k: int = 10, drop_null_nets: bool = False) -> DataFrame:
    """The k best area ids of a country-level ranking, from :func:`country_flows` output.

    With ``drop_null_nets``, areas whose net is NULL are left out before the cut instead of heading the list.
    Output: ``pos``, ``id``, ``<value_col>``.
    """
    m = ranking.measure
    if ranking.shape in ("senders", "receivers"):
        side = "out" if ranking.shape == "senders" else "in"
        value = F.round(F.col(f"{side}_{m}"), 2)
        return _rank_ids(flows, value, F.col(f"{side}_{m}_nn") > 0, ranking.value_col, k, nulls_first=False)
    sign = 1 if ranking.shape == "net_senders" else -1
    out_present, in_present = net_sides(m)
    value = F.round(net_balance(m, sign), 2)
    return _rank_ids(
        flows,
        value,
        F.col("id").isNotNull() & out_present & in_present & (value.isNotNull() if drop_null_nets else F.lit(True)),
        ranking.value_col,
        k,
        nulls_first=True,
    )


def _names(countries: DataFrame, id_alias: str, name_alias: str) -> DataFrame:
    return countries.select(F.col("id").alias(id_alias), F.col("country").alias(name_alias))


def name_corridors(top: DataFrame, countries: DataFrame, measure: str) -> DataFrame:
    """Attach origin and destination names; ``top`` has at most k rows, so it is broadcast to the dimension."""
    origin = _names(countries, "country_origin_id", "country_origin")
    dest = _names(countries, "country_destination_id", "country_destination")
    named = origin.join(F.broadcast(top), "country_origin_id")
    # Still bounded: k rows times the labels sharing an id.
    named = dest.join(F.broadcast(named), "country_destination_id")
    return named.select("pos", "country_origin", "country_destination", measure)


def name_countries(top: DataFrame, countries: DataFrame, name_col: str, value_col: str) -> DataFrame:
    named = _names(countries, "id", name_col).join(F.broadcast(top), "id")
    return named.select("pos", name_col, value_col)


def ranked_answer(
    ranking: Ranking,
    migration: DataFrame,
    remittance: DataFrame,
    countries: DataFrame,
    k: int = 10,
    flows: DataFrame | None = None,
    drop_null_nets: bool = False,
) -> DataFrame:
    """One ranking answer with a ``pos`` column (its rank before names) for ordering."""
    if ranking.shape == "corridors":
        fact = migration if ranking.measure == "migration" else remittance
        return name_corridors(top_corridor_ids(fact, ranking.measure, k), countries, ranking.measure)
    if flows is None:
        flows = country_flows(migration, remittance, measures=(ranking.measure,))
    top = top_country_ids(flows, ranking, k, drop_null_nets)
    return name_countries(top, countries, ranking.name_col, ranking.value_col)


def ranking_report_from_corridor(corridor_rows: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The ten answers over a stored corridor table (each of its rows counts once)."""
    migration = corridor_rows.select(*KEYS, "migration")
    remittance = corridor_rows.select(*KEYS, "remittance")
    flows = flows_from_stats(corridor_row_stats(corridor_rows))
    return ranking_report(migration, remittance, countries, k, flows=flows)


def _final_order(ranking: Ranking) -> list[Column]:
    if ranking.shape == "corridors":
        return [F.col("pos"), F.asc_nulls_first("country_origin"), F.asc_nulls_first("country_destination")]
    return [F.col("pos"), F.asc_nulls_first(ranking.name_col)]


def ranking(
    name: str,
    migration: DataFrame,
    remittance: DataFrame,
    countries: DataFrame,
    k: int = 10,
    drop_null_nets: bool = False,
) -> DataFrame:
    """A ranking answer with its published columns, ordered as ranked."""
    r = RANKINGS[name]
    answer = ranked_answer(r, migration, remittance, countries, k, drop_null_nets=drop_null_nets)
    cols = ["country_origin", "country_destination", r.measure] if r.shape == "corridors" else [r.name_col, r.value_col]
    return answer.orderBy(*_final_order(r)).select(*cols)


def ranked_ids(
    migration: DataFrame,
    remittance: DataFrame,
    k: int = 10,
    flows: DataFrame | None = None,
) -> DataFrame:
    """The ten answers on ids only: ``query, pos, origin_id, destination_id, value`` (at most 10 x k rows).

    ``origin_id`` is NULL for receiver answers and ``destination_id`` for
    sender and net answers.
    """
    if flows is None:
        flows = country_flows(migration, remittance)
    parts = []
    for r in RANKINGS.values():
        if r.shape == "corridors":
            fact = migration if r.measure == "migration" else remittance
            top = top_corridor_ids(fact, r.measure, k)
            origin, dest = F.col("country_origin_id"), F.col("country_destination_id")
        else:
            top = top_country_ids(flows, r, k)
            id_col = F.col("id").cast("bigint")
            none = F.lit(None).cast("bigint")
            origin, dest = (none, id_col) if r.shape == "receivers" else (id_col, none)
        parts.append(
            top.select(
                F.lit(r.name).alias("query"),
                F.col("pos"),
                origin.cast("bigint").alias("origin_id"),
                dest.cast("bigint").alias("destination_id"),
                F.col(r.value_col).cast(REPORT_VALUE).alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranking_report(
    migration: DataFrame,
    remittance: DataFrame,
    countries: DataFrame,
    k: int = 10,
    flows: DataFrame | None = None,
) -> DataFrame:
    """All ten answers in one table: query, rank, country_origin, country_destination, value.

    The per-area statistics (one small row per area) are computed once and
    checkpointed, then shared by the eight country-level answers. The ids of
    all answers (at most 10 x k rows, also checkpointed) are named in one
    pass: each side is left-joined to the dimension and a row is kept only if
    every side it needs found a label, so a repeated id yields a row per label
    and a NULL or unknown id drops out, as in each single answer.
    """
    if flows is None:
        flows = country_flows(migration, remittance)
    ids = materialize(ranked_ids(migration, remittance, k, materialize(flows)))
    # The ranked ids are at most 20 x k, so the dimension is cut to their labels before the outer joins.
    used = ids.select(F.explode(F.array("origin_id", "destination_id")).alias("id")).dropna().distinct()
    labels = materialize(countries.join(F.broadcast(used), "id", "left_semi"))
    origin = labels.select(F.col("id").cast("bigint").alias("origin_id"), F.col("country").alias("country_origin"), F.lit(True).alias("_o"))
    dest = labels.select(
        F.col("id").cast("bigint").alias("destination_id"), F.col("country").alias("country_destination"), F.lit(True).alias("_d")
    )
    named = ids.join(origin, "origin_id", "left").join(dest, "destination_id", "left")
    named = named.where(
        (F.col("origin_id").isNull() | F.col("_o").isNotNull()) & (F.col("destination_id").isNull() | F.col("_d").isNotNull())
    )
    window = Window.partitionBy("query").orderBy(
        "pos", F.asc_nulls_first("country_origin"), F.asc_nulls_first("country_destination")
    )
    return named.select(
        "query",
        F.row_number().over(window).cast("int").alias("rank"),
        "country_origin",
        "country_destination",
        "value",
    )


def known_net_rankings(migration: DataFrame, remittance: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The k largest net senders and receivers of migrants, ranked with and without areas whose net is unknown.

    One row per direction and area in either list. ``reference_rank`` is its
    place among all areas, where unknown nets come first; ``known_rank`` its
    place among areas with a known net. ``countries`` holds the area's labels.
    """
    flows = materialize(country_flows(migration, remittance, measures=("migration",)))
    lists = []
    for direction in ("senders", "receivers"):
        for rank, known in (("reference_rank", False), ("known_rank", True)):
            top = top_country_ids(flows, RANKINGS[f"top_net_{direction}_migration"], k, drop_null_nets=known)
            lists.append(top.select(
                F.lit(direction).alias("direction"), F.col("id").cast("bigint").alias("id"),
                F.col("net_migration").cast(REPORT_VALUE).alias("net_migration"), F.col("pos").cast("int").alias(rank),
            ))
    ranked = lists[0]
    for part in lists[1:]:
        ranked = ranked.unionByName(part, allowMissingColumns=True)
    ranked = materialize(ranked.groupBy("direction", "id").agg(
        *(F.max(c).alias(c) for c in ("net_migration", "reference_rank", "known_rank"))
    ))
    labels = countries.select(F.col("id").cast("bigint").alias("id"), "country").join(F.broadcast(ranked.select("id").distinct()), "id", "left_semi")
    labels = labels.groupBy("id").agg(F.sort_array(F.collect_set("country")).alias("countries"))
    return ranked.join(labels, "id", "left").select(
        "direction", "id", F.coalesce("countries", F.array().cast("array<string>")).alias("countries"),
        "net_migration", "reference_rank", "known_rank",
    )


# Reference SQL for the rankings (DuckDB dialect, over tables named migration_staged,
# remittance_staged and country_ref), used to test the DataFrame plans above.
CORRIDOR_SQL = """
corridor AS (
  SELECT COALESCE(m.date, r.date) AS date,
         COALESCE(m.country_origin_id, r.country_origin_id) AS country_origin_id,
         COALESCE(m.country_destination_id, r.country_destination_id) AS country_destination_id,
         m.migration, r.remittance
  FROM {migration} m FULL OUTER JOIN {remittance} r
    ON m.date = r.date AND m.country_origin_id = r.country_origin_id
   AND m.country_destination_id = r.country_destination_id
)"""

TOP_CORRIDORS_SQL = """
WITH {corridor},
top AS (
  SELECT country_origin_id, country_destination_id, round({m}, 2) AS {m}, {m} AS raw
  FROM (SELECT DISTINCT country_origin_id, country_destination_id, {m} FROM corridor WHERE {m} IS NOT NULL)
  ORDER BY round({m}, 2) DESC, country_origin_id ASC NULLS FIRST, country_destination_id ASC NULLS FIRST, raw DESC
  LIMIT {k}
)
SELECT o.country AS country_origin, d.country AS country_destination, t.{m}
FROM top t JOIN {countries} o ON t.country_origin_id = o.id JOIN {countries} d ON t.country_destination_id = d.id
ORDER BY t.{m} DESC, t.country_origin_id, t.country_destination_id, t.raw DESC, o.country, d.country
"""

TOP_COUNTRIES_SQL = """
WITH {corridor},
top AS (
  SELECT {side} AS id, round(sum({m}), 2) AS total_{m}
  FROM corridor WHERE {m} IS NOT NULL GROUP BY 1
  ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT {k}
)
SELECT c.country AS {name_col}, t.total_{m}
FROM top t JOIN {countries} c ON t.id = c.id
ORDER BY t.total_{m} DESC, t.id, c.country
"""

TOP_NET_SQL = """
WITH {corridor},
outbound AS (SELECT country_origin_id AS id, sum({m}) AS total FROM corridor {out_filter} GROUP BY 1),
inbound AS (SELECT country_destination_id AS id, sum({m}) AS total FROM corridor WHERE {m} IS NOT NULL GROUP BY 1),
top AS (
  SELECT o.id, round({difference}, 2) AS net_{m}
  FROM outbound o JOIN inbound i ON o.id = i.id
  ORDER BY 2 DESC NULLS FIRST, 1 ASC LIMIT {k}
)
SELECT c.country AS country_origin, t.net_{m}
FROM top t JOIN {countries} c ON t.id = c.id
ORDER BY t.net_{m} DESC NULLS FIRST, t.id, c.country
"""


KNOWN_NET_RANKINGS_SQL = """
WITH {corridor},
outbound AS (SELECT country_origin_id AS id, sum(migration) AS total FROM corridor GROUP BY 1),
inbound AS (SELECT country_destination_id AS id, sum(migration) AS total FROM corridor WHERE migration IS NOT NULL GROUP BY 1),
nets AS (
  SELECT s.direction, o.id, round(s.sign * (o.total - i.total), 2) AS net
  FROM outbound o JOIN inbound i ON o.id = i.id, (VALUES ('senders', 1), ('receivers', -1)) s(direction, sign)
),
ranks AS (
  SELECT *, row_number() OVER (PARTITION BY direction ORDER BY net DESC NULLS FIRST, id) AS a,
         CASE WHEN net IS NOT NULL THEN row_number() OVER (PARTITION BY direction ORDER BY net DESC NULLS LAST, id) END AS b
  FROM nets
)
SELECT direction, id,
       coalesce((SELECT list(DISTINCT country ORDER BY country) FROM country_ref c WHERE c.id = r.id AND country IS NOT NULL), []) AS countries,
       net, CASE WHEN a <= 10 THEN a END, CASE WHEN b <= 10 THEN b END
FROM ranks r WHERE a <= 10 OR b <= 10
""".format(corridor=CORRIDOR_SQL.format(migration="migration_staged", remittance="remittance_staged").strip())


def ranking_sql(
    name: str,
    k: int = 10,
    migration: str = "migration_staged",
    remittance: str = "remittance_staged",
    countries: str = "country_ref",
) -> str:
    """Reference SQL of one ranking answer."""
    r = RANKINGS[name]
    corridor_cte = CORRIDOR_SQL.format(migration=migration, remittance=remittance).strip()
    common = dict(corridor=corridor_cte, m=r.measure, k=k, countries=countries)
    if r.shape == "corridors":
        return TOP_CORRIDORS_SQL.format(**common)
    if r.shape in ("senders", "receivers"):
        side = "country_origin_id" if r.shape == "senders" else "country_destination_id"
        return TOP_COUNTRIES_SQL.format(side=side, name_col=r.name_col, **common)
    out_filter = "" if r.measure == "migration" else f"WHERE {r.measure} IS NOT NULL"
    difference = "o.total - i.total" if r.shape == "net_senders" else "i.total - o.total"
    return TOP_NET_SQL.format(out_filter=out_filter, difference=difference, **common)
