"""Ready-to-run jobs: each takes a session and the folder holding the delivered tables.

Every job reads the tables it needs from ``folder`` (``<name>.parquet``),
runs on Spark, and returns a DataFrame. Jobs that publish tables write them
under the session's output root (see :mod:`flowlake.session`) and replace
what an earlier run of the same job wrote there; the library functions they
call default to refusing to overwrite.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators import checks
from flowlake.operators import corridor as corr
from flowlake.operators import dimension as dim_ops
from flowlake.operators import facts as fact_ops
from flowlake.operators import estimates, graph, history
from flowlake.operators import inventory, labels, partners, profiles, totals, trends
from flowlake.operators import matrix as matrix_ops
from flowlake.operators import rankings as rk
from flowlake.plans import extension, incremental
from flowlake.plans import report as report_plan
from flowlake.plans import revisions
from flowlake.plans import staging as staging_plan
from flowlake.plans import warehouse as warehouse_plan
from flowlake.session import output_root
from flowlake.sources import catalog, grid_csv, jdbc, staging_csv, tables
from flowlake.streaming import ingest as streams
from flowlake.streaming import live

REPLACE = "overwrite"


# ---------------------------------------------------------------- rankings


def _ranking(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        m, r = tables.staged_facts(spark, folder)
        return rk.ranking(name, m, r, tables.country_ref(spark, folder))

    job.__name__ = name
    job.__doc__ = f"Ranking answer {name} over the staged facts, named from the supplied dimension."
    return job


top_corridors_migration = _ranking("top_corridors_migration")
top_corridors_remittance = _ranking("top_corridors_remittance")
top_senders_migration = _ranking("top_senders_migration")
top_senders_remittance = _ranking("top_senders_remittance")
top_receivers_migration = _ranking("top_receivers_migration")
top_receivers_remittance = _ranking("top_receivers_remittance")
top_net_senders_migration = _ranking("top_net_senders_migration")
top_net_senders_remittance = _ranking("top_net_senders_remittance")
top_net_receivers_migration = _ranking("top_net_receivers_migration")
top_net_receivers_remittance = _ranking("top_net_receivers_remittance")


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """All ten ranking answers in one table, also published as ``reports.ranking_report``."""
    m, r = tables.staged_facts(spark, folder)
    report = rk.ranking_report(m, r, tables.country_ref(spark, folder))
    catalog.publish(spark, report_plan.REPORTS, {"ranking_report": report}, mode=REPLACE)
    return catalog.read_published(spark, report_plan.REPORTS, "ranking_report")


def known_net_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Largest net senders and receivers of migrants, ranked with and without areas whose net is unknown."""
    return rk.known_net_rankings(*tables.staged_facts(spark, folder), tables.country_ref(spark, folder))


# ---------------------------------------------------------------- areas and their partners


def corridor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each destination's yearly inflow that its five largest origins hold."""
    return partners.corridor_concentration(*tables.staged_facts(spark, folder))


def remittances_with_latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly remittances per corridor beside the latest migrant stock known by then."""
    return partners.remittances_with_latest_stock(*tables.staged_facts(spark, folder))


def area_factsheet(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals of every area and its main partners in migration."""
    return partners.area_factsheet(*tables.staged_facts(spark, folder), tables.country_ref(spark, folder))


# ---------------------------------------------------------------- corridor statistics


def country_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound and inbound totals of both measures per area over the corridor, unrounded."""
    m, r = tables.staged_facts(spark, folder)
    return corr.country_flow_totals(m, r)


def country_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Net migration and net remittance (outbound minus inbound) of every area, unrounded."""
    m, r = tables.staged_facts(spark, folder)
    return corr.country_balances(m, r)


def corridor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Corridor rows per date from migration only, from both facts, and from remittance only."""
    m, r = tables.staged_facts(spark, folder)
    return corr.corridor_coverage(m, r)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``dwh.country`` (copy of the supplied dimension) and ``dwh.corridor``; returns the corridor."""
    m, r = tables.staged_facts(spark, folder)
    return warehouse_plan.build_warehouse(spark, m, r, tables.country_ref(spark, folder), mode=REPLACE)


# ---------------------------------------------------------------- sheets


def matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every body cell of every sheet with its origin and destination labels, before any lookup."""
    return matrix_ops.matrix_cells(tables.matrix_rows(spark, folder))


def parse_matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every body cell cleaned and parsed into an exact decimal, flagged when it is not a number."""
    return matrix_ops.parse_matrix_cells(tables.matrix_rows(spark, folder))


def quarantine_bad_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose cleaned text is not a number, published as ``staging.bad_cells``."""
    bad = matrix_ops.bad_cells(tables.matrix_rows(spark, folder))
    catalog.publish(spark, staging_plan.STAGING, {"bad_cells": bad}, mode=REPLACE)
    return catalog.read_published(spark, staging_plan.STAGING, "bad_cells")


def source_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: measure, year, shape, where the origin list stops and which columns are totals."""
    return matrix_ops.source_catalog(tables.matrix_rows(spark, folder))


# ---------------------------------------------------------------- staging


def build_country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension of sheet labels, published as ``dimension.country``."""
    country = dim_ops.build_country_dimension(tables.matrix_rows(spark, folder))
    catalog.publish(spark, "dimension", {"country": country}, mode=REPLACE)
    return catalog.read_published(spark, "dimension", "country")


def _build_fact(measure: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return staging_plan.build_fact_table(spark, tables.matrix_rows(spark, folder), measure, mode=REPLACE, layer="facts")

    job.__name__ = f"build_{measure}_fact"
    job.__doc__ = (
        f"The {measure} fact of every {measure} sheet, published as ``facts.{measure}``; "
        "a cell that is not a number fails the job before anything is written."
    )
    return job


build_migration_fact = _build_fact("migration")
build_remittance_fact = _build_fact("remittance")


def ingest_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient load: cells that are not numbers go to ``staging.quarantine``."""
    return staging_plan.ingest_to_staging(spark, tables.matrix_rows(spark, folder), mode=REPLACE)


def ingest_to_staging_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load: any cell that is not a number aborts before anything is written."""
    return staging_plan.ingest_to_staging(spark, tables.matrix_rows(spark, folder), mode=REPLACE, strict=True)


def recover_area_columns(spark: SparkSession, folder: str) -> DataFrame:
    """What each area loses when a fixed number of total columns is dropped; publishes the full load as ``full_staging``."""
    return staging_plan.recover_area_columns(spark, tables.matrix_rows(spark, folder), mode=REPLACE)


def encode_with_supplied_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Remittance facts encoded with the supplied dimension; a label it lacks fails the job."""
    grid = tables.matrix_rows(spark, folder)
    mapping = dim_ops.supplied_mapping(tables.country_ref(spark, folder))
    fact = fact_ops.build_fact(grid, mapping, "remittance")
    return fact.select(
        "date",
        F.col("country_origin_id").cast("bigint").alias("country_origin_id"),
        F.col("country_destination_id").cast("bigint").alias("country_destination_id"),
        "remittance",
    )


def end_to_end_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets to staging, warehouse and the ten ranking answers in one run."""
    return report_plan.end_to_end_report(spark, tables.matrix_rows(spark, folder), mode=REPLACE)


# ---------------------------------------------------------------- files


def export_dir(spark: SparkSession, name: str) -> str:
    """Folder under the output root where the export ``name`` is written."""
    return f"{output_root(spark)}/exports/{name}"


def export_grid_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered sheet as a quoted CSV matrix under ``<output root>/exports/grid_csv``."""
    return grid_csv.export_grid_csv(spark, tables.matrix_rows(spark, folder), export_dir(spark, "grid_csv"))


def export_staging_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied dimension and staged facts as semicolon text; returns the dimension read back."""
    m, r = tables.staged_facts(spark, folder)
    targets = staging_csv.export_staging_csv(
        tables.country_ref(spark, folder), m, r, export_dir(spark, "staging_csv")
    )
    return staging_csv.read_delimited(spark, targets["country"], staging_csv.country_schema())


# ---------------------------------------------------------------- key checks


def check_country_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied dimension ids that are NULL or held by several rows, with their row counts."""
    return checks.primary_key_violations(tables.country_ref(spark, folder)).select(
        F.col("id").cast("bigint").alias("id"), "n_rows"
    )


def check_fact_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact ids (per fact and id column) that match no id of the supplied dimension."""
    m, r = tables.staged_facts(spark, folder)
    return checks.foreign_key_violations(
        [("migration_staged", m), ("remittance_staged", r)], tables.country_ref(spark, folder)
    )


def fact_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys held by several rows, with their distinct values and NULL counts."""
    m, r = tables.staged_facts(spark, folder)
    return checks.duplicate_keys([("migration_staged", "migration", m), ("remittance_staged", "remittance", r)])


# ---------------------------------------------------------------- profiles


def fact_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULL and zero cells, total and active corridors per measure and year."""
    return profiles.fact_year_profile(*tables.staged_facts(spark, folder))


def approx_distinct_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of active corridors per measure and year (HyperLogLog++)."""
    return profiles.approx_distinct_corridors(*tables.staged_facts(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of values per measure and year."""
    return profiles.approx_value_quantiles(*tables.staged_facts(spark, folder))


def top_corridors_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest distinct corridor values per measure and year."""
    return profiles.top_corridors_by_year(*tables.staged_facts(spark, folder))


def distinct_corridor_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (origin, destination, value) triples per measure, years ignored."""
    return profiles.distinct_corridor_values(*tables.staged_facts(spark, folder))


# ---------------------------------------------------------------- labels and deliveries


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that differ only by outer white space or letter case."""
    return labels.label_variants(tables.matrix_rows(spark, folder))


def dimension_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Labels found only in the sheets or only in the supplied dimension."""
    return labels.dimension_reconciliation(tables.matrix_rows(spark, folder), tables.country_ref(spark, folder))


def unknown_destination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets whose header names a destination missing from the dimension, and what is lost."""
    return labels.unknown_destination_report(tables.matrix_rows(spark, folder))


def file_inventory_check(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files without sheet records, and sheet records without a listed file."""
    return inventory.file_inventory_check(tables.matrix_files(spark, folder), tables.matrix_rows(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Files that arrived after a file of a later year from the same folder and measure."""
    return inventory.late_arrivals(tables.matrix_files(spark, folder))


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of each revision sheet whose value differs from its original's."""
    return inventory.revision_changes(tables.matrix_rows(spark, folder))


def revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each revision changes in the totals of every area; its cell differences go to ``revisions.cell_changes``."""
    every = inventory.with_delivery(tables.matrix_rows(spark, folder), tables.revision_rows(spark, folder))
    catalog.publish(spark, "revisions", {"cell_changes": inventory.revision_changes(every)}, mode=REPLACE)
    return inventory.revision_impact(every)


def check_sheet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals printed in the sheets beside the sums of their cells, per record and per column."""
    return totals.check_sheet_totals(tables.matrix_rows(spark, folder))


# ---------------------------------------------------------------- arrivals, revisions and streams


def state_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Durable state folder of a stateful job over one input folder (resumed by a later run)."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/state/{job}/{key}"


def upsert_revised_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Staging facts reloaded from the latest file of each folder, measure and year."""
    return revisions.upsert_revised_matrices(
        spark, tables.matrix_rows(spark, folder), tables.matrix_files(spark, folder), mode=REPLACE
    )


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first delivery into tables of its own, then take in the revised sheets; returns the new corridor."""
    grid = tables.matrix_rows(spark, folder)
    layers = {"staging_layer": "refresh_staging", "warehouse_layer": "refresh_dwh", "report_layer": "refresh_reports"}
    report_plan.end_to_end_report(spark, grid, mode=REPLACE, **layers)
    return revisions.refresh_warehouse(spark, grid, tables.revision_rows(spark, folder), **layers)


def incremental_ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest listed files in arrival order, resuming from the recorded state; publishes the tables of ``arrivals``."""
    return incremental.ingest_new_files(
        spark,
        tables.matrix_rows(spark, folder),
        tables.matrix_files(spark, folder),
        state_dir(spark, "incremental_ingest", folder),
    )


def _stream_path(folder: str, name: str) -> str:
    """A pattern for one table that a stream can follow whether it is a single file or a folder of part files."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_ingest_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming load of the sheet records into the tables of ``streamed``, resumable from its checkpoint."""
    base = state_dir(spark, "stream_ingest", folder)
    return streams.stream_ingest_matrices(
        spark, _stream_path(folder, "matrix_rows"), f"{base}/store", f"{base}/checkpoint"
    )


def stream_sender_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running remittance totals per sending area over a stream of staged rows."""
    base = state_dir(spark, "stream_sender_totals", folder)
    return streams.stream_sender_totals(
        spark, _stream_path(folder, "remittance_staged"), f"{base}/totals", f"{base}/checkpoint"
    )


def flow_components(spark: SparkSession, folder: str) -> DataFrame:
    """Areas grouped into connected networks of positive flows, with network sizes."""
    return graph.flow_components(*tables.staged_facts(spark, folder))


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def write_staging_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Load the supplied dimension and staged facts into an embedded Derby database under the output root.

    Embedded Derby runs inside this JVM, so only local sessions can reach it;
    on a cluster pass a server URL to :func:`flowlake.sources.jdbc.write_tables`.
    Returns the row count of each table read back through JDBC.
    """
    m, r = tables.staged_facts(spark, folder)
    db = state_dir(spark, "staging_db", folder).replace("file:", "", 1)
    url = f"jdbc:derby:{db};create=true"
    props = {"driver": DERBY_DRIVER}
    frames = {"STAGING_COUNTRY": tables.country_ref(spark, folder), "STAGING_MIGRATION": m, "STAGING_REMITTANCE": r}
    jdbc.write_tables(frames, url, props, mode="overwrite", num_partitions=4)
    return jdbc.table_counts(spark, list(frames), url, props)


def corridor_year_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each corridor's yearly total per measure and its change from the previous delivered year."""
    return trends.corridor_year_changes(*tables.staged_facts(spark, folder))


def remittance_per_migrant(spark: SparkSession, folder: str) -> DataFrame:
    """USD sent per migrant on corridor rows holding both measures."""
    return trends.remittance_per_migrant(*tables.staged_facts(spark, folder))


def hub_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure, year and origin: outbound total and the share sent to the hub members."""
    m, r = tables.staged_facts(spark, folder)
    return trends.hub_share(m, r, tables.country_ref(spark, folder))


# ---------------------------------------------------------------- estimates


def complete_remittance_series(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly remittances of every corridor, with gaps between reported years filled."""
    return estimates.complete_remittance_series(tables.remittance_staged(spark, folder))


def expected_remittances(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts spread over the places where an area's emigrants live, beside the reported corridors."""
    return estimates.expected_remittances(*tables.staged_facts(spark, folder))


def ranking_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Senders and receivers ranked by their corridor totals and by the facts themselves."""
    return estimates.ranking_inflation(*tables.staged_facts(spark, folder))


# ---------------------------------------------------------------- a warehouse over time


def extend_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The supplied dimension and facts with the delivered sheets added; existing ids stay."""
    return extension.extend_warehouse(
        spark, tables.matrix_rows(spark, folder), tables.country_ref(spark, folder), *tables.staged_facts(spark, folder), mode=REPLACE
    )


def sheet_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "sheet_arrivals")


def figure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered figure with the time in which it was current; also the table ``history.figures``."""
    every = inventory.with_delivery(tables.matrix_rows(spark, folder), tables.revision_rows(spark, folder))
    catalog.publish(spark, "history", {"figures": history.figure_history(every, sheet_arrivals(spark, folder))}, mode=REPLACE)
    return catalog.read_published(spark, "history", "figures")


def live_area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly area totals from both deliveries as streams; sheets that still wait go to ``live.incomplete``."""
    base = state_dir(spark, "live_area_totals", folder)
    paths = [_stream_path(folder, name) for name in ("matrix_rows", "revision_rows")]
    totals = live.stream_area_totals(spark, *paths, sheet_arrivals(spark, folder), f"{base}/store", f"{base}/checkpoint")
    catalog.publish(spark, "live", {"incomplete": totals.incomplete()}, mode=REPLACE)
    return totals.totals()


def remove_old_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging and warehouse tables of their own twice, then remove the versions that the second load replaced."""
    layers = {"staging_layer": "aging_staging", "warehouse_layer": "aging_dwh", "report_layer": "aging_reports"}
    for _ in range(2):
        report_plan.end_to_end_report(spark, tables.matrix_rows(spark, folder), mode=REPLACE, **layers)
    return catalog.remove_old_versions(spark, list(layers.values()), older_than_seconds=0)
