"""Publishing DataFrames as named tables in layers (``staging``, ``dwh``, ...), all of a set or none.

Every check runs before the first write. All tables of a set are then written to a new
folder ``<output root>/<layer>/<version>``. A layer's *manifest*, a small file that names
the folder of every table, is replaced in a single step when the last table is complete.
Readers go by the manifest, so after a stop at any point they find all old tables or all
new ones. Versions that no manifest names any more stay until :func:`remove_old_versions`,
so running readers are not disturbed.

Tables also have names in the session's catalog, for SQL. These can't be changed together,
so they are dropped before the manifest is replaced and set after it: a stop in between
leaves names missing, never old and new ones side by side. The next publication of the
layer sets them.

With ``mode="errorifexists"`` (the default) nothing is written if any target table exists.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.session import output_root, run_id
from flowlake.sources import files

MODES = ("errorifexists", "overwrite")
MANIFESTS = "_manifests"
#: Folders of versions that this process wrote.
_OWN_VERSIONS: set[str] = set()


class TableExistsError(RuntimeError):
    pass


class ValidationError(RuntimeError):
    pass


def _manifest(spark: SparkSession, layer: str) -> tuple[int, dict[str, str]]:
    """Number of the layer's newest manifest (0 if none), and the version that holds each table."""
    folder = f"{output_root(spark)}/{MANIFESTS}/{layer}"
    newest = max((int(f.rsplit("/", 1)[-1]) for f in files.list_files(spark, folder) if f.rsplit("/", 1)[-1].isdigit()), default=0)
    return newest, json.loads(files.read_text(spark, f"{folder}/{newest:012d}")) if newest else {}


def _replace_manifest(spark: SparkSession, layer: str, tables: Mapping[str, str], mode: str) -> None:
    """Name the folders of ``tables`` in a new manifest; tables that others published stay in it."""
    while True:
        newest, current = _manifest(spark, layer)
        taken = [name for name in tables if name in current]
        if taken and mode == "errorifexists":
            raise TableExistsError(f"tables were written to {layer} meanwhile: {', '.join(taken)}")
        content = json.dumps({**current, **tables}, indent=1, sort_keys=True)
        if files.create_text(spark, f"{output_root(spark)}/{MANIFESTS}/{layer}/{newest + 1:012d}", content):
            return


def stored_path(spark: SparkSession, layer: str, name: str) -> str | None:
    """Folder of the table's current version, or None."""
    version = _manifest(spark, layer)[1].get(name)
    return version and f"{output_root(spark)}/{layer}/{version}/{name}"


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def table_exists(spark: SparkSession, layer: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{layer}.{name}") or stored_path(spark, layer, name) is not None


def _draft(layer: str, name: str, version: str) -> str:
    """Name in the catalog of one version of a table, until it gets the table's own."""
    return f"`{layer}`.`{name}_{version[-12:]}`"


def _set_names(spark: SparkSession, layer: str, tables: Mapping[str, str]) -> None:
    """Let the catalog names of the ``tables`` point to the given versions, where this catalog knows them."""
    for name, version in tables.items():
        draft = _draft(layer, name, version)
        if spark.catalog.tableExists(draft.replace("`", "")):
            spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
            spark.sql(f"ALTER TABLE {draft} RENAME TO `{layer}`.`{name}`")


def publish(
    spark: SparkSession,
    layer: str,
    frames: Mapping[str, DataFrame],
    mode: str = "errorifexists",
    checks: Mapping[str, Callable[[], str | None]] | None = None,
    buckets: Mapping[str, Sequence[str]] | None = None,
    num_buckets: int | None = None,
) -> dict[str, str]:
    """Write ``frames`` as ``layer.<name>`` tables; returns name -> qualified table name.

    ``checks`` are run first, in order; each returns an error message or None.
    Any message, or an existing table under ``errorifexists``, aborts before
    anything is written. Tables named in ``buckets`` are hash-bucketed and
    sorted on the given columns (``num_buckets``, default the session's
    shuffle partitions), so later joins and aggregations on those columns
    read co-located buckets instead of shuffling; rows are shuffled into
    their buckets first, so each bucket is one file.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    ensure_layer(spark, layer)
    if mode == "errorifexists":
        existing = [n for n in frames if table_exists(spark, layer, n)]
        if existing:
            raise TableExistsError(
                f"tables already exist in {layer}: {', '.join(existing)}; request overwrite to replace them"
            )
    for label, check in (checks or {}).items():
        problem = check()
        if problem:
            raise ValidationError(f"{label}: {problem}")
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = f"{time.time_ns():020d}-{run_id()}"
    folder = f"{output_root(spark)}/{layer}/{version}"
    tables = dict.fromkeys(frames, version)
    _set_names(spark, layer, _manifest(spark, layer)[1])  # in case an earlier run stopped before it did
    _OWN_VERSIONS.add(folder)
    try:
        for name, df in frames.items():
            cols = list((buckets or {}).get(name, ()))
            writer = (df.repartition(n, *cols) if cols else df).write.option("path", f"{folder}/{name}").format("parquet")
            if cols:
                writer = writer.bucketBy(n, *cols).sortBy(*cols)
            writer.saveAsTable(_draft(layer, name, version))
        for name in frames:
            spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
        _replace_manifest(spark, layer, tables, mode)
    except Exception:
        for name in frames:
            spark.sql(f"DROP TABLE IF EXISTS {_draft(layer, name, version)}")
        files.remove_own_folder(spark, folder)
        _OWN_VERSIONS.discard(folder)
        raise
    _set_names(spark, layer, tables)
    return {name: f"{layer}.{name}" for name in frames}


def _is_at(spark: SparkSession, table: str, path: str) -> bool:
    """Whether the catalog has ``table`` with its files in ``path``."""
    if not spark.catalog.tableExists(table.replace("`", "")):
        return False
    found = [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r.col_name == "Location"]
    return bool(found) and found[0].rstrip("/").endswith("/".join(path.split("/")[-3:]))


def read_published(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """A published table's current version; with its buckets where the session's catalog knows them."""
    path = stored_path(spark, layer, name)
    if path is None:
        if spark.catalog.tableExists(f"{layer}.{name}"):
            return spark.table(f"{layer}.{name}")
        raise LookupError(f"no published table {layer}.{name}")
    for table in (f"`{layer}`.`{name}`", _draft(layer, name, path.split("/")[-2])):
        if _is_at(spark, table, path):
            return spark.table(table)
    return spark.read.parquet(path)


def remove_old_versions(spark: SparkSession, layers: Sequence[str], older_than_seconds: float) -> DataFrame:
    """Remove versions of the layers' tables that are no longer current and older than the given age.

    Returns one row for every version: ``layer, version, published_at, tables`` (the current ones in it) and ``state``,
    which is ``current``, ``young``, ``removed``, or ``foreign`` for an old version that another run wrote: such
    folders are only listed, for whoever owns the storage to remove. Choose an age beyond the longest running reader.
    """
    rows, now = [], time.time()
    for layer in layers:
        current: dict[str, list[str]] = {}
        for name, version in _manifest(spark, layer)[1].items():
            current.setdefault(version, []).append(name)
        root = f"{output_root(spark)}/{layer}"
        for folder in files.list_dirs(spark, root) if files.exists(spark, root) else []:
            version = folder.rstrip("/").rsplit("/", 1)[-1]
            published = int(version.split("-")[0]) / 1e9
            if version in current:
                state = "current"
            elif now - published < older_than_seconds:
                state = "young"
            elif f"{root}/{version}" in _OWN_VERSIONS:
                files.remove_own_folder(spark, f"{root}/{version}")
                _OWN_VERSIONS.discard(f"{root}/{version}")
                state = "removed"
            else:
                state = "foreign"
            rows.append((layer, version, published, sorted(current.get(version, [])), state))
    ddl = "layer string, version string, published_at double, tables array<string>, state string"
    return spark.createDataFrame(rows, ddl).withColumn("published_at", F.timestamp_micros((F.col("published_at") * 1_000_000).cast("long")))


def clone_table(
    spark: SparkSession, source: str, layer: str, name: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Copy a table's columns, types and rows into ``<layer>.<name>`` (same name by default)."""
    table = source.rsplit(".", 1)[-1]
    src = spark.table(source) if spark.catalog.tableExists(source) else None
    if src is None:
        src_layer = source.rsplit(".", 1)[0] if "." in source else ""
        src = read_published(spark, src_layer, table)
    target = name or table
    publish(spark, layer, {target: src}, mode=mode)
    return read_published(spark, layer, target)
