"""Session helpers: building a session, and the shared folders a job writes to.

Jobs never pick machine-local scratch space on their own. Lineage is cut with
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``; tables and exports go under ``spark.flowlake.output.dir``
or, when that is unset, under the SQL warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.flowlake.output.dir"


def build_session(master: str = "local[*]", app_name: str = "flowlake", **conf: str) -> SparkSession:
    """Session with adaptive execution on and the UI off, suited to batch jobs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables and exports."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the output root is set only if none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint, so that later stages read one fixed result.

    Used where two branches of a plan must see exactly the same rows (for
    example a numbering and the per-partition counts it is offset by).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint folder and read back: later plans then know its size."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gather(rows: DataFrame, keys: list[str], held: int = 1) -> DataFrame:
    """Bring the rows of a key into one partition, for aggregations and windows on ``keys`` (or more) where most keys are rare.

    Without this, Spark first sums inside each scan task. Where keys hardly repeat, that saves no rows: it fills the
    task's memory with one wide entry a row, spills them, and shuffles them too. The number of partitions is given, as
    adaptive execution would otherwise merge them until the sums of one no longer fit in a task's memory. ``held`` is how
    often a task has its rows in memory at once, such as 2 where it still has the sums while it sorts them: there are
    so many times more partitions.
    """
    return rows.repartition(held * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (Hadoop content summaries; metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return total


def size_shuffles(spark: SparkSession, paths: list[str], bytes_per_partition: int = 256 * 1024 * 1024) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the input size and return it.

    Compressed Parquet expands several times in memory, so one shuffle
    partition per ``bytes_per_partition`` of input keeps partitions well
    inside executor memory; adaptive execution coalesces the small ones. The
    count never drops below the cluster's default parallelism.
    """
    wanted = max(spark.sparkContext.defaultParallelism, -(-input_bytes(spark, paths) // bytes_per_partition))
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    return wanted


def allow_shuffles(spark: SparkSession, path: str, bytes_per_partition: int = 2 * 1024 * 1024) -> None:
    """Raise ``spark.sql.shuffle.partitions``, if too low, to suit the table of figures in ``path``.

    Figures take 3 to 5 bytes each in Parquet and up to 250 in a sort or sum, so a partition for every 2 MB needs one or
    two hundred MB of a task's memory. With a number that stays the same, tasks of large tables would spill.
    """
    wanted = -(-input_bytes(spark, [path]) // bytes_per_partition)
    if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block (for work executed inside it), then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
