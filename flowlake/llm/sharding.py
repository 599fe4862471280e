"""Shards of nearly equal bytes by sampled splitters, in DataFrame functions only.

Records are ordered by a hash of their text. A size-weighted sample of the keys
gives quantile boundaries that cut the order into many ranges of similar bytes;
a range that turns out overfull is subdivided. The exact size of every range
then fixes where it starts, each range is ordered on its own, and the place in
bytes names the shard. No task sorts more than one range, and texts are neither
moved nor compared.

Equal texts go to one shard together, by the middle of their group, as long as
the group is no larger than the largest record: shards are then as even as whole
records allow. A larger group may be cut where a shard ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.session import materialize
from flowlake.sources.tables import read_table

RECORD_BYTES = 16
STEP = 32
MIN_RANGES = 640
ROWS_PER_RANGE = 1_000_000


def _range_of(key: Column, boundaries: list[int]) -> Column:
    """Number of sorted ``boundaries`` at or below ``key``, by a coarse and a fine look-up."""
    if not boundaries:
        return F.lit(0)
    every, tops = F.lit(boundaries), F.lit(boundaries[STEP - 1 :: STEP] or [2**63 - 1])
    coarse = F.size(F.filter(tops, lambda b: b <= key)) * STEP
    fine = F.transform(F.array(coarse), lambda c: c + F.size(F.filter(F.slice(every, c + 1, STEP), lambda b: b <= key)))
    return fine[0]


def assign_shards(documents: DataFrame, shards: int = 40, ranges: int | None = None, samples_per_range: int = 64) -> DataFrame:
    """``_row``, ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus 16; a null text has none. Slots
    number a shard's rows from 0 without gaps. ``_row`` numbers the rows of
    ``documents`` in reading order. Unless given, the number of ranges grows
    with the rows, one for each million. The key sample holds about
    ``ranges * samples_per_range`` keys and only steers how evenly the work is
    spread: sizes and places are exact.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("_row"), "doc_id", F.xxhash64(text).alias("key"),
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        )
    )
    n, total, largest = rows.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    total, ranges = total or 1, ranges or max(MIN_RANGES, n // ROWS_PER_RANGE)
    drawn = rows.where(F.rand(17) < F.col("size") * (ranges * samples_per_range / total))
    cuts = drawn.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 100_000)).first()[0]
    ranged = rows.withColumn("range", _range_of(F.col("key"), sorted(set(cuts or []))))
    # At most ``ranges`` rows, so the broadcast is bounded.
    full = ranged.groupBy("range").agg(F.ceil(F.sum("size") / F.lit(2 * total / ranges)).alias("parts"))
    dealt = ranged.join(F.broadcast(full), "range")
    # Texts whose copies fill a range; there are at most ``ranges`` of them.
    heavy = dealt.where("parts > 1").groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > max(total / ranges, largest or 0))
    cells = dealt.join(F.broadcast(heavy.select("key", F.lit(True).alias("heavy"))), "key", "left").withColumn(
        "part", F.pmod(F.when(F.col("heavy"), F.xxhash64("_row")).otherwise(F.xxhash64("key")), F.col("parts"))
    )
    # At most 3 * ``ranges`` rows: every range once, and one more for each full share of the bytes.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    offsets = offsets.select(
        "range", "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("byte_offset"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("row_offset"),
    )
    order = Window.partitionBy("range", "part").orderBy("key", "_row")
    group = F.sum("size").over(Window.partitionBy("range", "part", "key"))
    row_middle = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    group_middle = F.sum("size").over(Window.partitionBy("range", "part").orderBy("key")) - group / 2
    middle = F.col("byte_offset") + F.when(group > (largest or 0), row_middle).otherwise(group_middle)
    placed = materialize(
        cells.join(F.broadcast(offsets), ["range", "part"]).select(
            "_row", "doc_id", "size", "text_crc32",
            F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("row_offset") + F.row_number().over(order) - 1).alias("place"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    joined = placed.join(F.broadcast(first), "shard")
    return joined.select("_row", "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = 40) -> None:
    """Write the records as one folder ``shard=N`` per shard under ``path``, in several files where they are large.

    The columns ``shard`` and ``slot`` replace any of these names. ``documents``
    must be a stored table, as its rows are numbered in reading order twice.
    """
    placed = assign_shards(documents, shards).select("_row", "shard", "slot")
    numbered = documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("_row"))
    own = [F.col(f"row.`{c}`") for c in documents.columns if c not in ("shard", "slot")]
    numbered.join(placed, "_row").select(*own, "shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in ``<folder>/documents.parquet``, 40 shards of equal bytes."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
