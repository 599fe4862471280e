"""How the filters of a corpus interact: what each removes alone, after others, and on average over all orders.

Words are counted in a sparse document-term matrix. Texts are cut into shards of a few
megabytes; each shard lists its distinct words once. A word's number in the whole corpus
is settled in the bucket of its hash, where every shard's list of that bucket meets, and
sent back. A shard then is a matrix in compressed-row form whose columns are those
numbers: the sum of a row is the document's number of words, and its stored cells are its
distinct words.

From then on only flags travel: one bit for each filter that a document fails. Documents
with equal flags are counted together, so the effect of any order of filters is a sum
over 32 counts.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from flowlake.llm.batches import count_in_texts, pack, raw_bytes, slices, split_words, unpack
from flowlake.session import checkpoint_dir, run_id
from flowlake.sources.tables import read_table

SHARD_BYTES = 8 << 20
BUCKET_WORDS = 250_000
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS, SYMBOLS = 50, 65, 5, b"#$%&*|"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
NO_ID = 2**63 - 1
ROWS = "array<struct<doc_id:bigint,part:string,failed:int,digest:binary>>"


def _squeeze(*numbers: np.ndarray) -> bytes:
    """Arrays of numbers below 2^32 as one compressed value; equal bytes of neighbours are put side by side."""
    sizes = np.array([len(numbers), *map(len, numbers)], dtype="<u4")
    flat = np.concatenate([sizes, *(x.astype("<u4") for x in numbers)])
    return ZstdCompressor(level=1).compress(flat.view(np.uint8).reshape(-1, 4).T.tobytes())


def _expand(value: pa.Scalar) -> list[np.ndarray]:
    raw = ZstdDecompressor().decompress(value.as_buffer())
    flat = np.frombuffer(np.frombuffer(raw, dtype=np.uint8).reshape(4, -1).T.tobytes(), dtype="<u4")
    sizes = flat[1 : flat[0] + 1].astype(np.int64)
    return np.split(flat[flat[0] + 1 :], np.cumsum(sizes)[:-1])


def _flags(texts: pa.Array) -> np.ndarray:
    """Bits of the filters that need no words: C (capitals) and D (symbols)."""
    bounds, data = raw_bytes(texts)
    letters = np.diff(bounds) - count_in_texts((data & 0xC0) == 0x80, bounds)  # bytes that don't continue a code point
    capitals = count_in_texts((data >= 65) & (data <= 90), bounds)
    symbols = count_in_texts(_IS_SYMBOL[data], bounds)
    return (100 * capitals > MAX_CAPITALS * letters) * 4 + (symbols > 0) * 8


def term_shards(documents: DataFrame, path: str) -> DataFrame:
    """Store documents as shards of a document-term matrix under ``path``, columns numbered within each shard.

    ``documents`` has ``doc_id``, ``part`` and ``text``. ``ends`` (where the cells of each row end), ``terms`` and
    ``counts`` are one compressed value; ``words`` are the shard's distinct words in the order of their numbers.
    """

    def run(batches):
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, max_bytes=SHARD_BYTES):
                texts = part.column("text")
                words, sizes = split_words(texts)
                table = words.dictionary_encode()
                distinct = len(table.dictionary)
                cells = np.repeat(np.arange(len(texts)) * distinct, sizes)
                cells += table.indices.to_numpy(zero_copy_only=False)
                cells.sort()
                first = np.flatnonzero(np.diff(cells, prepend=-1))
                cells, counts = cells[first], np.diff(first, append=len(cells))
                row, term = np.divmod(cells, max(distinct, 1))
                ends = np.cumsum(np.bincount(row, minlength=len(texts)))
                digests = [sha256(x or b"").digest() for x in texts.cast(pa.binary()).to_pylist()]
                rows = pa.StructArray.from_arrays(
                    [part.column("doc_id"), part.column("part"), pa.array(_flags(texts), pa.int32()), pa.array(digests, pa.binary())],
                    names=["doc_id", "part", "failed", "digest"],
                )
                yield pa.record_batch(
                    [
                        pa.array([shard]), pa.ListArray.from_arrays([0, len(rows)], rows),
                        pa.array([_squeeze(ends, term, counts)], pa.binary()), pa.ListArray.from_arrays([0, distinct], table.dictionary),
                    ],
                    names=["shard", "rows", "matrix", "words"],
                )
                shard += 1

    ddl = f"shard long, rows {ROWS}, matrix binary, words array<string>"
    documents.select("doc_id", "part", "text").mapInArrow(run, ddl).write.parquet(path)
    return documents.sparkSession.read.schema(ddl).parquet(path)


def number_words(shards: DataFrame) -> DataFrame:
    """For each shard, numbers of its words that hold for the whole corpus: pieces of (``at``, place in the shard's
    list, and ``term``, the number).

    Each distinct word belongs to one bucket, and reaches it once from every shard that holds it.
    """
    buckets = (shards.agg(F.sum(F.size("words"))).first()[0] or 0) // BUCKET_WORDS + 1

    def send(batches):
        for batch in batches:
            for shard, listed in zip(batch.column("shard"), batch.column("words")):
                words = listed.values
                hashed = np.fromiter(map(xxh64_intdigest, words.cast(pa.binary()).to_pylist()), dtype=np.uint64, count=len(words))
                bucket = (hashed % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                texts = words.take(pa.array(order))
                blocks = [pack(order[None, a:b], texts.slice(a, b - a)) for a, b in zip(cuts, [*cuts[1:], len(order)])]
                columns = [pa.array(bucket[order][cuts]), pa.array([shard.as_py()] * len(cuts), pa.int64()), pa.array(blocks, pa.binary())]
                yield pa.record_batch(columns, names=["bucket", "shard", "block"])

    def number(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")  # a repeated task gives the same numbers
        at, terms, seen = [], [], {}
        for block in group["block"]:
            (places,), words = unpack([block])
            at.append(places)
            terms.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words.to_pylist()), dtype=np.int64, count=len(words)))
        bucket = group["bucket"][0].as_py()
        return pa.table(
            [
                group["shard"], pa.array([x.astype("<i8").tobytes() for x in at], pa.binary()),
                pa.array([(x * buckets + bucket).astype("<i8").tobytes() for x in terms], pa.binary()),
            ],
            names=["shard", "at", "term"],
        )

    sent = shards.select("shard", "words").mapInArrow(send, "bucket long, shard long, block binary")
    return sent.groupBy("bucket").applyInArrow(number, "shard long, at binary, term binary")


def _join_terms(documents: DataFrame, finish, ddl: str) -> DataFrame:
    """Apply ``finish`` to the rows, row ends, terms and counts of each shard of the document-term matrix.

    One Python worker does both, as a second one would double the memory of a task.
    """
    shards = term_shards(documents, f"{checkpoint_dir(documents.sparkSession)}/terms-{run_id()}")

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        at, numbers = (np.frombuffer(b"".join(right[c].to_pylist()), dtype="<i8") for c in ("at", "term"))
        term = np.zeros(len(at), dtype="<i8")
        term[at] = numbers
        ends, columns, counts = _expand(left["matrix"][0])
        return finish(left["rows"], ends.astype("<i8"), term[columns], counts.astype("<i8"))

    numbered = number_words(shards)
    return shards.select("shard", "rows", "matrix").groupBy("shard").cogroup(numbered.groupBy("shard")).applyInArrow(join, ddl)


def document_terms(documents: DataFrame) -> DataFrame:
    """The document-term matrix of ``documents`` (``doc_id``, ``part``, ``text``) in compressed-row shards.

    ``rows`` describes the documents of a shard; ``ends`` tells where the cells of each end; ``terms`` and ``counts``
    are the cells' columns and values (binary, 64-bit little-endian integers each). A word has one column in all shards.
    """

    def shard(rows, *cells: np.ndarray) -> pa.Table:
        return pa.table([rows, *(pa.array([x.tobytes()], pa.binary()) for x in cells)], names=["rows", "ends", "terms", "counts"])

    return _join_terms(documents, shard, f"rows {ROWS}, ends binary, terms binary, counts binary")


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``digest`` (of the text) and ``failed``, a bit for each of the filters A to D.

    The sum of a row of the document-term matrix is its number of words (A), its number of cells that of its distinct words (B).
    """

    def flags(rows, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> pa.Table:
        distinct = np.diff(ends, prepend=0)
        words = np.diff(np.append(0, np.cumsum(counts))[ends], prepend=0)
        doc_id, part, failed, digest = rows.combine_chunks().values.flatten()
        failed = failed.to_numpy() + (words < MIN_WORDS) + 2 * (100 * distinct < MIN_DISTINCT * words)
        return pa.table([doc_id, part, digest, pa.array(failed.astype(np.int32))], names=["doc_id", "part", "digest", "failed"])

    return _join_terms(documents, flags, "doc_id long, part string, digest binary, failed int")


def count_failures(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and ``failed`` filters (now with E): ``n``, and of them ``good`` and ``toxic`` ones.

    E is failed by every copy of a text but those with its smallest doc_id; a null doc_id counts as the greatest.
    Copies are counted together before they meet, so a text of any number of copies is a few rows.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).cast("long").alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))
    )
    labelled = flags.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = labelled.groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
    copies = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))  # one row for each part and label
    kept = F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = copies.withColumn("kept", kept).select(
        *kind[1:], F.inline(F.array(F.struct(F.lit(0).alias("copy"), F.col("kept").alias("m")), F.struct(F.lit(16).alias("copy"), (F.col("n") - F.col("kept")).alias("m"))))
    )
    return split.where("m > 0").groupBy("part", (F.col("failed") + F.col("copy")).alias("failed")).agg(
        F.sum("m").alias("n"), F.sum(F.col("m") * F.col("good")).alias("good"), F.sum(F.col("m") * F.col("toxic")).alias("toxic")
    )


def _effects() -> list[tuple]:
    """What each step of each order of filters does to a document that fails a given set of them."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    out = []
    for failed in range(1 << len(FILTERS)):
        fails = {f for k, f in enumerate(FILTERS) if failed >> k & 1}
        for order in orders:
            for step, own in enumerate(order, 1):
                gone = bool(fails & set(order[: step - 1]))
                removed, share = own in fails and not gone, len(orders) // len(fails) if own in fails else 0
                out.append((failed, order, step, int(not gone and not removed), int(removed), int(own in fails and gone), int(fails == {own}), share))
    return out


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each ``part`` of ``documents``, at each step of all 120 orders.

    Failing are: A, fewer than 50 words; B, distinct words below 65 % of the words; C, more than 5 % capitals A-Z;
    D, any of ``#$%&*|``; E, a text that a smaller doc_id has. ``documents`` has ``doc_id``, ``part`` and ``text``.
    Null texts are empty, null parts the empty string. Rows that share a doc_id and a text are no copies of each other.
    Of repeated ``labels`` rows, the highest value counts. No documents give no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("part", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    counts = count_failures(failed_filters(rows), labels)
    effects = spark.createDataFrame(
        _effects(), "failed int, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, shapley long"
    )
    # 32 sets of failed filters at 600 steps: always 19,200 short rows.
    joined = counts.join(F.broadcast(effects), "failed")
    documents_at = [F.sum(F.col("n") * F.col(c)).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")]
    lost = [F.sum(F.col(c) * F.col("removed")).alias(f"{c}_lost") for c in ("good", "toxic")]
    return joined.groupBy("part", "filter_order", "step").agg(*documents_at, *lost, F.sum(F.col("n") * F.col("shapley")).alias("shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of ``<folder>/documents.parquet`` by source, with the labels beside it."""
    documents = read_table(spark, folder, "documents").withColumnRenamed("source", "part")
    return audit_filters(documents, read_table(spark, folder, "labels"))
