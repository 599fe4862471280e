"""Removing word passages that an earlier document already holds.

A window is a number of consecutive words. Each window has a minimiser: the word
pair inside it that comes first in a hash order, so equal windows have equal
minimisers. Consecutive windows of a document mostly share theirs; they travel
together, as one packed string, to the bucket of that minimiser. There the
windows are cut out again and sorted, and each learns the smallest doc_id it
starts in.

Copies are settled before anything is shuffled: where a batch holds the same
packed string in several documents, only the smallest doc_id sends it, and the
others already know that all its windows are repeated. A passage shared by a
large part of the corpus thus reaches its bucket once per batch.

A word pair can be the minimiser of so many different windows that one task could
not hold them. A sample of the documents finds such pairs, and their windows
are dealt on by a second minimiser, from another hash order. Equal windows have
both in common, so the result does not depend on the sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.batches import pack, ranges, slices, split_words, starts_of, unpack
from flowlake.session import materialize
from flowlake.sources.tables import read_table

WINDOW = 13
BUCKET_BYTES = 4 << 20
SEND_BYTES = 4 << 20
SHORT_WORD = 5
CROWD_BYTES = 32 << 20
CROWD_SHARE = 2.0**-20
SAMPLE_BYTES = 16 << 20
NO_ID = 2**63 - 1
PRIME = np.uint64(0x9E3779B97F4A7C15)


def _pair_order(words: pa.Array) -> np.ndarray:
    """A hash of every word and the next one. Pairs of short words, which are the frequent ones, come last."""
    from xxhash import xxh64_intdigest

    table = words.dictionary_encode()
    distinct = table.dictionary.cast(pa.binary()).to_pylist()
    at = table.indices.to_numpy(zero_copy_only=False)
    own = np.fromiter(map(xxh64_intdigest, distinct), dtype=np.uint64, count=len(distinct))[at]
    short = (np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct)) < SHORT_WORD)[at]
    pair = (own[:-1] * PRIME) ^ (own[1:] + (own[1:] >> np.uint64(29)))
    pair = (pair ^ (pair >> np.uint64(32))) * PRIME
    return (pair >> np.uint64(1)) | ((short[:-1] & short[1:]).astype(np.uint64) << np.uint64(63))


def _least(order: np.ndarray, window: int) -> np.ndarray:
    least = order[: len(order) - window + 2].copy()
    for k in range(1, window - 1):
        np.minimum(least, order[k : k + len(least)], out=least)
    return least


def packed_runs(words: pa.Array, counts: np.ndarray, window: int, crowded: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one minimiser: (text index, first word, windows, minimiser) of each run.

    Windows whose minimiser is one of ``crowded`` get a value of both their minimisers instead.
    """
    windows = np.maximum(counts - window + 1, 0)
    if not windows.any():
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64)
    order = _pair_order(words)
    least = _least(order, window)
    if crowded is not None and len(crowded):
        both = np.isin(least, crowded)
        if both.any():
            second = _least((order ^ (order >> np.uint64(31))) * PRIME, window)
            least[both] ^= (second[both] | np.uint64(1)) * PRIME
    starts = starts_of(counts)[:-1]
    at = ranges(starts, windows)
    owner = np.repeat(np.arange(len(counts)), windows)
    value = least[at]
    heads = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])))
    return owner[heads], at[heads] - starts[owner[heads]], np.diff(np.append(heads, len(at))), value[heads]


def repeated_spans(doc: np.ndarray, runs: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(run, first word, end word) of the parts of ``runs`` whose windows also start in a smaller ``doc``."""
    words = pc.split_pattern(runs, " ")
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    ids = words.flatten().dictionary_encode()
    distinct, ids = len(ids.dictionary), ids.indices.to_numpy(zero_copy_only=False)
    by_doc = np.argsort(doc, kind="stable")
    windows = (counts - window + 1)[by_doc]
    at, run = ranges(starts_of(counts)[by_doc], windows), np.repeat(by_doc, windows)
    seed = 1
    while True:
        code = np.random.default_rng(seed).integers(0, 2**64, size=distinct, dtype=np.uint64)[ids]
        key = np.zeros(len(at), dtype=np.uint64)
        for k in range(window):
            key = key * PRIME + code[at + k]
        order = np.argsort(key, kind="stable")  # documents stay in order among equal windows
        same = key[order[1:]] == key[order[:-1]]
        a, b = at[order[1:][same]], at[order[:-1][same]]
        if all(np.array_equal(ids[a + k], ids[b + k]) for k in range(window)):
            break
        seed += 1  # two different windows met in one key: draw other codes
    group = np.cumsum(np.append(0, ~same)) if len(order) else np.zeros(0, dtype=np.int64)
    first = order[np.flatnonzero(np.append(True, ~same))] if len(order) else order
    repeated = np.zeros(len(at), dtype=bool)
    repeated[order] = doc[run[order]] > doc[run[first[group]]]
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return hit, hit, hit
    joined = (np.diff(hit) == 1) & (run[hit[1:]] == run[hit[:-1]])
    head, tail = hit[np.append(True, ~joined)], hit[np.append(~joined, True)]
    start = starts_of(counts)[run[head]]
    return run[head], at[head] - start, at[tail] - start + window


def _send(batches, buckets: int, window: int, crowded: np.ndarray):
    """Map side: packed runs by bucket, and the spans of runs that the batch itself shows to be copies."""
    for batch in batches:
        for part in slices(batch, max_bytes=SEND_BYTES):
            words, counts = split_words(part.column("text"))
            owner, first, windows, value = packed_runs(words, counts, window, crowded)
            if not len(owner):
                continue
            doc = pc.fill_null(part.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)[owner]
            check = part.column("crc").to_numpy(zero_copy_only=False)[owner]
            size = windows + window - 1
            taken = words.take(pa.array(ranges(starts_of(counts)[owner] + first, size)))
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts_of(size), pa.int32()), taken), " ")
            same = texts.dictionary_encode()
            at = same.indices.to_numpy(zero_copy_only=False)
            least = np.full(len(same.dictionary), NO_ID)
            np.minimum.at(least, at, doc)
            copy = doc > least[at]
            yield pa.record_batch(
                [
                    pa.nulls(copy.sum(), pa.int32()), pa.nulls(copy.sum(), pa.binary()), pa.array(doc[copy]),
                    pa.array(check[copy]), pa.array(first[copy]), pa.array((first + size)[copy]),
                ],
                names=["bucket", "block", "doc", "crc", "start", "stop"],
            )
            rest = np.flatnonzero(~copy)
            bucket = (value[rest] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            rest, bucket = rest[order], bucket[order]
            cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            numbers, sorted_texts = np.stack([doc[rest], check[rest], first[rest]]), texts.take(pa.array(rest))
            ends = np.append(cuts[1:], len(rest))
            blocks = [pack(numbers[:, a:b], sorted_texts.slice(a, b - a)) for a, b in zip(cuts, ends)]
            none = pa.nulls(len(cuts), pa.int64())
            yield pa.record_batch(
                [pa.array(bucket[cuts]), pa.array(blocks, pa.binary()), none, none, none, none],
                names=["bucket", "block", "doc", "crc", "start", "stop"],
            )


def crowded_minimisers(documents: DataFrame, window: int, size: int) -> np.ndarray:
    """Minimisers whose runs hold over ``CROWD_BYTES`` of the ``size`` bytes of text, estimated from a sample.

    Each holds at least ``CROWD_SHARE`` of the words sent, which bounds their number by a million.
    """

    def weigh(batches):
        for batch in batches:
            for part in slices(batch, max_bytes=SEND_BYTES):
                _, _, windows, value = packed_runs(*split_words(part.column("text")), window)
                columns = [pa.array(value.view(np.int64)), pa.array(windows + window - 1, pa.int64())]
                yield pa.table(columns, names=["value", "words"]).group_by("value").aggregate([("words", "sum")]).rename_columns(["value", "words"]).to_batches()[0]

    sample = documents.sample(min(1.0, max(0.001, SAMPLE_BYTES / size)), seed=3).select("text")
    weights = sample.mapInArrow(weigh, "value long, words long").groupBy("value").agg(F.sum("words").alias("words"))
    weights = materialize(weights)
    total = weights.agg(F.sum("words")).first()[0] or 0
    least = total * max(CROWD_SHARE, CROWD_BYTES / size)
    crowded = weights.where(F.col("words") >= max(least, 1)).select("value").toPandas()["value"].to_numpy(dtype=np.int64)
    return np.sort(crowded.view(np.uint64))


def repeated_passages(documents: DataFrame, window: int, buckets: int, crowded: np.ndarray) -> DataFrame:
    """Spans of words (``doc``, ``crc``, ``start``, ``stop``) covered by windows that start in a smaller doc_id."""
    spans = "doc long, crc long, start long, stop long"
    sent = documents.select("doc_id", "crc", "text").mapInArrow(
        lambda batches: _send(batches, buckets, window, crowded), f"bucket int, block binary, {spans}"
    )
    # Spans that are already settled are dealt out evenly and pass through.
    sent = sent.withColumn("bucket", F.coalesce("bucket", F.pmod(F.xxhash64("doc", "start"), F.lit(buckets)).cast("int")))

    def find(group: pa.Table) -> pa.Table:
        settled = group.filter(pc.is_null(group["block"])).select(["doc", "crc", "start", "stop"])
        blocks = group["block"].drop_null()
        if not len(blocks):
            return settled
        (doc, check, first), runs = unpack(blocks)
        run, start, stop = repeated_spans(doc, runs, window)
        found = [doc[run], check[run], first[run] + start, first[run] + stop]
        return pa.concat_tables([settled, pa.table(found, names=["doc", "crc", "start", "stop"])])

    return sent.groupBy("bucket").applyInArrow(find, spans)


def _cut(texts: pa.Array, spans: dict[int, list[tuple[int, int]]]) -> tuple[list[int], list[int], list[bytes]]:
    totals, removed, kept = [], [], []
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.split()
        left, at, gone = [], 0, 0
        for start, stop in sorted(spans.get(i, ())):
            left += words[at:start] if start > at else []
            gone += max(0, stop - max(at, start))
            at = max(at, stop)
        left += words[at:]
        totals.append(len(words))
        removed.append(gone)
        kept.append(b" ".join(left))
    return totals, removed, kept


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left, for every row.

    A word goes if a window of ``window`` words around it also starts in a
    document with a smaller doc_id, judged on the input. The words left are
    joined by single spaces. A null text has no words. Rows without a doc_id
    count as later than all others, and rows that share one never remove each
    other's words.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.crc32(text).alias("crc"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    place = F.pmod(F.xxhash64("doc", "crc"), F.lit(buckets)).cast("int")
    spans = repeated_passages(rows, window, buckets, crowded_minimisers(rows, window, max(size, 1))).withColumn("bucket", place)

    def send(batches):
        for batch in batches:
            for part in slices(batch):
                bucket = part.column("bucket").to_numpy()
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
                numbers = np.stack([part.column(n).to_numpy()[order] for n in ("doc", "crc")])
                texts = part.column("text").take(pa.array(order))
                blocks = [pack(numbers[:, a:b], texts.slice(a, b - a)) for a, b in zip(cuts, np.append(cuts[1:], len(order)))]
                yield pa.record_batch([pa.array(bucket[order][cuts]), pa.array(blocks, pa.binary())], names=["bucket", "block"])

    keyed = rows.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "crc", "text").withColumn("bucket", place)
    packed = keyed.mapInArrow(send, "bucket int, block binary")

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        (doc, check), texts = unpack(left["block"])
        rows_of: dict[tuple[int, int], list[int]] = {}
        for i, key in enumerate(zip(doc.tolist(), check.tolist())):
            rows_of.setdefault(key, []).append(i)
        found: dict[int, list[tuple[int, int]]] = {}
        for d, c, start, stop in zip(*(right[n].to_pylist() for n in ("doc", "crc", "start", "stop"))):
            for i in rows_of[d, c]:
                found.setdefault(i, []).append((start, stop))
        totals, removed, kept = _cut(texts, found)
        ids = pa.array(doc, mask=doc == NO_ID)
        return pa.table([ids, pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return packed.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document in ``<folder>/documents.parquet`` without repeated passages, as a digest."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
