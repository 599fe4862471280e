"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are searched by a generalised pigeonhole rule. The 64 bits are cut
into parts that hold correlated bits; part ``i`` gets its own threshold ``t_i``
with ``sum(t_i) = distance - parts + 1``. Two fingerprints within ``distance``
then agree within ``t_i`` bits on at least one part, so probing each part's
values up to its own threshold misses no pair. A dynamic programme picks the
thresholds with the fewest estimated candidates.

Exact copies collapse to one fingerprint before the search. A part value held by
very many different fingerprints (a large family of near copies) would compare
all its members with each other. Members of such a crowded value are linked
through *midpoints* instead: any two fingerprints within two bits have a common
value within one bit of both, so grouping on a fingerprint and its 64 one-bit
neighbours finds the same links with at most 65 members in a group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.batches import slices, starts_of
from flowlake.llm.components import connected_components
from flowlake.session import materialize
from flowlake.sources.tables import read_table

BITS = 64
CROWDED = 256


def _fingerprints(texts: list[bytes], shingle_words: int, seed: int = 42) -> np.ndarray:
    """SimHash of each text: a bit is set if more than half of the shingle hashes have it."""
    from xxhash import xxh64_intdigest

    counts, hashes = [], []
    for text in texts:
        words = text.lower().split()
        if len(words) > shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            n = len(words) - shingle_words + 1
        else:
            shingles, n = [b" ".join(words)], int(bool(words))
        counts.append(n)
        if n:
            hashes.append(np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), dtype="<u8", count=n))
    out = np.zeros(len(texts), dtype=np.uint64)
    counts = np.array(counts, dtype=np.int64)
    full = np.flatnonzero(counts)
    if len(full):
        starts = starts_of(counts[full])
        flat = np.concatenate(hashes)
        ones = np.zeros((len(full), BITS), dtype=np.int64)
        step = 1 << 18
        for at in range(0, len(flat), step):  # a text of any length is counted in blocks
            piece = np.unpackbits(flat[at : at + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            first = np.searchsorted(starts, at, side="right") - 1
            last = np.searchsorted(starts, at + len(piece), side="left")
            cuts = np.maximum(starts[first:last] - at, 0)
            ones[first:last] += np.add.reduceat(piece, cuts, axis=0, dtype=np.int64)
        major = (2 * ones > counts[full, None]).astype(np.uint8)
        out[full] = np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(documents: DataFrame, shingle_words: int = 3, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and the 64-bit ``fp`` (as a signed long) of every row.

    Letters A-Z are lower-cased; words are separated by ASCII white space. A
    text with fewer words than a shingle is one shingle; a null or wordless
    text has fingerprint 0.
    """
    names = list(keys)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                texts = [x or b"" for x in part.column("text").cast(pa.binary()).to_pylist()]
                fp = _fingerprints(texts, shingle_words).view(np.int64)
                yield pa.record_batch([*(part.column(k) for k in names), pa.array(fp)], names=[*names, "fp"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*names).schema)
    return documents.select(*names, "text").mapInArrow(run, f"{schema}, fp long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many of them have both bits i and j set (64 x 64), over all rows."""

    def run(batches):
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column("fp").to_numpy().astype("<i8")
            for at in range(0, len(values), 1 << 16):
                piece = values[at : at + (1 << 16)]
                bits = np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
            total += len(values)
        cells = np.append(both.ravel(), total).astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "n"])

    rows = prints.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in rows.collect():  # always 64 * 64 + 1 sums
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_parts(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups of near equal size, each growing by the bit most correlated with it."""
    p = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, out = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(free, key=lambda b: (related[b, sorted(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            best = max(free, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        out.append(sorted(group))
    return out


def allocate_thresholds(total: int, both: np.ndarray, parts: list[list[int]], distance: int) -> list[int]:
    """Thresholds per part (-1: not probed) with the lowest estimated number of probes and candidates.

    Candidates within ``t`` bits are estimated from the bits' shares of ones;
    the choice affects the work, never the result.
    """
    share = np.diag(both) / max(total, 1)
    differs = 2 * share * (1 - share)

    def cost(bits: list[int]) -> list[float]:
        chance = np.zeros(distance + 2)
        chance[0] = 1
        for b in bits:
            chance[1:] = chance[1:] * (1 - differs[b]) + chance[:-1] * differs[b]
            chance[0] *= 1 - differs[b]
        probes, out = 1, [0.0]
        for t in range(distance + 1):
            if t:
                probes += int(np.prod([len(bits) - i for i in range(t)]) // np.prod(range(1, t + 1)))
            out.append(total * (probes + total * chance[: t + 1].sum()))
        return out

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in parts:
        by_t, step = cost(bits), {}
        for used, (spent, chosen) in best.items():
            for t in range(-1, distance + 1):
                key, value = used + t, (spent + by_t[t + 1], [*chosen, t])
                if key not in step or value < step[key]:
                    step[key] = value
        best = step
    return best[distance - len(parts) + 1][1]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variants(column, bits: list[int], t: int):
    """An array of the values that differ from ``column`` in 1 to ``t`` of ``bits``."""
    flips, level = [], [((), -1)]
    for _ in range(t):
        level = [((*chosen, b), i) for chosen, last in level for i, b in enumerate(bits) if i > last]
        flips += [_mask(chosen) for chosen, _ in level]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in flips]), lambda m: column.bitwiseXOR(m))


def links(prints: DataFrame, distance: int = 2, parts: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits.

    Pairs sharing a crowded value are connected through their midpoints, which
    needs ``distance <= 2``.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    total, both = bit_counts(prints)
    groups = correlated_parts(total, both, parts)
    home, visits = None, None
    for i, (bits, t) in enumerate(zip(groups, allocate_thresholds(total, both, groups, distance))):
        if t < 0:
            continue
        value = F.col("fp").bitwiseAND(F.lit(_mask(bits)).cast("long"))
        own = prints.select(F.lit(i).alias("part"), value.alias("value"), "fp")
        home = own if home is None else home.unionByName(own)
        if t:
            near = own.select("part", F.explode(_variants(F.col("value"), bits, t)).alias("value"), "fp")
            visits = near if visits is None else visits.unionByName(near)
    probes = home if visits is None else home.unionByName(visits)
    packed = home.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > crowded)
    packed = materialize(packed.select("part", "value"))
    differs = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    full = not packed.isEmpty()
    plain = home.join(packed, ["part", "value"], "left_anti") if full else home
    found = (
        probes.withColumnRenamed("fp", "a")
        .join(plain.withColumnRenamed("fp", "b"), ["part", "value"])
        .where((F.col("a") < F.col("b")) & (differs <= distance))
        .select("a", "b")
    )
    if full:
        found = found.unionByName(_midpoint_links(probes.join(packed, ["part", "value"], "left_semi"), distance))
    return found


def _midpoint_links(members: DataFrame, distance: int) -> DataFrame:
    """Links among crowded members: each group of fingerprints one bit around a value is tied to one of them."""
    own = members.select("fp").distinct()
    around = F.concat(F.array("fp"), _variants(F.col("fp"), list(range(BITS)), 1))
    groups = own.select("fp", F.explode(around).alias("middle")).groupBy("middle").agg(F.collect_set("fp").alias("fps"))
    # Members around a value differ from each other by two bits at most, and from the value itself by one.
    centre = F.array_min("fps") if distance == 2 else F.when(F.array_contains("fps", F.col("middle")), F.col("middle"))
    return groups.select(centre.alias("a"), F.explode("fps").alias("b")).where("a != b").distinct()


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2, keys: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``keys``, ``fp``, ``component_fp`` and ``component_id`` of every row.

    ``component_id`` is the smallest doc_id reachable over links, ``component_fp``
    one fingerprint of the component, which tells apart components when a doc_id repeats.
    Rows link when their fingerprints differ in at most ``distance`` bits. Each
    input row gives one row, repeated rows included. A null doc_id never names a
    component; a component of such rows alone has a null id.
    """
    rows = materialize(fingerprints(documents, shingle_words, keys))
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("least"))
    edges = materialize(links(prints.select("fp"), distance))
    roots = connected_components(edges)
    if roots is None:
        return rows.join(prints.select("fp", F.col("fp").alias("component_fp"), F.col("least").alias("component_id")), "fp")
    joined = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    grouped = joined.where("root is not null").groupBy("root").agg(F.min("least").alias("reach"))
    owners = joined.join(grouped, "root", "left").select(
        "fp", F.coalesce("root", "fp").alias("component_fp"), F.coalesce("reach", "least").alias("component_id")
    )
    return rows.join(owners, "fp")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document in ``<folder>/documents.parquet``."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component_id")
    )


def keep_representatives(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row of each near-duplicate component: that with the smallest doc_id, the first of repeated rows.

    ``documents`` must be a stored table, as its rows are numbered in reading order twice.
    """
    numbered = documents.select("doc_id", "text", F.struct("*").alias("row"), F.monotonically_increasing_id().alias("_row"))
    found = near_duplicates(numbered, shingle_words, distance, keys=("doc_id", "_row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = found.groupBy("component_fp").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return numbered.join(kept, "_row", "left_semi").select("row.*")
