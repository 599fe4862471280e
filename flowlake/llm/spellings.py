"""Spelling variants: words one edit apart, each led to its most frequent neighbour.

Two words one edit apart have letter counts at a squared distance of at most two, and
lengths that differ by at most one. Words are therefore put into blocks by how many
letters they have of each of a few letter groups. One edit changes such a count by at
most one, so a block only meets itself and its direct neighbours. For each pair of
blocks one matrix product gives all squared distances; pairs at most two apart are then
verified letter by letter.

The search is exact at every size. The number of letter groups grows with the
vocabulary, and a block of too many words is cut into parts that meet pair by pair, so
no task holds more than two parts.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.batches import raw_bytes, slices, split_words
from flowlake.session import checkpoint_dir, materialize, run_id
from flowlake.sources.tables import read_table

SLICE_BYTES = 16 << 20
PART_WORDS = 4096
LETTERS = 32  # letters whose codes agree in the last five bits share a count
SHORT_BYTES = 64

_CODES = np.arange(256, dtype=np.uint8)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
# ASCII letters in lower case; every other byte as a space.
_PLAIN = np.where(_UPPER, _CODES + 32, np.where(_LOWER, _CODES, 32)).astype(np.uint8)
_LATIN = 0xC3  # first byte of the letters U+00C0 to U+00FF


def letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of the letters A-Z, a-z and U+00C0-U+00FF of all texts, A-Z in lower case, and how many each text has."""
    bounds, data = raw_bytes(texts)
    kept = _PLAIN[data]
    first = np.flatnonzero(data == _LATIN)
    kept[first], kept[first + 1] = _LATIN, data[first + 1]
    ends, letters = pa.py_buffer(bounds.astype("<i4")), pa.py_buffer(kept)
    return split_words(pa.Array.from_buffers(pa.string(), len(texts), [None, ends, letters]))


def _crc_steps() -> np.ndarray:
    """What CRC-32 makes of each byte value (polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (table & np.uint32(1)))
    return table


def run_hashes(doc_ids: list, owner: np.ndarray, runs: list[bytes], at: np.ndarray) -> np.ndarray:
    """CRC-32 of ``<doc_id>:<run>`` for every occurrence: text ``owner``, distinct run ``at``.

    The checksum of joined parts is that of the first, moved on by the length of the second,
    XOR that of the second. Each document is moved on once for every length up to ``SHORT_BYTES``.
    """
    heads = [b":" if i is None else b"%d:" % i for i in doc_ids]
    moved = np.zeros((SHORT_BYTES + 1, len(heads)), dtype=np.uint32)
    moved[0] = [crc32(h) for h in heads]
    table = _crc_steps()
    for n in range(SHORT_BYTES):
        moved[n + 1] = table[moved[n] & np.uint32(255)] ^ (moved[n] >> np.uint32(8))
    size = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs))
    own = np.fromiter(map(crc32, runs), dtype=np.uint32, count=len(runs))
    out = moved[np.minimum(size, SHORT_BYTES)[at], owner] ^ own[at]
    for k in np.flatnonzero(size[at] > SHORT_BYTES):
        out[k] = crc32(runs[at[k]], crc32(heads[owner[k]]))
    return out


def count_words(documents: DataFrame, min_letters: int = 7, slip: int = 31) -> DataFrame:
    """``word`` and ``n`` of all words with ``min_letters`` letters or more, over whole texts.

    Where ``slip`` divides the checksum h of a run and its doc_id, the run is counted without its
    letter number h modulo its length. A null doc_id is empty in the checksum; a null text has no words.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                words, counts = letter_runs(part.column("text"))
                table = words.dictionary_encode()
                at = table.indices.to_numpy(zero_copy_only=False)
                distinct, letters = table.dictionary, pc.utf8_length(table.dictionary).to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(counts)), counts)
                hashed = run_hashes(part.column("doc_id").to_pylist(), owner, distinct.cast(pa.binary()).to_pylist(), at)
                slips = np.flatnonzero(hashed % np.uint32(slip) == 0)
                n = np.bincount(at, minlength=len(distinct)) - np.bincount(at[slips], minlength=len(distinct))
                slips = slips[letters[at[slips]] > min_letters]
                place = hashed[slips] % letters[at[slips]]
                cut = [w[:k] + w[k + 1 :] for w, k in zip(distinct.take(pa.array(at[slips])).to_pylist(), place.tolist())]
                kept = np.flatnonzero((n > 0) & (letters >= min_letters))
                found = pa.concat_arrays([distinct.take(pa.array(kept)), pa.array(cut, pa.string())])
                yield pa.record_batch([found, pa.array(np.append(n[kept], np.ones(len(cut), np.int64)))], names=["word", "n"])

    listed = documents.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return listed.groupBy("word").agg(F.sum("n").alias("n"))


def letter_groups(groups: int) -> np.ndarray:
    """Deal the ``LETTERS`` codes into groups, frequent letters of European languages apart."""
    frequent = [ord(c) & 31 for c in "etainosrhldcumfpgwybvkxjqz"]
    order = frequent + [c for c in range(LETTERS) if c not in frequent]
    out = np.zeros(LETTERS, dtype=np.int64)
    out[order] = np.arange(LETTERS) % groups
    return out


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Counts of each letter code in words of one length (one word a row)."""
    rows = np.arange(len(letters))[:, None] * LETTERS + (letters & 31)
    return np.bincount(rows.ravel(), minlength=len(letters) * LETTERS).reshape(-1, LETTERS)


def _place_words(words: DataFrame, groups: int) -> DataFrame:
    """Adds ``cell``: the number of letters that a word has of each group."""
    group = letter_groups(groups)

    def run(batches):
        for batch in batches:
            text = batch.column("word").to_pylist()
            size = np.fromiter(map(len, text), dtype=np.int64, count=len(text))
            codes = np.frombuffer("".join(text).encode("latin-1"), dtype=np.uint8)
            at = np.repeat(np.arange(len(text)), size) * groups + group[codes & 31]
            cells = np.bincount(at, minlength=len(text) * groups).astype(np.int32)
            ends = pa.array(np.arange(len(text) + 1, dtype=np.int32) * groups)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(cells))], names=["word", "n", "cell"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, cell array<int>")


def blocks_of(words: DataFrame, groups: int, part_words: int = PART_WORDS) -> DataFrame:
    """Words of one ``cell`` packed in code-point order, in ``part``s of about ``part_words`` at most.

    ``letters`` joins the words (one byte a letter, all of one length), ``counts`` their n.
    """
    placed = materialize(_place_words(words, groups))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / part_words).alias("parts"))
    dealt = placed.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    rows = F.array_sort(F.collect_list(F.struct("word", "n")))
    packed = dealt.groupBy("cell", "part").agg(rows.alias("rows"))
    return packed.select("cell", "part", F.col("rows.word").alias("words"), F.col("rows.n").alias("counts"))


def block_pairs(blocks: DataFrame, groups: int) -> DataFrame:
    """Every block beside itself and beside each block that can hold words one edit away, each pair once."""
    moves = [[0] * groups]
    for g in range(groups):  # one letter more
        moves.append([int(k == g) for k in range(groups)])
    for a, b in combinations(range(groups), 2):  # a letter of one group in place of one of another
        moves.append([int(k == a) - int(k == b) for k in range(groups)])
    steps = F.explode(F.array(*(F.array(*map(F.lit, m)) for m in moves)))
    left = blocks.select("*", steps.alias("move")).withColumn("next", F.zip_with("cell", "move", lambda c, m: c + m))
    right = blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns))
    met = left.join(right, F.col("next") == F.col("other_cell"))
    return met.where((F.col("cell") != F.col("other_cell")) | (F.col("part") <= F.col("other_part")))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced letter, or one more if ``b`` is longer."""
    short = a.shape[1]
    differ = a != b[:, :short]
    if short == b.shape[1]:
        return differ.sum(axis=1) == 1
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), short)
    moved = (a != b[:, 1:])[:, ::-1]  # the letters behind the added one must agree, moved by one place
    last = np.where(moved.any(axis=1), short - 1 - moved.argmax(axis=1), -1)
    return last < first


def near_pairs(a: np.ndarray, b: np.ndarray, same: bool = False, tile: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` one edit apart (letters, one word a row); with ``same``, each pair of one block once."""
    if a.shape[1] > b.shape[1]:
        j, i = near_pairs(b, a, same, tile)
        return i, j
    left, right = letter_counts(a).astype(np.float32), letter_counts(b).astype(np.float32)
    own, other = (left**2).sum(axis=1), (right**2).sum(axis=1)
    out = [(np.zeros(0, np.int64),) * 2]
    for x in range(0, len(a), tile):
        for y in range(0, len(b), tile):
            gram = left[x : x + tile] @ right[y : y + tile].T
            # |p - q|^2 = |p|^2 + |q|^2 - 2 p.q, at most two
            gram *= -2
            gram += own[x : x + tile, None]
            gram += other[y : y + tile]
            i, j = np.divmod(np.flatnonzero(gram < 2.5), gram.shape[1])
            i, j = i + x, j + y
            if same:
                i, j = i[i < j], j[i < j]
            step = max(1, (64 << 20) // max(1, b.shape[1]))
            for k in range(0, len(i), step):
                hit = one_edit(a[i[k : k + step]], b[j[k : k + step]])
                out.append((i[k : k + step][hit], j[k : k + step][hit]))
    return tuple(np.concatenate(side) for side in zip(*out))


def _summary(i: np.ndarray, j: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word of ``i`` once, with its number of pairs and its partner of largest count, first in order among equals."""
    order = np.lexsort((j, -counts[j], i))
    word, first, n = np.unique(i[order], return_index=True, return_counts=True)
    return word, n, j[order][first]


def near_words(pairs: DataFrame) -> DataFrame:
    """``word``, ``n_near``, and the most frequent near word (``minus_n``, ``form``) of every pair of blocks."""

    def letters(words: pa.Array) -> np.ndarray:
        text = "".join(words.to_pylist())
        return np.frombuffer(text.encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)

    def run(batches):
        for batch in batches:
            rows = {c: batch.column(c) for c in batch.schema.names}
            for r in range(batch.num_rows):
                mine, others = rows["words"][r].values, rows["other_words"][r].values
                a, b = letters(mine), letters(others)
                n, m = (rows[c][r].values.to_numpy() for c in ("counts", "other_counts"))
                i, j = near_pairs(a, b, same=rows["same"][r].as_py())
                if not len(i):
                    continue
                for words, partners, found in ((mine, others, _summary(i, j, m)), (others, mine, _summary(j, i, n))):
                    word, near, best = found
                    count = (m if partners is others else n)[best]
                    yield pa.record_batch(
                        [words.take(pa.array(word)), pa.array(near.astype(np.int64)), pa.array(-count), partners.take(pa.array(best))],
                        names=["word", "n_near", "minus_n", "form"],
                    )

    same = ((F.col("cell") == F.col("other_cell")) & (F.col("part") == F.col("other_part"))).alias("same")
    return pairs.select("words", "counts", "other_words", "other_counts", same).mapInArrow(
        run, "word string, n_near long, minus_n long, form string"
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every word that has a form.

    Chains have no cycles, as counts grow along them. Each round doubles the steps taken.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(documents: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every word with its most frequent word one edit away, if that is at least ``times`` as frequent.

    Columns: ``word``, ``form`` (null if none), ``root`` (the last form reached from the word, or the word),
    ``n``, ``n_near`` (words one edit away), ``form_n``. Words have ``min_letters`` letters and ``min_count``
    occurrences or more; see :func:`count_words`. Equally frequent forms: the first in code-point order.
    Repeated rows of ``documents`` all count; a table without such words gives no rows.
    """
    spark = documents.sparkSession
    path = f"{checkpoint_dir(spark)}/words-{run_id()}"
    count_words(documents, min_letters).where(F.col("n") >= min_count).write.parquet(path)
    words = spark.read.schema("word string, n long").parquet(path)
    groups = max(2, min(12, ceil(log(max(words.count(), 1) / 1500 + 1, 4))))
    blocks = materialize(blocks_of(words, groups))
    found = near_words(block_pairs(blocks, groups))
    none = [F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("minus_n"), F.lit(None).cast("string").alias("form")]
    every = words.select("word", "n", *none).unionByName(found, allowMissingColumns=True)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct("minus_n", "form")))
    near = every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    led = -F.col("best.minus_n") >= times * F.col("n")
    table = materialize(
        near.select("word", "n", "n_near", F.when(led, F.col("best.form")).alias("form"), F.when(led, -F.col("best.minus_n")).alias("form_n"))
    )
    roots = follow_forms(table.where("form is not null"))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of ``<folder>/documents.parquet``."""
    return spelling_variants(read_table(spark, folder, "documents"))
