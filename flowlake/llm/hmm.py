"""Scoring texts with a hidden Markov language model trained over the whole corpus.

Every token belongs to a class: a frequent word is a class of its own, all other
words share one with the words of the same ending. Hidden states emit classes,
and a class emits its words by their counts, so unseen words have a probability
too. The more distinct words the corpus has, the more of them are classes of
their own.

Texts are encoded once, in blocks. A block lists its distinct words, and only
those lists are joined with the corpus counts, never single tokens. Baum-Welch
then runs over the stored classes: tasks add up expected counts, Spark sums them
by class, and the next round starts from the new model. The scaled forward
recursion over a whole text gives its exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.batches import slices, split_words, starts_of
from flowlake.session import checkpoint_dir, materialize, run_id
from flowlake.sources.tables import read_table

END = "\n"  # no word holds white space
LEAST_CLASSES = 4096
BLOCK_BYTES = 16 << 20
PIECE_BYTES = 2 << 20  # text that is split into words at once
SEGMENT, CONTEXT = 512, 64  # tokens that are learned together, and those read with them on each side
LANE_CELLS = 1 << 19  # steps times texts that are held side by side


@dataclass(frozen=True)
class Model:
    """Start (K), transition (K x K) and class emission (K x classes) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def number_tokens(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct tokens of some rows, the number of every token among them, and how many words each row has.

    Only ``PIECE_BYTES`` of text are held as words at a time: words and their offsets take several times the text's memory.
    """
    numbered, counts = [pa.array([END]).dictionary_encode()], []
    for piece in slices(part, max_bytes=PIECE_BYTES):
        words, in_row = split_words(pc.ascii_lower(piece.column("text")))
        numbered.append(words.dictionary_encode())
        counts.append(in_row)
    chunks, sizes = pa.chunked_array(numbered).unify_dictionaries().chunks, np.concatenate(counts)
    ids = np.concatenate([c.indices.to_numpy(zero_copy_only=False) for c in chunks[1:]])
    return chunks[0].dictionary, np.insert(ids, starts_of(sizes)[1:], 0), sizes


def pack_ids(ids: np.ndarray) -> bytes:
    """Word numbers, compressed byte by byte of a number: the high ones are mostly zero."""
    return pa.compress(ids.astype("<i4").view("u1").reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpack_ids(packed: pa.Buffer, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd"), dtype="u1").reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def encode_blocks(documents: DataFrame, path: str) -> DataFrame:
    """Store documents (``doc_id``, ``text``, ``held_out``) as blocks of word numbers under ``path``.

    ``words`` and ``counts`` are a block's distinct tokens, and how often its training rows hold them.
    """

    def run(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, max_bytes=BLOCK_BYTES):
                words, ids, counts = number_tokens(part)
                held = part.column("held_out").to_numpy(zero_copy_only=False)
                trained = np.bincount(ids[np.repeat(~held, counts + 1)], minlength=len(words))
                row = {
                    "block": [block], "doc_ids": [part.column("doc_id")], "held": [part.column("held_out")],
                    "sizes": [pa.array(counts + 1)], "ids": [pack_ids(ids)],
                    "words": [words], "counts": [pa.array(trained.astype(np.int64))],
                }
                yield pa.record_batch(
                    [pa.ListArray.from_arrays([0, len(v[0])], v[0]) if isinstance(v[0], pa.Array) else pa.array(v) for v in row.values()],
                    names=list(row),
                )
                block += 1
        # The worker goes on to other work, and would keep what the words took.
        pa.default_memory_pool().release_unused()

    ddl = (
        "block long, doc_ids array<long>, held array<boolean>, sizes array<long>, ids binary, "
        "words array<string>, counts array<long>"
    )
    documents.select("doc_id", "text", "held_out").mapInArrow(run, ddl).write.parquet(path)
    return documents.sparkSession.read.schema(ddl).parquet(path)


def classes_for(distinct: int) -> tuple[int, int]:
    """How many words have emissions of their own, and how many classes share the others by their last letters.

    Both grow with the distinct training words, by their square root: the states are told more by a larger corpus,
    while a model of 10 billion words still takes a few dozen megabytes.
    """
    head = max(LEAST_CLASSES, 4 * isqrt(distinct))
    return head, head // 4


def _ending_class(word: Column, head: int, endings: int) -> Column:
    return (F.lit(head) + F.pmod(F.crc32(F.right(word, F.lit(2))), F.lit(endings))).cast("int")


def count_words(blocks: DataFrame) -> tuple[DataFrame, int, int]:
    """``word``, ``n`` and ``class`` of every token in the training rows, and the classes of frequent words and of endings."""
    listed = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.counts > 0")
    counts = materialize(listed.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")))
    # Counts in steps of a sixteenth: a few hundred rows, which tell from which count on words get their own class.
    steps = counts.groupBy(F.floor(F.log2("n") * 12).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    steps = steps.orderBy(F.desc("step")).collect()
    head, endings = classes_for(sum(r.words for r in steps))
    room = [r.least for r, total in zip(steps, accumulate(r.words for r in steps)) if total <= head]
    frequent = counts.where(F.col("n") >= room[-1]) if room else counts.limit(0)
    # ``head`` short rows at most, here and in the broadcast.
    ranked = frequent.select("word", (F.row_number().over(Window.orderBy(F.desc("n"), "word")) - 1).alias("rank"))
    words = counts.join(F.broadcast(ranked), "word", "left").select(
        "word", "n", F.coalesce("rank", _ending_class(F.col("word"), head, endings)).alias("class")
    )
    return words, head, endings


def _code(classes: int) -> str:
    """How class numbers are stored."""
    return "<u2" if classes <= 1 << 16 else "<u4"


def classify(blocks: DataFrame, words: DataFrame, head: int, endings: int) -> tuple[DataFrame, np.ndarray]:
    """Per document: token counts, base score, the score of its words within their classes, and its classes.

    Also returns the training tokens of each class.
    """
    by_class = words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()  # a row for each class
    tokens, kinds, code = np.zeros(head + endings), np.zeros(head + endings), _code(head + endings)
    for r in by_class:
        tokens[r["class"]], kinds[r["class"]] = r.n, r.v
    total, distinct = tokens.sum(), kinds.sum()
    listed = blocks.select(F.col("block").alias("of_block"), F.posexplode("words").alias("at", "word"))
    known = listed.join(words, "word", "left").select(
        "of_block", "at", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", _ending_class(F.col("word"), head, endings)).alias("class")
    )

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        at = right["at"].to_numpy()
        n, kind = np.zeros(len(at)), np.zeros(len(at), dtype=np.int64)
        n[at], kind[at] = right["n"].to_numpy(), right["class"].to_numpy()
        base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        inside = np.where(kind < head, 0.0, np.log10((n + 0.5) / (tokens[kind] + 0.5 * (kinds[kind] + 1))))
        row = {k: left[k].combine_chunks()[0] for k in ("doc_ids", "held", "sizes")}
        sizes = row["sizes"].values.to_numpy()
        bounds = starts_of(sizes)
        ids = unpack_ids(left["ids"][0].as_buffer(), int(bounds[-1]))
        sums = [np.add.reduceat(x[ids], bounds[:-1]) for x in ((n > 0).astype(np.int64), base, inside)]
        classes = kind[ids].astype(code)
        cut = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((classes.itemsize * bounds).astype("<i4")), pa.py_buffer(classes.tobytes())])
        columns = [row["doc_ids"].values, row["held"].values, pa.array(sizes), *map(pa.array, sums), cut]
        return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "word_score", "classes"])

    ddl = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, word_score double, classes binary"
    found = blocks.drop("words", "counts").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(run, ddl)
    path = f"{checkpoint_dir(blocks.sparkSession)}/classes-{run_id()}"
    found.write.parquet(path)
    return blocks.sparkSession.read.schema(ddl).parquet(path), tokens


def _groups(sequences: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Places of sequences to hold side by side, longest first: of similar length, ``LANE_CELLS`` steps in all at most
    (or a single one)."""
    sizes = np.array([*map(len, sequences)], dtype=np.int64)
    order, at = np.argsort(-sizes, kind="stable"), 0
    while at < len(order):
        n = max(1, LANE_CELLS // max(1, int(sizes[order[at]])))
        yield order[at : at + n]
        at += n


def _lanes(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A step x lane matrix of sequences that are sorted longest first, and how many lanes are alive at each step."""
    sizes = np.array([*map(len, sequences)])
    seen = np.zeros((sizes.max(), len(sizes)), dtype=np.int32)
    for lane, own in enumerate(sequences):
        seen[: len(own), lane] = own
    return seen, len(sizes) - np.searchsorted(sizes[::-1], np.arange(len(seen)), side="right")


def log_likelihood(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each class sequence by the scaled forward recursion over all of it."""
    emit, out = np.ascontiguousarray(model.emit.T), np.zeros(len(sequences))
    for group in _groups(sequences):
        seen, alive = _lanes([sequences[i] for i in group])
        state = np.tile(model.start, (len(group), 1))
        for t, n in enumerate(alive):
            state = (state[:n] if t == 0 else state[:n] @ model.move) * emit[seen[t, :n]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            out[group[:n]] += np.log10(scale)
    return out


def expected_counts(model: Model, sequences: list[np.ndarray], own: list[tuple[int, int]] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the sequences (forward-backward).

    ``own`` gives the first and end token of each that count; those around them are only read. A move counts with the
    token that it leads to, a start with the first token of the sequence.
    """
    emit, states = np.ascontiguousarray(model.emit.T), len(model.start)
    starts, moves, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((states, model.emit.shape[1]))
    for group in _groups(sequences):
        seen, alive = _lanes([sequences[i] for i in group])
        first, end = np.array([(0, len(sequences[i])) if own is None else own[i] for i in group]).T
        counted = ((np.arange(len(seen))[:, None] >= first) & (np.arange(len(seen))[:, None] < end)).astype(float)[:, :, None]
        ahead, scale = np.zeros((*seen.shape, states)), np.ones(seen.shape)
        for t, n in enumerate(alive):
            now = (model.start if t == 0 else ahead[t - 1, :n] @ model.move) * emit[seen[t, :n]]
            scale[t, :n] = now.sum(axis=1)
            ahead[t, :n] = now / scale[t, :n, None]
        back = np.ones((len(group), states))
        for t in range(len(alive) - 1, -1, -1):
            if t + 1 < len(alive):
                n = alive[t + 1]
                after = emit[seen[t + 1, :n]] * back[:n] / scale[t + 1, :n, None]
                moves += ahead[t, :n].T @ (after * counted[t + 1, :n]) * model.move
                back[:n] = after @ model.move.T
            ahead[t, : alive[t]] *= back[: alive[t]]  # no longer needed as it was
        ahead *= counted
        starts += ahead[0].sum(axis=0)
        flat, weight = seen.ravel(), ahead.reshape(-1, states)
        for k in range(states):
            emitted[k] += np.bincount(flat, weights=weight[:, k], minlength=model.emit.shape[1])
    return starts, moves, emitted


def cut_segments(texts: list[np.ndarray]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Texts in segments of ``SEGMENT`` tokens with up to ``CONTEXT`` tokens around them, and the part of each that counts.

    Every token and every move counts once, and only a text's first token as a start. What the states were before a cut
    is learned from the context: its influence fades with every token.
    """
    sequences, own = [], []
    for text in texts:
        for at in range(0, len(text), SEGMENT):
            start = max(0, at - CONTEXT)
            sequences.append(text[start : at + SEGMENT + CONTEXT])
            own.append((at - start, min(at + SEGMENT, len(text)) - start))
    return sequences, own


def train(encoded: DataFrame, tokens: np.ndarray, states: int = 6, rounds: int = 5, seed: int = 1) -> Model:
    """Baum-Welch over all training rows of ``encoded``; see :func:`cut_segments` for long texts.

    A round sends one row per class and state set from each task, and the driver gets one row per class.
    """
    rng = np.random.default_rng(seed)
    prior = (tokens + 0.5) / (tokens + 0.5).sum()
    emit = prior * np.exp(rng.normal(size=(states, len(prior))))
    move = np.full((states, states), 0.05 / max(states - 1, 1))
    np.fill_diagonal(move, 0.95)
    model = Model(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))
    rows = encoded.where("not held_out").select("classes")
    names, code = [f"s{k}" for k in range(states)], _code(len(prior))
    for _ in range(rounds):

        def run(batches, model=model):
            total = np.zeros((len(prior) + states + 1, states))
            for batch in batches:
                for part in slices(batch, "classes", max_bytes=2 << 20):
                    texts = [np.frombuffer(c.as_buffer(), dtype=code) for c in part.column("classes")]
                    start, moves, emitted = expected_counts(model, *cut_segments(texts))
                    total += np.vstack([emitted.T, moves, start])
            yield pa.record_batch([pa.array(np.arange(len(total))), *map(pa.array, total.T)], names=["at", *names])

        sums = rows.mapInArrow(run, "at long, " + ", ".join(f"{n} double" for n in names))
        total = np.zeros((len(prior) + states + 1, states))
        for r in sums.groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).collect():
            total[r.at] = r[1:]
        emit = total[: len(prior)].T + 100 * prior
        move, start = total[len(prior) : -1] + 0.1, total[-1] + 0.1
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))
    return model


def score_texts(documents: DataFrame, held_out: Column, states: int = 6, rounds: int = 5) -> DataFrame:
    """log10 probability of every row's whole text, under a model trained on the rows that are not ``held_out``.

    A text is its words in lower case (A-Z) and one end token; a null text has
    only that. ``base_score`` is the same under smoothed word counts alone,
    where all unseen words are one. ``n_known`` counts tokens seen in training,
    ``train_tokens`` all training tokens.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = encode_blocks(rows, f"{checkpoint_dir(spark)}/blocks-{run_id()}")
    encoded, tokens = classify(blocks, *count_words(blocks))
    model, total, code = train(encoded, tokens, states, rounds), int(tokens.sum()), _code(len(tokens))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "classes", max_bytes=2 << 20):
                sequences = [np.frombuffer(c.as_buffer(), dtype=code) for c in part.column("classes")]
                score = part.column("word_score").to_numpy() + log_likelihood(model, sequences)
                kept = [part.column(n) for n in names]
                yield pa.record_batch([*kept, pa.array(score)], names=[*names, "score"])

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]
    ddl = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = encoded.mapInArrow(run, ddl)
    return scored.select(*names[:4], F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of ``<folder>/documents.parquet``; a fifth of the documents, by a hash of their id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, folder, "documents"), held_out)
