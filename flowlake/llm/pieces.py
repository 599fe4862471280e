"""SentencePiece encoding through a table of distinct marked words, and decoding.

SentencePiece writes spaces as markers and segments the marked text. If no piece
of the vocabulary has a marker after another character, no piece can cross from
one marked word into the next, so each word is segmented on its own. Every
distinct word of an Arrow batch is then segmented once, and a text's ids are
joined from its words by position. Texts with several spaces in a row, and all
texts under a vocabulary with crossing pieces, are segmented whole.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.batches import distinct_parts, ranges, slices, starts_of
from flowlake.llm.tokenizer_files import load_pieces, tokenizer_path
from flowlake.sources.tables import read_table

MARK = "▁"
BATCH_BYTES = 4 << 20
DECODE_ROWS = 1000


@lru_cache(maxsize=4)
def words_are_separate(path: str) -> bool:
    """Whether the model only turns spaces into markers, with one in front, and no piece crosses into the next word."""
    processor = load_pieces(path)
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    marks_only = processor.normalize(" a  b ") == f"{MARK}{MARK}a{MARK}{MARK}b{MARK}"
    return marks_only and not any(MARK in p.lstrip(MARK) for p in pieces)


def _flatten(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    return np.fromiter(chain.from_iterable(rows), dtype=np.int32, count=int(sizes.sum())), sizes


def encode_batch(path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and the number of ids of each text; no begin or end ids."""
    processor = load_pieces(path)
    texts = pc.replace_substring(texts, MARK, " ")  # a marker in a text is read as a space
    if not words_are_separate(path):
        return _flatten(processor.encode(texts.to_pylist(), num_threads=1))
    whole = pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " ")).to_numpy(zero_copy_only=False)
    whole |= pc.equal(texts, "").to_numpy(zero_copy_only=False)
    ids, sizes = _flatten(processor.encode(texts.filter(pa.array(whole)).to_pylist(), num_threads=1))
    counts = np.zeros(len(texts), dtype=np.int64)
    counts[whole] = sizes
    if whole.all():
        return ids, counts
    words, at, parts = distinct_parts(texts.filter(pa.array(~whole)))
    # The library gives no ids for an empty text; as the last part of a text it stands for a lone marker.
    table, lengths = _flatten([i or [processor.piece_to_id(MARK)] for i in processor.encode(words, num_threads=1)])
    joined = table[ranges(starts_of(lengths)[at], lengths[at])]
    counts[~whole] = np.add.reduceat(lengths[at], starts_of(parts)[:-1])
    starts = starts_of(counts)[:-1]
    out = np.empty(len(ids) + len(joined), dtype=np.int32)
    out[ranges(starts[whole], counts[whole])] = ids
    out[ranges(starts[~whole], counts[~whole])] = joined
    return out, counts


def _encode_part(path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts with begin and end ids, and where each text's ids start and end; null counts as empty."""
    ids, counts = encode_batch(path, pc.fill_null(texts, ""))
    bounds = starts_of(counts + 2)
    flat = np.full(bounds[-1], load_pieces(path).bos_id(), dtype="<i4")
    flat[ranges(bounds[:-1] + 1, counts)] = ids
    flat[bounds[1:] - 1] = load_pieces(path).eos_id()
    return flat, bounds


def _decode_part(path: str, flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    decode = load_pieces(path).decode
    return pa.array([decode(flat[a:b].tolist()) if b > a else "" for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def _lists(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def _typed(documents: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*keys).schema)


def encode_pieces(documents: DataFrame, path: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and ``ids`` (array of int, with begin and end ids) of every row's whole text; null counts as empty."""
    names = list(keys)

    def run(batches):
        for batch in batches:
            for part in slices(batch, max_bytes=BATCH_BYTES):
                ids = _lists(*_encode_part(path, part.column("text")))
                yield pa.record_batch([*(part.column(k) for k in names), ids], names=[*names, "ids"])

    return documents.select(*names, "text").mapInArrow(run, f"{_typed(documents, names)}, ids array<int>")


def decode_pieces(encoded: DataFrame, path: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys``, ``ids`` and the library's ``text`` for them; null ids give an empty text."""
    names = [*keys, "ids"]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, DECODE_ROWS):
                part = batch.slice(at, DECODE_ROWS)
                column = part.column("ids")
                bounds = starts_of(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
                texts = _decode_part(path, column.flatten().to_numpy(), bounds)
                yield pa.record_batch([*(part.column(k) for k in names), texts], names=[*names, "text"])

    return encoded.select(*names).mapInArrow(run, f"{_typed(encoded, names)}, text string")


def round_trip(documents: DataFrame, path: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys``, ``ids``, ``ids_sha256`` and the decoded ``text`` of every row, in one pass over the texts.

    The digest is over the ids as unsigned 32-bit little-endian integers.
    """
    names = list(keys)

    def run(batches):
        for batch in batches:
            for part in slices(batch, max_bytes=BATCH_BYTES):
                flat, bounds = _encode_part(path, part.column("text"))
                hashes = pa.array([sha256(flat[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
                columns = [*(part.column(k) for k in names), _lists(flat, bounds), hashes, _decode_part(path, flat, bounds)]
                yield pa.record_batch(columns, names=[*names, "ids", "ids_sha256", "text"])

    ddl = f"{_typed(documents, names)}, ids array<int>, ids_sha256 string, text string"
    return documents.select(*names, "text").mapInArrow(run, ddl)


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, with the 32k piece vocabulary."""
    found = round_trip(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )
