"""Arrow helpers shared by the corpus operators that run Python inside Spark tasks.

Every helper works on one Arrow batch or less, so a task's memory is bounded by
the batch and never by the size of a group or of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of ``column`` each (one row at least)."""
    if batch.num_rows == 0:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(size, dtype=np.int64) - size) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(int(start), int(end - start))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets of the texts (and the end of the last) in their joined UTF-8 bytes, and those bytes. Null is empty."""
    filled = pc.fill_null(texts, "").cast(pa.string())
    _, ends, data = filled.buffers()
    bounds = np.frombuffer(ends, dtype="<i4")[filled.offset : filled.offset + len(filled) + 1] if len(filled) else np.zeros(1, "<i4")
    data = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    return (bounds - bounds[0]).astype(np.int64), data


def count_in_texts(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the ``marks`` (one a byte, few of them set) are set in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in one array, and the word count of each text.

    A word is a run of characters other than the six ASCII white-space
    characters (tab to carriage return, and space). A null text has no words.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten()
    owner = pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(filled, min_count=0).as_py():
        flat = flat.filter(filled)
        owner = owner[filled.to_numpy(zero_copy_only=False)]
    return flat, np.bincount(owner, minlength=len(texts)).astype(np.int64)


def distinct_parts(texts: pa.Array, separator: str = " ") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut non-null texts at every separator: the distinct parts, each part's place among them in text order,
    and the number of parts of each text."""
    parts = pc.split_pattern(texts, separator)
    table = parts.flatten().dictionary_encode()
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    return table.dictionary.to_pylist(), table.indices.to_numpy(zero_copy_only=False), sizes


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Start offsets of consecutive runs with the given lengths, and the end of the last."""
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenated integers ``start, start + 1, ...`` of ``counts`` each."""
    total = int(counts.sum())
    if total == 0:
        return np.zeros(0, dtype=np.int64)
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(total, dtype=np.int64)


def pack(numbers: np.ndarray, texts: pa.Array) -> bytes:
    """Rows of int64 ``numbers`` (one column a row) and their non-null texts as one compressed value for a shuffle."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("<i4")
    data = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0].as_buffer() if len(texts) else b""
    head = np.array([len(texts), len(numbers)], dtype="<i8").tobytes()
    return _compressor().compress(b"".join([head, numbers.astype("<i8").tobytes(), lengths.tobytes(), data]))


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    return zstandard.ZstdCompressor(level=3)


def unpack(blocks: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The numbers and texts of several packed values, in order."""
    import zstandard

    numbers, texts = [], []
    for block in blocks:
        raw = zstandard.ZstdDecompressor().decompress(block.as_buffer())
        n, k = np.frombuffer(raw, dtype="<i8", count=2)
        numbers.append(np.frombuffer(raw, dtype="<i8", count=n * k, offset=16).reshape(k, n))
        offsets = np.zeros(n + 1, dtype="<i4")
        np.cumsum(np.frombuffer(raw, dtype="<i4", count=n, offset=16 + 8 * n * k), out=offsets[1:])
        data = pa.py_buffer(raw)[16 + 8 * n * k + 4 * n :]
        texts.append(pa.Array.from_buffers(pa.string(), int(n), [None, pa.py_buffer(offsets), data]))
    return np.concatenate(numbers, axis=1), pa.concat_arrays(texts)
