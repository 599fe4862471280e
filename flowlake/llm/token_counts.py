"""Token counts of texts of any length with a byte-level BPE tokenizer.

A short text is encoded whole. A huge one is encoded in overlapping chunks with
offsets, and the counts are spliced where two chunks agree. The pre-tokenizer
scans left to right and looks only ahead, so a word start that both chunks see
inside their overlap, clear of the first chunk's end, is a word start of the
whole text, and the second chunk's tokens from there on are the text's own.
When an overlap holds no such common start (one endless word), it is widened
until there is one.

The same rule makes a lone space between two words a place where every text may
be cut, so texts of usual length are counted by their words: each distinct word of
an Arrow batch is encoded once, and a text adds up the counts of its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flowlake.llm.batches import distinct_parts, slices, starts_of
from flowlake.llm.tokenizer_files import load_bpe, tokenizer_path
from flowlake.sources.tables import read_table

CHUNK_CHARS = 32768
OVERLAP_CHARS = 512
BATCH_BYTES = 32 << 20
ENCODE_ROWS = 4096
# A space beside other white space, where the scan may join the two.
JOINED_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ] | [\s\x0b\x1c-\x1f\x{85}\pZ]"


def _word_starts(tokenizer, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
    """Word starts of ``text[start:end]`` (absolute) with the number of tokens before each, and all tokens."""
    encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
    words, offsets = encoded.word_ids, encoded.offsets
    heads = (i for i in range(len(words)) if i == 0 or words[i] != words[i - 1])
    return {start + offsets[i][0]: i for i in heads}, len(words)


def count_tokens(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text`` as ``tokenizer.encode(text, add_special_tokens=False)`` gives them, in bounded memory."""
    margin = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0) + 1
    total, start, size = 0, 0, chunk
    end = min(size, len(text))
    heads, n = _word_starts(tokenizer, text, start, end)
    while end < len(text):
        width, splice = overlap, None
        while splice is None:
            begin = max(start, end - width)
            reach = min(len(text), begin + max(chunk, 2 * width))
            ahead, m = _word_starts(tokenizer, text, begin, reach)
            last = max(heads)  # the final word may go on beyond the chunk
            common = [p for p in heads if p in ahead and start < p <= min(last, end - margin)]
            if common:
                splice = common[-1]
            elif begin == start:  # one word fills the chunk: go on from its start with a larger one
                splice = start
            width *= 2
        total += heads[splice]
        # Tokens of the new chunk before the splice belong to the old one.
        skipped = ahead[splice]
        heads = {p: i - skipped for p, i in ahead.items() if p >= splice}
        start, end, n = splice, reach, m - skipped
    return total + n


def count_batch(tokenizer, texts: pa.Array) -> np.ndarray:
    """Tokens of each text, equal to encoding it whole; every distinct word is encoded once."""

    def encode(rows: list[str]) -> list[int]:
        # Encodings take far more memory than their words, so a few are held at a time.
        parts = (rows[i : i + ENCODE_ROWS] for i in range(0, len(rows), ENCODE_ROWS))
        return [len(e) for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    whole = pc.match_substring_regex(texts, JOINED_SPACE).to_numpy(zero_copy_only=False)
    out = np.zeros(len(texts), dtype=np.int64)
    out[whole] = encode(texts.filter(pa.array(whole)).to_pylist())
    plain = texts.filter(pa.array(~whole))
    if len(plain):
        words, at, sizes = distinct_parts(plain)
        counts = np.array(encode([" " + w for w in words]), dtype=np.int64)[at]
        heads = starts_of(sizes)[:-1]
        # The first word has no space before it.
        first = [words[i] for i in at[heads]]
        counts[heads] = encode(first)
        out[~whole] = np.add.reduceat(counts, heads)
    return out


def token_counts(documents: DataFrame, path: str, limit: int = 512, huge_chars: int = 2 * CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row, of the whole text.

    No begin, end or padding tokens are counted; special tokens' strings inside
    a text count as the tokenizer takes them. A null text counts as empty.
    """

    def run(batches):
        tokenizer = load_bpe(path)
        for batch in batches:
            for part in slices(batch, max_bytes=BATCH_BYTES):
                texts = pc.fill_null(part.column("text"), "")
                huge = pc.greater(pc.utf8_length(texts), huge_chars)
                counts = count_batch(tokenizer, pc.if_else(huge, "", texts))
                for i in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                    counts[i] = count_tokens(tokenizer, texts[i].as_py())
                columns = [
                    part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counts), pa.array(counts > limit)
                ]
                yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of ``<folder>/documents.parquet`` with the 50k byte-level vocabulary."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
