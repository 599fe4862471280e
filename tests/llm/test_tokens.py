"""Token counts and SentencePiece ids against the tokenizer libraries themselves."""

from __future__ import annotations

import random

import pytest

from flowlake.llm import pieces, token_counts
from flowlake.llm.tokenizer_files import load_bpe, load_pieces, tokenizer_path
from tests.llm.rows import ODD_TEXTS, by_key, documents

BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def test_token_counts_equal_the_library(spark):
    tokenizer = load_bpe(tokenizer_path(BPE))
    got = token_counts.token_counts(documents(spark, ODD_TEXTS), tokenizer_path(BPE), huge_chars=1000).collect()
    want = []
    for i, text in ODD_TEXTS:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        want.append((i, len((text or "").encode()), n, n > 512))
    assert by_key(got) == by_key(want)


@pytest.mark.parametrize("seed", range(4))
def test_chunks_splice_to_the_whole_count(seed):
    tokenizer, rng = load_bpe(tokenizer_path(BPE)), random.Random(seed)
    parts = ["a", "bb ", "  ", "\n", "<|endoftext|>", "é", "🙂", " the", "'s", "\n\n ", "!?", "x" * 90, " " * 40]
    for _ in range(60):
        text = "".join(rng.choices(parts, k=rng.randint(0, 150)))
        got = token_counts.count_tokens(tokenizer, text, chunk=rng.choice([20, 64, 200]), overlap=rng.choice([4, 16, 40]))
        assert got == len(tokenizer.encode(text, add_special_tokens=False)), text


def test_piece_ids_and_texts_equal_the_library(spark):
    path = tokenizer_path(PIECES)
    processor = load_pieces(path)
    encoded = pieces.encode_pieces(documents(spark, ODD_TEXTS), path)
    want = [(i, processor.encode(t or "", add_bos=True, add_eos=True)) for i, t in ODD_TEXTS]
    assert by_key(encoded.collect()) == by_key(want)
    decoded = pieces.decode_pieces(encoded, path).select("doc_id", "text").collect()
    assert by_key(decoded) == by_key([(i, processor.decode(ids)) for i, ids in want])


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert token_counts.token_counts(empty, tokenizer_path(BPE)).count() == 0
    assert pieces.decode_pieces(pieces.encode_pieces(empty, tokenizer_path(PIECES)), tokenizer_path(PIECES)).count() == 0
