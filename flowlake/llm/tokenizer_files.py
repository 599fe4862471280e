"""Loading tokenizer files inside Spark tasks.

A task opens the tokenizer file itself, from a path that every executor can
read, once per Python worker.
"""

from __future__ import annotations

import os
from functools import lru_cache


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_bpe(path: str):
    """A ``tokenizers`` tokenizer; one thread, as Spark already runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=4)
def load_pieces(path: str):
    """A ``sentencepiece`` processor."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)
