"""Token ids of whole texts, for packing inside Spark tasks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from belegfluss.llm.words import slices

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Closes every document.
END_ID = 1


def vocabulary_folder(folder: str | None) -> str:
    """The given folder of tokenizer files, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def _fast(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def _plain(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(text: str, folder: str) -> np.ndarray:
    """Ids of ``text`` under the 50,257-entry byte-level vocabulary, with END_ID at the end."""
    try:
        ids = _fast(folder).encode_to_numpy(text, allowed_special="all")
    except Exception:  # Its splitter gives up on some very long runs of white space; the ids are the same.
        ids = np.array(_plain(folder).encode(text, add_special_tokens=False).ids, np.uint32)
    return np.append(ids, np.uint32(END_ID)).astype("<u4")


def documents_of(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Id and token ids of each row of (id, text) batches. A null text is empty."""
    for batch in batches:
        for start, piece in slices(batch.column(1)):
            for key, text in zip(batch.column(0).slice(start, len(piece)).to_pylist(), piece.to_pylist()):
                yield key, encode(text, folder)
