"""Batched byte-level BPE tokenization using a public vocabulary in tiktoken's format."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from specimenflow.llm.words import RaggedArray, encode_utf8, decode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization regex that these vocabularies were trained with.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a BPE rank file, serialised with tasks so executors need no local copy."""

    ranks: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Load a vocabulary from ``path``, defaulting to ``DEFAULT_VOCABULARY`` in $TOKENIZER_DIR."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary file, or set TOKENIZER_DIR")
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    def encoding(self) -> tiktoken.Encoding:
        lines = (line.split() for line in self.ranks.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def batch_encoder(encoding: tiktoken.Encoding) -> Callable[[pa.Array], RaggedArray]:
    """Return a batch encoder whose token ids match ``encode_ordinary``; nulls yield no tokens.

    No token spans a visible character and a following space, so texts are split at those boundaries
    and each distinct word in a batch is encoded once. For the same reason, words can be concatenated
    and encoded in one call, then separated again using the byte lengths of their tokens.
    """
    token_lengths = np.int64(
        list(map(len, encoding.decode_tokens_bytes(range(encoding.n_vocab))))
    )

    def encode_words(words: RaggedArray) -> RaggedArray:
        can_concat = _split_boundary_mask(words.values)[words.offsets]
        chunks = decode_utf8(
            RaggedArray(words.values, words.offsets[~can_concat])
        ).to_pylist()
        encoded = [
            encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks
        ]
        token_ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        token_offsets = np.append(0, token_lengths[token_ids].cumsum())
        return RaggedArray(token_ids, token_offsets.searchsorted(words.offsets))

    def encode(texts: pa.Array) -> RaggedArray:
        text_bytes = encode_utf8(texts)
        is_boundary = _split_boundary_mask(text_bytes.values)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = decode_utf8(
            RaggedArray(text_bytes.values, boundaries)
        ).dictionary_encode()
        word_tokens = encode_words(encode_utf8(words.dictionary)).take(
            words.indices.to_numpy()
        )
        return RaggedArray(
            word_tokens.values,
            word_tokens.offsets[boundaries.searchsorted(text_bytes.offsets)],
        )

    return encode


def _split_boundary_mask(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries where a space follows a visible ASCII character."""
    before, after = text_bytes[:-1], text_bytes[1:]
    mask = np.zeros(len(text_bytes) + 1, bool)
    mask[1:-1] = (after == ord(" ")) & (before > ord(" ")) & (before <= ord("~"))
    return mask
