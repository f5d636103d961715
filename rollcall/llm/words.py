"""Byte-level word tokenization that splits on ASCII whitespace and lowercases A-Z."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from rollcall.llm.arrays import Strings, sliding_uint64, mix64

_VECTORISED_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


class Words(NamedTuple):
    """Word spans for a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Strings) -> "Words":
        """Tokenize a batch of texts. Words never cross text boundaries."""
        raw, text_offsets = texts if isinstance(texts, Strings) else Strings.of(texts)
        data = raw + (raw - ord("A") < 26).view(np.uint8) * np.uint8(0x20)
        in_word = np.zeros(len(data) + 2, bool)
        np.logical_not(is_space(data), out=in_word[1:-1])
        word_before = in_word[:-1]
        word_after = in_word[1:]
        boundary = word_before != word_after
        boundary[text_offsets] = True
        starts = np.flatnonzero(boundary & word_after)
        ends = np.flatnonzero(boundary & word_before)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a well-mixed 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each non-empty span ``data[start:end]``."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    salts = lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
    hashes = mix64((blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + salts)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        next_blocks = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_blocks)
        pending = pending[remaining > 8]
    hashes[pending] = [
        xxhash.xxh64_intdigest(data[starts[i] : ends[i]]) for i in pending
    ]
    return hashes
