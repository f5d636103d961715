"""Cached tokenization that encodes each distinct text fragment only once.

A text can be split between two adjacent bytes that no token spans without changing its token ids.
The resulting fragments are roughly word-sized and repeat as often as words, so most are cache hits.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.arrays import Strings

FRAGMENT_CHUNK_BYTES = 4 << 20


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class FragmentEncoder:
    """Encodes texts fragment by fragment, caching up to ``memo_bytes`` of fragments and their ids.

    ``split_table[a, b]`` is true if a text may be split between bytes ``a`` and ``b``.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode: Callable[[list[str]], pa.ListArray],
        memo_bytes: int = 16 << 20,
    ):
        self._cuts = split_table.ravel()
        self._encode = encode
        self.memo_bytes = memo_bytes
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = Strings.of(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = Strings(data, boundaries).to_arrow().dictionary_encode()
        ids = self._look_up(fragments.dictionary).take(fragments.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        cache_to_input = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        input_to_cache = np.full(len(fragments) + 1, -1)
        input_to_cache[cache_to_input] = np.arange(len(cache_to_input))
        miss_indices = np.flatnonzero(input_to_cache[:-1] < 0)
        input_to_cache[miss_indices] = len(cache_to_input) + np.arange(
            len(miss_indices)
        )
        misses = fragments.take(miss_indices)
        self._known = pa.concat_arrays([self._known, misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(misses.cast("string").to_pylist())]
        )
        token_ids = self._ids.take(input_to_cache[:-1])
        if self._known.nbytes + self._ids.nbytes > self.memo_bytes:
            # Frequent fragments are cached early, so evict the newer half.
            self._known, self._ids = (
                memo[: len(memo) // 2] for memo in (self._known, self._ids)
            )
        return token_ids
