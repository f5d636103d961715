"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan ("Merging of multi-string BWTs with applications", 2014).
Computing longest common prefixes (LCPs) and skipping blocks that cannot change follow Egidi and
Manzini ("Lightweight BWT and LCP merging via the Gap algorithm", 2017).

A symbol is a byte value plus one, and 0 is the end-of-string sentinel. Sentinels compare in the
order of their strings, so a common prefix never extends past a sentinel.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rollcall.llm.arrays import Strings, changes, lengths_to_offsets, find_runs, spans

SYMBOL = np.uint16

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


class MergedSuffixes(NamedTuple):
    """The suffixes of all shards in merged order, sorted up to the merge depth.

    ``rows`` indexes the concatenated shard BWTs. ``common`` is the LCP array: ``common[i]`` is the
    length of the prefix that suffix ``i`` shares with the previous suffix.
    """

    rows: np.ndarray
    common: np.ndarray


def transform(strings: Strings) -> np.ndarray:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    text = np.insert(strings.data.astype(SYMBOL) + 1, strings.offsets[1:], 0)
    keys, has_sentinel = _pack_suffix_prefixes(text)
    order = np.argsort(keys, stable=True)
    is_start = changes(keys[order]) | has_sentinel[order]
    positions = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    depth = _SYMBOLS_PER_KEY
    while len(positions):
        rank[order[positions]] = _latest(positions, is_start)
        positions = positions[~(is_start & np.append(is_start[1:], True))]
        tied = order[positions]
        keys = rank[tied] * len(text) + rank[tied + depth]
        key_order = np.argsort(keys)
        order[positions], is_start, depth = (
            tied[key_order],
            changes(keys[key_order]),
            2 * depth,
        )
    return text[order - 1]


def merge(shards: Sequence[np.ndarray], depth: int) -> MergedSuffixes:
    """Interleave BWTs so that their suffixes are sorted by the first ``depth`` symbols.

    Rows that share a prefix of length ``h`` form a block. Each pass stably sorts rows by their BWT
    symbol and applies the LF mapping, giving the interleave and blocks for ``h + 1`` without
    comparing suffixes. The pass in which a block boundary appears between two rows gives their LCP.
    Only a block that was just split can split another, so all other blocks are skipped.
    """
    symbols = np.concatenate(shards)
    lf_mapping = _build_lf_mapping(shards)
    sentinel_rows = _get_sentinel_rows(shards)
    order = np.argsort(symbols, stable=True)
    rows = lf_mapping[order]
    is_start = changes(symbols[order])
    rows[: len(sentinel_rows)], is_start[: len(sentinel_rows)] = sentinel_rows, True
    lcp = np.where(is_start, 0, depth)
    row_to_block = np.empty(len(rows), np.int64)
    row_to_block[rows] = _latest(np.arange(len(rows)), is_start)

    active = rows
    for prefix_length in range(1, depth):
        preceding = symbols[active]
        active = active[
            np.argsort(preceding, stable=True)[np.count_nonzero(preceding == 0) :]
        ]
        if not len(active):
            break
        mapped = lf_mapping[active]
        starts, sizes = find_runs(row_to_block[mapped])
        positions = spans(row_to_block[mapped[starts]], sizes)
        is_start = changes(row_to_block[active])
        is_start[starts] = False
        lcp[positions[is_start]], was_split = prefix_length, np.logical_or.reduceat(
            is_start, starts
        )
        is_start[starts] = True
        rows[positions], row_to_block[mapped] = mapped, _latest(positions, is_start)
        active = mapped[np.repeat(was_split, sizes)]
    return MergedSuffixes(rows, lcp)


def locate(shards: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and suffix length for each row of the shards."""
    symbols = np.concatenate(shards)
    lf_mapping = _build_lf_mapping(shards)
    string_ids, lengths = np.empty((2, len(symbols)), np.int64)
    rows = _get_sentinel_rows(shards)
    active_ids, length = np.arange(len(rows)), 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, length
        can_extend = symbols[rows] != 0
        rows = lf_mapping[rows[can_extend]]
        active_ids = active_ids[can_extend]
        length = length + 1
    return string_ids, lengths


def _pack_suffix_prefixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each suffix's first symbols into an integer key, and flag keys that reach a sentinel."""
    padded = np.concatenate([text, np.zeros(_SYMBOLS_PER_KEY, SYMBOL)])
    keys = np.zeros(len(text), np.int64)
    in_string = np.ones(len(text), bool)
    for offset in range(_SYMBOLS_PER_KEY):
        symbols = padded[offset : offset + len(text)]
        in_string &= symbols != 0
        keys <<= _SYMBOL_BITS
        keys |= symbols * in_string
    return keys, ~in_string


def _latest(positions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the last block start at or before each position. ``positions`` must be ascending."""
    return np.maximum.accumulate(positions * is_start)


def _build_lf_mapping(shards: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row of the suffix that starts one symbol earlier."""
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    lf_mapping = np.empty(offsets[-1], np.int64)
    for shard, offset in zip(shards, offsets):
        lf_mapping[offset + np.argsort(shard, stable=True)] = offset + np.arange(
            len(shard)
        )
    return lf_mapping


def _get_sentinel_rows(shards: Sequence[np.ndarray]) -> np.ndarray:
    """Return the rows of the empty suffixes, which sort first in each shard."""
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    return spans(
        offsets[:-1], np.array([np.count_nonzero(shard == 0) for shard in shards])
    )
