"""Segment texts so that identical windows fall in segments with the same anchor.

A window is ``window`` consecutive bytes of a text, and its anchor is the minimum hash of its
n-grams of ``ngram_size`` bytes (a minimizer; Roberts et al., 2004). The anchor depends only on the
window's contents, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from rollcall.llm.arrays import Strings, changes, sliding_uint64

_STRIP_BITS = 16
_STRIP_MASK = np.uint64((1 << _STRIP_BITS) - 1)
_STRIP_WINDOWS = 1 << (_STRIP_BITS - 1)
_MAX_RUN_LENGTH = 1_024

MAX_WINDOW = _STRIP_WINDOWS


class Segments(NamedTuple):
    """Runs of ``windows`` sharing an anchor. ``periodic`` flags runs where the anchor repeats."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def split_into_segments(texts: Strings, window: int, ngram_size: int) -> Segments:
    """Assign each window to exactly one segment. Identical texts are segmented identically."""
    data, offsets = texts
    strip_starts = range(0, max(len(data) - window + 1, 1), _STRIP_WINDOWS)
    anchor_changes = [
        _find_anchor_changes(texts, start, window, ngram_size) for start in strip_starts
    ]
    positions, anchors = (np.concatenate(parts) for parts in zip(*anchor_changes))
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + window <= offsets[text_ids + 1]
    text_ids = text_ids[in_bounds]
    anchors = anchors[in_bounds]
    starts = positions[in_bounds] - offsets[text_ids]

    run_starts = np.flatnonzero(changes(text_ids, anchors, starts // _MAX_RUN_LENGTH))
    is_periodic = np.diff(run_starts, append=len(text_ids)) > 1
    text_ids = text_ids[run_starts]
    starts = starts[run_starts]
    is_last = np.roll(changes(text_ids), -1)
    ends = np.where(
        is_last, np.diff(offsets)[text_ids] - window + 1, np.roll(starts, -1)
    )
    return Segments(text_ids, starts, ends - starts, anchors[run_starts], is_periodic)


def _find_anchor_changes(
    texts: Strings, start: int, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a strip's window positions and anchors where a text starts or the minimizer moves."""
    base = max(start - 1, 0)
    data = texts.data[base : start + _STRIP_WINDOWS + window - 1]
    if len(data) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _hash_ngrams(data, ngram_size)
    minimizers = (hashes & ~_STRIP_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    is_boundary = changes(minimizers)
    first, last = np.searchsorted(texts.offsets, [base, base + len(minimizers)])
    is_boundary[texts.offsets[first:last] - base] = True
    is_boundary[: start - base] = False
    positions = np.flatnonzero(is_boundary)
    return base + positions, hashes[minimizers[positions] & _STRIP_MASK]


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    width = min(ngram_size, 8)
    hashes = sliding_uint64(data)[: len(data) - width + 1] & np.uint64(
        (1 << 8 * width) - 1
    )
    for step in _doubling_steps(width, ngram_size):
        mixed = hashes[:-step] * 0xBF58476D1CE4E5B9
        mixed ^= mixed >> 29
        mixed *= 0x94D049BB133111EB + 2 * step
        hashes = np.add(mixed, hashes[step:], out=mixed)
    hashes *= 0x9E3779B97F4A7C15
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a range to ``target_width`` by merging it with shifted copies."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
