"""Restore words obfuscated by leetspeak, spacing or character repetition.

Obfuscation is modelled as a noisy channel. The candidate decodings of a span form a lattice: each
character maps to itself or to a letter it resembles, and repeats and separators may be deleted.
Viterbi decoding finds the most likely path under the channel model and a character language model
trained on the whole corpus. Text with no sign of obfuscation skips decoding.
"""

import io
import math
import sys
from collections.abc import Callable, Iterator
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollcall.llm.arrays import Strings, iter_chunks, lengths_to_offsets
from rollcall.llm.buckets import HASH_CELLS, Batches, count_cells
from rollcall.llm.frames import sanitize_text, with_computed_columns

# The letters that each leetspeak character can stand for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
SEPARATORS = " .-_*"

# Model alphabet: 1 to 26 are a to z, and other characters map to one symbol per character class.
GAP, OTHER_LETTER, _DIGIT, _SIGN = 0, 27, 28, 29
_SYMBOL_BITS, _ORDER = 5, 4
_CONTEXT_MASK = (HASH_CELLS >> _SYMBOL_BITS) - 1

# Channel costs, as negative natural log probabilities.
_SUBSTITUTION = 2.0
_SPACING = 0.3
_FIRST_REPEAT = 2.5
_FURTHER_REPEAT = 0.1
_BEAM_THRESHOLD = 14.0

_PRIOR_COUNT = 20
_SPANS_REMEMBERED = 1 << 16
_LONGEST_REMEMBERED = 100


@cache
def _build_symbol_table() -> np.ndarray:
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    )
    table = np.where(is_letter, OTHER_LETTER, GAP).astype(np.uint8)
    table[[ord(character) for character in HOMOGLYPHS]] = _SIGN
    table[ord("0") : ord("9") + 1] = _DIGIT
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


class CodePointBuffer:
    """Lowercased, newline-terminated texts concatenated into one array of code points."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", "\n"
        )
        self.text = str(Strings.of(terminated).data, "utf-8")
        self.points = np.frombuffer(self.text.encode("utf-32-le"), "<u4")
        self.symbols = _build_symbol_table()[self.points]
        self.offsets = lengths_to_offsets(pc.utf8_length(terminated).to_numpy())

    def letters(self) -> np.ndarray:
        """Return a boolean mask of the characters that are letters."""
        return (self.symbols != GAP) & (self.symbols <= OTHER_LETTER)

    def suspect_spans(self) -> list[tuple[int, int]]:
        """Find words that are spaced out or have a homoglyph, inner separator or tripled letter."""
        codes, is_letter = self.points, self.letters()
        is_homoglyph = self.symbols > OTHER_LETTER
        is_space = codes <= ord(" ")
        is_separator = np.isin(
            codes, [ord(sep) for sep in SEPARATORS.strip()], kind="sort"
        )
        tripled = (
            (codes[1:-1] == codes[:-2]) & (codes[1:-1] == codes[2:]) & is_letter[1:-1]
        )
        is_word_char = is_letter | is_homoglyph
        inner_sep = (
            is_separator[1:-1]
            & is_word_char[:-2]
            & is_word_char[2:]
            & (is_letter[:-2] | is_letter[2:])
        )
        mixed = (is_homoglyph[:-1] & is_letter[1:]) | (
            is_letter[:-1] & is_homoglyph[1:]
        )
        matches = np.concatenate(
            [np.flatnonzero(tripled | inner_sep), np.flatnonzero(mixed)]
        )

        starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
        is_suspect = np.zeros(len(starts), bool)
        is_suspect[np.searchsorted(ends, matches, "right")] = True
        # Match single characters separated by spaces; the last may have trailing punctuation.
        is_single = is_word_char[starts] & ~is_letter[starts + 1] & (ends - starts <= 2)
        spaced = (
            is_single[:-1]
            & is_single[1:]
            & (np.diff(starts) == 2)
            & (codes[ends[:-1]] == ord(" "))
        )
        triples = np.flatnonzero(spaced[:-1] & spaced[1:])
        continues_span = np.zeros(len(starts) + 1, bool)
        continues_span[triples + 1] = continues_span[triples + 2] = True
        is_suspect |= continues_span[:-1] | continues_span[1:]
        is_first = is_suspect & ~continues_span[:-1]
        is_last = is_suspect & ~continues_span[1:]
        return list(zip(starts[is_first].tolist(), ends[is_last].tolist()))


class Deobfuscator:
    """Restores obfuscated text using a character 4-gram model and a Viterbi decoder."""

    def __init__(self, counts: np.ndarray):
        probs = 1 / 2**_SYMBOL_BITS
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[2**_SYMBOL_BITS] * order).sum(axis=0)
            context_counts = ngram_counts.sum(axis=-1, keepdims=True)
            probs = (ngram_counts + _PRIOR_COUNT * probs) / (
                context_counts + _PRIOR_COUNT
            )
        self.costs = -np.log(probs).astype(np.float32).ravel()

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the model on the character 4-gram counts of all texts."""

        def extract_ngrams(batches: Batches) -> Iterator[np.ndarray]:
            for chunk in iter_chunks(batches):
                buffer = CodePointBuffer(chunk["text"])
                pad_indices = np.repeat(buffer.offsets[:-1], _ORDER - 2)
                symbols = np.insert(
                    buffer.symbols, np.append(0, pad_indices), GAP
                ).astype(np.uint32)
                bigrams = symbols[:-1] << _SYMBOL_BITS | symbols[1:]
                yield bigrams[:-2] << 2 * _SYMBOL_BITS | bigrams[2:]

        return cls(count_cells(docs.select(sanitize_text()), extract_ngrams))

    def restore(self, docs: DataFrame, output_col: str = "restored") -> DataFrame:
        """Add a column of lowercased, deobfuscated text. Null text becomes an empty string."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            {"text": sanitize_text()},
            lambda chunk: [broadcast_model.value.restore_texts(chunk["text"])],
            f"`{output_col}` string",
        )

    def restore_texts(self, texts: pa.Array) -> pa.Array:
        """Lowercase and deobfuscate a chunk of texts."""
        buffer = CodePointBuffer(texts)
        spans = buffer.suspect_spans()[::-1]
        text = buffer.text
        restored = []
        for position, text_end in zip(
            buffer.offsets.tolist(), buffer.offsets[1:].tolist()
        ):
            parts = []
            while spans and spans[-1][0] < text_end:
                start, end = spans.pop()
                decode = (
                    self._remembered
                    if end - start <= _LONGEST_REMEMBERED
                    else self.decode
                )
                parts += [text[position:start], decode(text[start:end])]
                position = end
            restored.append("".join([*parts, text[position : text_end - 1]]))
        return pa.array(restored, pa.string())

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a span. A state is the last three emitted symbols."""
        costs, paths, decoded = (
            memoryview(self.costs),
            {GAP: (0.0, None)},
            io.StringIO(),
        )
        for arcs in _build_lattice(span):
            if len(paths) == 1:
                ((context, (_, backpointer)),) = paths.items()
                decoded.write(_backtrack_text(backpointer))
                paths[context] = (0.0, None)
            next_paths = {}
            beam_cutoff = min(cost for cost, _ in paths.values()) + _BEAM_THRESHOLD
            for context, (cost, backpointer) in paths.items():
                for character, symbol, channel_cost in (
                    arcs if cost < beam_cutoff else ()
                ):
                    state, total_cost, next_backpointer = (
                        context,
                        cost + channel_cost,
                        backpointer,
                    )
                    if character:
                        ngram = context << _SYMBOL_BITS | symbol
                        next_backpointer = (character, backpointer)
                        state, total_cost = (
                            ngram & _CONTEXT_MASK,
                            total_cost + costs[ngram],
                        )
                    if total_cost < next_paths.get(state, (math.inf,))[0]:
                        next_paths[state] = total_cost, next_backpointer
            paths = next_paths
        best = min(
            paths,
            key=lambda state: paths[state][0] + costs[state << _SYMBOL_BITS | GAP],
        )
        return decoded.getvalue() + _backtrack_text(paths[best][1])

    @cached_property
    def _remembered(self) -> Callable[[str], str]:
        return lru_cache(_SPANS_REMEMBERED)(self.decode)

    def __getstate__(self) -> dict:
        return {"costs": self.costs}


def _backtrack_text(backpointer: tuple | None) -> str:
    """Reconstruct text from a chain of ``(character, previous)`` backpointers."""
    characters = []
    while backpointer:
        character, backpointer = backpointer
        characters.append(character)
    return "".join(reversed(characters))


def _build_lattice(span: str) -> Iterator[list[tuple[str, int, float]]]:
    """Yield each character's lattice arcs as ``(output text, symbol, channel cost)`` tuples."""
    symbols = memoryview(_build_symbol_table())
    repeats = 0
    for position, character in enumerate(span):
        arcs = [(character, symbols[ord(character)], 0.0)]
        for letter in HOMOGLYPHS.get(character, ""):
            arcs.append((letter, symbols[ord(letter)], _SUBSTITUTION))
        repeats = repeats + 1 if position and span[position - 1] == character else 0
        if repeats:
            arcs.append(("", GAP, _FIRST_REPEAT if repeats == 1 else _FURTHER_REPEAT))
        elif character in SEPARATORS and 0 < position < len(span) - 1:
            arcs.append(("", GAP, _SPACING))
        yield arcs
