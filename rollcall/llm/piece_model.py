"""Load a SentencePiece vocabulary and tokenize character streams with it.

Unigram models select the path with the highest total score. BPE scores are merge ranks, so their
sum is meaningless. Instead, the BPE segmentation is the unique path on which every adjacent pair of
pieces is reproduced by running BPE on their concatenation. The same Viterbi pass handles both.
"""

import io
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER_SPEC = 1, 2
_PIECE_TYPE = _MODEL_TYPE = 3
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18
_PATIENCE = 16


class _Boundary:
    """A lattice node at a character boundary, holding the last piece of the best path to it."""

    __slots__ = ("back", "piece", "position", "score")

    def __init__(
        self, position: int, piece: str, back: "_Boundary | None", score: float
    ):
        self.position = position
        self.piece = piece
        self.back = back
        self.score = score


class SurfaceForms(NamedTuple):
    """Decoded bytes per token id: ``leading`` at the start of a text, ``usual`` elsewhere."""

    usual: list[bytes]
    leading: list[bytes]


class PieceModel:
    """A unigram or BPE model. Pieces are stored with the space marker replaced by a plain space."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        fields = list(_iter_protobuf_fields(model_proto))
        model_type = dict(_iter_protobuf_fields(dict(fields)[_TRAINER_SPEC])).get(
            _MODEL_TYPE, _UNIGRAM
        )
        pieces = (
            dict(_iter_protobuf_fields(piece))
            for field_number, piece in fields
            if field_number == _PIECES
        )
        piece_types = [piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces]
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if _USER_DEFINED in piece_types or _UNUSED in piece_types:
            raise ValueError("user-defined and unused pieces are not supported")

        vocab = list(enumerate(map(processor.id_to_piece, range(len(piece_types)))))
        self._ids = {
            _restore_spaces(text): id_
            for id_, text in vocab
            if piece_types[id_] == _NORMAL
        }
        self._byte_ids = {
            int(text[1:-1], 16): id_ for id_, text in vocab if piece_types[id_] == _BYTE
        }
        self._scores = {
            text: processor.get_score(id_) for text, id_ in self._ids.items()
        }
        self._unfinished = {
            text[:end] for text in self._ids for end in range(1, len(text))
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._step = (
            self._likeliest_step if model_type == _UNIGRAM else self._stable_step
        )
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merges_into)
        self.unknown_id = processor.unk_id()

    def normalize(self, text: str) -> str:
        """Apply the model's own normalization rules, which may add a leading space."""
        return _restore_spaces(self._library.normalize(text))

    def stream_ids(self, characters: Iterable[str]) -> Iterator[int]:
        """Tokenize normalized text, yielding ids once later input can no longer change them.

        The window holds the start nodes of partially matched pieces, so its size is bounded by the
        longest piece. When the best paths to all of these nodes share an ancestor, the ids up to
        it are emitted and the earlier nodes are discarded. Paths that diverged long ago, as in
        periodic text, are backtracked less often to keep the running time linear.
        """
        committed = latest = _Boundary(0, "", None, 0.0)
        window, prefixes, step, next_check = (
            [("", latest)],
            self._unfinished,
            self._step,
            0,
        )
        for position, character in enumerate(characters, 1):
            candidates = [(text + character, start) for text, start in window]
            latest = step(candidates, position)
            window = [entry for entry in candidates if entry[0] in prefixes]
            window.append(("", latest))
            if len(window) <= len(candidates) and position >= next_check:
                if (ancestor := _find_common_ancestor(window)) is not committed:
                    yield from self._commit(committed := ancestor)
                next_check = position + (position - committed.position) // _PATIENCE
        yield from self._commit(latest)

    def spanned_byte_pairs(self) -> set[tuple[int, int]]:
        """Return all adjacent byte pairs that occur within a piece."""
        return {
            pair for text in map(str.encode, self._ids) for pair in zip(text, text[1:])
        }

    def surfaces(self) -> SurfaceForms:
        """Return the decoded bytes for each token id. Control pieces decode to empty bytes."""
        vocab_size = self._library.get_piece_size()
        leading = [self._library.decode([id_]).encode() for id_ in range(vocab_size)]
        for byte, id_ in self._byte_ids.items():
            leading[id_] = bytes([byte])
        non_leading = leading.copy()
        for text, id_ in self._ids.items():
            non_leading[id_] = text.encode()
        return SurfaceForms(non_leading, leading)

    def _likeliest_step(
        self, candidates: list[tuple[str, _Boundary]], position: int
    ) -> _Boundary:
        best = None
        for text, start in candidates:
            score = self._scores.get(
                text, self._unknown_score if len(text) == 1 else None
            )
            if score is not None and (best is None or start.score + score > best.score):
                best = _Boundary(position, text, start, start.score + score)
        return best

    def _stable_step(
        self, candidates: list[tuple[str, _Boundary]], position: int
    ) -> _Boundary:
        """Select the unique BPE-consistent piece: the single character if no longer one qualifies."""
        for text, start in candidates:
            if len(text) == 1 or (
                text in self._ids and self._stay_apart(start.piece, text)
            ):
                break
        return _Boundary(position, text, start, 0.0)

    def _merges_into(self, left: str, right: str) -> bool:
        """Return whether running BPE on ``left + right`` reproduces the same two pieces."""
        symbols, scores = list(left + right), self._scores
        while True:
            merges = [first + second for first, second in zip(symbols, symbols[1:])]
            best_merge = max(
                filter(scores.__contains__, merges),
                key=scores.__getitem__,
                default=None,
            )
            if best_merge is None:
                return symbols == ([left, right] if left else [right])
            merge_index = merges.index(best_merge)
            symbols[merge_index : merge_index + 2] = [best_merge]

    def _commit(self, end: _Boundary) -> list[int]:
        """Return the token ids on the path to ``end``, and make ``end`` the new lattice root."""
        ids, node = [], end
        while node.back is not None:
            if node.piece in self._ids:
                ids.append(self._ids[node.piece])
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(node.piece.encode())
                )
            else:
                ids.append(self.unknown_id)
            node = node.back
        end.back = None
        return ids[::-1]


def _find_common_ancestor(window: list[tuple[str, _Boundary]]) -> _Boundary:
    """Return the lowest common ancestor of all nodes in the window."""
    ancestor = window[0][1]
    for _, node in window:
        while node is not ancestor:
            if node.position > ancestor.position:
                node = node.back
            else:
                ancestor = ancestor.back
    return ancestor


def _restore_spaces(text: str) -> str:
    return text.replace(SPACE_MARKER, " ")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a serialized protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
