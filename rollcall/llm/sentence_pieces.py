"""SentencePiece encoding and decoding for DataFrames. Neither operation requires a shuffle."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import Strings, changes, lengths_to_offsets
from rollcall.llm.fragments import FRAGMENT_CHUNK_BYTES, FragmentEncoder, read_tokenizer
from rollcall.llm.frames import sanitize_text, with_computed_columns
from rollcall.llm.piece_model import PieceModel

_CACHE_BYTES = 48 << 20
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


def encode(
    df: DataFrame, model: str, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Tokenize each text with streaming Viterbi, adding or replacing the ``output`` column of ids.

    A null or empty text produces no ids. An out-of-vocabulary character falls back to byte pieces
    if the model has them; otherwise each run of such characters becomes a single unknown id.
    """
    codec = _broadcast_codec(df, model)
    return with_computed_columns(
        df,
        {"text": sanitize_text(text)},
        lambda chunk: [codec.value.encode(chunk["text"])],
        f"`{output}` array<int>",
        FRAGMENT_CHUNK_BYTES,
    )


def decode(
    df: DataFrame, model: str, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode each list of token ids to text, adding or replacing the ``output`` column.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are treated as unknown,
    and each byte piece that is not part of a valid UTF-8 sequence decodes to U+FFFD.
    """
    codec = _broadcast_codec(df, model)
    return with_computed_columns(
        df,
        {"ids": F.coalesce(F.col(ids), F.array())},
        lambda chunk: [codec.value.decode(chunk["ids"])],
        f"`{output}` string",
    )


def round_trip(df: DataFrame, model: str) -> DataFrame:
    """Add the encoded ``ids`` and a ``round_trip`` flag for whether they decode back to ``text``.

    Encoding and decoding run in the same Python worker. A null text is treated as empty.
    """
    codec = _broadcast_codec(df, model)

    def encode_and_verify(chunk: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.value.encode(chunk["text"])
        return [ids, pc.equal(pa.array(codec.value.decode(ids)), chunk["text"])]

    inputs = {"text": sanitize_text()}
    output_schema = "ids array<int>, round_trip boolean"
    return with_computed_columns(
        df, inputs, encode_and_verify, output_schema, FRAGMENT_CHUNK_BYTES
    )


def _broadcast_codec(df: DataFrame, model: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(_Codec(read_tokenizer(model)))


class _Codec:
    """A serialized model with lookup tables that each Python worker builds lazily."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string()
        )
        ids, offsets = self._fragments(normalized)
        keep_mask = np.append(changes(ids) | (ids != self._model.unknown_id), True)
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        vocab_size = len(self._surfaces) // 2
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._model.unknown_id)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())

        is_nonempty = np.diff(Strings.of(self._surfaces).offsets) > 0
        nonempty_indices = np.append(np.flatnonzero(is_nonempty[ids]), len(ids))
        leading_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        ids[leading_indices[leading_indices < offsets[1:]]] += vocab_size

        data, byte_offsets = Strings.of(self._surfaces.take(ids))
        return list(
            map(
                _decode_utf8,
                Strings(data, byte_offsets[offsets]).to_arrow().to_pylist(),
            )
        )

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel(self.serialized)

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        default_forms, leading_forms = self._model.surfaces()
        return pa.array(default_forms + leading_forms)

    @cached_property
    def _fragments(self) -> FragmentEncoder:
        can_split = np.ones((256, 256), bool)
        can_split[:, _CONTINUATION_BYTES] = False
        for left, right in self._model.spanned_byte_pairs():
            can_split[left, right] = False

        def tokenize_fragments(fragments: list[str]) -> pa.ListArray:
            return pa.array(
                map(list, map(self._model.stream_ids, fragments)), pa.list_(pa.int32())
            )

        return FragmentEncoder(can_split, tokenize_fragments, _CACHE_BYTES)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
