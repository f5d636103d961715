"""Tests for streaming Viterbi tokenization: SentencePiece parity and round trips."""

import itertools
import random
import struct
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rollcall.llm.fragments import read_tokenizer
from rollcall.llm.jobs import PIECE_MODEL, sentence_piece_ids
from rollcall.llm.piece_model import PieceModel
from rollcall.llm.sentence_pieces import decode, encode, round_trip
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_texts
from tests.support import physical_plan, records

TEXT_FRAGMENTS = [
    *" \n\t▁.-é梦\U0001f600\U000f0000aeinst1",
    "    ",
    "the",
    "tion",
    "<s>",
    "<0x41>",
    "--",
]


def message(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@cache
def serialized(kind):
    """Return the stored BPE model, or its pieces and scores reserialized as a unigram model."""
    if kind == "bpe":
        return read_tokenizer(PIECE_MODEL)
    bpe = models("bpe")[1]
    byte_fallback = kind == "unigram"
    pieces = []
    for id_ in range(bpe.get_piece_size()):
        piece_type = (
            1 + bpe.is_unknown(id_) + 2 * bpe.is_control(id_) + 5 * bpe.is_byte(id_)
        )
        score_and_type = struct.pack(
            "<BfBB", 0x15, max(bpe.get_score(id_), -40_000), 0x18, piece_type
        )
        if byte_fallback or not bpe.is_byte(id_):
            pieces.append(
                message(1, message(1, bpe.id_to_piece(id_).encode()) + score_and_type)
            )
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    normalizer_spec = b"\x18\x01\x20\x00"
    return b"".join([*pieces, message(2, trainer_spec), message(3, normalizer_spec)])


@cache
def models(kind):
    return PieceModel(serialized(kind)), SentencePieceProcessor(
        model_proto=serialized(kind)
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(deadline=None, max_examples=400)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    | st.text(max_size=60)
)
def test_stream_ids_matches_sentencepiece(kind, text):
    model, reference = models(kind)
    assert list(model.stream_ids(model.normalize(text))) == reference.encode(text)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_stream_ids_has_bounded_lookahead_on_infinite_input(kind):
    model, reference = models(kind)
    phrase = "internationalizationwithoutanyspaces"
    chars_read = itertools.count()
    char_stream = (
        character for character, _ in zip(itertools.cycle(phrase), chars_read)
    )
    ids = list(itertools.islice(model.stream_ids(char_stream), 1_000))
    assert (phrase * 1_000).startswith(reference.decode(ids))
    assert next(chars_read) - len(reference.decode(ids)) < 32


@pytest.mark.parametrize("kind", ["bpe", "unigram without bytes"])
def test_dataframe_encode_and_decode_match_sentencepiece(spark, tmp_path, kind):
    path = tmp_path / "pieces.model"
    reference = models(kind)[1]
    path.write_bytes(serialized(kind))
    texts = ["\U000f0000\U000f0001", "\U000f0000 a▁b", "  spaces  ", "-" * 150]
    texts += [generate_text(random.Random(7), 50_000)] if kind == "bpe" else []
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    result = decode(encode(docs, str(path)), str(path), output="decoded")
    assert "Exchange" not in physical_plan(result)
    actual = records(result)
    assert len(actual) == docs.count()
    for row in actual:
        assert row["ids"] == reference.encode(row["text"] or "")
        assert row["decoded"] == reference.decode(row["ids"])


def test_decode_handles_null_special_and_out_of_range_ids(spark):
    reference = models("bpe")[1]
    word = reference.piece_to_id("▁the")
    lead_byte = reference.piece_to_id("<0xE6>")
    id_lists = [
        None,
        [],
        [1, word, word, 2],
        [lead_byte, lead_byte, word],
        [word, None, -1, 10**6],
    ]
    actual = records(
        decode(spark.createDataFrame(zip(id_lists), "ids array<int>"), PIECE_MODEL)
    )
    sanitized_ids = [
        [i if i in range(32_000) else 0 for i in ids or []] for ids in id_lists
    ]
    assert [row["text"] for row in actual] == [
        reference.decode(ids) for ids in sanitized_ids
    ]


def test_round_trip_fails_only_for_text_containing_whitespace_marker(spark):
    actual = records(
        round_trip(documents(spark, [(1, "a▁b"), *EDGE_CASE_ROWS]), PIECE_MODEL)
    )
    assert [row["text"] for row in actual if not row["round_trip"]] == ["a▁b"]


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(documents(spark, []), PIECE_MODEL), PIECE_MODEL).count() == 0


def test_job_matches_sentencepiece_and_round_trips(spark, small_data):
    texts = read_texts(spark, small_data)
    actual = records(sentence_piece_ids(spark, small_data))
    assert len(actual) == len(texts) and all(row["round_trip"] for row in actual)
    assert all(
        row["ids"] == models("bpe")[1].encode(texts[row["doc_id"]]) for row in actual
    )
