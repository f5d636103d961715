"""Tests for tokenizing, splitting and packing against the library tokenizer and naive best fit."""

import itertools
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.llm.byte_bpe import TextEncoder
from rollcall.llm.fragments import read_tokenizer
from rollcall.llm.jobs import BYTE_TOKENIZER, packed_pieces
from rollcall.llm.packing import (
    pack,
    plan_slots,
    assemble_sequences,
    tokenize_and_split,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_texts
from tests.support import records

TEXT_FRAGMENTS = [
    *" \n\t\r 　'.,<|>é梦\U0001f600a1",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@cache
def encoders(name):
    return TextEncoder(read_tokenizer(name)), Tokenizer.from_buffer(
        read_tokenizer(name)
    )


def library_ids(text, name=BYTE_TOKENIZER):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def encode_to_id_lists(texts, name=BYTE_TOKENIZER):
    ids, offsets = encoders(name)[0].encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_fragment_encoding_matches_full_text_encoding(texts):
    assert encode_to_id_lists(texts) == list(map(library_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    texts = ["It's A  test.\nOf words", "", "é"]
    name = "word_bpe_49k.json"
    assert encode_to_id_lists(texts, name) == [
        library_ids(text, name) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoders(BYTE_TOKENIZER)[0].encode, "memo_bytes", 500)
    rng = random.Random(5)
    for text in (generate_text(rng, 200) for _ in range(20)):
        assert encode_to_id_lists([text]) == [library_ids(text)]


def best_fit_decreasing(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


def sequence_lengths(placements):
    """Return the sorted sequence lengths, asserting that the placements are contiguous."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_slot_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], defaultdict(list)
    for length, first_rank, end_rank, sequence_id, slots_per_seq, offset in plan_slots(
        histogram, 30
    ):
        ranks[length] += range(first_rank, end_rank)
        slots = range(end_rank - first_rank)
        placements += [
            (
                sequence_id + n // slots_per_seq,
                offset + n % slots_per_seq * length,
                length,
            )
            for n in slots
        ]
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sequence_lengths(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 30
    )


def test_duplicate_rows_get_distinct_slots(spark):
    lengths = [7] * 500 + [1, 2, 3, 10, 16] * 30
    pieces = spark.createDataFrame(zip(lengths), "length int")
    actual = records(
        pack(pieces.selectExpr("length", "'x' AS rank", "'y' AS offset"), 16)
    )
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in actual]
    assert sequence_lengths(placements) == best_fit_decreasing(lengths, 16)
    assert {row["rank"] for row in actual} == {"x"}


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        plan_slots({length: 1, 4: 2}, 16)


def test_sequences_preserve_all_document_tokens(spark):
    rng = random.Random(6)
    texts = [
        generate_text(rng, num_words) for num_words in (3, 30, 31, 200, 20_000)
    ] + [" a" * 63, " a" * 64]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected.update(
            (doc_id, n, *ids[max(end - 64, 0) : end]) for n, end in enumerate(ends)
        )

    actual = Counter()
    pieces = tokenize_and_split(documents(spark, rows), BYTE_TOKENIZER, 64)
    for row in records(assemble_sequences(pack(pieces, 64))):
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert len(ids) <= 64
        for offset, length, doc_id, piece_index in (
            piece.values() for piece in row["pieces"]
        ):
            actual[doc_id, piece_index, *ids[offset : offset + length]] += 1
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert pack(tokenize_and_split(documents(spark, []), BYTE_TOKENIZER)).count() == 0


def test_job_matches_library_tokenizer_and_best_fit(spark, small_data):
    docs = read_texts(spark, small_data).items()
    ids = {doc_id: np.array([*library_ids(text), 0], "<u4") for doc_id, text in docs}
    actual = records(packed_pieces(spark, small_data))
    for row in actual:
        expected_ids = ids[row["doc_id"]][row["start"] :][: row["length"]]
        assert row["ids_crc32"] == zlib.crc32(expected_ids.tobytes())
    lengths = [row["length"] for row in actual]
    assert sum(lengths) == sum(map(len, ids.values()))
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in actual]
    assert sequence_lengths(placements) == best_fit_decreasing(lengths, 2_048)
