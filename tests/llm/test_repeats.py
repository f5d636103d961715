"""Tests for BWT merging and repeated-passage removal, checked against brute force."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import bwt
from rollcall.llm.anchors import split_into_segments
from rollcall.llm.arrays import Strings
from rollcall.llm.jobs import repeated_passages
from rollcall.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    deduplicate_and_sort,
    generate_text,
    read_texts,
)
from tests.support import records

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 97, 255]), max_size=40).map(bytes), min_size=1
)


@settings(deadline=None, max_examples=150)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 45))
def test_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms = [bwt.transform(Strings.of(pa.array(shard))) for shard in shards]
    rows, lcp = bwt.merge(transforms, depth)
    strings, (string_ids, lengths) = sum(shards, []), bwt.locate(transforms)
    locations = zip(string_ids[rows], lengths[rows])
    suffixes = [strings[idx][len(strings[idx]) - length :] for idx, length in locations]

    expected = sorted(
        text[pos : pos + depth] for text in strings for pos in range(len(text) + 1)
    )
    assert [suffix[:depth] for suffix in suffixes] == expected
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(p)) for p in itertools.pairwise(expected)
    ]


@settings(deadline=None, max_examples=50)
@given(st.lists(STRINGS, min_size=2, max_size=4))
def test_full_depth_merge_matches_bwt_of_all_strings(shards):
    transforms = [bwt.transform(Strings.of(pa.array(shard))) for shard in shards]
    merged = np.concatenate(transforms)[bwt.merge(transforms, 50).rows]
    assert np.array_equal(merged, bwt.transform(Strings.of(pa.array(sum(shards, [])))))


def test_identical_windows_share_anchor_regardless_of_position():
    rng = random.Random(0)
    long_text = generate_text(rng, 30_000).encode()
    texts = [b"short", long_text, b"", long_text[777:], b"ab" * 3_000, long_text[:100]]
    anchors = {}
    covered = []
    segments = split_into_segments(Strings.of(pa.array(texts)), 100, 50)
    for text_idx, start, num_windows, anchor, _ in zip(*segments):
        for pos in range(start, start + num_windows):
            covered.append((text_idx, pos))
            assert (
                anchors.setdefault(texts[text_idx][pos : pos + 100], anchor) == anchor
            )
    assert covered == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 99)
    ]


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept = bytes(byte for byte, is_removed in zip(data, removed) if not is_removed)
        n_spans = sum(is_removed for is_removed, _ in itertools.groupby(removed))
        results[doc_id, text] = (
            len(data),
            sum(removed),
            n_spans,
            hashlib.sha256(kept).hexdigest(),
        )
    return sorted((row[0], *results[row]) for row in rows if row[0] is not None)


def summary(rows):
    return sorted(
        (
            r["doc_id"],
            r["n_bytes"],
            r["n_removed"],
            len(r["removed_spans"]),
            r["kept_sha256"],
        )
        for r in rows
        if r["doc_id"] is not None
    )


@pytest.mark.parametrize(("window", "anchor_bytes"), [(100, 2_000), (7, 2_000)])
def test_remove_repeats_matches_brute_force(spark, window, anchor_bytes):
    rng = random.Random(1)
    passage = generate_text(rng, 45)
    long_text = generate_text(rng, 12_000)
    texts = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 40),
        long_text[:100],
        long_text[5:104],
        "é" * 4_000,
        "abc" * 60,
    ]
    texts += [f"{passage[:60]}é{passage}", f"{passage[:60]}è{passage}" * 2] * 3
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = records(remove_repeats(documents(spark, rows), window, anchor_bytes))
    assert len(actual) == len(rows) and summary(actual) == brute_force(rows, window)
    assert {row["start"] for row in actual} == {"mine"}


def test_cleaned_text_is_valid_utf8_and_null_ids_rank_last(spark):
    rows = [(None, "éabcd!"), (1, "xéabcd"), (2, "y©abcdz"), (3, None)]
    actual = records(remove_repeats(documents(spark, rows), 5))
    texts = {row["doc_id"]: row["text"] for row in actual}
    assert texts == {1: "xéabcd", 2: "yz", 3: None, None: "!"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_data):
    actual = records(repeated_passages(spark, small_data))
    assert summary(actual) == brute_force(read_texts(spark, small_data).items(), 100)
    assert all(row["n_spans"] == len(row["removed_spans"]) for row in actual)
