"""Tests for packed shuffles and task-local helpers."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rollcall.llm.arrays import UnionFind, scan_ranges, mix64
from rollcall.llm.buckets import RecordLayout
from rollcall.llm.words import Words
from tests.llm.corpus import connected_component_labels, tokenize

PAIR_LAYOUT = RecordLayout(key=np.uint64, value=np.int32)


def unpack_records(packed):
    """Return a (bucket, key, value) tuple for every record."""
    rows = packed.toArrow().to_batches(max_chunksize=1)
    return [
        (row["bucket"][0], *record)
        for row in rows
        for record in zip(*PAIR_LAYOUT.unpack(row).values())
    ]


def make_keyed_producer(key_func):
    def produce(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            yield {"key": mix64(key_func(values)), "value": values}

    return produce


def test_hot_key_is_split_without_losing_pairs(spark):
    produce = make_keyed_producer(lambda values: values * (values % 3 > 0))
    values_by_key = {}
    for _, key, value in unpack_records(
        PAIR_LAYOUT.deal_lists(spark.range(900), produce, block_records=30)
    ):
        values_by_key.setdefault(key, []).append(value)
    assert max(map(len, values_by_key.values())) < 100
    pairs = {
        pair
        for group in values_by_key.values()
        for pair in itertools.combinations(sorted(group), 2)
    }
    assert pairs == set(itertools.combinations(range(0, 900, 3), 2))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aA \n\x0b\x00\x1fé@[", max_size=80) | st.text()))
def test_word_hashes_match_iff_words_match(texts):
    words = Words.of(pa.array(["ignored", *texts], pa.string())[1:])
    expected = [
        (index, word) for index, text in enumerate(texts) for word in tokenize(text)
    ]
    assert words.owners().tolist() == [index for index, _ in expected]
    tokens = [word for _, word in expected]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), min_size=1))
def test_ranges_are_scanned_once_and_union_find_roots_are_component_minimums(pairs):
    starts, ends = np.array(pairs).T
    scanned = Counter(pair for step in scan_ranges(starts, ends) for pair in zip(*step))
    assert scanned == Counter(
        (row, n) for row, bounds in enumerate(pairs) for n in range(*bounds)
    )
    union_find = UnionFind(100)
    union_find.link(starts, ends)
    assert union_find.roots.tolist() == list(
        connected_component_labels(range(100), pairs).values()
    )
