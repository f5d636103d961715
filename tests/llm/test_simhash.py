"""Tests for SimHash fingerprints, Golay LSH keys and clustering, checked against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import xxhash

from rollcall.llm import golay
from rollcall.llm.jobs import simhash_classes
from rollcall.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    compute_lsh_keys,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    connected_component_labels,
    generate_text,
    read_texts,
    tokenize,
)
from tests.support import records, to_sorted_tuples


def simhash(text):
    words = tokenize(text)
    shingles = (
        [words[pos : pos + 4] for pos in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4]


def brute_force(rows):
    fingerprints = [simhash(text) for _, text in rows]
    labels = connected_component_labels(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    doc_labels = sorted(
        (row[0], labels[fp])
        for row, fp in zip(rows, fingerprints)
        if row[0] is not None
    )
    min_doc_ids = {label: doc_id for doc_id, label in reversed(doc_labels)}
    return Counter(
        (row[0], fp, min_doc_ids.get(labels[fp])) for row, fp in zip(rows, fingerprints)
    )


def test_nearby_codewords_returns_all_within_hamming_distance_four():
    data = np.arange(4_096) << 11
    codewords = data | golay.compute_syndromes(data)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(0, 2**23, 300)
    for word, nearby in zip(words, golay.nearby_codewords(words)):
        distances = np.bitwise_count(codewords ^ word)
        assert nearby[0] == distances.argmin()
        assert set(nearby) == set(np.flatnonzero(distances <= 4))


def test_fingerprints_within_hamming_distance_four_share_lsh_key():
    bit_flips = (
        bits for count in range(5) for bits in itertools.combinations(range(64), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    rng = np.random.default_rng(1)
    for mask_batch in np.array_split(rng.permutation(masks), 100):
        original = rng.integers(-(2**63), 2**63 - 1, 1)
        keys, rows = compute_lsh_keys(original ^ mask_batch)
        assert np.bincount(rows, np.isin(keys, compute_lsh_keys(original)[0])).all()


def test_dense_cluster_components_match_all_pairs_comparison(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(63) for _ in range(3)]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(2, 7)))
        for _ in range(900)
    }
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = to_sorted_tuples(link_similar_fingerprints(df, block_records=40))
    assert connected_component_labels(
        fingerprints, edges
    ) == connected_component_labels(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def corpus():
    rng = random.Random(4)
    originals = [
        generate_text(rng, num_words) for num_words in (1, 3, 4, 5, 300, 600, 40_000)
    ]
    texts = [
        replace_random_words(rng, text, edits)
        for text in originals
        for edits in (0, 0, 1, 2, 4, 30)
    ]
    return [
        *enumerate([*texts, originals[4].upper().replace(" ", " \n")]),
        *EDGE_CASE_ROWS,
    ]


def test_clusters_match_brute_force(spark):
    actual = to_sorted_tuples(cluster_near_duplicates(documents(spark, corpus())))
    assert Counter((i, fp % 2**64, label) for i, fp, label in actual) == brute_force(
        corpus()
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = documents(spark, corpus())
    deduplicated_df = drop_near_duplicates(docs)
    cluster_ids = {label for _, _, label in brute_force(corpus()) if label is not None}
    assert deduplicated_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == Counter(
        [*cluster_ids, 9_006, None, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_data):
    rows = read_texts(spark, small_data).items()
    expected = sorted((i, f"{fp:016x}", label) for i, fp, label in brute_force(rows))
    assert to_sorted_tuples(simhash_classes(spark, small_data)) == expected
