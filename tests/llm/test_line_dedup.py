"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from rollcall.llm.line_dedup import remove_similar_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    deduplicate_and_sort,
    generate_text,
    tokenize,
)
from tests.support import records


def brute_force(rows, threshold):
    seen_word_sets, results = [], {}
    for doc_id, text in deduplicate_and_sort(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            words = set(tokenize(line))
            if words and any(
                len(words & seen) >= threshold * len(words | seen)
                for seen in seen_word_sets
            ):
                removed.append(index)
            seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = (
            None if text is None else deduped_text,
            len(lines),
            tuple(removed),
        )
    return Counter((row[0], *results[row]) for row in rows if row[0] is not None)


def summary(rows):
    rows_with_id = [row for row in rows if row["doc_id"] is not None]
    return Counter(
        (r["doc_id"], r["text"], r["n_lines"], tuple(r["removed_lines"]))
        for r in rows_with_id
    )


@pytest.mark.parametrize(("threshold", "block_records"), [("0.8", 20_000), ("0.5", 25)])
def test_line_dedup_matches_brute_force(spark, threshold, block_records):
    rng = random.Random(2)
    base_lines = [
        generate_text(rng, rng.choice([1, 3, 5, 9, 10, 20, 60])) for _ in range(40)
    ]
    # The sketch cannot distinguish long lines, so these exceed the initial candidate limit.
    long_line = generate_text(rng, 1_500, 10**6)
    lines = [replace_random_words(rng, long_line, 150) for _ in range(12)]
    lines += [replace_random_words(rng, lines[-1], 5)]
    lines += [
        replace_random_words(rng, rng.choice(base_lines), rng.randrange(4))
        for _ in range(500)
    ]
    lines += [
        base_lines[0].upper(),
        "",
        "  ",
        " ".join(reversed(base_lines[1].split())),
    ]
    rows = [
        *enumerate("\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)),
        *EDGE_CASE_ROWS,
    ]

    actual = records(
        remove_similar_lines(documents(spark, rows), float(threshold), block_records)
    )
    assert len(actual) == len(rows) and summary(actual) == brute_force(
        rows, Fraction(threshold)
    )
    assert {row["line"] for row in actual} == {"mine"}


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e\n\nf"),
        (3, "a b c d e f\na b c"),
        (None, "F"),
    ]
    actual = records(remove_similar_lines(documents(spark, rows)))
    texts = {row["doc_id"]: row["text"] for row in actual}
    assert texts == {1: "a b c d", 2: "\nf", 3: "a b c", None: ""}


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    """An all-pairs comparison of these lines would generate 1.8 billion pairs."""
    prefix = " ".join(f"w{index}" for index in range(19))
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", f"concat('{prefix} ', id) AS text"
    )
    deduped_docs = remove_similar_lines(docs).filter("text != ''")
    assert [row["doc_id"] for row in records(deduped_docs)] == [0]


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).count() == 0
