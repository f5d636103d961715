"""Tests for the deleted-interpolation language model against an in-memory n-gram reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm.jobs import language_model_scores
from rollcall.llm.language_model import context_bucket, fit_weights, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_texts,
    tokenize,
)
from tests.support import records


def ngrams(text, order):
    tokens = ["start"] * (order - 1) + [*tokenize(text), "end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceModel:
    def __init__(self, texts, order):
        all_ngrams = [ngram for text in texts for ngram in ngrams(text, order)]
        self.counts = Counter(
            ngram[start:] for ngram in all_ngrams for start in range(order)
        )
        self.contexts = Counter(
            ngram[start:-1] for ngram in all_ngrams for start in range(order)
        )
        self.words = {ngram[-1] for ngram in all_ngrams}

    def likelihood(self, ngram, weights):
        likelihood = 1 / (len(self.words) + 1)
        for order, bucket_weights in enumerate(weights, 1):
            if context_count := self.contexts[ngram[-order:-1]]:
                weight = bucket_weights[context_bucket(np.array(context_count))]
                likelihood += weight * (
                    self.counts[ngram[-order:]] / context_count - likelihood
                )
        return likelihood

    def score(self, text, weights):
        return sum(
            math.log10(self.likelihood(g, weights)) for g in ngrams(text, len(weights))
        )

    def base(self, text):
        counts = [self.counts[ngram] for ngram in ngrams(text, 1)]
        total = self.contexts[()]
        smoothed_total = total + 0.5 * (len(self.words) + 1)
        score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        return len(counts), sum(map(bool, counts)), total, score


def generate_phrase_text(rng, num_phrases):
    """Generate text from recurring phrases, so each word strongly predicts the next."""
    return " ".join(
        generate_text(random.Random(int(60 ** rng.random())), 4)
        for _ in range(num_phrases)
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_and_weights_maximize_likelihood(spark, order):
    rng = random.Random(8)
    texts = [
        f"{generate_phrase_text(rng, 8)} {generate_text(rng, 6, 5_000)}"
        for _ in range(300)
    ]
    rows = [
        *enumerate(
            [*texts, generate_phrase_text(rng, 4_000), "x" * 100 + " " + "x" * 101]
        ),
        *EDGE_CASE_ROWS,
    ]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    scored = score_documents(
        documents(spark, rows), F.expr("doc_id % 5 != 0"), order, 4, 9_000
    )

    model = ReferenceModel(train_texts, order)
    expected = sorted(
        (*model.base(text), model.score(text, scored.weights)) for _, text in rows
    )
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    actual = [[row[name] for name in columns] for row in records(scored.scores)]
    np.testing.assert_allclose(
        np.sort(actual, axis=0), np.sort(expected, axis=0), rtol=1e-9
    )

    held_out = [
        text for text in train_texts if zlib.crc32((text or "").encode()) % 4 == 0
    ]
    retained_model = ReferenceModel(
        [text for text in train_texts if text not in held_out], order
    )

    def score_held_out(top_order_weights):
        return sum(
            retained_model.score(text, [*scored.weights[:-1], top_order_weights])
            for text in held_out
        )

    fitted_weights = scored.weights[-1]
    assert all(
        score_held_out(fitted_weights) > score_held_out(fitted_weights**power)
        for power in (0.7, 1.4)
    )


def test_expectation_maximization_recovers_known_weights():
    """Fit on tokens explained only by the higher-order model or only by the lower-order model."""
    buckets = np.array([0, 3, 3, 9, 9])
    ratios = np.array([0, 1e12, 0, 1e12, 0])
    weights = fit_weights(buckets, ratios, np.array([5, 2_000, 8_000, 9_000, 1_000]))
    assert weights[[0, 3, 9]] == pytest.approx([0, 0.2, 0.9], abs=1e-3)


def test_handles_empty_training_set_and_empty_input(spark):
    scores = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    ).scores
    actual = sorted(tuple(row.values()) for row in records(scores))
    assert actual == [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), F.lit(True)).scores.count() == 0


def test_job_matches_reference_baseline_and_outperforms_it_on_held_out_texts(
    spark, small_data
):
    texts = read_texts(spark, small_data)
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 1
    )
    actual = records(language_model_scores(spark, small_data))
    assert len(actual) == len(texts)
    for row in actual:
        baseline = (
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
            row["base_score"],
        )
        assert baseline == pytest.approx(model.base(texts[row["doc_id"]]), rel=1e-12)
        assert row["held_out"] == (row["doc_id"] in held_out)
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )
