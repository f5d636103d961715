"""Tests for text deobfuscation and toxicity scoring on held-out documents."""

import random
from collections import Counter

import pytest

from rollcall.llm.jobs import read_corpus_table, toxicity_scores
from rollcall.llm.toxicity import ToxicityModel
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import records, to_sorted_tuples

# Synthetic test data: mild insults, and benign words for building sentences.
INSULTS = ["idiot", "stupid", "loser", "fool", "dummkopf", "débile"]
BENIGN_WORDS = "you are a the good book is in room 101 and costs 5 well known e-mail i see it".split()


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(9)
    rows = []
    labels = [(None, 1), (1, None), (0, 0), (77_777, 1)]
    for doc_id in range(1_200):
        words = rng.choices(BENIGN_WORDS, k=20)
        if doc_id % 5 == 0:
            words.insert(rng.randrange(20), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    return ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


# Synthetic test data: deliberately obfuscated insults mapped to their deobfuscated text.
OBFUSCATION_CASES = {
    "You are a 1d10t": "you are a idiot",
    "$tup!d book": "stupid book",
    "the l o s e r is in": "the loser is in",
    "a f.o.o.l": "a fool",
    "fooooool and stuuuupiiiid": "fool and stupid",
    "see 5-t-u-p-1-d, 1053rrr.": "see stupid, loser.",
    "déééébile": "débile",
    "a f o o l.": "a fool.",
    "dummmmk0pf": "dummkopf",
}


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain = [
        "the good book is in room 101",
        "a well-known e-mail",
        "costs 5!",
        "",
        " \n",
    ]
    expected = {**OBFUSCATION_CASES, **{text: text for text in plain}, None: ""}
    actual = records(
        model.deobfuscator.restore(documents(spark, list(enumerate(expected))))
    )
    assert {row["text"]: row["restored"] for row in actual} == expected


def test_detects_obfuscated_insults_anywhere_in_long_text(spark, model):
    benign_text = " ".join(random.Random(10).choices(BENIGN_WORDS, k=200_000))
    toxic_texts = [*OBFUSCATION_CASES, f"{benign_text} 1d10t"]
    rows = [*enumerate([*toxic_texts, benign_text, "z" * 5_000]), *EDGE_CASE_ROWS]
    actual = records(model.score(documents(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            0.8 < row["score"] <= 1
            if row["text"] in toxic_texts
            else 0 <= row["score"] < 0.05
        )


@pytest.mark.parametrize("rows", [[], [(1, "you are good")]])
def test_scores_are_zero_without_toxic_training_examples(spark, rows):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    benign_only_model = ToxicityModel.fit(documents(spark, rows), labels)
    assert [
        row["score"] for row in records(benign_only_model.score(documents(spark, rows)))
    ] == [0.0 for _ in rows]


def test_job_is_accurate_on_held_out_documents(spark, large_data):
    labels = read_corpus_table(spark, large_data, "labels")
    held_out_df = (
        toxicity_scores(spark, large_data).filter("held_out").join(labels, "doc_id")
    )
    confusion_matrix = Counter(
        to_sorted_tuples(held_out_df.select("toxic", "predicted"))
    )
    assert confusion_matrix[1, 1] >= 19 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )
