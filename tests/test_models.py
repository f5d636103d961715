"""Test models for holdout accuracy, data leakage and valid output on edge-case rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from rollcall.models.anomalies import member_anomaly_scores
from rollcall.models.churn import member_churn_prediction
from rollcall.models.recommendations import group_recommendations
from rollcall.models.response import response_prediction
from rollcall.models.topics import group_segments, topic_suggestions
from rollcall.models.turnout import event_turnout_forecast
from rollcall.models.volume import hourly_volume_forecast
from rollcall.sources.tables import read_table, stream_table
from rollcall.sql_text import load_statement
from rollcall.streaming.scoring import ResponseScorer, response_scoring_stream
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    records,
    run_sql,
    to_sorted_tuples,
)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def read_quality_metrics(output_dir: Path) -> dict:
    return pq.read_table(output_dir / "quality").to_pylist()[0]


def most_common(counts: Counter) -> list:
    return sorted(counts, key=lambda name: (-counts[name], name))


@pytest.fixture(scope="module")
def other_future(awkward_data, tmp_path_factory) -> str:
    """Copy the edge-case archive, flipping and duplicating the last week's responses."""
    documents = pq.read_table(Path(awkward_data) / "rsvp_archive.parquet").to_pylist()
    cutoff = max(document["archived_at"] for document in documents) - dt.timedelta(
        days=6
    )
    for document in [
        document for document in documents if document["archived_at"] >= cutoff
    ]:
        flipped_response = {"yes": "no", "no": "yes"}.get(document["response"])
        document.update(response=flipped_response, guests="5")
        documents.append({**document, "doc_id": len(documents)})
    data_dir = tmp_path_factory.mktemp("other_future")
    add_file(data_dir, "rsvp_archive", documents)
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "outcomes", "actual", "predicted", "highest"),
    [
        (response_prediction, "held_out_answers", "said_yes", "yes_probability", 1),
        (member_churn_prediction, "held_out_churn", "churned", "churn_probability", 1),
        (
            event_turnout_forecast,
            "held_out_turnout",
            "actual_yes",
            "predicted_yes",
            1e6,
        ),
        (
            hourly_volume_forecast,
            "held_out_volume",
            "actual_documents",
            "predicted_documents",
            1e6,
        ),
    ],
)
def test_predictions_cover_holdout_without_leakage(
    spark, awkward_data, other_future, job, outcomes, actual, predicted, highest
):
    result = job(spark, awkward_data).toArrow()
    observed = result.drop_columns(predicted)
    expected = run_sql(load_statement(outcomes), awkward_data)
    assert_same_rows(observed, expected.select(observed.column_names))
    assert result.num_rows and all(
        0 <= value <= highest for value in result[predicted].to_pylist()
    )
    assert_same_rows(job(spark, other_future).drop(actual), result.drop_columns(actual))


@pytest.mark.parametrize(
    "job", [response_prediction, event_turnout_forecast, group_segments]
)
def test_empty_archive_produces_no_predictions(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


def test_response_prediction_meets_auc_threshold_and_is_calibrated(
    spark, large_data, tmp_path
):
    result = response_prediction(spark, large_data, str(tmp_path)).toPandas()
    auc = area_under_roc(result.said_yes, result.yes_probability)
    assert auc >= 0.6
    assert result.yes_probability.mean() == pytest.approx(
        result.said_yes.mean(), abs=0.05
    )
    assert read_quality_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_streaming_scores_meet_auc_threshold(spark, large_data):
    scores = response_scoring_stream(spark, large_data).toPandas()
    labelled = scores[scores.response.isin(["yes", "no"])]
    assert area_under_roc(labelled.response == "yes", labelled.yes_probability) >= 0.57


@pytest.mark.usefixtures("as_if_large")
def test_restarted_scorer_uses_saved_model(spark, awkward_data, tmp_path):
    archive_df = read_table(spark, awkward_data, "rsvp_archive")
    base_message = {
        "member": {"member_id": "1"},
        "rsvp_group": {"group_id": "1"},
        "timestamp": at(0),
    }
    first_message = {**base_message, "message_id": 1, "response": "yes"}

    def score_messages(training_df, *messages):
        add_file(tmp_path, "rsvp_messages", messages)
        scorer = ResponseScorer(training_df, str(tmp_path / "job"))
        return to_sorted_tuples(
            scorer.catch_up(stream_table(spark, str(tmp_path), "rsvp_messages"))
        )

    before = score_messages(
        archive_df, first_message, {"message_id": 2, "timestamp": at(0)}
    )
    assert all(0 < probability < 1 for _, _, probability in before)
    invalid_training_df = archive_df.select("doc_id")
    after = score_messages(
        invalid_training_df,
        first_message,
        {**base_message, "message_id": 3, "response": "no"},
    )
    assert after == [*before, (3, "no", before[0][2])]


def test_churn_prediction_meets_auc_threshold(spark, large_data, tmp_path):
    result = member_churn_prediction(spark, large_data, str(tmp_path)).toPandas()
    auc = area_under_roc(result.churned, result.churn_probability)
    assert auc >= 0.62
    assert read_quality_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


@pytest.mark.parametrize(
    ("job", "outcomes", "actual", "predicted", "share_of_baseline"),
    [
        (
            event_turnout_forecast,
            "held_out_turnout",
            "actual_yes",
            "predicted_yes",
            0.85,
        ),
        (
            hourly_volume_forecast,
            "held_out_volume",
            "actual_documents",
            "predicted_documents",
            0.9,
        ),
    ],
)
def test_forecasts_beat_their_baselines(
    spark, large_data, tmp_path, job, outcomes, actual, predicted, share_of_baseline
):
    result = job(spark, large_data, str(tmp_path)).toPandas()
    ground_truth = run_sql(load_statement(outcomes), large_data).to_pandas()
    mae = (result[actual] - result[predicted]).abs().mean()
    baseline_mae = (ground_truth[actual] - ground_truth.baseline).abs().mean()
    assert mae <= share_of_baseline * baseline_mae
    assert read_quality_metrics(tmp_path) == pytest.approx(
        {"rows": len(ground_truth), "error": mae, "baseline_error": baseline_mae}
    )


def split_memberships_by_time(data_dir: str) -> tuple[dict, dict]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    for member, group, is_held_out in to_sorted_tuples(
        run_sql(load_statement("group_joins"), data_dir)
    ):
        (holdout if is_held_out else train)[member].add(group)
    return train, holdout


def validate_recommendations(rows: list[tuple], memberships: dict) -> dict:
    recommendations = defaultdict(list)
    for member, *entry in rows:
        recommendations[member].append(entry)
    known_groups = set().union(*memberships.values())
    assert set(recommendations) <= set(memberships)
    for member, joined_groups in memberships.items():
        ranks, groups, scores = (
            [entry[i] for entry in recommendations[member]] for i in range(3)
        )
        assert ranks == list(
            range(1, min(10, len(known_groups) - len(joined_groups)) + 1)
        )
        assert len(set(groups)) == len(groups)
        assert known_groups.issuperset(groups) and joined_groups.isdisjoint(groups)
        assert scores == sorted(scores, reverse=True)
    return {
        member: {group for _, group, _ in entries}
        for member, entries in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, large_data):
    train, holdout = split_memberships_by_time(large_data)
    recommendations = validate_recommendations(
        to_sorted_tuples(group_recommendations(spark, large_data)), train
    )
    popular_groups = most_common(
        Counter(group for groups in train.values() for group in groups)
    )
    active_members = set(train) & set(holdout)
    hits = sum(
        len(recommendations[member] & holdout[member]) for member in active_members
    )
    baseline_hits = sum(
        len(
            holdout[member].intersection(
                [g for g in popular_groups if g not in train[member]][:10]
            )
        )
        for member in active_members
    )
    assert hits > 2 * baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_are_complete_without_leakage(
    spark, awkward_data, other_future
):
    rows = to_sorted_tuples(group_recommendations(spark, awkward_data))
    validate_recommendations(rows, split_memberships_by_time(awkward_data)[0])
    assert to_sorted_tuples(group_recommendations(spark, other_future)) == rows


@pytest.mark.parametrize("data", ["awkward_data", "large_data"])
def test_segments_reduce_variance_and_report_exact_centroid_distances(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    groups = records(run_sql(load_statement("latest_groups"), data_dir))
    group_topics = {
        group["group_id"]: sorted(group["topics"])
        for group in groups
        if group["topics"]
    }
    weights = {
        group: dict.fromkeys(topics, 1 / math.sqrt(len(topics)))
        for group, topics in group_topics.items()
    }
    vectors = pd.DataFrame.from_dict(weights, orient="index").fillna(0).sort_index()

    result = (
        group_segments(spark, data_dir).toPandas().set_index("group_id").sort_index()
    )
    assert result.topic_count.to_dict() == {
        group: len(topics) for group, topics in group_topics.items()
    }
    assert result.segment.between(0, 15).all()
    assert (
        result.groupby(lambda group: repr(group_topics[group])).segment.nunique().max()
        == 1
    )
    residuals = vectors - vectors.groupby(result.segment).transform("mean")
    assert np.allclose(result.squared_distance, (residuals**2).sum(axis=1))
    assert (
        result.squared_distance.sum()
        <= 0.9 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


def test_topic_suggestions_beat_popularity_baseline(spark, large_data):
    groups = records(run_sql(load_statement("founding_topics"), large_data))
    holdout = {
        group["group_id"]: set(group["topics"]) for group in groups if group["is_new"]
    }
    train_counts = Counter(
        topic for group in groups if not group["is_new"] for topic in group["topics"]
    )

    rows = to_sorted_tuples(topic_suggestions(spark, large_data))
    assert [row[:2] for row in rows] == [
        (g, rank) for g in sorted(holdout) for rank in (1, 2, 3)
    ]
    assert all(
        topic in train_counts and is_hit == (topic in holdout[g])
        for g, _, topic, is_hit in rows
    )
    baseline_hits = sum(
        len(topics.intersection(most_common(train_counts)[:3]))
        for topics in holdout.values()
    )
    assert sum(is_hit for *_, is_hit in rows) >= 1.5 * baseline_hits


def test_suggestions_ignore_case_and_fall_back_on_common_topics(spark, tmp_path):
    groups = [(0, "Go Club", "go"), (0, "Go", "go"), *[(27, None, "tea")] * 3]
    groups += [(28, "GO!", "go"), (29, None, "x")]
    add_file(
        tmp_path,
        "rsvp_archive",
        (
            {
                "doc_id": index,
                "group_id": str(index),
                "group_name": name,
                "group_topics": [{"urlkey": topic}, None],
                "archived_at": at(day * 86_400),
            }
            for index, (day, name, topic) in enumerate(groups)
        ),
    )
    assert to_sorted_tuples(topic_suggestions(spark, str(tmp_path))) == [
        ("5", 1, "go", True),
        ("5", 2, "tea", False),
        ("6", 1, "tea", False),
        ("6", 2, "go", False),
    ]


def test_anomaly_scores_flag_slow_and_fast_bots(spark, tmp_path):
    """The slow bot responds every two hours, so a per-minute rate threshold would miss it."""
    rng = random.Random(8)
    responses = [
        (
            f"person{n}",
            n + rng.randrange(3),
            rng.randrange(28) * 86_400 + rng.randrange(40_000),
        )
        for n in range(600)
        for _ in range(rng.randint(1, 14))
    ]
    responses += [("slow", 1, step * 7_200) for step in range(16)]
    responses += [("fast", step, step**2) for step in range(25)] + [(None, 1, 0)]
    add_file(
        tmp_path,
        "rsvp_messages",
        (
            {
                "message_id": index,
                "member": {"member_id": member},
                "rsvp_group": {"group_id": str(group)},
                "mtime": str(epoch_seconds * 1_000) if index % 9 else "unknown",
                "timestamp": at(epoch_seconds),
            }
            for index, (member, group, epoch_seconds) in enumerate(responses)
        ),
    )
    scores = (
        member_anomaly_scores(spark, str(tmp_path)).toPandas().set_index("member_id")
    )
    assert len(scores) == 602
    assert set(scores.anomaly_score.nlargest(2).index) == {"slow", "fast"}
    assert set(scores.index[scores.is_suspect]) == {"slow", "fast"}
    assert scores.main_signal["slow"] == "steady_answers"
