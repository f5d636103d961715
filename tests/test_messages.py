"""Test message parsing and encoding. The malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from rollcall.operators.messages import (
    expand_messages,
    flatten_records,
    parse_payloads,
    validate_lines,
)
from rollcall.plans.archive.loads import message_republish
from rollcall.plans.feed.stage_views import encoded_messages, parsed_records
from rollcall.schema import FLAT_COLUMNS, MESSAGE
from rollcall.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan, records

PAYLOADS = {
    b'{"response":"yes","guests":2,"extra":1}': {"response": "yes", "guests": "2"},
    b'{"guests":false,"group":{"group_lat":1.50}}': {
        "guests": "false",
        "group_lat": "1.5",
    },
    b'{"group":"oops","response":"no"}': {"response": "no"},
    b'{"venue":[{"lat":1}],"response":"no","score":NaN}': {"response": "no"},
    b'{"response":{"a": [1]}}': {"response": '{"a":[1]}'},
    b'{"response":"yes"} junk': {"response": "yes"},
    b'{"response":"yes","response":"no"}': {"response": "no"},
    b'{"response":"yes","_suspect_payload":"{"}': {"response": "yes"},
    b'{"group":{"group_topics":[]}}': {"group_topics": []},
    b'{"group":{"group_topics":[null,{"urlkey":7}]}}': {
        "group_topics": [None, {"urlkey": "7", "topic_name": None}]
    },
    b'{"group":{"group_topics":["a",{"urlkey":"b"},[1]],"group_id":7},"response":"no"}': {
        "group_topics": [None, {"urlkey": "b", "topic_name": None}, None],
        "group_id": "7",
        "response": "no",
    },
    b'{"group":{"group_topics":{"urlkey":"b"},"group_id":7}}': {"group_id": "7"},
    b'{"group":{"group_name":"a"},"group":"x","response":"no"}': {"response": "no"},
    b'{"group":{"group_name":"a"},"group":"{}"}': {},
    b'{"group":"x","group":{"group_name":"a"}}': {"group_name": "a"},
    b'{"group":{"group_topics":[{"urlkey":"b"}],"group_topics":3,"group_id":7}}': {
        "group_id": "7"
    },
    b'{"response":12345678.50,"venue":{"lon" : -0.0005,"lat":5e-05}}': {
        "response": "12345678.5",
        "lon": "-0.0005",
        "lat": "0.00005",
    },
    b'{"response":NaN,"guests":-Infinity,"visibility":1e8}': {
        "response": "NaN",
        "guests": "-Infinity",
        "visibility": "100000000.0",
    },
    b'{"response":"5.0E-4","guests":0.000,"visibility":1e300}': {
        "response": "5.0E-4",
        "guests": "0.0",
        "visibility": "1.0E300",
    },
    b'{"response":"\\"response\\":0.0005","guests":123456789012}': {
        "response": '"response":0.0005',
        "guests": "123456789012",
    },
    b'{"response":0.0005.1}': {},
    b'{"Response":"yes"}': {},
    b'[{"response":"yes"}]': {},
    b'{"response":"yes","group":{': {},
    b'{"response":"yes","venue":{"lat":north}}': {},
    b"{'response':'yes'}": {},
    b'{"response":"\xff"}': {},
    b"42": {},
    b"": {},
    None: {},
}


@pytest.mark.parametrize(
    "leaves", [FLAT_COLUMNS, ["response"]], ids=["all leaves", "one leaf"]
)
def test_payload_parsing_is_independent_of_selected_fields(spark, leaves):
    payloads_df = spark.createDataFrame(
        [(p, p) for p in PAYLOADS], "value binary, payload binary"
    )
    for row in records(flatten_records(payloads_df, leaves, keep=["payload"])):
        expected = PAYLOADS[row.pop("payload")]
        assert row == {leaf: expected.get(leaf) for leaf in leaves}


def test_invalid_utf8_line_is_rejected(spark):
    lines_df = spark.createDataFrame(
        [(b'{"response":"\xff"}',), (b'"\xc3\xbf"',)], "value binary"
    )
    validated_df = validate_lines(
        lines_df.withColumn("value", F.col("value").cast("string"))
    )
    assert [row.accepted for row in validated_df.select("accepted").collect()] == [
        False,
        True,
    ]


def test_filters_do_not_duplicate_json_parsing(spark, small_data):
    flat_df = flatten_records(
        read_table(spark, small_data, "topic_records"), ["response", "group_id"]
    )
    plan = physical_plan(flat_df.filter("response = 'yes' AND group_id IS NOT NULL"))
    assert plan.count("from_json(StructField(response") == 1
    assert "venue" not in plan


def test_parsed_records_have_the_message_schema(spark, awkward_data):
    parsed_df = parsed_records(spark, awkward_data)
    assert parsed_df.schema["message"].dataType == MESSAGE
    assert parsed_df.count() == read_table(spark, awkward_data, "topic_records").count()


@pytest.mark.parametrize("job", [message_republish, encoded_messages])
def test_published_messages_round_trip(spark, awkward_data, job):
    payloads_df = job(spark, awkward_data).select(
        "message_id", F.col("payload").alias("value")
    )
    stored_df = read_table(spark, awkward_data, "rsvp_messages")
    stored_df = stored_df.withColumnRenamed("rsvp_group", "group")
    assert_same_rows(
        expand_messages(parse_payloads(payloads_df)),
        stored_df.select(*MESSAGE.names, "message_id").distinct(),
    )

    def assert_no_nulls(fields):
        assert None not in fields.values()
        return fields

    texts = [row["value"] for row in records(payloads_df)]
    assert "{}" in texts
    for text in texts:
        assert "\n" not in text
        assert set(json.loads(text, object_hook=assert_no_nulls)) <= set(MESSAGE.names)


def test_republish_to_non_empty_topic_raises(spark, awkward_data, tmp_path):
    message_republish(spark, awkward_data, str(tmp_path))
    with pytest.raises(FileExistsError, match="already holds records"):
        message_republish(spark, awkward_data, str(tmp_path))
