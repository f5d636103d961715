"""Test column expressions against plain Python. The corrupted inputs are synthetic."""

import datetime as dt
import json
import math
import random
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from rollcall.functions import json_text, utc, values
from rollcall.functions.geo import great_circle_distance_m
from tests.support import at, records

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "1",
        " 1\r\n",
        "1 2",
        "1,2",
        "1] x",
        "1,0]",
        "01",
        "1.",
        ".5",
        "+1",
        "-0",
        "1e999",
    ],
    *[
        "NaN",
        "-NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "INF",
        "-INF",
        '"-INF"',
        "nul",
        "nulll",
    ],
    *[
        "{}{}",
        "{} ok",
        "{'a':1}",
        '{"a":1,}',
        "[1,]",
        '{"a":1,"a":2}',
        '{"a":[1}}',
        "/**/1",
    ],
    *[
        '"a\tb"',
        r'"\x"',
        r'"\u12"',
        r'"\ud800"',
        "\ufeff{}",
        "\x0c1",
        '"' + r"\n" * 100_000 + '"',
    ],
]


def evaluate(spark, texts, *columns):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    results = df.orderBy("number").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in results]


def python_type(text):
    try:
        return JSON_TYPE_NAMES.get(type(json.loads(text)), "number")
    except ValueError:
        return None


def generate_corrupted_texts(count):
    rng = random.Random(3)
    valid_json = r'{"a": [1, -2.5e3, {"b": null}], "c\"": "x\\", "d": true, "e": NaN}'
    for _ in range(count):
        start = rng.randrange(len(valid_json) + 1)
        end = start + rng.choice([0, 1, 1, 5, 100])
        yield valid_json[:start] + rng.choice(["", *"{}[],:\"'\\ 0-e."]) + valid_json[
            end:
        ]


def test_json_validation_matches_stdlib_parser(spark):
    texts = [*EDGE_CASE_TEXTS, *generate_corrupted_texts(3_000)]
    text = F.col("text")
    actual = evaluate(
        spark, texts, F.when(json_text.is_json_value(text), json_text.json_type(text))
    )
    assert dict(zip(texts, actual)) == {text: python_type(text) for text in texts}


def test_field_checks_distinguish_json_types(spark):
    cases = {
        '{"f": "7"}': ("7", False),
        '{"f": 7}': (None, False),
        '{"f": "true"}': ("true", False),
        '{"f": true}': (None, False),
        '{"f": "null"}': ("null", False),
        '{"f": ""}': ("", False),
        '{"f": "{}"}': ("{}", False),
        r'{"f": "\u007b}"}': ("{}", False),
        '{"f": {"f": "x"}}': (None, True),
        '{"f": {"f": "{"}}': (None, True),
        '{"f": []}': (None, False),
        '{"f": NaN}': (None, False),
        '{"f": 1, "f": "last"}': ("last", False),
        r'{"g": "\"", "\u0066": "1\"$1\\"}': ('1"$1\\', False),
        '{"F": "x"}': (None, False),
        '[{"f": "x"}]': (None, False),
    }
    text = F.col("text")
    fields = json_text.extract_fields_as_strings(text, "f")
    string_value = F.when(json_text.is_string_field(text, fields, "f"), fields["f"])
    is_object = json_text.is_object_field(text, fields, "f")
    assert evaluate(spark, cases, string_value, is_object) == list(cases.values())


def test_masking_preserves_json_validity(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "1.5.5",
        "1e5e5",
        "1-1",
        "--1",
        "1e",
        *generate_corrupted_texts(3_000),
    ]
    masked_texts = evaluate(spark, texts, json_text.mask_json_values(F.col("text")))
    assert list(map(python_type, masked_texts)) == list(map(python_type, texts))


def test_masking_keeps_only_keys_and_types(spark):
    text = (
        r'{"a1" : "x\":", "b": [-1.5e-3, "7", true, -Infinity, {"c-2": 30}], "d": null}'
    )
    expected = '{"a1" : "", "b": [0, "", true, -Infinity, {"c-2": 0}], "d": null}'
    assert evaluate(spark, [text], json_text.mask_json_values(F.col("text"))) == [
        expected
    ]


def test_parse_epoch_millis_requires_one_to_thirteen_ascii_digits(spark):
    texts = [
        "0",
        "007",
        "9" * 13,
        "9" * 14,
        "",
        "-1",
        "1.0",
        " 1",
        "1\n",
        "\u0663",
        None,
    ]
    assert (
        evaluate(spark, texts, values.parse_epoch_millis("text"))
        == [0, 7, 10**13 - 1] + [None] * 8
    )


def test_floor_tenths_is_exact_beyond_double_precision(spark):
    texts = ["40.7", "-0.05", "-0.1", "-0.10", "-0", "007"]
    texts += ["0.29" + "9" * 50, "-0.3" + "0" * 50 + "1"]
    with localcontext(prec=100):
        expected = [math.floor(Decimal(text) * 10) for text in texts]
    assert evaluate(spark, texts, values.floor_tenths("text")) == expected


def test_coordinates_are_validated_without_rounding(spark):
    cases = {
        ("90", "-180.000"): True,
        ("-089.99", "179.9"): True,
        ("0", "0." + "0" * 400 + "1"): True,
        ("90." + "0" * 30 + "1", "5"): False,
        ("5", "180.01"): False,
        ("-0.0", "0"): False,
        ("5.", "5"): False,
        ("NaN", "5"): False,
    }
    df = spark.createDataFrame(list(cases), "lat string, lon string")
    results = df.select("*", values.has_valid_coordinates()).collect()
    assert {(lat, lon): is_valid for lat, lon, is_valid in results} == cases


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    end_of_sunday = F.lit("2024-03-31 23:59:59.999999Z").cast("timestamp")
    date_functions = (utc.utc_date, utc.utc_week, utc.utc_month, utc.clock_text)
    assert evaluate(spark, [""], *(func(end_of_sunday) for func in date_functions)) == [
        (
            dt.date(2024, 3, 31),
            dt.date(2024, 3, 25),
            dt.date(2024, 3, 1),
            "2024-03-31 23:59:59",
        )
    ]


def test_period_start_rounds_down_before_epoch(spark):
    slot = utc.period_index(F.timestamp_micros(F.lit(-1)), utc.SLOT_MS)
    start_df = spark.range(1).select(utc.period_start(slot, utc.SLOT_MS).alias("start"))
    assert records(start_df) == [{"start": at(-20)}]


def test_great_circle_distance_across_antimeridian(spark):
    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5)], list("abcd"))
    assert df.select(great_circle_distance_m(*"abcd")).first()[0] == pytest.approx(
        111_194.93, abs=0.01
    )
