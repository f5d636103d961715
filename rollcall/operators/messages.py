"""Convert between feed lines and flat RSVPs. All transforms support batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from rollcall.functions.evaluation import prevent_filter_pushdown
from rollcall.functions.json_text import (
    STRICT_OPTIONS,
    extract_fields_as_strings,
    is_json_value,
    to_json_bytes,
    mask_json_values,
    has_reformatted_number_sql,
    decode_utf8,
    quote_numbers_sql,
)
from rollcall.functions.values import parse_epoch_millis
from rollcall.operators.copies import deduplicate_stream
from rollcall.schema import FLAT_COLUMNS, MESSAGE, TOPIC_LIST, leaf_path, message_schema

DELIVERY_COLUMNS = ("message_id", "timestamp")

_CORRUPT_RECORD_FIELD = StructField("_suspect_payload", StringType())
_PARSE_OPTIONS = {
    **STRICT_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``accepted``: whether the line is exactly one JSON value, of any type."""
    return lines.withColumn("accepted", is_json_value(F.col("value")))


def decode_records(
    records: DataFrame, keep: Sequence[str] = ("timestamp",)
) -> DataFrame:
    """Decode ``value`` as UTF-8 and drop the envelope, except for the columns in ``keep``."""
    return records.select(decode_utf8(F.col("value")).alias("value"), *keep)


def parse_payloads(payloads: DataFrame, schema: StructType = MESSAGE) -> DataFrame:
    """Replace the JSON text in ``value`` with the struct ``message``.

    Unknown fields are ignored, and missing or malformed ones are null. Duplicate keys take the
    last value. A payload that is invalid JSON or not an object yields a null message.
    """
    other_columns = [name for name in payloads.columns if name != "value"]
    parsed = payloads.select(
        prevent_filter_pushdown(_parse_value(schema)).alias("parsed"), *other_columns
    )
    corrupt_record = F.col("parsed")[_CORRUPT_RECORD_FIELD.name]
    fields = F.col("parsed").dropFields(_CORRUPT_RECORD_FIELD.name)
    fields = F.when(corrupt_record.isNull(), fields).otherwise(
        _repair_malformed_fields(corrupt_record, schema)
    )
    # Spark returns partial results for both syntax errors and schema mismatches. Reparsing the
    # few corrupt records with no data fields in the schema distinguishes the two cases.
    reparsed = F.from_json(
        corrupt_record, StructType([_CORRUPT_RECORD_FIELD]), _PARSE_OPTIONS
    )
    return parsed.select(
        F.when(reparsed[_CORRUPT_RECORD_FIELD.name].isNull(), fields).alias("message"),
        *other_columns,
    )


def _parse_value(schema: StructType) -> Column:
    """Parse ``value``, then reparse it with numbers quoted if Spark reformatted any of them."""
    options = ", ".join(
        f"'{name}', '{setting}'" for name, setting in _PARSE_OPTIONS.items()
    )
    schema_sql = StructType([*schema, _CORRUPT_RECORD_FIELD]).simpleString()
    json_sql = f"if(second, {quote_numbers_sql('value', _leaf_names(schema))}, value)"
    should_parse = f"NOT second OR {has_reformatted_number_sql('found', schema)}"
    merge_sql = f"if({should_parse}, from_json({json_sql}, '{schema_sql}', map({options})), found)"
    initial_sql = f"cast(NULL AS {schema_sql})"
    return F.expr(
        f"aggregate(array(false, true), {initial_sql}, (found, second) -> {merge_sql})"
    )


def _leaf_names(data_type: DataType) -> list[str]:
    if isinstance(data_type, ArrayType):
        return _leaf_names(data_type.elementType)
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return [
        name for field in fields for name in _leaf_names(field.dataType) or [field.name]
    ]


def _repair_malformed_fields(payload: Column, schema: StructType) -> Column:
    """Return the fields of ``parsed``, nulling values superseded by a malformed duplicate key."""
    struct_fields = [
        field for field in schema if isinstance(field.dataType, StructType)
    ]
    fields = {name: F.col("parsed")[name] for name in schema.names}
    for field in struct_fields:
        masked, value = (
            extract_fields_as_strings(mask_json_values(payload), field.name)[
                field.name
            ],
            fields[field.name],
        )
        if "group_topics" in field.dataType.names:
            is_array = extract_fields_as_strings(masked, "group_topics")[
                "group_topics"
            ].startswith("[")
            value = value.withField(
                "group_topics", F.when(is_array, _parse_topics_individually(payload))
            )
        fields[field.name] = F.when(masked.startswith("{"), value)
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _parse_topics_individually(payload: Column) -> Column:
    """Parse each topic separately, since Spark would null the whole array for one malformed topic."""
    raw_topics = F.from_json(
        payload, "`group` struct<group_topics: array<string>>", STRICT_OPTIONS
    )
    return F.transform(
        raw_topics["group"]["group_topics"],
        lambda topic_json: F.when(
            topic_json.startswith("{"), F.from_json(topic_json, TOPIC_LIST.elementType)
        ),
    )


def expand_messages(parsed: DataFrame) -> DataFrame:
    """Expand the ``message`` struct into top-level columns."""
    return parsed.select(
        "message.*", *(name for name in parsed.columns if name != "message")
    )


def flatten_messages(
    messages: DataFrame,
    leaf_fields: Sequence[str] = FLAT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the columns in ``keep``, followed by ``leaf_fields`` as top-level columns."""
    nested = messages.withColumnRenamed("rsvp_group", "group")
    return nested.select(*keep, *map(leaf_path, leaf_fields))


def parse_records(
    records: DataFrame, leaf_fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each topic record into a nested message, with the schema pruned to ``leaf_fields``."""
    return expand_messages(
        parse_payloads(decode_records(records, keep), message_schema(leaf_fields))
    )


def flatten_records(
    records: DataFrame,
    leaf_fields: Sequence[str] = FLAT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one flat row per topic record, with the columns in ``keep`` and then ``leaf_fields``."""
    return flatten_messages(
        parse_records(records, leaf_fields, keep), leaf_fields, keep
    )


def encode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialise the message fields into ``value``, as UTF-8 JSON."""
    nested = messages.withColumnRenamed("rsvp_group", "group")
    return nested.select(*keep, to_json_bytes(F.struct(*MESSAGE.names)).alias("value"))


def deduplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate the identical rows stored for each ``message_id``.

    Select the needed columns first, since all of them are shuffled. A stream must include
    ``timestamp``: if that column has a watermark, ids are evicted from state once it passes them.
    """
    if messages.isStreaming:
        return deduplicate_stream(messages, DELIVERY_COLUMNS)
    return messages.distinct()


def flatten_timestamped_responses(
    messages: DataFrame,
    leaf_fields: Sequence[str],
    keep: Sequence[str] = DELIVERY_COLUMNS,
) -> DataFrame:
    """Flatten the messages that have a valid response time, parsed into ``answered_ms``."""
    flattened = flatten_messages(messages, [*leaf_fields, "mtime"], keep)
    timestamped = flattened.withColumn("answered_ms", parse_epoch_millis("mtime")).drop(
        "mtime"
    )
    return timestamped.filter(F.col("answered_ms").isNotNull())
