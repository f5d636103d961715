"""Schemas for the RSVP message and the tables derived from it.

Every leaf field of a message is a string, including ids, coordinates and timestamps. The feed is
too dirty to enforce types at ingestion, so each job casts the values it needs.
"""

from collections.abc import Collection, Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def _string_struct(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


TOPIC_LIST = ArrayType(_string_struct("urlkey", "topic_name"))

# Field names and order match the source feed.
MESSAGE = StructType(
    _fields(
        venue=_string_struct("venue_name", "lon", "lat", "venue_id"),
        visibility=StringType(),
        response=StringType(),
        guests=StringType(),
        member=_string_struct("member_id", "photo", "member_name"),
        rsvp_id=StringType(),
        mtime=StringType(),
        event=_string_struct("event_name", "event_id", "time", "event_url"),
        group=StructType(
            _fields(
                group_topics=TOPIC_LIST,
                group_city=StringType(),
                group_country=StringType(),
                group_id=StringType(),
                group_name=StringType(),
                group_lon=StringType(),
                group_urlname=StringType(),
                group_state=StringType(),
                group_lat=StringType(),
            )
        ),
    )
)

# The columns of the detail archive, in their stored order.
FLAT_COLUMNS = (
    "group_name",
    "group_country",
    "group_state",
    "group_city",
    "group_lat",
    "group_lon",
    "group_id",
    "group_topics",
    "member_name",
    "response",
    "guests",
    "venue_name",
    "lon",
    "lat",
    "venue_id",
    "visibility",
    "member_id",
    "photo",
    "event_name",
    "event_id",
    "time",
    "event_url",
)

CITY_COLUMNS = ("group_country", "group_state", "group_city")

# Counts are keyed by group name and location, not by group id.
GROUP_LABEL_COLUMNS = ("group_name", *CITY_COLUMNS, "group_lat", "group_lon")
COUNT_KEYS = (*GROUP_LABEL_COLUMNS, "response")

_PARENT_BY_LEAF = {
    leaf: field.name
    for field in MESSAGE
    if isinstance(field.dataType, StructType)
    for leaf in field.dataType.names
}


def leaf_path(leaf: str, group_field: str = "group") -> str:
    """Return the dotted path of a leaf field. Leaf names are unique across the message."""
    if leaf not in _PARENT_BY_LEAF:
        return leaf
    return f"{group_field if _PARENT_BY_LEAF[leaf] == 'group' else _PARENT_BY_LEAF[leaf]}.{leaf}"


def message_schema(leaves: Collection[str]) -> StructType:
    """Return the message schema pruned to ``leaves``, so parsing can skip the other fields."""
    pruned_schema = StructType()
    for field in MESSAGE:
        if isinstance(field.dataType, StructType):
            selected_fields = [leaf for leaf in field.dataType if leaf.name in leaves]
            if selected_fields:
                pruned_schema.add(field.name, StructType(selected_fields))
        elif field.name in leaves:
            pruned_schema.add(field)
    return pruned_schema


def flat_fields(leaves: Sequence[str] = FLAT_COLUMNS) -> list[StructField]:
    """Return message leaves as top-level fields."""
    return [
        StructField(leaf, TOPIC_LIST if leaf == "group_topics" else StringType())
        for leaf in leaves
    ]


FEED_LINE = StructType(
    _fields(line_id=LongType(), received_at=TimestampType(), value=StringType())
)

TOPIC_RECORD = StructType(
    _fields(
        record_offset=LongType(),
        partition_id=LongType(),
        topic=StringType(),
        key=BinaryType(),
        value=BinaryType(),
        timestamp=TimestampType(),
        timestamp_type=IntegerType(),
    )
)

# "group" is a SQL reserved word, so the field is stored as "rsvp_group".
STORED_MESSAGE = StructType(
    _fields(message_id=LongType())
    + [
        StructField("rsvp_group" if f.name == "group" else f.name, f.dataType)
        for f in MESSAGE
    ]
    + _fields(timestamp=TimestampType())
)

DETAIL = StructType(flat_fields() + _fields(batch_id=LongType()))

ARCHIVE = StructType(
    _fields(doc_id=LongType()) + DETAIL.fields + _fields(archived_at=TimestampType())
)

COUNT_LOG = StructType(
    flat_fields(COUNT_KEYS) + _fields(response_count=LongType(), batch_id=LongType())
)
