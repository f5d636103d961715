"""Common views of the detail archive, shared across jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.values import (
    has_valid_coordinates,
    response_equals,
    extract_topic_keys,
)
from rollcall.operators.ranking import first_per_key, last_per_key

DOCUMENT_ORDER = ("archived_at", "doc_id")


def get_latest_documents(
    archive: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return ``columns`` from the latest document for each combination of non-null ``keys``.

    ``columns`` may also include the derived ``topics``, the sorted set of a document's urlkeys.
    """
    return _select_document_per_key(archive, keys, columns, last_per_key)


def get_earliest_documents(
    archive: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return ``columns`` from the earliest document per key. See ``get_latest_documents``."""
    return _select_document_per_key(archive, keys, columns, first_per_key)


def get_yes_edges(archive: DataFrame, target_col: str) -> DataFrame:
    """Return the distinct (``member_id``, group or event) pairs with at least one yes RSVP."""
    return (
        archive.filter(response_equals("yes"))
        .select("member_id", target_col)
        .dropna()
        .distinct()
    )


def get_group_topic_sets(archive: DataFrame) -> DataFrame:
    """Return each group's current ``topics``, excluding groups that have none."""
    groups = get_latest_documents(archive, ["group_id"], "topics")
    return groups.filter(F.size("topics") > 0).select("group_id", "topics")


def get_geolocated_venues(archive: DataFrame, *columns: str) -> DataFrame:
    """Return venues whose latest document has valid coordinates, casting those to double."""
    venues = get_latest_documents(archive, ["venue_id"], "lat", "lon", *columns).filter(
        has_valid_coordinates()
    )
    coordinates = [
        F.col(name).try_cast("double").alias(name) for name in ("lat", "lon")
    ]
    return venues.select("venue_id", *coordinates, *columns)


def _select_document_per_key(
    archive: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    selector: Callable[..., DataFrame],
) -> DataFrame:
    with_valid_keys = archive.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    with_topics = with_valid_keys.withColumn("topics", F.col("group_topics.urlkey"))
    selected = selector(
        with_topics.select(*keys, *DOCUMENT_ORDER, *columns), keys, DOCUMENT_ORDER
    )
    return (
        selected.withColumn("topics", extract_topic_keys("topics"))
        if "topics" in columns
        else selected
    )
