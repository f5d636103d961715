"""Parse typed values from a message's string leaf fields. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate ranges on the string, because a double would round 90.00000000000000001 into range.
_LATITUDE = r"\A-?0*(?:[1-8]?[0-9](?:\.[0-9]+)?|90(?:\.0+)?)\z"
_LONGITUDE = r"\A-?0*(?:(?:1[0-7]|[1-9])?[0-9](?:\.[0-9]+)?|180(?:\.0+)?)\z"


def _parse_unsigned_int(col_name: str, max_digits: int, data_type: str) -> Column:
    text = F.col(col_name)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast(data_type))


def parse_epoch_millis(col_name: str) -> Column:
    """Parse a string of 1 to 13 digits as epoch milliseconds."""
    return _parse_unsigned_int(col_name, 13, "long")


def parse_guest_count(col_name: str = "guests") -> Column:
    """Parse a string of 1 to 3 digits as a guest count."""
    return _parse_unsigned_int(col_name, 3, "int")


def response_equals(expected: str) -> Column:
    """Check whether ``response`` equals ``expected``, including case and whitespace."""
    return F.col("response") == expected


def is_yes_or_no() -> Column:
    """Check whether ``response`` is ``yes`` or ``no``."""
    return F.col("response").isin("yes", "no")


def yes_no_counts() -> list[Column]:
    """Return the ``yes_count`` and ``no_count`` aggregate expressions."""
    return [
        F.count_if(response_equals(answer)).alias(f"{answer}_count")
        for answer in ("yes", "no")
    ]


def has_valid_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that both coordinates are plain decimals in range and not (0, 0): online or unknown."""
    is_nonzero = F.concat(lat, lon).rlike("[1-9]")
    return F.col(lat).rlike(_LATITUDE) & F.col(lon).rlike(_LONGITUDE) & is_nonzero


def floor_tenths(col_name: str) -> Column:
    """Compute ``floor(10 * value)`` for a plain decimal string. Exact at any precision."""
    text = F.col(col_name)
    integer_part = F.regexp_extract(text, "[0-9]+", 0).try_cast("int")
    tenths_digit = F.coalesce(
        F.regexp_extract(text, r"\.([0-9])", 1).try_cast("int"), F.lit(0)
    )
    has_remainder = text.rlike(r"\.[0-9]0*+[1-9]").cast("int")
    magnitude = integer_part * 10 + tenths_digit
    return F.when(text.startswith("-"), -magnitude - has_remainder).otherwise(magnitude)


def extract_topic_keys(urlkeys_col: str = "group_topics.urlkey") -> Column:
    """Return the sorted, distinct, non-null urlkeys of a topic list. Never returns null."""
    keys = F.array_except(urlkeys_col, F.array(F.lit(None).cast("string")))
    return F.coalesce(F.sort_array(keys), F.array().cast("array<string>"))
