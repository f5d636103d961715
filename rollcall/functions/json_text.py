"""Strict JSON validation built on Spark's lenient parser.

The feed defines valid JSON as exactly one value, allowing duplicate keys, ``NaN`` and ``Infinity``.
No built-in function enforces this, since they all ignore trailing text after the first value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

STRICT_OPTIONS = {"allowSingleQuotes": "false"}

# Possessive quantifiers keep the match iterative, so long strings cannot overflow the stack.
_ANY_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_VALID_NUMBER = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+(?![-+.0-9eE])"
)

_WHITESPACE = r"[ \t\r\n]"

# Matches the prefix of numbers that Spark would quote or write in scientific notation.
_REFORMATTED_NUMBER = r"-?(?:[0-9]{8,}+\.|0\.000|[0-9.]++[eE]|NaN|Infinity)"
_STRING_MARKER = "s"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(payload.cast("string"))


def to_json_bytes(record: Column) -> Column:
    """Serialize a struct as one line of UTF-8 JSON, omitting null fields."""
    return F.to_json(record, {"ignoreNullFields": "true"}).cast("binary")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return text.rlike(rf"\A{_WHITESPACE}*+\z")


def is_json_value(text: Column) -> Column:
    """Check whether the text is valid UTF-8 and exactly one JSON value. Never returns null.

    The text is wrapped in an array, followed by its own hash as a sentinel. The sentinel parses as
    the second element only if the text is one complete value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    is_complete = F.slice(
        F.from_json(wrapped, "array<string>", STRICT_OPTIONS), 2, 2
    ) == F.array(sentinel)
    without_strings = F.regexp_replace(text, _ANY_STRING, "")
    has_invalid_inf = _has_unsupported_infinity(text) & _has_unsupported_infinity(
        without_strings
    )
    return F.coalesce(
        F.is_valid_utf8(text) & is_complete & ~has_invalid_inf, F.lit(False)
    )


def json_type(text: Column) -> Column:
    """Return the type of a valid JSON value: object, array, string, boolean, null or number."""
    first_char = F.regexp_extract(text, rf"\A{_WHITESPACE}*+(.)", 1)
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )


def mask_json_values(text: Column) -> Column:
    """Replace string values with empty strings and numbers with zero, preserving keys.

    Only well-formed literals are replaced, so the result is valid JSON if and only if the input is.
    """
    keys_and_syntax = rf'\G(?<kept>(?:[^"]++|{_ANY_STRING}{_WHITESPACE}*+:)*+)'
    strings_masked = F.regexp_replace(
        text, keys_and_syntax + _VALID_STRING, '${kept}""'
    )
    non_numeric_prefix = rf'\G(?<kept>(?:[^"0-9.+-]++|-I|{_ANY_STRING})*+)'
    return F.regexp_replace(
        strings_masked, non_numeric_prefix + _VALID_NUMBER, "${kept}0"
    )


def has_reformatted_number_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that checks whether a parsed value may contain a number reformatted by Spark."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            has_reformatted_number_sql(f"{expr}.{f.name}", f.dataType)
            for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({expr}, item -> {has_reformatted_number_sql('item', data_type.elementType)})"
    # Digits, the minus sign and the quotation mark all sort before the colon.
    return f"""{expr} < ':' AND (contains({expr}, 'E') OR endswith({expr}, '"'))"""


def quote_numbers_sql(text: str, field_names: Iterable[str]) -> str:
    """Build SQL that quotes the numbers Spark would reformat in the given JSON fields.

    Parsed as strings, ``0.0005`` and ``NaN`` would otherwise become ``5.0E-4`` and a quoted
    ``"NaN"``. Exponents beyond +/-20 keep scientific notation. This is slow, so apply it only to
    rows matching ``has_reformatted_number_sql``.
    """
    key_regex = rf'"(?:{"|".join(field_names)})"{_WHITESPACE}*+:{_WHITESPACE}*+'
    field_regex = (
        rf"({key_regex})(?={_REFORMATTED_NUMBER})({_VALID_NUMBER}|NaN|-?Infinity)"
    )
    decimal_sql = _format_decimal_sql(
        f"double(regexp_extract(token, r'{field_regex}', 2))"
    )
    quoted = f"""concat(regexp_extract(token, r'{field_regex}', 1), '"', {decimal_sql}, '"')"""
    tokens = f"""regexp_extract_all({text}, r'(?s){field_regex}|{_ANY_STRING}|[^"]++|"', 0)"""
    rewritten = f"transform({tokens}, token -> if(token RLIKE r'^{field_regex}', {quoted}, token))"
    return f"concat_ws('', {rewritten})"


def extract_fields_as_strings(text: Column, *names: str) -> Column:
    """Extract top-level fields as a struct of strings. ``7`` and ``"7"`` yield the same value."""
    return F.from_json(
        text, ", ".join(f"`{name}` string" for name in names), STRICT_OPTIONS
    )


def is_string_field(text: Column, fields: Column, name: str) -> Column:
    """Check whether a field from ``extract_fields_as_strings`` is a JSON string. Never null."""
    is_ambiguous = fields[name].rlike(r'\A(?:[-0-9"{\[]|true\z|false\z)')
    return F.when(is_ambiguous, _is_quoted(text, name)).otherwise(
        fields[name].isNotNull()
    )


def is_object_field(text: Column, fields: Column, name: str) -> Column:
    """Check whether a field from ``extract_fields_as_strings`` is a JSON object. Never null."""
    starts_with_brace = F.coalesce(fields[name].startswith("{"), F.lit(False))
    is_ambiguous = starts_with_brace & (text.contains('"{') | text.contains(r'"\u007'))
    return F.when(is_ambiguous, ~_is_quoted(text, name)).otherwise(starts_with_brace)


def _format_decimal_sql(number: str) -> str:
    """Build SQL for a double's shortest decimal form, with no exponent if it fits in 38 digits."""

    def build_when(low: str, high: str, scale: int) -> str:
        pattern = f"MI{'9' * (37 - scale)}0.{'0' * scale}"
        formatted = f"to_char(cast({number} AS decimal(38, {scale})), '{pattern}')"
        return f"WHEN abs({number}) BETWEEN {low} AND {high} THEN {formatted}"

    padded = (
        f"CASE {build_when('1e-20', '1e-3', 37)} {build_when('1e7', '1e20', 17)} END"
    )
    return f"nvl(regexp_replace({padded}, ' |(?<=[0-9])0+$', ''), string({number}))"


def _is_quoted(text: Column, name: str) -> Column:
    """Check whether a field is quoted by prefixing all strings with a marker and reparsing (slow)."""
    marked = F.regexp_replace(text, _ANY_STRING, f'"{_STRING_MARKER}$1"')
    marked_name = _STRING_MARKER + name
    return (
        extract_fields_as_strings(marked, marked_name)[marked_name]
        .startswith(_STRING_MARKER)
        .eqNullSafe(True)
    )


def _has_unsupported_infinity(text: Column) -> Column:
    """Check for infinity literals that Spark accepts but the feed does not."""
    return text.contains("INF") | text.contains("+Infinity")
