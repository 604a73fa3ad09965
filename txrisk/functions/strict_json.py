"""Strict parsing of numbers from untrusted JSON, entirely in the JVM.

``from_json`` alone is too lenient to validate a request schema: it ignores trailing text, accepts
``"NaN"`` as a number and converts long decimals through a double. These expressions handle those cases.
Each returns null for invalid input.
"""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    greatest,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    size,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

# The number, whitespace and string grammar of RFC 8259.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Matches a string, or a number in value position. An unterminated string consumes the rest of the input, which
# keeps matching linear-time and still leaves the enclosing object unclosed.
_SCALAR_PATTERN = rf'(?s)"({_STRING_CONTENT_PATTERN})"?|(?<![\w.+-])({_NUMBER_PATTERN})(?={_WHITESPACE_PATTERN}[,}}\]])'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_MAX_LONG_DIGITS = 19


def extract_number_fields(text: Column, fields: Sequence[str]) -> Column:
    """Extract the given numeric fields, quoted or unquoted, from a JSON object as an array of raw strings.

    Returns null unless the text is exactly one strict JSON object. A missing or non-numeric field
    yields an empty string. For duplicate keys, the last value is used.
    """
    return coalesce(
        _extract_with_regex(text, fields), _extract_with_json_parser(text, fields)
    )


def _extract_with_regex(text: Column, fields: Sequence[str]) -> Column:
    """Fast path: validate and extract with one regex in the common case where the object has only these numeric fields."""
    # Each field has two capture groups: an optional opening quote (backreferenced as the closing quote) and the number.
    member_pattern = "|".join(
        rf'"{re.escape(field)}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}("?+)({_NUMBER_PATTERN})\{2 * position + 1}'
        for position, field in enumerate(fields)
    )
    comma_or_end = rf'{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?=")|(?=\}}))'
    object_pattern = rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:(?:{member_pattern}){comma_or_end})++\}}{_WHITESPACE_PATTERN}\z"
    replacement = ",".join(f"${2 * position + 2}" for position in range(len(fields)))
    return split(nullif(regexp_replace(text, object_pattern, replacement), text), ",")


def _extract_with_json_parser(text: Column, fields: Sequence[str]) -> Column:
    """Fallback: parse with ``from_json``, quoting numbers first to preserve their exact digits.

    The text is wrapped in an array, followed by a sentinel holding the text's own hash. The parser only
    reaches the sentinel if the text is one complete value with no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    quoted_json = regexp_replace(text, _SCALAR_PATTERN, '"$1$2"')
    wrapped_json = format_string('{"items":[%s,{"_seal":"%s"}]}', quoted_json, sentinel)
    item_schema = ", ".join(f"`{name}`: string" for name in (*fields, "_seal"))

    def extract_numbers(parsed: Column) -> Column:
        payload = get(parsed["items"], 0)
        sentinel_item = get(parsed["items"], 1)
        is_well_formed = (
            parsed["broken"].isNull()
            & (size(parsed["items"]) == 2)
            & (sentinel_item["_seal"] == sentinel)
        )
        numbers = (
            when(
                payload[field].rlike(rf"\A{_NUMBER_PATTERN}\z"), payload[field]
            ).otherwise("")
            for field in fields
        )
        return when(is_well_formed & payload.isNotNull(), array(*numbers))

    return _apply_without_codegen(
        extract_numbers,
        from_json(
            wrapped_json,
            f"items array<struct<{item_schema}>>, broken string",
            _STRICT_JSON_OPTIONS,
        ),
    )


def _apply_without_codegen(func: Callable[[Column], Column], value: Column) -> Column:
    """Return ``func(value)``, evaluating ``value`` once and skipping codegen for ``func``. Meant for rarely used paths."""
    return transform(array(value), func)[0]


def finite_double(number: Column) -> Column:
    """Cast a value from :func:`extract_number_fields` to a double, or return null if it is out of range."""
    value = number.try_cast("double")
    return when(F.abs(value) < math.inf, value)


def truncated_long(number: Column) -> Column:
    """Truncate a value from :func:`extract_number_fields` toward zero, or return null if it overflows a long.

    Truncation operates on the digit string, so IDs beyond a double's 53-bit precision stay exact in any notation.
    """

    def truncate(number_str: Column) -> Column:
        sign = when(number_str.startswith("-"), "-0").otherwise("0")
        return when(
            number_str != "",
            concat(
                sign,
                rpad(
                    _extract_digits(number_str), _count_integer_digits(number_str), "0"
                ),
            ),
        )

    return coalesce(
        number.try_cast("long"),
        _apply_without_codegen(truncate, number).try_cast("long"),
    )


def whole_long(number: Column) -> Column:
    """Like :func:`truncated_long`, but return null if the number has a nonzero fractional part."""
    fraction = substr(_extract_digits(number), _count_integer_digits(number) + 1)
    return when(~fraction.rlike("[1-9]"), truncated_long(number))


def _extract_digits(number: Column) -> Column:
    """Return a number's digits without the sign, decimal point and exponent."""
    return regexp_replace(number, r"[eE].*|[-.]", "")


def _count_integer_digits(number: Column) -> Column:
    """Count the integer digits after applying the exponent, capped at a length that is certain to overflow a long."""
    exponent = coalesce(
        regexp_extract(number, r"[eE](.+)", 1).try_cast("double"), lit(0)
    )
    integer_length = F.length(regexp_extract(number, r"\d+", 0))
    return greatest(
        lit(0), least(integer_length + exponent, F.length(number) + _MAX_LONG_DIGITS)
    ).cast("int")


def parse_float_array(text: Column, length: int) -> Column:
    """Parse a JSON array of exactly ``length`` unquoted numbers, rounding each to the nearest 32-bit float."""
    item_pattern = f"{_WHITESPACE_PATTERN}{_NUMBER_PATTERN}{_WHITESPACE_PATTERN}"
    array_pattern = rf"\A{_WHITESPACE_PATTERN}\[{item_pattern}(?:,{item_pattern}){{{length - 1}}}\]{_WHITESPACE_PATTERN}\z"
    return when(
        text.rlike(array_pattern),
        split(btrim(text, lit("[] \t\r\n")), ",").try_cast("array<float>"),
    )
