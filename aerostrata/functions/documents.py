"""Parsing and validation of untrusted JSON feed documents.

``from_json`` is fast but permissive: it ignores content after the first value, coerces numbers to
strings, and nulls an entire array if one element is invalid. Where an element's JSON type matters,
it is read from a VARIANT. Strings are never extracted from a variant, because Spark decodes them
with the JVM's default charset, corrupting units like "°C" on executors without a UTF-8 locale.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    concat,
    exists,
    forall,
    from_json,
    get,
    isnotnull,
    json_array_length,
    lit,
    map_zip_with,
    octet_length,
    schema_of_variant,
    sha2,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from aerostrata.feeds import INTEGER_INDICATORS, Feed
from aerostrata.functions.clock import parse_feed_time

# Regexes for ``schema_of_variant`` type names. VOID is JSON null, which is valid for every type.
_TEXT = "STRING|VOID"
_INTEGER = "BIGINT|VOID"
_NUMBER = r"BIGINT|DECIMAL\(\d+,\d+\)|DOUBLE|VOID"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def parse_json_strict(body: Column, fields_ddl: str) -> Column:
    """Parse the given fields, returning null unless the body is one JSON object matching them."""

    def unwrap_document(parsed: Column) -> Column:
        leading, document, trailing = (
            get(parsed["values"], index) for index in range(3)
        )
        sentinels_match = (leading["seal"] == _sentinel(body)) & (
            trailing["seal"] == leading["seal"]
        )
        return when(sentinels_match & parsed["unread"].isNull(), document)

    schema = f"values array<struct<{fields_ddl}, seal string>>, unread string"
    return _let(
        from_json(_wrap_with_sentinels(body), schema, _STRICT_JSON_OPTIONS),
        unwrap_document,
    )


def decode(body: Column, feed: Feed) -> Column:
    """Parse a body into a struct with typed ``hourly`` arrays, or an error ``reason`` if invalid.

    Nearly all documents pass a fast check after one parse. Only the rest need full validation.
    """

    def is_known_string_or_null(time: Column) -> Column:
        # Only a JSON string can yield a value that starts with a digit and contains a "T".
        return time.isNull() | (time.between("0", "9") & time.contains("T"))

    def validate_hourly(hourly: Column) -> Column:
        def build_result(reason: Column) -> Column:
            return struct(
                when(reason.isNull(), hourly).alias("hourly"), reason.alias("reason")
            )

        passes_fast_check = forall(hourly["time"], is_known_string_or_null)
        for name in feed.indicators:
            passes_fast_check &= array_size(hourly[name]) == array_size(hourly["time"])
        return _let(
            when(
                ~passes_fast_check.eqNullSafe(True),
                _validation_error(body, feed.indicators),
            ),
            build_result,
        )

    return _let(
        parse_json_strict(body, feed.document_schema)["hourly"], validate_hourly
    )


def verdict(body: Column, feed: Feed) -> Column:
    """Return the first validation error in a body's structure or timestamps, or ``ok``."""

    def get_validation_status(decoded: Column) -> Column:
        times = decoded["hourly"]["time"]
        return (
            when(decoded["reason"].isNotNull(), decoded["reason"])
            .when(size(times) == 0, "empty")
            .when(
                exists(times, lambda time: parse_feed_time(time).isNull()), "bad_time"
            )
            .when(size(array_distinct(times)) < size(times), "repeated_time")
            .otherwise("ok")
        )

    return _let(decode(body, feed), get_validation_status)


def extract_json_map(body: Column, key: str, value_type: str = "variant") -> Column:
    """Extract the object at ``key`` in a valid body as a map, or null if there is none."""
    return parse_json_strict(body, f"{key} map<string,{value_type}>")[key]


def units(body: Column) -> Column:
    """Extract the ``hourly_units`` map, replacing non-string JSON values with null."""
    strings, variants = (
        extract_json_map(body, "hourly_units", dtype) for dtype in ("string", "variant")
    )
    return map_zip_with(
        strings, variants, lambda _, text, variant: _string_or_null(text, variant)
    )


def extract_hourly_times(body: Column) -> Column:
    """Extract ``hourly.time`` as an array of strings, or null if there is no such array."""
    return parse_json_strict(body, "hourly struct<time array<string>>")["hourly"][
        "time"
    ]


def nullify_non_strings(strings: Column, variant_array: Column) -> Column:
    """Null out elements of ``strings`` that are not JSON strings in ``variant_array``."""
    elementwise = zip_with(
        strings, variant_array.try_cast("array<variant>"), _string_or_null
    )
    return when(_has_type(variant_array, f"ARRAY<({_TEXT})>"), strings).otherwise(
        elementwise
    )


def to_double_array(variant_array: Column) -> Column:
    """Convert a variant array to doubles, replacing anything but unquoted numbers with null."""
    elementwise = transform(
        variant_array.try_cast("array<variant>"),
        lambda element: when(_has_type(element, _NUMBER), element.try_cast("double")),
    )
    # A JSON round trip is twice as fast as casting a variant's decimals.
    bulk_parsed = from_json(to_json(variant_array), "array<double>")
    return when(_has_type(variant_array, f"ARRAY<({_NUMBER})>"), bulk_parsed).otherwise(
        elementwise
    )


def have_equal_lengths(variants: Column) -> Column:
    """Return whether all variants are arrays of equal length, or null if any is not an array."""
    lengths = transform(variants, lambda value: json_array_length(to_json(value)))
    return _let(
        array_distinct(lengths),
        lambda distinct: when(forall(distinct, isnotnull), size(distinct) == 1),
    )


def fingerprint(body: Column) -> list[Column]:
    """Return a body's byte length and SHA-256 checksum, used to compare stored copies."""
    return [
        octet_length(body).cast("bigint").alias("body_bytes"),
        sha2(body, 256).alias("body_sha256"),
    ]


def _validation_error(body: Column, indicators: Sequence[str]) -> Column:
    """Return the first error that prevents flattening a body into typed rows, or null if valid."""
    type_patterns = {
        name: _INTEGER if name in INTEGER_INDICATORS else _NUMBER for name in indicators
    }
    type_patterns["time"] = _TEXT

    def get_hourly_error(hourly: Column) -> Column:
        lengths_match = have_equal_lengths(
            array([hourly[name] for name in type_patterns])
        )
        type_checks = [
            _has_type(hourly[name], f"ARRAY<({pattern})>")
            for name, pattern in type_patterns.items()
        ]
        return (
            when(hourly.isNull(), "no_hourly")
            .when(lengths_match.isNull(), "missing_array")
            .when(~lengths_match, "unequal_lengths")
            .when(array_contains(array(type_checks), False), "wrong_type")
        )

    trailing_sentinel = try_variant_get(
        try_parse_json(_wrap_with_sentinels(body)), "$.values[2].seal", "string"
    )
    is_object = body.rlike(r"\A\s*\{") & (trailing_sentinel == _sentinel(body))
    return when(
        is_object, _let(extract_json_map(body, "hourly"), get_hourly_error)
    ).otherwise("malformed")


def _sentinel(body: Column) -> Column:
    return xxhash64(body).cast("string")


def _wrap_with_sentinels(body: Column) -> Column:
    """Wrap a body in two sentinels, which parse in position only if it is a single JSON value."""
    sentinel_json = concat(lit('{"seal":"'), _sentinel(body), lit('"}'))
    return concat(
        lit('{"values":['),
        sentinel_json,
        lit(","),
        body,
        lit(","),
        sentinel_json,
        lit("]}"),
    )


def _has_type(variant: Column, pattern: str) -> Column:
    return schema_of_variant(variant).rlike(f"^({pattern})$")


def _string_or_null(text: Column, variant: Column) -> Column:
    return when(_has_type(variant, _TEXT), text)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
