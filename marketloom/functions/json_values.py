"""Helpers for parsing JSON with an unknown schema using Spark's variant type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from marketloom.functions.expressions import computed_once, is_in, let, literal
from marketloom.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    parse_grouped_number,
    parse_number,
)
from marketloom.functions.text import matches

EMPTY_VALUES = ("null", '""', "[]", "{}")
FALSY_VALUES = (*EMPTY_VALUES, "false", "0", "0.0", "-0.0")

_END_SENTINEL = "end of document"


def with_parsed_json(
    df: DataFrame, text: str, output_col: str, each_element: bool = False
) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``; null unless the entire string is one valid JSON value.

    With ``each_element``, ``text`` is an array of JSON strings. Duplicate keys keep their last value, which requires
    a Spark session setting. ``build_session`` enables it, and it is also set here to support other sessions.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = (
        f"transform({text}, _text -> {_parse_json_strict('_text')})"
        if each_element
        else _parse_json_strict(text)
    )
    return computed_once(df.selectExpr("*", f"{parsed} AS {output_col}"), output_col)


def get_field(value: str, dotted_path: str, result_type: str = "variant") -> str:
    """Extract the value at a path such as 'product.name'; null if missing or not castable to ``result_type``."""
    path = "$" + "".join(f'["{key}"]' for key in dotted_path.split("."))
    return f"try_variant_get({value}, {literal(path)}, '{result_type}')"


def coalesce_fields(
    value: str, dotted_paths: Iterable[str], skip_values: Iterable[str] = EMPTY_VALUES
) -> str:
    """Return the first value among ``dotted_paths`` that exists and whose JSON text is not in ``skip_values``."""
    fields = [get_field(value, path) for path in dotted_paths]
    coalesce_args = "".join(
        f"if({is_in(f'to_json({field})', skip_values)}, NULL, {field}), "
        for field in fields
    )
    return f"coalesce({coalesce_args}cast(NULL AS variant))"


def elements(value: str) -> str:
    """Cast a JSON array to an array of variants; null for any other value."""
    return f"try_cast({value} AS array<variant>)"


def filter_objects(values: str) -> str:
    """Filter an array of variants to keep only JSON objects."""
    return f"filter({values}, _value -> try_cast(_value AS struct<any: variant>) IS NOT NULL)"


def keys(value: str) -> str:
    """Return the sorted keys of a JSON object."""
    return f"sort_array(map_keys(try_cast({value} AS map<string, variant>)))"


def as_text(value: str) -> str:
    """Cast a JSON string or integer to a string; null for any other value."""
    # Integers outside the bigint range are stored as decimals.
    type_pattern = r"^(?:STRING|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))\z"
    return let(
        value,
        lambda v: f"if({matches(f'schema_of_variant({v})', type_pattern)}, string({v}), NULL)",
    )


def as_integer(value: str) -> str:
    """Cast a JSON integer to an int; null on overflow or for any other value."""
    return let(
        value,
        lambda v: f"if(schema_of_variant({v}) = 'BIGINT', try_cast({v} AS int), NULL)",
    )


def as_number(value: str, allow_commas: bool = False) -> str:
    """Cast a JSON number or numeric string to an exact decimal; null for any other value."""
    parse = parse_grouped_number if allow_commas else parse_number
    return let(
        value,
        lambda v: f"""CASE schema_of_variant({v})
            WHEN 'STRING' THEN {parse(f'string({v})')}
            WHEN 'BOOLEAN' THEN NULL
            ELSE try_cast({v} AS {EXACT_DECIMAL_TYPE}) END""",
    )


def _parse_json_strict(text: str) -> str:
    # Spark ignores trailing content after the first value, so wrap the text in an array with a sentinel to detect it.
    wrapped = f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""
    has_sentinel = (
        f"_pair -> try_variant_get(_pair, '$[1]', 'string') = '{_END_SENTINEL}'"
    )
    return f"variant_get(get(filter(array({wrapped}), {has_sentinel}), 0), '$[0]')"
