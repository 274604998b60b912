"""Strict JSON decoding on top of ``from_json``.

``from_json`` is lenient: it ignores trailing content after the first value and coerces numbers to strings. Neither
affects a *canonical* message, which is compact, has the declared fields in order and needs no escapes. Nearly all
messages are canonical, so a fast path detects them with a regex and passes them directly to ``from_json``.

All other messages take the slow path. Their fields are parsed as variants to preserve the JSON types. To detect
trailing content, the text is parsed as the first element of an array, followed by a sentinel that must parse intact.

The steps are built as SQL expressions so that DataFrames and stored views share the same decoding logic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, inline, lit, to_json
from pyspark.sql.types import DataType

from orderwake.schemas import INT, STRING, STRING_ARRAY, TIMESTAMP, schema

# Timestamp format for writing messages. Readers also accept fewer fractional digits, or none.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,3})?\z"

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": TIME_FORMAT,
}

# The JSON types accepted for each column type, as reported by ``schema_of_variant``.
_JSON_TYPES = {
    STRING: ["STRING"],
    INT: ["BIGINT"],
    STRING_ARRAY: ["ARRAY<STRING>", "ARRAY<VOID>"],
}

# Value patterns for the fast path. Some producers put a type tag before the first field.
_STRING = r'"[^"\\\x00-\x1f]*+"'
_TYPE_TAG = rf'"\$type":{_STRING},'
_PLAIN_VALUES = {
    STRING: _STRING,
    INT: r"0|[1-9]\d{0,8}",
    STRING_ARRAY: rf"\[(?:null|{_STRING}(?:,{_STRING})*+)?\]",
}


@dataclass(frozen=True)
class Field:
    """Mapping from a JSON field to its output column. Timestamp fields and an object's first field must be required."""

    name: str
    column: str
    kind: DataType
    required: bool = True
    default: int | None = None

    @property
    def sent_as(self) -> DataType:
        """The field's wire type. Timestamps are encoded as strings."""
        return STRING if self.kind == TIMESTAMP else self.kind


def with_json_fields(
    df: DataFrame, json_col: Column, fields: Sequence[Field]
) -> DataFrame:
    """Parse the JSON object in ``json_col`` and add one column per field, null if missing or of the wrong type.

    Also adds ``flaw``, the first applicable error of not_object, missing_field, wrong_type and bad_time, or null.
    """
    projections = build_select_exprs(
        [f"`{name}`" for name in df.columns], "_text", fields
    )
    return reduce(
        lambda acc, exprs: acc.selectExpr(*exprs),
        projections,
        df.withColumn("_text", json_col),
    )


def build_select_exprs(
    passthrough_cols: Sequence[str], json_expr: str, fields: Sequence[Field]
) -> Iterator[list[str]]:
    """Yield the chained SELECT lists that implement ``with_json_fields``, each preserving ``passthrough_cols``."""
    added_cols = [*[field.column for field in fields], "flaw"]

    def replace_column(column: str, expr: str) -> list[str]:
        return [
            *passthrough_cols,
            *[f"{expr} AS {name}" if name == column else name for name in added_cols],
        ]

    yield [
        *passthrough_cols,
        f"inline(array({_build_parse_expr(json_expr, fields)})) AS ({', '.join(added_cols)})",
    ]
    for field in fields:
        if field.kind == TIMESTAMP:
            yield replace_column(
                field.column, f"explode(array({_parse_time(field.column)}))"
            )
            yield replace_column(
                "flaw",
                f"coalesce(flaw, CASE WHEN {field.column} IS NULL THEN 'bad_time' END)",
            )
        elif field.default is not None:
            yield replace_column(
                field.column, f"coalesce({field.column}, {field.default})"
            )


def expand_struct(struct: Column) -> Column:
    """Expand an expensive ``struct`` expression into columns, evaluating it once per row.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter that references it. It
    doesn't do so through a generator such as ``inline`` or ``explode``.
    """
    return inline(array(struct))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp string in any format Spark can cast, interpreting it as UTC. Return null if it is invalid."""
    return concat(text, lit("Z")).try_cast("timestamp")


def to_json_object(**fields: Column) -> Column:
    """Encode ``fields`` as a compact JSON object, keeping order and nulls. Timestamps are UTC, floored to milliseconds."""
    return to_json(
        F.struct(*[value.alias(name) for name, value in fields.items()]), _WRITE_OPTIONS
    )


def _build_parse_expr(json_expr: str, fields: Sequence[Field]) -> str:
    """Build SQL that parses ``json_expr`` into a struct of the fields in their wire types, plus ``flaw``."""
    # Canonical messages have no flaw field, so it is null on the fast path.
    schema_ddl = schema(
        **{field.name: field.sent_as for field in fields}, flaw=STRING
    ).simpleString()
    is_canonical = f"{json_expr} RLIKE r'{_build_fast_path_pattern(fields)}'"
    return f"CASE WHEN {is_canonical} THEN from_json({json_expr}, '{schema_ddl}') ELSE {_build_strict_parse_expr(json_expr, fields)} END"


def _build_fast_path_pattern(fields: Sequence[Field]) -> str:
    def build_field_pattern(field: Field) -> str:
        name = f'"{re.escape(field.name)}"'
        value = _PLAIN_VALUES[field.sent_as]
        return (
            f",{name}:(?:{value})"
            if field.required
            else f"(?:,{name}:(?:null|{value}))?"
        )

    fields_pattern = "".join(map(build_field_pattern, fields)).removeprefix(",")
    return rf"\A\{{(?:{_TYPE_TAG})?{fields_pattern}\}}\z"


def _build_strict_parse_expr(json_expr: str, fields: Sequence[Field]) -> str:
    """Build slow-path SQL that parses any input into a struct of the fields plus ``flaw``, without the bad_time check."""
    is_null = {
        field: f"(sent.{field.name} IS NULL OR is_variant_null(sent.{field.name}))"
        for field in fields
    }
    has_missing_field = " OR ".join(
        is_null[field] for field in fields if field.required
    )
    has_wrong_type = " OR ".join(
        f"isnull(typed.{field.name}) != {is_null[field]}" for field in fields
    )
    error_expr = f"""CASE WHEN sent IS NULL THEN 'not_object' WHEN {has_missing_field} THEN 'missing_field'
        WHEN {has_wrong_type} THEN 'wrong_type' END"""
    typed_fields = ", ".join(
        f"{_from_variant(f'sent.{field.name}', field.sent_as)} AS {field.name}"
        for field in fields
    )
    result_fields = ", ".join(
        [
            *[f"typed.{field.name} AS {field.name}" for field in fields],
            f"{error_expr} AS flaw",
        ]
    )
    return _bind_once(
        "sent",
        _parse_variants(json_expr, fields),
        _bind_once("typed", f"struct({typed_fields})", f"struct({result_fields})"),
    )


def _parse_variants(json_expr: str, fields: Sequence[Field]) -> str:
    """Build SQL that parses the fields into a struct of variants, null unless the input is exactly one JSON object."""
    variant_fields = ", ".join(f"`{field.name}`: variant" for field in fields)
    sentinel = f"string(xxhash64({json_expr}))"
    wrapped = (
        f"""concat('{{"items":[', {json_expr}, ',{{"$seal":"', {sentinel}, '"}}]}}')"""
    )
    schema_ddl = (
        f"items array<struct<{variant_fields}, `$seal`: string>>, broken string"
    )
    options = ", ".join(f"'{name}', '{value}'" for name, value in _READ_OPTIONS.items())
    is_valid = f"parsed.broken IS NULL AND get(parsed.items, 1).`$seal` = {sentinel}"
    first_if_valid = f"CASE WHEN {is_valid} THEN get(parsed.items, 0) END"
    return _bind_once(
        "parsed",
        f"from_json({wrapped}, '{schema_ddl}', map({options}))",
        first_if_valid,
    )


def _from_variant(variant_expr: str, data_type: DataType) -> str:
    type_matches = f"schema_of_variant({variant_expr}) IN ({', '.join(map(repr, _JSON_TYPES[data_type]))})"
    return f"CASE WHEN {type_matches} THEN try_variant_get({variant_expr}, '$', '{data_type.simpleString()}') END"


def _parse_time(expr: str) -> str:
    return f"CASE WHEN {expr} RLIKE r'{_TIME_PATTERN}' THEN try_cast({expr} || 'Z' AS timestamp) END"


def _bind_once(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, evaluating it once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"
