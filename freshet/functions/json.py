"""Strict JSON decoding and lossless encoding, as column expressions.

Spark's built-in reader ignores text after the first value, and cannot distinguish a type mismatch
from a malformed message. Here a payload is accepted only if it is exactly one JSON object, and a
field that does not match its declared type becomes null without affecting the other fields.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, get, lit, replace, to_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StructType,
    VariantType,
)

from freshet.functions.time import ISO_FORMAT, TIME_PATTERNS, parse_time

MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": ISO_FORMAT + "XXX",
    "timestampNTZFormat": ISO_FORMAT,
}

_UNLIMITED = 2**31 - 1
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "maxNumLen": str(_UNLIMITED),
    "maxStringLen": str(_UNLIMITED),
}
# Spark builds variants recursively, so deeper nesting would overflow a task's stack.
MAX_VARIANT_DEPTH = 2000

# Keys for the envelope around a payload. Random, so a crafted payload cannot close or reopen it.
_OPENING, _CLOSING, _ALIAS = (secrets.token_hex(6) for _ in range(3))

# The parser rejects field names over 50,000 UTF-16 code units, and the limit is not configurable.
# In a rejected payload, these patterns skip other strings and truncate valid names to half that.
_MAX_NAME_LENGTH = 50_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_NAME = rf'("{_CHARACTER}{{{_MAX_NAME_LENGTH // 2}}}+){_CHARACTER}++("\s*+:)'
_ANY_STRING = r'("(?:[^"\\]++|\\.)*+"?)'

# The variant types that each declared type accepts.
_ACCEPTED_KINDS = {
    IntegerType: "BIGINT",
    LongType: "BIGINT",
    DecimalType: "BIGINT|DECIMAL|DOUBLE",
    DoubleType: "BIGINT|DECIMAL|DOUBLE",
    FloatType: "BIGINT|DECIMAL|DOUBLE",
    BooleanType: "BOOLEAN",
}


def parse_value(payload: Column, value_type: str) -> Column:
    """Parse `payload` as exactly one JSON value; null if any part does not match `value_type`."""
    return _apply_sql(_parse_value_sql(value_type), payload)


def mark_strings(payload: Column) -> Column:
    """Insert a space after every double quote in `payload`, which does not affect JSON validity.

    Parsed as strings, `12` and `"12"` are identical. Once marked, only field names and string
    values start with a space.
    """
    return replace(payload, lit('"'), lit('" '))


def parse_object(payload: Column, schema: StructType) -> Column:
    """Parse `payload` into a struct; null unless it is exactly one JSON object.

    Most payloads match the schema and are parsed directly. The rest fall back to a second, lenient
    parse followed by a type check on each field. A string field accepts any value as its JSON
    text; a numeric field rejects quoted numbers. Dates and timestamps remain strings until
    `extract_object_fields`, so a query converts only those that it uses.
    """
    attempts = _parse_value_sql(
        _struct_ddl(schema, _lenient_type)
    ), _parse_field_by_field_sql(schema)
    checked_sql = _let(
        "object",
        f"coalesce({', '.join(attempts)})",
        _checked_cast_sql("object", schema, True),
    )
    ddl = _schema_ddl(schema, _declared_type)
    # Spark's parser accepts quoted numbers as decimals, so decimals are always type-checked.
    if "decimal(" in ddl:
        return _apply_sql(checked_sql, payload)
    return _apply_sql(
        f"coalesce({_parse_wrapped_sql('payload', ddl)}, {checked_sql})", payload
    )


def extract_object_fields(parsed: Column, schema: StructType) -> list[Column]:
    """Expand a `parse_object` struct into columns, parsing only top-level dates and timestamps."""
    columns = []
    for field in schema:
        value = parsed[field.name]
        type_name = field.dataType.simpleString()
        if type_name in TIME_PATTERNS:
            value = parse_time(value, type_name)
        columns.append(value.alias(field.name))
    return columns


def to_json_message(row: Column) -> Column:
    """Serialize a struct to JSON, preserving nulls and microsecond precision."""
    return to_json(row, MESSAGE_JSON_OPTIONS)


def quoted(name: str) -> str:
    """Quote a column or field name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _apply_sql(sql: str, payload: Column) -> Column:
    """Apply a SQL expression to `payload`. Building it from one string needs few JVM calls."""
    return get(call_function("transform", array(payload), expr(f"payload -> {sql}")), 0)


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_value_sql(value_type: str) -> str:
    attempts = (
        _parse_wrapped_sql(text, value_type)
        for text in ("payload", _truncate_long_names_sql())
    )
    return f"coalesce({', '.join(attempts)})"


def _parse_wrapped_sql(text: str, value_type: str) -> str:
    """Build SQL to parse `text` in an envelope that stays intact only for one complete value."""
    wrapped = (
        f"""concat('{{"body":{{"{_OPENING}":[', {text}, '],"{_CLOSING}":[]}}}}')"""
    )
    envelope_ddl = _sql_string_literal(
        f"body map<string, array<{value_type}>>, broken string"
    )
    depth_option = {
        "maxNestingDepth": MAX_VARIANT_DEPTH if _has_variant(value_type) else _UNLIMITED
    }
    options = ", ".join(
        f"'{name}', '{value}'"
        for name, value in (_STRICT_JSON_OPTIONS | depth_option).items()
    )
    is_intact = (
        f"e.broken IS NULL AND map_keys(e.body) = array('{_OPENING}', '{_CLOSING}')"
    )
    parsed = f"from_json({wrapped}, {envelope_ddl}, map({options}))"
    items = "map_values(e.body)[0]"
    return _let("e", parsed, f"IF({is_intact} AND size({items}) = 1, {items}[0], NULL)")


def _truncate_long_names_sql() -> str:
    """Build SQL to truncate long field names; null for payloads too short to hit a parser limit."""
    truncated = f"regexp_replace(payload, {_sql_string_literal(f'{_LONG_NAME}|{_ANY_STRING}')}, '$1$2$3')"
    return f"IF(octet_length(payload) > {2 * MAX_VARIANT_DEPTH}, {truncated}, NULL)"


def _parse_field_by_field_sql(schema: StructType) -> str:
    """Build SQL to leniently parse each field's text, so only fields nested too deeply are null.

    Each field in turn is renamed to the only key that the parser reads, so the others are skipped.
    It is parsed twice, the second time with strings marked as in `mark_strings`.
    """
    parsed = _parse_wrapped_sql(
        "text", f"struct<`{_ALIAS}` string, ` {_ALIAS}` string>"
    )
    restored = (
        f"replace(coalesce(found.`{_ALIAS}`, found.` {_ALIAS}`), '{_ALIAS}', name)"
    )
    field_text = _let("found", parsed, f"IF(found IS NULL, NULL, array({restored}))")
    renamed = f"""replace(outsized, concat('"', name, '"'), '"{_ALIAS}"')"""
    marked = f"""replace({renamed}, '"', '" ')"""
    text_pair = f"transform(array({renamed}, {marked}), text -> {field_text})"
    # The first pass renames nothing and only checks that the payload is an object.
    names = ", ".join(map(_sql_string_literal, [_ALIAS, *schema.names]))
    text_pairs = _let(
        "outsized",
        _truncate_long_names_sql(),
        f"transform(array({names}), name -> {text_pair})",
    )

    values = []
    for i, field in enumerate(schema, start=1):
        text = f"v[{i}][0][0]"
        is_string = f"startswith(v[{i}][1][0], ' ')"
        variant = f"IF({is_string}, {text}::variant, try_parse_json({text}))"
        values.append(
            f"{text if _is_text(field.dataType) else variant} AS {quoted(field.name)}"
        )
    return _let(
        "v", text_pairs, f"IF(v[0][0] IS NULL, NULL, struct({', '.join(values)}))"
    )


def _has_variant(value_type: str) -> bool:
    return "variant," in value_type or "variant>" in f"{value_type}>"


def _is_text(declared: DataType) -> bool:
    return declared.simpleString() in ("string", *TIME_PATTERNS)


def _declared_type(leaf: DataType) -> str:
    return "string" if _is_text(leaf) else leaf.simpleString()


def _lenient_type(declared: DataType) -> str:
    return "string" if _is_text(declared) else "variant"


def _struct_ddl(declared: StructType, field_type: Callable[[DataType], str]) -> str:
    fields = ", ".join(
        f"{quoted(field.name)} {field_type(field.dataType)}" for field in declared
    )
    return f"struct<{fields}>"


def _schema_ddl(declared: DataType, leaf_type: Callable[[DataType], str]) -> str:
    """Render `declared` as DDL, keeping arrays and structs and applying `leaf_type` to leaves."""
    match declared:
        case ArrayType():
            return f"array<{_schema_ddl(declared.elementType, leaf_type)}>"
        case StructType():
            return _struct_ddl(
                declared, lambda child_type: _schema_ddl(child_type, leaf_type)
            )
    return leaf_type(declared)


def _checked_cast_sql(value: str, declared: DataType, is_root: bool = False) -> str:
    """Build SQL to cast a leniently parsed `value` to `declared`, with null for type mismatches."""
    if _is_text(declared) or isinstance(declared, VariantType):
        return value
    match declared:
        case ArrayType():
            return f"transform({value}, item -> {_checked_cast_sql('item', declared.elementType)})"
        case StructType():
            fields = []
            for field in declared:
                field_sql = f"{value}.{quoted(field.name)}"
                if is_root and isinstance(field.dataType, (ArrayType, StructType)):
                    field_sql = f"try_cast({field_sql} AS {_schema_ddl(field.dataType, _lenient_type)})"
                fields.append(
                    f"{_checked_cast_sql(field_sql, field.dataType)} AS {quoted(field.name)}"
                )
            return f"IF({value} IS NULL, NULL, struct({', '.join(fields)}))"
    if type(declared) not in _ACCEPTED_KINDS:
        raise TypeError(f"JSON fields cannot be declared as {declared.simpleString()}")
    type_matches = (
        f"schema_of_variant({value}) RLIKE '^({_ACCEPTED_KINDS[type(declared)]})'"
    )
    return f"IF({type_matches}, try_cast({value} AS {declared.simpleString()}), NULL)"
