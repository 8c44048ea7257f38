"""Format typed values as canonical strings, using native JVM expressions built from their Spark type.

A typed value produces the same string as the equivalent value in a JSON document: ``True``, ``1e-05``,
``2024-01-02T03:04:05``, ``['a', None]``. Output is independent of the session time zone and locale.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from docloom.functions.sql_text import identifier, let, literal

_FLOATING = (FloatType, DoubleType)
_CONTAINERS = (ArrayType, StructType, MapType)

# Characters with short escape sequences in JSON and in Python literals.
_JSON_ESCAPES = {
    '"': '\\"',
    "\\": "\\\\",
    "\b": "\\b",
    "\f": "\\f",
    "\n": "\\n",
    "\r": "\\r",
    "\t": "\\t",
}
_PYTHON_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def cell_text(value: str, data_type: DataType) -> str:
    """Format a value as a string, rendering complex types as Python literals. Nulls are preserved."""
    if isinstance(data_type, _CONTAINERS):
        return f"if({value} IS NULL, NULL, {_format_nested_value(value, data_type, _PYTHON)})"
    if isinstance(data_type, BooleanType):
        return f"CASE {value} WHEN true THEN 'True' WHEN false THEN 'False' END"
    if isinstance(data_type, _FLOATING):
        return _format_double(f"CAST({value} AS DOUBLE)")
    if isinstance(data_type, TimestampNTZType):
        return _format_timestamp(value)
    if isinstance(data_type, TimestampType):
        return _format_timestamp(
            f"timestampadd(MICROSECOND, unix_micros({value}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        )
    if isinstance(data_type, BinaryType):
        return f"lower(hex({value}))"
    return f"CAST({value} AS STRING)"


def json_text(value: str, data_type: DataType) -> str:
    """Serialize a value as ASCII-only JSON with a space after each comma and colon."""
    return _format_nested_value(value, data_type, _JSON)


def type_name(data_type: DataType) -> str:
    """Return the standard SQL type name shown in schema listings and diagrams."""
    match data_type:
        case ArrayType():
            return f"{type_name(data_type.elementType)}[]"
        case MapType():
            return (
                f"MAP({type_name(data_type.keyType)}, {type_name(data_type.valueType)})"
            )
        case StructType():
            return (
                "STRUCT("
                + ", ".join(
                    f"{field.name} {type_name(field.dataType)}" for field in data_type
                )
                + ")"
            )
        case StringType():
            return "VARCHAR"
        case IntegerType():
            return "INTEGER"
        case TimestampType() | TimestampNTZType():
            return "TIMESTAMP"
        case BinaryType():
            return "BLOB"
    return data_type.simpleString().upper()


def _format_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 with six fractional digits or none, restoring the trailing zeros Spark drops."""
    text = f"replace(CAST({timestamp} AS STRING), ' ', 'T')"
    return (
        f"if(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    )


def _format_double(number: str) -> str:
    """Format a double as the shortest string that round-trips, using Spark's cast for typical magnitudes."""
    return f"""CASE
        WHEN {number} IS NULL THEN NULL
        WHEN {number} = 0 OR (abs({number}) >= 1e-3D AND abs({number}) < 1e7D) THEN CAST({number} AS STRING)
        WHEN isnan({number}) THEN 'nan'
        WHEN abs({number}) = double('inf') THEN if({number} > 0, 'inf', '-inf')
        ELSE concat(if({number} < 0, '-', ''), {let("size", f"abs({number})", _format_extreme_double("size"))}) END"""


def _format_extreme_double(magnitude: str) -> str:
    """Format a positive double that the JVM would print in scientific notation."""
    digits = "trim(TRAILING '0' FROM replace(substring_index(scientific, 'E', 1), '.'))"
    exponent = "CAST(substring_index(scientific, 'E', -1) AS INT)"
    parts = let(
        "scientific",
        _format_shortest_scientific(magnitude),
        f"named_struct('digits', {digits}, 'power', {exponent})",
    )
    format_expr = """CASE
        WHEN n.power BETWEEN -4 AND -1 THEN concat('0.', repeat('0', -n.power - 1), n.digits)
        WHEN n.power BETWEEN 0 AND 15 THEN concat(
            rpad(n.digits, n.power + 1, '0'), '.',
            if(length(n.digits) > n.power + 1, substr(n.digits, n.power + 2), '0'))
        ELSE concat(
            substr(n.digits, 1, 1), if(length(n.digits) > 1, '.', ''), substr(n.digits, 2),
            if(n.power < 0, 'e-', 'e+'), if(abs(n.power) < 10, '0', ''), CAST(abs(n.power) AS STRING))
        END"""
    return let("n", parts, format_expr)


def _format_shortest_scientific(magnitude: str) -> str:
    """Format a value as ``d.dddEx`` with the fewest digits that round-trip.

    Before Java 19 the JVM prints redundant digits for very large and very small values, so this uses the number
    writer from Jackson, which ships with Spark. Jackson always prints at least two digits, which only matters
    for the smallest subnormal doubles.
    """
    one_digit = f"format_string('%.0E', {magnitude})"
    return f"""if({magnitude} < 1e-320D AND CAST({one_digit} AS DOUBLE) = {magnitude}, {one_digit},
        reflect('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {magnitude}, true))"""


def _escape_chars(
    text: str, char_class: str, short_escapes: dict[str, str], fallback_escape: str
) -> str:
    """Escape characters matching the regex ``[char_class]``. ``fallback_escape`` refers to the character as ``piece``."""
    needs_escape = f"RLIKE {literal(f'[{char_class}]')}"
    escape_cases = " ".join(
        f"WHEN piece = {literal(char)} THEN {literal(escape)}"
        for char, escape in short_escapes.items()
    )
    tokens = (
        f"regexp_extract_all({text}, {literal(f'[{char_class}]|[^{char_class}]+')}, 0)"
    )
    escaped_token = f"CASE WHEN NOT piece {needs_escape} THEN piece {escape_cases} ELSE {fallback_escape} END"
    return f"if({text} {needs_escape}, array_join(transform({tokens}, piece -> {escaped_token}), ''), {text})"


def _format_json_string(text: str) -> str:
    code_units = (
        r"regexp_replace(lower(hex(encode(piece, 'UTF-16BE'))), '(....)', '\\\\u$1')"
    )
    escaped = _escape_chars(
        text, r'"\\\x00-\x1f\x7f-\x{10ffff}', _JSON_ESCAPES, code_units
    )
    return f"""concat('"', {escaped}, '"')"""


def _format_python_string(text: str) -> str:
    code_point = r"""format_string(CASE
        WHEN ascii(piece) < 256 THEN '\\x%02x' WHEN ascii(piece) < 65536 THEN '\\u%04x' ELSE '\\U%08x' END,
        ascii(piece))"""
    escaped = _escape_chars(text, r"\\\p{C}[\p{Z}&&[^ ]]", _PYTHON_ESCAPES, code_point)
    single_quote = literal("'")
    double_quote = literal('"')
    escaped_quote = literal("\\'")
    return f"""if(contains({text}, {single_quote}) AND NOT contains({text}, {double_quote}),
        concat({double_quote}, {escaped}, {double_quote}),
        concat({single_quote}, replace({escaped}, {single_quote}, {escaped_quote}), {single_quote}))"""


@dataclass(frozen=True)
class _Notation:
    """Literal syntax for values nested in arrays, maps and structs."""

    null: str
    true: str
    false: str
    quote: Callable[[str], str]


_JSON = _Notation("null", "true", "false", _format_json_string)
_PYTHON = _Notation("None", "True", "False", _format_python_string)


def _format_nested_value(
    value: str, data_type: DataType, notation: _Notation, depth: int = 0
) -> str:
    """Format a nested value as a non-null string. Null struct fields are treated as missing keys and omitted."""

    def format_member(member: str, member_type: DataType) -> str:
        return _format_nested_value(member, member_type, notation, depth + 1)

    lambda_var = f"member_{depth}"
    match data_type:
        case ArrayType():
            members = f"transform({value}, {lambda_var} -> {format_member(lambda_var, data_type.elementType)})"
            text = f"concat('[', array_join({members}, ', '), ']')"
        case MapType():
            key = notation.quote(cell_text(f"{lambda_var}.key", data_type.keyType))
            member = f"concat({key}, ': ', {format_member(f'{lambda_var}.value', data_type.valueType)})"
            text = f"concat('{{', array_join(transform(map_entries({value}), {lambda_var} -> {member}), ', '), '}}')"
        case StructType():
            fields = [
                (field, f"{value}.{identifier(field.name)}") for field in data_type
            ]
            members = ", ".join(
                f"if({path} IS NULL, NULL, "
                f"concat({notation.quote(literal(field.name))}, ': ', {format_member(path, field.dataType)}))"
                for field, path in fields
            )
            text = f"if({value} IS NULL, NULL, concat('{{', concat_ws(', ', array({members})), '}}'))"
        case BooleanType():
            text = f"CASE {value} WHEN true THEN '{notation.true}' WHEN false THEN '{notation.false}' END"
        case IntegralType() | FloatType() | DoubleType():
            text = cell_text(value, data_type)
        case _:
            text = notation.quote(cell_text(value, data_type))
    return f"coalesce({text}, '{notation.null}')"
