"""SQL expression builders for validating and casting values in all-string tables."""

from docloom.functions.sql_text import literal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel that exports write for an explicit null in a document, as opposed to a missing key.
STORED_NULL = "None"

# Formats of exported monetary amounts, quantities and timestamps.
MONEY_PATTERN = r"-?[0-9]{1,12}(\.[0-9]{1,2})?"
QUANTITY_PATTERN = "-?[0-9]{1,6}"
ISO_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?"
)


def whole(pattern: str) -> str:
    """Return a regex literal anchored to the entire string, with ``.`` also matching line breaks."""
    return literal(rf"(?s)\A(?:{pattern})\z")


def matches(text: str, pattern: str) -> str:
    """Return a predicate that checks whether the entire string matches ``pattern``."""
    return f"({text} RLIKE {whole(pattern)})"


def strip(text: str) -> str:
    """Return an expression that trims leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def is_blank(text: str) -> str:
    """Return a predicate for empty or whitespace-only strings. Short-circuits on a visible ASCII first character."""
    return f"(NOT ({text} >= '!' AND {text} < '~') AND {strip(text)} = '')"


def has_value(cell: str) -> str:
    """Return a predicate that excludes nulls, empty-string padding and the ``STORED_NULL`` sentinel."""
    return f"({cell} IS NOT NULL AND {cell} NOT IN ('', {literal(STORED_NULL)}))"


def is_object_id(cell: str) -> str:
    """Return a predicate that checks for the ObjectId format: 24 hex digits, case-insensitive."""
    return f"(octet_length({cell}) = 24 AND unhex({cell}) IS NOT NULL)"


def as_money(cell: str) -> str:
    """Cast the cell to ``decimal(14,2)``, or null unless it matches ``MONEY_PATTERN`` (e.g. ``-12.5``)."""
    return (
        f"if({matches(cell, MONEY_PATTERN)}, try_cast({cell} AS DECIMAL(14, 2)), NULL)"
    )


def as_quantity(cell: str) -> str:
    """Cast the cell to ``int``, or null unless it is up to six digits with an optional minus sign."""
    return f"if({matches(cell, QUANTITY_PATTERN)}, try_cast({cell} AS INT), NULL)"


def as_time(cell: str) -> str:
    """Cast the cell to ``timestamp_ntz``, or null unless it is a valid timestamp in the export format."""
    return f"if({matches(cell, ISO_TIMESTAMP_PATTERN)}, try_cast({cell} AS TIMESTAMP_NTZ), NULL)"
