"""Helpers for parsing and building column names and export file names."""

import re
from collections.abc import Sequence
from itertools import count

from docloom.functions.sql_text import literal
from docloom.functions.text import matches, whole

# A numbered name has the form GROUP_INDEX_SUFFIX, with GROUP matched greedily. The GROUP_INDEX prefix is its slot.
NUMBERED_NAME_PATTERN = r"(?s)\A(.+_[0-9]+)_."

PRIMARY_KEY = "_id"

# Column name suffixes that indicate a foreign key.
REFERENCE_SUFFIXES = ("_id", "Id", "Ref", "Reference")

# Exports are named COLLECTION.parquet or COLLECTION_stage1_yyyyMMdd_HHmmss.parquet.
TABLE_EXTENSION = ".parquet"
TIMESTAMP_MARKER = "_stage1_"
TIMESTAMP_PATTERN = "([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})"

# Slashes, colons, NULs and a leading dot in a collection name are percent-encoded in its file name, as is any percent
# sign that could be mistaken for the start of one of these escapes.
_ESCAPES = "00|25|2E|2F|3A"


def extract_slot(name: str) -> str:
    """Extract the slot from a flattened name (e.g. ``gear_0`` from ``gear_0_qty``), or ``''`` if it isn't numbered.

    This is the only step that needs a regex. The other name components are derived from the slot.
    """
    return f"regexp_extract({name}, {literal(NUMBERED_NAME_PATTERN)})"


def extract_group(slot: str) -> str:
    """Extract the repeating group name from a slot."""
    return f"substr({slot}, 1, length({slot}) - length(substring_index({slot}, '_', -1)) - 1)"


def extract_index_digits(slot: str) -> str:
    """Extract a slot's index without leading zeros. It stays a string, as an all-digit key may overflow any numeric type."""
    return f"trim(LEADING '0' FROM substring_index({slot}, '_', -1))"


def parse_index(digits: str) -> str:
    """Cast the result of :func:`extract_index_digits` to BIGINT, or null on overflow."""
    return f"if({digits} = '', 0L, try_cast({digits} AS BIGINT))"


def extract_suffix(name: str, slot: str) -> str:
    """Extract the suffix of a numbered name, which becomes the column name in the item's row."""
    return f"substr({name}, length({slot}) + 2)"


def numbered_cells(cells: str) -> str:
    """Extract the numbered entries of a cell map as an array of ``(slot, name, cell)``."""
    entry_struct = f"struct({extract_slot('entry.key')} AS slot, entry.key AS name, entry.value AS cell)"
    return f"filter(transform(map_entries({cells}), entry -> {entry_struct}), child -> child.slot != '')"


def looks_numbered(column_name: str) -> bool:
    """Check for an underscore and a digit, as a heuristic for numbered columns left over after denormalization."""
    return "_" in column_name and re.search(r"\d", column_name) is not None


def make_names_unique(names: Sequence[str]) -> list[str]:
    """Append ``_1``, ``_2``, ... to case-insensitive duplicates, avoiding collisions with existing names."""
    reserved = {name.lower() for name in names}
    seen = set()
    unique_names = []
    for name in names:
        if name.lower() in seen:
            name = next(
                f"{name}_{n}" for n in count(1) if f"{name}_{n}".lower() not in reserved
            )
        reserved.add(name.lower())
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def escape_name(collection: str) -> str:
    """Percent-encode a collection name for use as a file name, preventing hidden files and path traversal."""
    return re.sub(
        rf"[/:\0]|\A\.|%(?={_ESCAPES})",
        lambda match: f"%{ord(match[0]):02X}",
        collection,
    )


def unescape_name(file_name: str) -> str:
    """Decode a name encoded by :func:`escape_name`."""
    return re.sub(f"%({_ESCAPES})", lambda match: chr(int(match[1], 16)), file_name)


def extract_file_name(path: str) -> str:
    """Extract the last component of a path."""
    return f"substring_index({path}, '/', -1)"


def is_direct_child(path: str, folder: str) -> str:
    """Check whether a path is directly under ``folder``, not in a subfolder."""
    prefix = literal(folder.rstrip("/") + "/")
    return f"(startswith({path}, {prefix}) AND {path} = concat({prefix}, {extract_file_name(path)}))"


def is_table_file(file_name: str) -> str:
    """Check whether a file is an exported table: it has the table extension and is not hidden."""
    return f"(endswith({file_name}, '{TABLE_EXTENSION}') AND NOT startswith({file_name}, '.'))"


def extract_collection_name(file_name: str) -> str:
    """Extract the collection name from an export file name."""
    return (
        f"if(contains({file_name}, '{TIMESTAMP_MARKER}'), split_part({file_name}, '{TIMESTAMP_MARKER}', 1), "
        f"replace({file_name}, '{TABLE_EXTENSION}'))"
    )


def extract_export_timestamp(
    file_name: str, *, unstamped: str, seconds: bool = True
) -> str:
    """Extract and format a file name's export timestamp. Use the raw value if invalid, or ``unstamped`` if absent."""
    raw = f"replace(split_part({file_name}, '{TIMESTAMP_MARKER}', 2), '{TABLE_EXTENSION}')"
    formatted = (
        f"regexp_replace({raw}, {whole(TIMESTAMP_PATTERN)}, '$1-$2-$3 $4:$5:$6')"
    )
    display_value = formatted if seconds else f"substring_index({formatted}, ':', 2)"
    return f"""CASE
        WHEN NOT contains({file_name}, '{TIMESTAMP_MARKER}') THEN {literal(unstamped)}
        WHEN {matches(raw, TIMESTAMP_PATTERN)} AND try_cast({formatted} AS TIMESTAMP_NTZ) IS NOT NULL THEN {display_value}
        ELSE {raw} END"""


def derive_view_name(file_name: str) -> str:
    """Derive the SQL view name from a file name."""
    return f"translate(replace({file_name}, '{TABLE_EXTENSION}'), '- ', '__')"
