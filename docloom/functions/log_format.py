"""Run log formats and message templates, shared by the export job and the log parsing jobs."""

from docloom.functions.sql_text import literal

LOGGER_NAME = "stage1"
LINE_FORMAT = "%(asctime)s - %(name)s - %(levelname)s - %(message)s"

# Prefixes of collection-level and run-level status messages.
STARTED = "Starting Stage1 for collection"
COMPLETED = "Completed Stage1 for collection"
FAILED = "Error in Stage1 for collection"
RUN_COMPLETE = "Stage1 processing complete"

# Message templates for collection routing and denormalization.
ANALYSED = "Collection analysis: {}/{} docs have nested data ({}%)"
ROUTED = "Taking the {} route"
DENORMALIZING = "Denormalizing {} groups with {} numbered columns"
DENORMALIZED = "Denormalization complete: {} → {} rows"

# Keywords used to classify log lines. The first matching class takes precedence.
LINE_CLASSES = {
    "info": ("INFO",),
    "success": ("SUCCESS", "Completed"),
    "warning": ("WARNING",),
    "error": ("ERROR",),
    "start": ("Starting",),
}


def contains_any(line: str, *keywords: str) -> str:
    """Check whether a line contains any of the keywords. Null lines evaluate to false."""
    return f"coalesce({' OR '.join(f'contains({line}, {literal(keyword)})' for keyword in keywords)}, false)"


def line_class(line: str) -> str:
    """Classify a line by the first match in :data:`LINE_CLASSES`, defaulting to ``plain``."""
    cases = " ".join(
        f"WHEN {contains_any(line, *keywords)} THEN '{name}'"
        for name, keywords in LINE_CLASSES.items()
    )
    return f"CASE {cases} ELSE 'plain' END"
