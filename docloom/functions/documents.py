"""Arrow UDFs that read schemaless JSON documents.

Those that take a document return ``struct<reason, list_name, value>``. If it is usable, ``value`` holds the
answer; otherwise ``reason`` says what is wrong, so that one bad document never fails a task.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from docloom.functions import json_walk
from docloom.functions.json_walk import Tags

cloudpickle.register_pickle_by_value(json_walk)

_TEXT_MAP = pa.map_(pa.string(), pa.string())


def _string_struct_list_type(*fields: str) -> pa.DataType:
    return pa.list_(pa.struct([(field, pa.string()) for field in fields]))


def _make_document_udf(
    name: str, read: Callable[..., object], value_type: pa.DataType, tags: Tags
) -> Callable[..., Column]:
    """A UDF that decodes its first argument and hands the document and any further arguments to ``read``."""
    result_type = pa.struct(
        [("reason", pa.string()), ("list_name", pa.string()), ("value", value_type)]
    )

    def read_batch(*columns: pa.Array) -> pa.Array:
        decode = json_walk.decoder(tags)
        results = []
        with json_walk.integers_of_any_length():
            for text, *arguments in zip(
                *(column.to_numpy(zero_copy_only=False) for column in columns)
            ):
                try:
                    results.append((None, None, read(decode(text), *arguments)))
                except json_walk.Rejected as rejection:
                    results.append((*rejection.args, None))
                except RecursionError:
                    results.append((json_walk.TOO_DEEP, None, None))
        try:
            return pa.array(results, result_type)
        except UnicodeEncodeError:
            return pa.array(json_walk.well_formed(results), result_type)

    read_batch.__name__ = name
    # The results are repeatable. The flag only keeps Catalyst from copying the call into a filter on its
    # result, which would decode every document twice.
    return arrow_udf(read_batch, from_arrow_type(result_type)).asNondeterministic()


def read_cells(doc: Column | str, flatten: Column, tags: Tags = ()) -> Column:
    """Text cells as a map in document order: flattened where ``flatten`` holds, else one per top-level key."""
    return _make_document_udf("read_cells", json_walk.cells, _TEXT_MAP, tags)(
        doc, flatten
    )


def read_keyed_cells(doc: Column | str, flatten: Column, tags: Tags = ()) -> Column:
    """The document's ``key`` with its ``cells``, or with the ``mixed_list`` that keeps it from having any."""
    keyed = pa.struct(
        [("key", pa.string()), ("mixed_list", pa.string()), ("cells", _TEXT_MAP)]
    )
    return _make_document_udf("read_keyed_cells", json_walk.keyed_cells, keyed, tags)(
        doc, flatten
    )


def is_document(doc: Column | str, tags: Tags = ()) -> Column:
    """Whether the text is a JSON object, as a plain boolean."""
    return (
        _make_document_udf("is_document", bool, pa.bool_(), tags)(doc)
        .getField("reason")
        .isNull()
    )


def read_leaves(doc: Column | str, tags: Tags = ()) -> Column:
    """Flattened ``(column_name, cell)`` pairs in document order, before equal names are settled."""
    pairs = _string_struct_list_type("column_name", "cell")
    return _make_document_udf(
        "read_leaves", lambda document: list(json_walk.leaves(document)), pairs, tags
    )(doc)


def read_child_cells(doc: Column | str, tags: Tags = ()) -> Column:
    """Every value with the list it lies in and its position there."""
    records = _string_struct_list_type(
        "child_table", "item_path", "column_name", "cell"
    )
    return _make_document_udf("read_child_cells", json_walk.child_cells, records, tags)(
        doc
    )


def read_field_kinds(doc: Column | str, tags: Tags = ()) -> Column:
    """A map from top-level key to JSON kind, in document order."""
    return _make_document_udf(
        "read_field_kinds", json_walk.field_kinds, _TEXT_MAP, tags
    )(doc)


def read_nesting(doc: Column | str, tags: Tags = ()) -> Column:
    """Whether the document needs flattening."""
    return _make_document_udf(
        "read_nesting", json_walk.needs_flattening, pa.bool_(), tags
    )(doc)


def read_key(doc: Column | str, tags: Tags = ()) -> Column:
    """The document's ``_id`` as text; null if it has none that can serve as a key."""
    return _make_document_udf("read_key", json_walk.key, pa.string(), tags)(doc)


def read_list_strings(text: Column | str) -> Column:
    """The strings of a JSON list as a plain array, with null in place of other elements; null for other text."""

    def read_lists(texts: pa.Array) -> pa.Array:
        return pa.array(
            [json_walk.list_strings(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    return arrow_udf(read_lists, "array<string>").asNondeterministic()(text)
