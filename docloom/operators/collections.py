"""Profile collections (size, fields and nesting) and choose an export route for each.

``collections`` has a ``collection_name`` column; ``documents`` has ``doc_seq``, ``collection_name`` and ``doc``.
Only rows whose text is a JSON object count as documents.
"""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docloom.frames import aggregate, create_local_df, materialize
from docloom.functions.documents import is_document, read_field_kinds, read_nesting
from docloom.functions.json_walk import Tags
from docloom.functions.sql_text import is_in, literal, may_be_in_ranges
from docloom.operators.ordered import top_n_per_group
from docloom.session import run_steps_concurrently

SIMPLE = "simple"
NESTED = "nested"

# A collection is flattened if the percentage of nested documents in its sample exceeds the threshold.
ROUTE_SAMPLE_SIZE = 100
NESTED_THRESHOLD_PERCENT = 10

# Rows initially read per collection. Larger than the sample size to allow for malformed documents.
HEAD_SIZE = 2 * ROUTE_SAMPLE_SIZE

MAX_DISPLAY_FIELDS = 10

PROFILE_SCHEMA = "collection_name string, document_count long, field_count int, has_nested_data boolean, first_fields string"
EMPTY_PROFILE = (0, 0, False, "")

# User-selectable filters for discovered collections.
FILTERS = {
    "all": "true",
    "nested": "has_nested_data",
    "simple": "NOT has_nested_data",
    "large": "document_count > 10000",
    "small": "document_count < 1000",
}


def profile_collections(
    collections: DataFrame, documents: DataFrame, tags: Tags = ()
) -> DataFrame:
    """Return each collection's document count, plus the fields and nesting flag of its first document.

    The full scan only validates and counts rows. Each collection's first document is then fetched by ``doc_seq``.
    """
    stats_df = aggregate(
        documents.filter(is_document("doc", tags)),
        ["collection_name"],
        "count(*)",
        "min(doc_seq)",
    )
    stats = {name: (count, first_seq) for name, count, first_seq in stats_df.collect()}
    first_seqs = {first_seq for _, first_seq in stats.values()}
    candidates_df = documents.filter(col("doc_seq").isin(first_seqs)).select(
        "collection_name", "doc_seq", "doc"
    )
    first_seq_map = (
        "map("
        + ", ".join(
            f"{literal(name)}, {first_seq}L" for name, (_, first_seq) in stats.items()
        )
        + ")"
    )
    first_docs_df = candidates_df.filter(
        f"doc_seq = CAST({first_seq_map} AS MAP<STRING, BIGINT>)[collection_name]"
    )
    field_stats_df = first_docs_df.withColumn(
        "kinds", read_field_kinds("doc", tags).getField("value")
    ).selectExpr(
        "collection_name",
        "size(kinds)",
        "arrays_overlap(map_values(kinds), array('object', 'list'))",
        f"array_join(slice(map_keys(kinds), 1, {MAX_DISPLAY_FIELDS}), ', ')",
    )
    profiles = {
        name: (stats[name][0], *field_stats)
        for name, *field_stats in field_stats_df.collect()
    }
    rows = [
        (name, *profiles.get(name, EMPTY_PROFILE))
        for (name,) in collections.select("collection_name").collect()
    ]
    return create_local_df(documents.sparkSession, rows, PROFILE_SCHEMA)


def build_filter_condition(search_term: str, filter_name: str) -> str:
    """Build a SQL predicate on profiles from a case-insensitive name search and one of :data:`FILTERS`."""
    return f"contains(lower(collection_name), lower({literal(search_term)})) AND {FILTERS[filter_name]}"


def field_kinds(documents: DataFrame, tags: Tags = ()) -> DataFrame:
    """Return the count and share of each collection's documents by top-level key and JSON type.

    Every document also emits one row with a null key, so the totals come from the same decoding pass.
    """
    kinds_df = documents.withColumn(
        "kinds", read_field_kinds("doc", tags).getField("value")
    )
    fields_df = kinds_df.selectExpr(
        "collection_name",
        "inline(array_append(map_entries(kinds), NULL)) AS (field_name, kind)",
    )
    counts_df = materialize(
        aggregate(
            fields_df,
            ["collection_name", "field_name", "kind"],
            "count(*) AS documents",
        )
    )
    totals_df = counts_df.filter("kind IS NULL").selectExpr(
        "collection_name", "documents AS total"
    )
    joined_df = counts_df.filter("kind IS NOT NULL").join(totals_df, "collection_name")
    return joined_df.selectExpr("* EXCEPT (total)", "documents / total AS share")


def classify_collections(
    collections: DataFrame, documents: DataFrame, tags: Tags = ()
) -> DataFrame:
    """Return each collection's sample-based export route alongside the route based on a full scan."""
    spark = documents.sparkSession
    collection_names = [row.collection_name for row in collections.collect()]
    documents = documents.filter(is_in("collection_name", collection_names))
    counts_df = aggregate(
        _flag_nested_documents(documents, tags),
        ["collection_name"],
        "count(*)",
        "count_if(nested)",
    )
    samples, totals = run_steps_concurrently(
        spark,
        lambda: sample_nesting(documents, tags),
        lambda: {name: NestingSample(*counts) for name, *counts in counts_df.collect()},
    )
    rows = []
    for name in collection_names:
        sample = samples.get(name, NestingSample())
        total = totals.get(name, NestingSample())
        rows.append(
            (
                name,
                total.size,
                sample.size,
                sample.nested,
                sample.route,
                total.nested,
                total.route,
            )
        )
    schema = """
        collection_name string, documents bigint, sampled bigint, nested_sampled bigint, route string,
        nested_total bigint, full_route string"""
    return create_local_df(spark, rows, schema)


class NestingSample(NamedTuple):
    """Counts of sampled documents and nested documents for one collection."""

    size: int = 0
    nested: int = 0

    @property
    def route(self) -> str:
        return (
            NESTED
            if self.nested * 100 > self.size * NESTED_THRESHOLD_PERCENT
            else SIMPLE
        )


def sample_nesting(documents: DataFrame, tags: Tags = ()) -> dict[str, NestingSample]:
    """Measure nesting in each collection's first documents while decoding few extra rows.

    A pass over the two key columns finds the ``doc_seq`` range of each collection's first rows, and those bounds
    prune the JSON scan. A collection with too few valid documents in that range falls back to a full decode.
    """
    heads_df = top_n_per_group(
        documents.select("collection_name", "doc_seq"),
        ["collection_name"],
        "doc_seq",
        HEAD_SIZE,
    )
    ranges = aggregate(
        heads_df, ["collection_name"], "min(doc_seq)", "max(doc_seq)", "count(*)"
    ).collect()
    if not ranges:
        return {}
    range_predicate = may_be_in_ranges(
        "doc_seq", [(start, end) for _, start, end, _ in ranges]
    )
    end_seq_map = (
        "map("
        + ", ".join(f"{literal(name)}, {end}L" for name, _, end, _ in ranges)
        + ")"
    )
    samples = sample_heads(
        documents.filter(
            f"{range_predicate} AND doc_seq <= {end_seq_map}[collection_name]"
        ),
        tags,
    )
    undersampled = [
        name
        for name, *_, row_count in ranges
        if row_count == HEAD_SIZE
        and samples.get(name, NestingSample()).size < ROUTE_SAMPLE_SIZE
    ]
    if undersampled:
        flagged_df = _flag_nested_documents(
            documents.filter(is_in("collection_name", undersampled)), tags
        )
        samples |= _summarize_head_nesting(
            top_n_per_group(
                flagged_df, ["collection_name"], "doc_seq", ROUTE_SAMPLE_SIZE
            )
        )
    return samples


def sample_heads(heads_df: DataFrame, tags: Tags = ()) -> dict[str, NestingSample]:
    """Sample nesting from ``heads_df``, which holds at most the first :data:`HEAD_SIZE` rows per collection."""
    return _summarize_head_nesting(_flag_nested_documents(heads_df, tags))


def _summarize_head_nesting(heads_df: DataFrame) -> dict[str, NestingSample]:
    samples = defaultdict(NestingSample)
    for name, _, is_nested, *_ in sorted(heads_df.collect()):
        size, nested_count = samples[name]
        if size < ROUTE_SAMPLE_SIZE:
            samples[name] = NestingSample(size + 1, nested_count + is_nested)
    return dict(samples)


def _flag_nested_documents(documents: DataFrame, tags: Tags) -> DataFrame:
    is_nested = read_nesting("doc", tags).getField("value").alias("nested")
    return documents.select("collection_name", "doc_seq", is_nested).filter(
        "nested IS NOT NULL"
    )
