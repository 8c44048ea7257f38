"""Substring deduplication with suffix automata, keeping the first occurrence of each repeated passage.

1. :mod:`docloom.llm.passages` assigns routing keys to candidate passages, which are hash-partitioned into reference
   shards of bounded size. A shard stores each distinct passage once, with the position of its first occurrence.
2. A suffix automaton is built per shard. The hottest shards' automata are broadcast, up to a byte budget, and their
   passages are matched map-side. Every other shard is sent only to the tasks that probe it, because the total size
   of the automata grows with the corpus.
3. The matching statistics give, for each word, the length of the longest previously seen sequence ending there. Matches
   that reach the threshold are merged into maximal spans, which are removed from the documents.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from docloom.frames import aggregate, broadcast_if_small
from docloom.llm.automaton import Passages, SuffixAutomaton
from docloom.llm.batches import chunk_batches, chunk_slices, find_run_starts
from docloom.llm.frames import (
    WORD_PATTERN,
    join_sparse_lookup,
    column,
    materialize_to_scratch,
    make_unique_column_name,
)
from docloom.llm.passages import HOT_ANCHOR_THRESHOLD, route_passages
from docloom.llm.words import Words
from docloom.sources.storage import temporary_folder

MIN_WORDS = 20

_SPAN_SCHEMA = pa.schema(dict.fromkeys(["doc", "twin", "start", "end"], pa.int64()))
_SPAN_DDL = ", ".join(f"{name} long" for name in _SPAN_SCHEMA.names)
_PORTION_BYTES = 4 << 20
_SHARDS_PER_TASK = 2
_MAX_TASKS = 100_000

# Estimated automaton size per shard word, used before the automata are built and their actual sizes are known.
_EXPECTED_BYTES_PER_WORD = 24


@dataclass(frozen=True)
class Sharding:
    """Partitioning and broadcast settings. None of them affects the results.

    ``shard_words`` is the target shard size, ``visitor_words`` is roughly how many words a task matches against one
    automaton, and ``broadcast_bytes`` caps the total size of the broadcast automata. ``crowd`` is the hot anchor
    threshold passed to :func:`route_passages`.
    """

    shard_words: int = 200_000
    visitor_words: int = 2_000_000
    broadcast_bytes: int = 64 << 20
    crowd: int = HOT_ANCHOR_THRESHOLD


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    text: str = "text",
    key: str = "doc_id",
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Add ``removed_spans`` (word ranges ``[start, end)``), ``n_removed`` and ``kept_text`` to every row.

    A word is removed if it is part of a sequence of ``min_words`` words that also starts earlier in the input: in a
    document with a smaller integer id, or earlier in the same document. Words are compared exactly, ignoring the
    whitespace between them. Each word is removed along with its trailing whitespace; all other text is preserved.

    Null, empty and short texts are unchanged, and long texts are searched in full. Null ids sort last. Different texts
    with the same id are ordered by hash, while duplicate rows count as one document and get identical results. Input
    columns are preserved unless an added column has the same name. Empty input produces empty output.
    """
    spans = find_repeated_spans(docs, min_words, text=text, key=key, sharding=sharding)
    docs_with_spans = join_sparse_lookup(docs, spans, **_document_key(text, key))
    removed_spans = coalesce("removed_spans", array())
    return docs_with_spans.withColumns(
        {
            "removed_spans": removed_spans,
            "n_removed": F.aggregate(
                removed_spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
            "kept_text": _strip_spans(
                column(text).cast("string"), col("removed_spans")
            ),
        }
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Replace ``text`` with the text :func:`remove_repeated_spans` keeps, dropping documents that lose every word."""
    spans_col = make_unique_column_name(docs, "spans")
    spans = find_repeated_spans(docs, min_words, text=text, key=key).withColumnRenamed(
        "removed_spans", spans_col
    )
    docs_with_spans = join_sparse_lookup(docs, spans, **_document_key(text, key))
    stripped_docs = docs_with_spans.withColumn(
        text, _strip_spans(column(text), col(spans_col))
    )
    return stripped_docs.filter(
        isnull(spans_col) | column(text).rlike(WORD_PATTERN)
    ).drop(spans_col)


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    text: str = "text",
    key: str = "doc_id",
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Find the sorted, maximal ``removed_spans`` per affected document, keyed by ``doc`` (id) and ``twin`` (text hash)."""
    if min_words < 1:
        raise ValueError("A repeat needs at least one word.")
    key_cols = (expr.alias(name) for name, expr in _document_key(text, key).items())
    text_bytes = column(text).cast("string").cast("binary").alias("text")
    texts = docs.select(
        *key_cols, lit(0).cast("long").alias("start"), text_bytes
    ).filter("text IS NOT NULL")
    with temporary_folder(docs.sparkSession, "repeats") as scratch_dir:
        passages = route_passages(texts, min_words, scratch_dir, sharding.crowd)
        num_shards = math.ceil(
            (passages.agg(F.sum("words")).first()[0] or 1) / sharding.shard_words
        )
        passages = passages.withColumn(
            "shard", pmod(xxhash64("route"), lit(num_shards))
        ).drop("route")
        shard_loads = materialize_to_scratch(
            aggregate(passages, ["shard"], "sum(words) AS demand"), scratch_dir
        )

        automata = _collect_hot_shard_automata(
            passages, shard_loads, sharding, scratch_dir
        )
        is_broadcast = col("shard").isin(*automata)
        broadcast_automata = docs.sparkSession.sparkContext.broadcast(automata)
        match_partition = partial(
            _match_broadcast_automata, broadcast_automata, min_words
        )
        spans = (
            passages.filter(is_broadcast)
            .sortWithinPartitions("shard")
            .mapInArrow(match_partition, _SPAN_DDL)
        )
        if len(automata) < num_shards:
            num_partitions = min(math.ceil(num_shards / _SHARDS_PER_TASK), _MAX_TASKS)
            spans = spans.union(
                _find_spans_by_shard(
                    passages.filter(~is_broadcast),
                    shard_loads,
                    min_words,
                    sharding,
                    num_partitions,
                )
            )
        spans_by_doc = spans.groupBy("doc", "twin").agg(
            F.expr("sort_array(collect_set(struct(start, end))) AS spans")
        )
        merged_spans = materialize_to_scratch(
            spans_by_doc.select(
                "doc", "twin", _merge_spans("spans").alias("removed_spans")
            )
        )
        broadcast_automata.destroy()
    return merged_spans


def _document_key(text: str, key: str) -> dict[str, Column]:
    doc_id = coalesce(column(key).cast("long"), lit(2**63 - 1))
    return {"doc": doc_id, "twin": xxhash64(column(text).cast("string"))}


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct passage per shard."""
    first_occurrence = F.min(struct("doc", "twin", "start")).alias("first")
    return (
        passages.groupBy("shard", "text")
        .agg(first_occurrence)
        .select("shard", "text", "first.*")
    )


def _build_passage_automaton(passages: pa.Table) -> SuffixAutomaton:
    """Build a suffix automaton from the first occurrence of each distinct passage."""
    sorted_passages = passages.sort_by(
        [(name, "ascending") for name in ("doc", "twin", "start")]
    )
    batch = pa.concat_batches(sorted_passages.to_batches())
    _, first_indices = np.unique(
        batch["text"].dictionary_encode().indices.to_numpy(), return_index=True
    )
    return SuffixAutomaton.of(Passages.of(batch.take(np.sort(first_indices))))


def _collect_hot_shard_automata(
    passages: DataFrame, shard_loads: DataFrame, sharding: Sharding, scratch_dir: str
) -> dict[int, bytes]:
    """Build the hottest shards' automata on the executors and collect those that fit the broadcast budget."""

    def build_automaton(reference: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": reference["shard"][:1],
                "automaton": [_build_passage_automaton(reference).to_bytes()],
            }
        )

    max_shards = sharding.broadcast_bytes // (
        sharding.shard_words * _EXPECTED_BYTES_PER_WORD
    )
    hot_shards = [
        row.shard
        for row in shard_loads.orderBy(desc("demand"), "shard")
        .limit(max_shards)
        .collect()
    ]
    if not hot_shards:
        return {}
    reference = _deduplicate_passages(
        passages.filter(col("shard").isin(*hot_shards))
    ).repartition(len(hot_shards), "shard")
    automata = materialize_to_scratch(
        reference.groupBy("shard").applyInArrow(
            build_automaton, "shard long, automaton binary"
        ),
        scratch_dir,
    )
    byte_sizes = dict(automata.selectExpr("shard", "length(automaton)").collect())
    num_within_budget = np.searchsorted(
        np.cumsum([byte_sizes[shard] for shard in hot_shards]),
        sharding.broadcast_bytes,
        "right",
    )
    return dict(
        automata.filter(
            col("shard").isin(*hot_shards[:num_within_budget])
        ).toLocalIterator()
    )


def _match_broadcast_automata(
    automata: Broadcast[Mapping[int, bytes]],
    min_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_shard = automaton = None
    for batch in chunk_batches(batches, "text", _PORTION_BYTES):
        shards = batch["shard"].to_numpy()
        for start, end in pairwise([*find_run_starts(shards).tolist(), len(batch)]):
            if shards[start] != current_shard:
                current_shard = shards[start]
                automaton = SuffixAutomaton.from_bytes(automata.value[shards[start]])
            yield _find_matching_spans(automaton, batch[start:end], min_words)


def _find_spans_by_shard(
    passages: DataFrame,
    shard_loads: DataFrame,
    min_words: int,
    sharding: Sharding,
    num_partitions: int,
) -> DataFrame:
    """Find repeated spans by cogrouping each shard's reference and probe passages, salting skewed shards.

    Reference passages are replicated per salt value (``lane``), and only for salted shards. An unsalted shard already
    has all its passages in one group, so they are shuffled only once.
    """

    def match_group(reference: pa.Table, probes: pa.Table) -> pa.Table:
        automaton = _build_passage_automaton(
            reference if reference.num_rows else probes
        )
        batches = chunk_batches(probes.to_batches(), "text", _PORTION_BYTES)
        return pa.Table.from_batches(
            [_find_matching_spans(automaton, batch, min_words) for batch in batches],
            _SPAN_SCHEMA,
        )

    def group_by_salted_shard(df: DataFrame, salt_expr: str) -> GroupedData:
        salted = df.join(salt_counts, "shard", "left").fillna(1, "lanes")
        salted = salted.selectExpr(
            "shard", "doc", "twin", "start", "text", f"{salt_expr} AS lane"
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return (
            salted.toDF(*salted.columns)
            .repartition(num_partitions, "shard", "lane")
            .groupBy("shard", "lane")
        )

    salt_counts = shard_loads.selectExpr(
        "shard", f"ceil(demand / {sharding.visitor_words}) AS lanes"
    )
    salt_counts = broadcast_if_small(salt_counts.filter("lanes > 1"))
    reference = group_by_salted_shard(
        _deduplicate_passages(passages.join(salt_counts, "shard", "semi")),
        "explode(sequence(0, lanes - 1))",
    )
    return reference.cogroup(
        group_by_salted_shard(passages, "pmod(xxhash64(doc, twin, start), lanes)")
    ).applyInArrow(match_group, _SPAN_DDL)


def _find_matching_spans(
    automaton: SuffixAutomaton, batch: pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    """Return one span per run of consecutive positions where a match of at least ``min_words`` words ends."""
    passages = Passages.of(batch)
    match_ends = np.flatnonzero(automaton.matching_statistics(passages) >= min_words)
    doc_ids, text_hashes, positions = passages.places[:, match_ends]
    run_starts = find_run_starts(
        doc_ids, text_hashes, positions - np.arange(len(match_ends))
    )
    span_starts = positions[run_starts] + 1 - min_words
    span_ends = positions[run_starts] + np.diff(run_starts, append=len(match_ends))
    return pa.record_batch(
        [doc_ids[run_starts], text_hashes[run_starts], span_starts, span_ends],
        _SPAN_SCHEMA,
    )


def _merge_spans(spans_col: str) -> Column:
    """Merge adjacent or overlapping spans. The spans must be sorted, and none may contain another."""
    first_spans = f"filter({spans_col}, (span, i) -> i = 0 OR get({spans_col}, i - 1).end < span.start)"
    last_spans = f"filter({spans_col}, (span, i) -> i = size({spans_col}) - 1 OR span.end < get({spans_col}, i + 1).start)"
    return F.expr(
        f"zip_with({first_spans}, {last_spans}, (first, last) -> struct(first.start AS start, last.end AS end))"
    )


def _strip_spans(text: Column, spans: Column) -> Column:
    """Remove the given word spans from a text. Texts with null spans are not sent to the Python worker."""

    def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for chunk in chunk_slices(texts, _PORTION_BYTES):
            words = Words.of(texts[chunk])
            for i, doc_spans in enumerate(spans[chunk].to_pylist()):
                results.append(
                    words.without(
                        i, [(span["start"], span["end"]) for span in doc_spans]
                    )
                    if doc_spans
                    else None
                )
        return pa.array(results, pa.binary())

    # The UDF is deterministic. It is marked otherwise only to stop Catalyst from re-evaluating it in a filter.
    stripped_text = arrow_udf(cut_spans, "binary").asNondeterministic()(
        when(spans.isNotNull(), text), spans
    )
    return coalesce(stripped_text.cast("string"), text)
