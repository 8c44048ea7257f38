"""Assign routing keys to corpus passages so that identical word windows always get the same key.

Streaming every document through every shard's automaton would be quadratic. Instead, each window is keyed by its
anchor, the shingle in it with the smallest hash (winnowing; Schleimer et al., 2003). Identical windows share an anchor.
A window whose anchor occurs only once has no duplicates and needs no routing. For any other anchor, all occurrences are
routed to the same text segment, chosen from those that contain it. The anchors of duplicated text tend to map to the
same segment, so their windows merge back into long passages. Anchors are only used for routing, so hash collisions
affect performance but not correctness.

Input and output rows have ``doc``, ``twin``, ``start`` (word offset in the document) and ``text`` (bytes).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from docloom.frames import aggregate
from docloom.llm.batches import (
    GOLDEN_RATIO_64,
    chunk_batches,
    sizes_to_run_ids,
    concat_ranges,
    find_run_starts,
    mix64,
)
from docloom.llm.frames import salted_join, materialize_to_scratch
from docloom.llm.words import Words

# Number of windows per document segment. Passages never cross a segment boundary.
SEGMENT_SIZE = 256

# An anchor with more occurrences than this is too coarse a routing key, as it may cover any number of distinct windows.
HOT_ANCHOR_THRESHOLD = 64

_PASSAGE_KEYS = ["doc", "twin", "start"]
_PORTION_BYTES = 1 << 20


def route_passages(
    texts: DataFrame,
    window: int,
    folder: str,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return the passages that may contain a duplicate window, with their ``route`` key and number of ``words``.

    Windows with hot anchors are rerouted by the hash of the full window. This bounds the distinct text per routing
    key, however many copies or contexts a passage has. Intermediate results are materialized in ``folder``.
    """
    passages = _route_by_anchor(
        texts, window, max(1, window // 3), hot_threshold, folder
    )
    hot_passages = passages.filter("route IS NULL")
    if hot_passages.isEmpty():
        return passages
    return passages.filter("route IS NOT NULL").unionByName(
        _route_each_window(hot_passages, window, folder)
    )


def _route_each_window(passages: DataFrame, window: int, folder: str) -> DataFrame:
    """Route each distinct text as a document keyed by its digest, then join the pieces back to all its occurrences."""
    hashed = passages.selectExpr(
        *_PASSAGE_KEYS,
        "text",
        "struct(xxhash64(text) AS doc, xxhash64(1, text) AS twin) digest",
    )
    text_counts = materialize_to_scratch(
        aggregate(hashed, ["digest", "text"], "count(*) AS uses"), folder
    )
    # Two copies are enough to mark all of a text's windows as duplicates.
    texts = text_counts.selectExpr(
        "digest.*", "0L AS start", "text", "explode(sequence(1, least(uses, 2)))"
    )
    pieces = aggregate(
        _route_by_anchor(texts, window, window, None, folder),
        ["struct(doc, twin) AS digest"],
        "array_distinct(collect_list(struct(start AS shift, text, route, words))) AS pieces",
    )
    pieces = materialize_to_scratch(
        pieces.join(text_counts.drop("text"), "digest"), folder
    )
    joined = salted_join(hashed.drop("text"), pieces, ["digest"]).selectExpr(
        *_PASSAGE_KEYS, "inline(pieces)"
    )
    return materialize_to_scratch(
        joined.selectExpr(
            "doc", "twin", "start + shift AS start", "text", "route", "words"
        ),
        folder,
    )


def _route_by_anchor(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    hot_threshold: int | None,
    folder: str,
) -> DataFrame:
    texts = texts.select(*_PASSAGE_KEYS, "text")
    runs = texts.mapInArrow(
        partial(_find_anchor_runs, window, anchor_words),
        "doc long, twin long, start long, first int, windows int, anchor long, stretch long",
    )
    anchors = runs.groupBy("anchor").agg(
        count("*").alias("uses"), F.min("stretch").alias("route")
    )
    if hot_threshold is not None:
        anchors = anchors.withColumn(
            "route", when(col("uses") <= hot_threshold, col("route"))
        )
    repeated_anchors = materialize_to_scratch(anchors.filter("uses > 1"), folder)
    candidates = salted_join(
        runs.drop("stretch"), repeated_anchors, ["anchor"]
    ).groupBy(*_PASSAGE_KEYS)
    candidates = candidates.agg(
        expr("sort_array(collect_set(struct(first, windows, route))) AS runs")
    )
    # Materialize here so that the runs' shuffle files are removed from disk before the texts are shuffled.
    candidates = materialize_to_scratch(
        candidates.select(*_PASSAGE_KEYS, _merge_adjacent_runs("runs").alias("runs")),
        folder,
    )
    passages = texts.join(candidates, _PASSAGE_KEYS).mapInArrow(
        partial(_extract_passages, window),
        "doc long, twin long, start long, text binary, route long, words long",
    )
    return materialize_to_scratch(passages, folder)


def _merge_adjacent_runs(runs_col: str) -> Column:
    """Merge adjacent runs of windows that share a routing key. The input array must be sorted."""

    def is_boundary(run: str, next_run: str) -> str:
        return f"NOT ({run}.first + {run}.windows <=> {next_run}.first AND {run}.route <=> {next_run}.route)"

    first_runs = f"filter({runs_col}, (run, i) -> {is_boundary(f'get({runs_col}, i - 1)', 'run')})"
    last_runs = f"filter({runs_col}, (run, i) -> {is_boundary('run', f'get({runs_col}, i + 1)')})"
    merged = "struct(head.first AS first, tail.first + tail.windows - head.first AS windows, head.route AS route)"
    return expr(f"zip_with({first_runs}, {last_runs}, (head, tail) -> {merged})")


def _find_anchor_runs(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows anchored at the same shingle occurrence."""
    for batch in chunk_batches(batches, "text", _PORTION_BYTES):
        words = Words.of(batch["text"])
        window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        if not window_counts.any():
            continue
        shingles = _shingle_hashes(words.hashes(), anchor_words)
        row_idx, offsets = sizes_to_run_ids(window_counts), concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        anchor_idx = _sliding_argmin(shingles, window - anchor_words + 1)[
            words.offsets[row_idx] + offsets
        ]
        run_starts = find_run_starts(anchor_idx)
        doc, doc_subkey, start = (
            batch[name].to_numpy()[row_idx[run_starts]] for name in _PASSAGE_KEYS
        )
        segment_hash = mix64(
            mix64(doc).view(np.int64)
            + doc_subkey
            + (start + offsets[run_starts]) // SEGMENT_SIZE
        )
        yield pa.record_batch(
            {
                "doc": doc,
                "twin": doc_subkey,
                "start": start,
                "first": offsets[run_starts].astype(np.int32),
                "windows": np.diff(run_starts, append=len(row_idx)).astype(np.int32),
                "anchor": shingles[anchor_idx[run_starts]].view(np.int64),
                "stretch": segment_hash.view(np.int64),
            }
        )


def _shingle_hashes(hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    shingles = np.zeros(len(hashes) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        shingles = shingles * GOLDEN_RATIO_64 + hashes[shift : shift + len(shingles)]
    return mix64(shingles)


def _sliding_argmin(values: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``span`` values, doubling the width each step."""
    positions, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        width = width + step
    return positions


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent windows with the same routing key and segment into a passage, joining words with single spaces."""
    for batch in chunk_batches(batches, "text", _PORTION_BYTES):
        offsets, window_counts, routes = batch["runs"].flatten().flatten()
        run_idx = sizes_to_run_ids(window_counts.to_numpy())
        row_idx = pc.list_parent_indices(batch["runs"]).to_numpy()[run_idx]
        offsets = concat_ranges(offsets.to_numpy(), window_counts.to_numpy())
        start = batch["start"].to_numpy()[row_idx] + offsets
        route = routes.fill_null(0).to_numpy()[run_idx]
        has_route = np.asarray(routes.is_valid())[run_idx]
        passage_starts = find_run_starts(
            row_idx,
            route,
            has_route,
            start // SEGMENT_SIZE,
            offsets - np.arange(len(offsets)),
        )
        word_counts = np.diff(passage_starts, append=len(run_idx)) + window - 1
        words = Words.of(batch["text"])
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_idx[passage_starts]),
                "twin": batch["twin"].take(row_idx[passage_starts]),
                "start": start[passage_starts],
                "text": words.joined(
                    words.offsets[row_idx[passage_starts]] + offsets[passage_starts],
                    word_counts,
                ),
                "route": routes.take(run_idx[passage_starts]),
                "words": word_counts,
            }
        )
