"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some segment differs in at
most one bit. Each segment is indexed once per bit with that bit masked out, so such fingerprints share a signature.
An equi-join on signatures generates candidate pairs, which are then filtered by their full Hamming distance.

Only distinct fingerprints are searched, so exact duplicates add no cost. Fingerprints that share a skewed segment value
are matched with each other on variants of the whole fingerprint instead, which bounds bucket size. No pair is missed.
"""

from collections.abc import Iterable
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    getbit,
    isnull,
    lit,
    struct,
    xxhash64,
)

from docloom.frames import aggregate, broadcast_if_small
from docloom.llm.batches import chunk_slices, to_utf8_bytes
from docloom.llm.components import connected_components
from docloom.llm.frames import (
    join_lookup,
    column,
    salted_join,
    materialize_to_scratch,
    make_unique_column_name,
)
from docloom.sources.storage import temporary_folder

BITS = 64
HASH_SEED = 42
MAX_HAMMING_DISTANCE = 5

# Buckets with more distinct fingerprints per segment value than this skip pairwise comparison.
DENSE_BUCKET_THRESHOLD = 128

_PORTION_BYTES = 4 << 20
_SHINGLES_PER_CHUNK = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is
    treated as a single shingle. Null and blank texts get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def simhash(texts: pa.Array) -> pa.Array:
        utf8_texts = (
            text
            for chunk in chunk_slices(texts, _PORTION_BYTES)
            for text in to_utf8_bytes(texts[chunk])
        )
        return pa.array(
            [_simhash(text.lower().split(), shingle_words) for text in utf8_texts],
            pa.int64(),
        )

    return arrow_udf(simhash, "long")(text.cast("string"))


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    text: str = "text",
    key: str = "doc_id",
    crowd: int = DENSE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash``.
    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the component, and ``kept`` flags the document with that id.

    Texts are never truncated. Null and blank texts share fingerprint 0 and so form one group. Null ids sort last, so
    ``component_id`` is null only if every id in the group is. Ties on id go to the smaller ``text_hash``, and duplicate
    rows get identical results. Other columns are ignored, and empty input produces empty output.
    """
    hash_cols = fingerprint(column(text), shingle_words).alias(
        "fingerprint"
    ), _text_hash(text).alias("text_hash")
    fingerprints = materialize_to_scratch(
        docs.select(column(key).alias("doc_id"), *hash_cols)
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    with temporary_folder(docs.sparkSession, "simhash") as scratch_dir:
        row_count = count("*").alias("uses")
        distinct_fingerprints = materialize_to_scratch(
            fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first"), row_count
            ),
            scratch_dir,
        )
        edges = find_near_fingerprint_pairs(
            distinct_fingerprints.select("fingerprint"),
            max_distance,
            scratch_dir,
            crowd,
        )
        components = connected_components(edges, scratch_dir).toDF(
            "fingerprint", "component"
        )
        members = distinct_fingerprints.join(components, "fingerprint")
        representatives = materialize_to_scratch(
            members.groupBy("component").agg(F.min("first").alias("leader"), row_count),
            scratch_dir,
        )
        with_representatives = distinct_fingerprints.join(
            salted_join(components, representatives, ["component"]),
            "fingerprint",
            "left",
        )
        groups = materialize_to_scratch(
            with_representatives.selectExpr(
                "fingerprint", "coalesce(leader, first) AS leader", "uses"
            )
        )
    return salted_join(fingerprints, groups, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, *, text: str = "text", key: str = "doc_id", **options
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`simhash_groups` group. Exact duplicates are dropped too."""
    groups = simhash_groups(docs, text=text, key=key, **options)
    keep_col = make_unique_column_name(docs, "fate")
    row_counts = groups.groupBy("doc_id", "text_hash", "kept").count()
    duplicate_keys = row_counts.filter("NOT kept OR count > 1").select(
        "doc_id", "text_hash", col("kept").alias(keep_col)
    )
    duplicate_keys = materialize_to_scratch(duplicate_keys)
    flagged_docs = join_lookup(
        docs,
        broadcast_if_small(duplicate_keys),
        doc_id=column(key),
        text_hash=_text_hash(text),
    )
    unique_docs = flagged_docs.filter(isnull(keep_col))
    if duplicate_keys.filter(keep_col).isEmpty():
        return unique_docs.drop(keep_col)
    deduplicated_docs = (
        flagged_docs.filter(keep_col)
        .withColumn(keep_col, struct(column(key), _text_hash(text)))
        .dropDuplicates([keep_col])
    )
    return unique_docs.drop(keep_col).union(deduplicated_docs.drop(keep_col))


def find_near_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    scratch_dir: str,
    crowd: int = DENSE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find all ``(one, other)`` pairs of distinct fingerprints within ``max_distance`` bits. Pairs may repeat.

    ``crowd`` is the dense bucket threshold and only determines which of two exact searches finds a pair.
    Intermediate results are written to ``scratch_dir``.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {MAX_HAMMING_DISTANCE} bits."
        )
    num_segments = max_distance // 2 + 1
    segments = [
        range(start, end)
        for start, end in pairwise(
            BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    segment_values = fingerprints.selectExpr(
        "fingerprint",
        f"explode({_long_array_literal(map(_bitmask, segments))}) AS segment",
    )
    segment_values = segment_values.selectExpr("*", "fingerprint & segment AS value")
    dense_buckets = materialize_to_scratch(
        aggregate(segment_values, ["segment", "value"], "count(*) AS uses").filter(
            col("uses") > crowd
        ),
        scratch_dir,
    )
    is_near = expr(f"bit_count(one ^ other) <= {max_distance}")
    if dense_buckets.isEmpty():
        return _find_signature_pairs(
            fingerprints.withColumn("dense", lit(False)), segments
        ).filter(is_near)
    dense_fingerprints = materialize_to_scratch(
        salted_join(segment_values, dense_buckets, ["segment", "value"])
        .select("fingerprint")
        .distinct(),
        scratch_dir,
    )
    flagged = fingerprints.join(
        dense_fingerprints.withColumn("dense", lit(True)), "fingerprint", "left"
    ).fillna(False, "dense")
    return (
        _find_signature_pairs(flagged, segments)
        .union(_find_midpoint_pairs(dense_fingerprints, max_distance))
        .filter(is_near)
    )


def _find_signature_pairs(fingerprints: DataFrame, segments: list[range]) -> DataFrame:
    """Find candidate pairs with at most one ``dense`` fingerprint, so one join side is small in every bucket."""
    masks = _long_array_literal(
        _bitmask(set(segment) - {wildcard})
        for segment in segments
        for wildcard in segment
    )
    repartitioned = fingerprints.repartition(
        fingerprints.sparkSession.sparkContext.defaultParallelism, "fingerprint"
    )
    index = repartitioned.selectExpr("*", f"posexplode({masks}) AS (wildcard, mask)")
    index = index.selectExpr(
        "wildcard", "fingerprint & mask AS variant", "fingerprint", "dense"
    )
    sparse_index = index.filter("NOT dense").selectExpr(
        "wildcard", "variant", "fingerprint AS one"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast a 64x larger index.
    candidates = sparse_index.hint("merge").join(
        index.withColumnRenamed("fingerprint", "other"), ["wildcard", "variant"]
    )
    # Identical segments match at every wildcard position, so keep only the first.
    is_first_match = (getbit(expr("one ^ other"), "wildcard") == 1) | col(
        "wildcard"
    ).isin(*map(min, segments))
    return candidates.filter(is_first_match & expr("dense OR one < other")).select(
        "one", "other"
    )


def _find_midpoint_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs with a meet-in-the-middle search, flipping up to half of ``max_distance`` bits on each side."""

    def generate_variants(col_name: str, radius: int) -> DataFrame:
        flip_masks = _long_array_literal(
            _bitmask(bits)
            for size in range(radius + 1)
            for bits in combinations(range(BITS), size)
        )
        variants = fingerprints.selectExpr(
            f"fingerprint AS {col_name}", f"explode({flip_masks}) AS flips"
        )
        return variants.selectExpr(col_name, f"{col_name} ^ flips AS midpoint").hint(
            "merge"
        )

    candidates = generate_variants("one", max_distance // 2).join(
        generate_variants("other", (max_distance + 1) // 2), "midpoint"
    )
    return candidates.filter("one < other").select("one", "other")


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _text_hash(text: str) -> Column:
    return xxhash64(column(text).cast("string"))


def _bitmask(bits: Iterable[int]) -> int:
    """Return a signed long with the given bits set."""
    unsigned = sum(1 << bit for bit in bits)
    return unsigned - (unsigned >> (BITS - 1) << BITS)


def _long_array_literal(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
