"""Weighted source mixing using capped water-filling, implemented entirely with DataFrame expressions.

A word budget is allocated to sources in proportion to their weights. Each source is capped at ``max_epochs``
repetitions, and any excess is redistributed to the others until none exceeds its cap. For example, a source with 2.4
epochs contributes every document twice, plus a seeded sample of documents covering 40 percent of its words.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from docloom.frames import create_local_df
from docloom.llm.frames import (
    join_lookup,
    column,
    add_group_offsets,
    materialize_to_scratch,
    make_unique_column_name,
    word_count,
)
from docloom.operators.joins import Lookup
from docloom.operators.ordered import with_row_number
from docloom.sources.storage import temporary_folder

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Build a weighting that looks up sources by name, using ``default_weight`` for unlisted sources."""
    _validate_amounts(*weights.values(), default_weight)

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        return join_lookup(sources_df, weights_df, source=col("source")).fillna(
            float(default_weight), "weight"
        )

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Build a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    _validate_amounts(*weights)

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_number(
            sources_df.withColumn("unnamed", isnull("source")),
            [],
            ["unnamed", "source"],
            "place",
        )
        weight_idx = ((col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        )

    return assign_weights


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    *,
    max_epochs: float = 3,
    budget_share: float = 1.0,
    size: Column | None = None,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add the per-source ``source_size`` and ``target`` and the per-document number of ``copies``.

    The budget is ``budget_share`` times the total ``size``, which defaults to the word count of ``text``. If the caps
    sum to less than the budget, every source is allocated its cap. Documents are never split, so a source deviates from
    its target by at most half a document. No document gets more than ``ceil(max_epochs)`` copies. Sampling depends
    only on the keys, sizes and seed, not on partitioning.

    Null is treated as a regular source, and null or empty texts have size 0. Sources with zero size or weight get no
    copies. Rows of a source that share a key, including null, all count towards its size and are sampled together. The
    three added columns replace existing columns of the same name. Empty input returns no rows.
    """
    _validate_amounts(max_epochs, budget_share)
    source_name = column(source).cast("string")
    sample_hash = xxhash64(lit(seed), column(key).cast("string"))
    size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    with temporary_folder(docs.sparkSession, "mixture") as scratch_dir:
        doc_sizes_df = docs.select(
            source_name.alias("source"), sample_hash.alias("draw"), size.alias("size")
        )
        sizes_df = materialize_to_scratch(
            doc_sizes_df.groupBy("source", "draw").agg(F.sum("size").alias("size")),
            scratch_dir,
        )
        sources_df = materialize_to_scratch(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
            scratch_dir,
        )
        weighted_df = materialize_to_scratch(
            weighting(sources_df).select("source", "source_size", "weight"), scratch_dir
        )
        quota_col = make_unique_column_name(docs, "quota")
        plan_df = _join_sources(
            docs,
            source_name,
            _compute_quotas(
                sizes_df, allocate_capped_targets(weighted_df, max_epochs, budget_share)
            ),
            quota_col,
        )
    has_extra_copy = coalesce(sample_hash <= col(f"{quota_col}.last_draw"), lit(False))
    return plan_df.withColumns(
        {
            "source_size": col(f"{quota_col}.source_size"),
            "target": col(f"{quota_col}.target"),
            "copies": col(f"{quota_col}.epochs") + has_extra_copy.cast("long"),
        }
    ).drop(quota_col)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    **options,
) -> DataFrame:
    """Replicate each document by its copy count from :func:`plan_mixture`, leaving all columns unchanged."""
    packed_df = docs.select(
        struct("*").alias("document"),
        word_count(text).alias("size"),
        column(source).alias("source"),
        column(key).alias("doc_id"),
    )
    plan_df = plan_mixture(packed_df, weighting, size=col("size"), **options)
    return plan_df.selectExpr(
        "document", "explode(array_repeat(0, CAST(copies AS INT)))"
    ).select("document.*")


def allocate_capped_targets(
    sources_df: DataFrame, max_epochs: float, budget_share: float = 1.0
) -> DataFrame:
    """Add a ``target`` column computed from ``source_size`` and ``weight`` by capped water-filling.

    Uncapped sources get ``level`` words per unit of weight. Each iteration clamps the sources that have reached their
    cap and raises the level to redistribute the excess. Only three aggregates per iteration are sent to the driver.
    """
    cap = col("source_size") * float(max_epochs)
    level, prev_num_uncapped = 0.0, None
    while True:
        is_capped = cap <= col("weight") * level
        num_uncapped, uncapped_weight, remaining_budget = sources_df.agg(
            count_if(~is_capped),
            F.sum(when(~is_capped, col("weight"))),
            F.sum("source_size") * float(budget_share)
            - F.sum(when(is_capped, cap).otherwise(0)),
        ).first()
        if num_uncapped == prev_num_uncapped or not uncapped_weight:
            return sources_df.withColumn("target", least(cap, col("weight") * level))
        level = max(level, remaining_budget / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _compute_quotas(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and ``last_draw``, the inclusive hash cutoff for its fractional epoch."""
    epochs_expr = "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
    quotas_df = targets_df.selectExpr("source", "source_size", "target", epochs_expr)
    offsets_df = add_group_offsets(sizes_df, ["source"], ["draw"], "size", "before")
    offsets_df = _join_sources(offsets_df, col("source"), quotas_df, "own")
    sampled_df = offsets_df.filter(
        "before + size / 2 < own.target - own.epochs * own.source_size"
    )
    return join_lookup(
        quotas_df,
        sampled_df.groupBy("source").agg(F.max("draw").alias("last_draw")),
        source=col("source"),
    )


def _join_sources(
    df: DataFrame, source: Column, sources_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the matching ``sources_df`` row as a struct, using a broadcast join if the table is small, else salting."""
    key = make_unique_column_name(df, "key")
    lookup = Lookup.of(
        sources_df.select(struct("source").alias(key), struct("*").alias(output_col))
    )
    return lookup.join(df.withColumn(key, struct(source.alias("source"))), [key]).drop(
        key
    )


def _validate_amounts(*amounts: float) -> None:
    if not amounts or not all(0 <= amount < math.inf for amount in amounts):
        raise ValueError("Weights, epochs and budgets must be finite and not negative.")
