"""Tests for capped water-filling against a reference implementation, and for document sampling."""

import random
from collections import Counter

import pytest

from docloom import frames
from docloom.frames import create_local_df
from docloom.llm.mixing import (
    cycled_weights,
    allocate_capped_targets,
    mix_sources,
    named_weights,
    plan_mixture,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.helpers import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    make_random_text,
    add_colliding_columns,
    words_of,
)


def reference_targets(sizes, weights, epochs, budget_share=1):
    targets, budget = dict.fromkeys(sizes, 0), sum(sizes.values()) * budget_share
    uncapped = {source for source in sizes if weights[source]}
    while uncapped:
        targets |= {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if targets[source] > epochs * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: epochs * sizes[source] for source in over_cap}
        uncapped, budget = uncapped - over_cap, budget - sum(map(targets.get, over_cap))
    return targets


def assert_mixture(rows, weights, epochs):
    """Check (source, size, source_size, target, copies) rows against the reference targets."""
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size, _, _, copies in rows:
        sizes[source] += size
        sampled_sizes[source] += size * copies
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_targets(sizes, weights, epochs)
    for source, _, source_size, target, copies in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(copies - target / (source_size or 1)) < 1
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


def assign_round_robin(sources, weight_cycle=(5, 2, 1)):
    sorted_sources = sorted(set(sources), key=lambda source: (source is None, source))
    return {
        source: weight_cycle[index % len(weight_cycle)]
        for index, source in enumerate(sorted_sources)
    }


def figures(rows):
    return [
        (row.source, len(words_of(row.text)), row.source_size, row.target, row.copies)
        for row in rows
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = rng.choices(
        ["B", "a", "hot", "é", "Ａ", "🚜", None],
        weights=(1, 9, 60, 7, 1, 20, 2),
        k=1500,
    )
    return [
        (doc_id, make_random_text(rng, rng.randrange(40)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("epochs", "budget_share"), [(3, 1), (1.2, 1), (1, 1), (2, 0.1), (2, 5), (0, 1)]
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, epochs, budget_share):
    rng = random.Random(2)
    rows = [
        (source, int(10 ** rng.uniform(-0.5, 6)), rng.choice([0, 0.5, 1, 9.0]))
        for source in range(60)
    ]
    sources_df = create_local_df(
        spark, rows, "source int, source_size long, weight double"
    )
    actual = {
        row.source: row.target
        for row in allocate_capped_targets(sources_df, epochs, budget_share).collect()
    }
    sizes, weights = ({row[0]: row[field] for row in rows} for field in (1, 2))
    assert actual == pytest.approx(
        reference_targets(sizes, weights, epochs, budget_share)
    )


def test_sources_reach_targets_without_python_udfs(spark, corpus):
    planned_df = plan_mixture(documents(spark, corpus), cycled_weights([5, 2, 1]))
    rows = figures(planned_df.collect())
    assert len(rows) == len(corpus)
    assert {copies for *_, copies in rows} == {0, 1, 2, 3}
    assert_mixture(rows, assign_round_robin(source for *_, source in corpus), 3)
    assert not any(
        node in get_physical_plan(planned_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_sampling_depends_on_seed_not_partitioning_or_join_strategy(
    spark, corpus, monkeypatch
):
    docs = documents(spark, corpus)
    weighting = named_weights({"hot": 1, None: 4, "a": 2})
    planned_rows = plan_mixture(docs, weighting, max_epochs=2.5).collect()
    assert_mixture(figures(planned_rows), Counter({"hot": 1, None: 4, "a": 2}), 2.5)
    assert set(plan_mixture(docs, weighting, max_epochs=2.5, seed=1).collect()) != set(
        planned_rows
    )
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    mixed_df = mix_sources(docs.repartition(5), weighting, max_epochs=2.5)
    assert_same_rows(
        mixed_df, [row[:4] for row in planned_rows for _ in range(row.copies)]
    )


def test_handles_edge_case_rows(spark):
    docs = add_colliding_columns(
        documents(spark, make_edge_case_rows()), "target", "copies"
    )
    rows = plan_mixture(docs, cycled_weights([5, 2, 1])).collect()
    assert_same_rows([row[:4] for row in rows], make_edge_case_rows())
    assert_mixture(figures(rows), assign_round_robin(row.source for row in rows), 3)
    assert_colliding_columns_preserved(rows)
    mixed_df = mix_sources(docs, cycled_weights([5, 2, 1]))
    assert mixed_df.columns == docs.columns
    assert {(row.target, row.copies) for row in mixed_df.collect()} == {
        ("target", "copies")
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), cycled_weights([1])).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        named_weights({"a": -1})
