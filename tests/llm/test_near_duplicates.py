"""Tests for the size-aware Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from courtside.llm import set_join
from courtside.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from courtside.llm.set_join import JoinSettings, cheapest_boundary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import sort_rows, collect_sorted, reference_connected_components


def shingles(text, width):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_near_duplicates(rows, width, similarity):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    component_ids = reference_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(shingle_sets, 2)
        if a and len(a & b) >= Fraction(str(similarity)) * len(a | b)
    )
    return sort_rows(
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets
    )


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def families(seed):
    """Generate clusters of varying-length texts by successive small edits, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS * 2)
    for size in (1, 2, 3, 5, 8, 12, 20, 30, 50, 80, 150, 400):
        variants = [random_text(rng, size)]
        for _ in range(24):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 16)
                )
            )
        texts += [*variants, variants[0].upper()]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "similarity", "settings"),
    [
        (4, 0.85, JoinSettings()),
        (5, 0.8, JoinSettings(boundary=1, shard_load=300, first_probes=1)),
        (2, 0.7, JoinSettings(boundary=40, shard_load=1_000, first_probes=2)),
        (1, 0.55, JoinSettings(boundary=5, shard_load=100, first_probes=3)),
        (3, 1.0, JoinSettings()),
    ],
    ids=["by cost", "all heavy", "mostly light", "single words", "equal sets"],
)
def test_groups_match_brute_force_reference(spark, width, similarity, settings):
    rows = families(width)
    groups = near_duplicate_groups(
        documents(spark, rows), width, similarity, settings=settings, block_bytes=30_000
    )
    assert collect_sorted(groups) == brute_force_near_duplicates(
        rows, width, similarity
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [(size, " ".join(f"w{i}" for i in range(size))) for size in (16, 20, 25, 32)]
    rows += [(1, "É É"), (2, "é é")]
    groups = near_duplicate_groups(documents(spark, rows), width=1, similarity=0.8)
    assert collect_sorted(groups, "doc_id", "component_id") == [
        (1, 1),
        (2, 2),
        (16, 16),
        (20, 16),
        (25, 16),
        (32, 32),
    ]


def test_large_star_shaped_component_requires_few_visits(spark, monkeypatch):
    original = [f"w{i}" for i in range(60)]
    num_copies = 3_000
    rng = random.Random(1)
    rows = [(num_copies, " ".join(original))]
    for doc_id in range(num_copies):
        edit_positions = rng.sample(range(60), 6)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{doc_id}-{i}" if i in edit_positions else word
                    for i, word in enumerate(original)
                ),
            )
        )
    visit_counts, find_visits = [], set_join._visits

    def visits_spy(*args):
        visit_counts.append(find_visits(*args).count())
        return find_visits(*args)

    monkeypatch.setattr(set_join, "_visits", visits_spy)
    groups = near_duplicate_groups(
        documents(spark, rows), 1, 0.8, settings=JoinSettings(None, 12_000, 4)
    )
    assert collect_sorted(groups.groupBy("component_id").count()) == [
        (0, num_copies + 1)
    ]
    assert 0 < sum(visit_counts) < num_copies


def test_cheapest_boundary_depends_on_scan_cost(spark):
    set_ids = spark.range(400)
    rare_prefixes = set_ids.select(F.expr("sequence(10 * id, 10 * id + 3) AS prefix"))
    common_prefixes = set_ids.select(F.expr("sequence(id % 5, id % 5 + 3) AS prefix"))
    assert [cheapest_boundary(rare_prefixes), cheapest_boundary(common_prefixes)] == [
        1,
        4,
    ]


def test_drop_near_duplicates_preserves_columns_and_handles_edge_cases(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 150_000)
    short_text = random_text(rng, 40)
    rows = [
        (7, long_text),
        (3, apply_random_edits(rng, long_text, 50)),
        (5, None),
        (6, ""),
    ]
    rows += [(doc_id, short_text) for doc_id in (4, 4, 9, None)]
    docs = with_clashing_columns(documents(spark, rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted(deduped, "doc_id", "component_id") == [
        (doc_id, "component_id") for doc_id in (None, 3, 4, 4, 5, 6)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("width", "similarity"), [(0, 0.8), (5, 0.5), (5, 1.1)])
def test_rejects_invalid_parameters(spark, width, similarity):
    with pytest.raises(ValueError, match="similarity"):
        near_duplicate_groups(documents(spark, []), width, similarity)
