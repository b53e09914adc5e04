"""Tests for mixing sources to exact word budgets."""

import random
from collections import Counter

import pytest

from courtside.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import get_final_plan, collect_sorted


def make_skewed_sources():
    rng = random.Random(0)
    sources = ["web"] * 300 + ["Books"] * 10 + ["code"] * 60 + ["é"] * 40 + [None] * 30
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 40)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(500 + i, text, None, "code") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(600, " ", "en", "blank"), (None, "no id", "en", "web")]
    return rows + [(601, "one row\nagain ", "en", "echo")] * 50


def word_count(text):
    return len((text or "").encode().split())


def test_redistributes_excess_budget_of_capped_sources_by_weight(spark):
    sizes = {"A": 10, "a": 40, "b": 100, None: 50}
    docs = documents(
        spark, [(size, "w " * size, "en", source) for source, size in sizes.items()]
    )
    # With a 300-word budget, "A" and null hit their caps immediately; "a" does once their excess is redistributed.
    mix_plan = plan_mix(docs, (5, 2, 1), budget=1.5, max_epochs=2)
    expected = [(None, 100, 100), ("A", 20, 20), ("a", 80, 80), ("b", 100, 100)]
    assert collect_sorted(mix_plan, "source", "target", "taken") == expected
    assert collect_sorted(plan_mix(docs, (1,), budget=9, max_epochs=2), "taken") == [
        (20,),
        (80,),
        (100,),
        (200,),
    ]


@pytest.mark.parametrize("budget", [0.07, 1.5])
def test_mix_matches_planned_word_counts_regardless_of_partitioning(
    spark, configure, budget
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = with_clashing_columns(documents(spark, make_skewed_sources()))
    texts = dict(row[:2] for row in make_skewed_sources())
    mix_plan = plan_mix(docs, (5, 2, 1), budget, 2).collect()
    words_per_source = Counter()
    words_per_doc = Counter()
    for row in mix_plan:
        assert (
            row.size == word_count(texts[row.doc_id]) and 0 <= row.taken <= 2 * row.size
        )
        words_per_source[row.source] += row.taken
        words_per_doc[row.doc_id] += row.taken
    targets = {row.source: row.target for row in mix_plan}
    assert len(mix_plan) == len(
        make_skewed_sources()
    ) and words_per_source == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(
        budget * sum(row.size for row in mix_plan)
    )

    mixed = mix_sources(docs.repartition(5), (5, 2, 1), budget, 2)
    actual_words_per_doc = Counter()
    truncated_per_source = Counter()
    for row in mixed.collect():
        assert texts[row.doc_id].startswith(row.text)
        actual_words_per_doc[row.doc_id] += word_count(row.text)
        truncated_per_source[row.source] += row.text != texts[row.doc_id]
    assert (
        actual_words_per_doc == words_per_doc
        and max(truncated_per_source.values()) <= 1
        and mixed.dtypes == docs.dtypes
    )


def test_accepts_weights_dataframe_and_sample_depends_on_seed(spark):
    docs = documents(spark, make_skewed_sources())
    weights = spark.sql(
        "SELECT * FROM VALUES ('web', 3), (NULL, 1), ('code', -1) AS weights(source, weight)"
    )
    mixes = [mix_sources(docs, weights, 0.1, seed=seed) for seed in (1, 2)]
    first, second = (collect_sorted(mixed, "source", "doc_id") for mixed in mixes)
    assert {source for source, _ in first} == {"web", None} and first != second
    assert (
        get_final_plan(mixes[0]).count("Exchange hashpartitioning") == 1
    ), "only the rows at the cuts are shuffled"


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), (1,)).isEmpty()
