"""Tests for exact deduplication, with and without heavy hitters."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtside.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_heavy_hitters,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import get_final_plan, sort_rows, collect_sorted


def copies():
    """Generate skewed rows: a third are whitespace variants of one text, and the rest form small groups."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\xa0b",
        "AB",
        *(random_text(rng, 1) for _ in range(400)),
    ]
    texts += [
        rng.choice(["hot text", "hot\ttext", " h ot\r\ntext", "hottext"])
        for _ in range(200)
    ]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    for text, group in groups.items():
        digest, (_, keep_id) = hashlib.sha256(text.encode()).hexdigest(), min(group)
        yield from (
            (doc_id, keep_id, len(group), doc_id == keep_id, digest)
            for _, doc_id in group
        )


@pytest.mark.parametrize(
    "support", [1e-4, 0.1, 0.9], ids=["all groups heavy", "one heavy", "none heavy"]
)
def test_groups_are_independent_of_heavy_hitter_threshold(spark, support):
    docs = with_clashing_columns(documents(spark, copies()))
    expected = sort_rows(reference_exact_duplicates(copies()))
    assert collect_sorted(exact_duplicate_groups(docs, support)) == expected
    expected_docs = docs.where(F.col("doc_id").isin([row[1] for row in expected]))
    assert collect_sorted(drop_exact_duplicates(docs, support)) == collect_sorted(
        expected_docs
    )


def test_find_heavy_hitters_has_no_false_negatives_or_positives(spark):
    digest_expr = "CASE WHEN id >= 27000 THEN 'late' WHEN id % 19 = 0 THEN 'spread' ELSE string(id div 3) END AS digest"
    digests = spark.range(0, 30_000, 1, 7).selectExpr(digest_expr, "id AS standing")
    assert collect_sorted(find_heavy_hitters(digests, 30_000, 0.04)) == [
        ("late", 27_000, 3_000),
        ("spread", 0, 1_422),
    ]


def test_plan_filters_heavy_hitter_duplicates_before_shuffle_without_python_udfs(spark):
    plan = get_final_plan(drop_exact_duplicates(documents(spark, copies())))
    assert re.search(
        r"(?s)Exchange hashpartitioning\(digest.*Filter \(isnull\(winner.*BroadcastHashJoin",
        plan,
    )
    assert not re.search("Python|Pandas|InArrow", plan)


def test_deduplicates_identical_rows_and_prefers_non_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "b"), (2, "b"), (None, "c")])
    assert collect_sorted(drop_exact_duplicates(docs), "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (2, "b"),
    ]
    assert exact_duplicate_groups(docs).agg(F.count("kept")).first()[0] == 5


def test_empty_input_returns_no_groups(spark):
    empty_docs = documents(spark, [])
    assert (
        exact_duplicate_groups(empty_docs).isEmpty()
        and drop_exact_duplicates(empty_docs).isEmpty()
    )
