"""Tests for the built-in corpus jobs on the sample tables, using reference SQL or held-out documents."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtside.llm import queries
from courtside.llm.__main__ import main
from courtside.llm.tokens import tokenizer_file
from courtside.sources.raw import read_source
from courtside.sql_text import read_sql_text
from tests.llm.corpora import run_corpus_sql
from tests.support import assert_same_result, collect_sorted


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("nearest_embeddings", "medium_dir"),
        ("exact_duplicates", "medium_dir"),
        ("near_duplicates", "medium_dir"),
        ("repeated_passages", "small_dir"),
    ],
)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = getattr(queries, name)(spark, data_dir)
    assert_same_result(
        result.dtypes,
        result.collect(),
        run_corpus_sql(data_dir, read_sql_text("courtside.llm", name)),
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, job, label
):
    labels = read_source(spark, medium_dir, "labels")
    flipped_label_expr = (
        f"if(crc32(string(doc_id)) % 5 = 0, 1 - {label}, {label}) AS {label}"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    held_out = job(spark, str(tmp_path)).where("held_out").join(labels, "doc_id")
    y_true, y_pred = np.array(collect_sorted(held_out, label, "predicted")).T
    assert np.mean(y_true == y_pred) > 0.93
    assert all(
        np.mean(y_pred[y_true == class_id] == class_id) > 0.7 for class_id in (0, 1)
    )


def test_identifies_languages_of_held_out_documents(spark, medium_dir):
    result = queries.document_languages(spark, medium_dir).join(
        read_source(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        result.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.99
    )
    assert result.selectExpr("avg(int(rejected))").first()[0] < 0.01


def test_detects_licences_without_false_positives(spark, medium_dir):
    reference_sql = """
        SELECT doc_id, CASE WHEN text LIKE '%MIT License%' THEN 'MIT' WHEN text LIKE '%Apache License%' THEN 'Apache'
                            WHEN text LIKE '%GNU General%' THEN 'GPL' WHEN text LIKE '%CC BY-NC%' THEN 'CC-BY-NC'
                            WHEN text LIKE '%All rights reserved%' THEN 'proprietary' ELSE 'none' END
        FROM documents ORDER BY doc_id
    """
    actual = collect_sorted(
        queries.document_licences(spark, medium_dir), "doc_id", "licence"
    )
    assert actual == run_corpus_sql(medium_dir, reference_sql).fetchall()


def test_packing_manifest_covers_all_tokens_with_little_padding(spark, medium_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    expected = []
    for doc_id, text in collect_sorted(
        read_source(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]), len(ids))
            for start in range(0, len(ids), 2048)
        ]
    pieces = queries.packed_pieces(spark, medium_dir)
    assert (
        collect_sorted(pieces, "doc_id", "start", "ids_crc32", "doc_tokens") == expected
    )
    assert (
        pieces.selectExpr("sum(length) / count(DISTINCT sequence_id) / 2048").first()[0]
        > 0.99
    )


def test_cli_writes_source_mix_that_meets_targets(spark, small_dir, tmp_path):
    main(["source_mix", small_dir, str(tmp_path / "mix")])
    mix_df = spark.read.parquet(str(tmp_path / "mix"))
    sources = mix_df.groupBy("source", "source_size", "target").sum("taken").collect()
    assert all(
        abs(sampled - target) <= 0.5 and target <= 2 * size
        for _, size, target, sampled in sources
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
