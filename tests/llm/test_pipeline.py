"""Tests for the corpus pipeline stages, using synthetic documents with injected data quality issues."""

import random
from collections import Counter

from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.scratch import save
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import collect_sorted

SYLLABLES = {"aa": "ka lo mi nu pe ra so ti", "bb": "the ing er an st ou wh ly"}
CLEAN = range(60)
UNREADABLE = range(100, 104)
EXACT_COPIES = range(200, 230)
NEAR_COPIES = range(300, 305)


def make_synthetic_corpus(spark):
    rng = random.Random(0)
    languages = [rng.choice(list(SYLLABLES)) for _ in CLEAN]
    texts = [
        random_text(rng, 9_000 if doc_id == 9 else 120, SYLLABLES[lang])
        for doc_id, lang in zip(CLEAN, languages)
    ]
    rows = [
        (*row, rng.choice(["web", "web", "news", None]))
        for row in zip(CLEAN, texts, languages)
    ]
    rows += [rows[5], *zip(UNREADABLE, [None, "", "404 !!", "αλφα βητα γαμμα"])]
    rows += [
        (doc_id, texts[0].replace(" ", "\n", doc_id % 3)) for doc_id in EXACT_COPIES
    ]
    rows += [(doc_id, f"{texts[1]} {doc_id}") for doc_id in NEAR_COPIES]
    return with_clashing_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )


def test_each_stage_produces_expected_output_despite_task_failures(spark, tmp_path):
    def inject_task_failure(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise InterruptedError("staged loss of a task")

    docs = source = save(
        make_synthetic_corpus(spark), str(tmp_path / "documents.parquet")
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        flaky_docs = docs.select(F.struct("*").alias("all"))
        flaky_docs = flaky_docs.mapInArrow(
            inject_task_failure, flaky_docs.schema
        ).select("all.*")
        docs = save(stage(spark, flaky_docs, str(tmp_path)), str(tmp_path / name))
        results.append(docs)

    language_filtered, exact_deduped, near_deduped, mixed, packed = results
    assert all(result.dtypes == source.dtypes for result in results[:-1])
    assert {doc_id for (doc_id,) in collect_sorted(language_filtered, "doc_id")} == {
        *CLEAN,
        *EXACT_COPIES,
        *NEAR_COPIES,
    }
    assert [doc_id for (doc_id,) in collect_sorted(exact_deduped, "doc_id")] == [
        *CLEAN,
        *NEAR_COPIES,
    ]
    assert collect_sorted(near_deduped) == collect_sorted(
        source.where(F.col("doc_id").isin(*CLEAN)).distinct()
    )
    words_before, words_after = (
        sum(len(text.split()) for (text,) in collect_sorted(df, "text"))
        for df in (near_deduped, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 1.5
        and mixed.where("n_chars <> length(text)").isEmpty()
    )
    assert Counter(collect_sorted(packed.where("start = 0"), "doc_id")) == Counter(
        collect_sorted(mixed, "doc_id")
    )
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == collect_sorted(
        packed
    )


def test_empty_corpus_returns_empty_manifest(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
