"""Mix corpus sources to target weights, with word-level precision.

Each source's documents are ordered pseudo-randomly by hash and range-partitioned to compute a running word count.
The source is repeated for as many full epochs as fit its budget, and the last epoch is truncated at the budget.
Sources stay in a DataFrame throughout, so any number of them is supported, and one may hold most of the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import lookup
from courtside.operators.sequences import Sequences
from courtside.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document. ``docs`` must also have a ``source`` column.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a sequence assigned round-robin to the sources sorted
    by name, nulls last. ``budget`` times the corpus word count is allocated to sources by weight; sources without a
    positive weight get nothing. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources by weight.

    Returns, per input row, ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, and
    the words ``taken``, including repeats. For each source, ``taken`` sums to the rounded target. Null is treated as
    a regular source, texts without words contribute nothing, and duplicate rows count as separate documents. The
    result is deterministic for the same rows and ``seed``.
    """
    taken = F.expr("epochs * size + least(greatest(words_left, 0), size)")
    plan_df = _build_mix_plan(docs, weights, budget, max_epochs, seed)
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting each row of ``docs`` once per epoch that includes it.

    At most one row per source is truncated, after the word that fills the budget. Each row's sampling key is compared
    with its source's cutoff, so texts are not shuffled unless there are too many sources to broadcast.
    """
    cutoff = F.max(
        F.when(
            F.expr("words_left > 0 AND size > 0"), F.struct("key", "words_left", "size")
        )
    )
    cutoffs = (
        _build_mix_plan(docs, weights, budget, max_epochs, seed)
        .groupBy("source", "epochs")
        .agg(cutoff.alias("cut"))
    )
    rows = docs.where(F.col("text").rlike(_WORD)).select(
        "source", _sampling_key(seed), F.struct("*").alias("row")
    )
    rows = lookup(
        rows, materialize(cutoffs, "cuts"), ["source"], "left", match_nulls=True
    )

    num_copies = F.expr("int(epochs + if(key < cut.key, 1, 0))")
    full_rows = rows.withColumn(
        "epoch", F.explode(F.array_repeat(F.lit(0), num_copies))
    ).select("row")
    # Rows with the same key have the same id, source and text, so deduplicate at the cutoff and repeat a single row.
    cutoff_rows = rows.where("key = cut.key").dropDuplicates(["source"])
    cutoff_rows = cutoff_rows.withColumn(
        "words", F.expr("explode(sequence(cut.words_left, 1, -cut.size))")
    )
    text = F.when(F.col("words") >= F.col("cut.size"), F.col("row.text")).otherwise(
        _truncate_words("row.text", "words")
    )
    return full_rows.union(
        cutoff_rows.select(F.col("row").withField("text", text))
    ).select("row.*")


def source_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count per source, allocated from ``source_size`` and ``weight`` by water-filling."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * float(max_epochs)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (max_words <= weight * scale)
        total_words, num_capped, capped_words, uncapped_weight = sources.select(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(max_words, weight * scale))
        scale = max(
            scale, (budget * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Return each document with its source's full ``epochs`` and the last epoch's ``words_left`` where it starts."""
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            f"Need budget >= 0 and max_epochs > 0, got {budget} and {max_epochs}."
        )
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", size.alias("size"), _sampling_key(seed)),
        "document-sizes",
    )
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    targets = source_targets(materialize(sources, "sources"), budget, max_epochs)

    ordered_docs = Sequences.slicing_all(
        doc_sizes, ["source"], ["key", "doc_id", "size"]
    )
    running_totals = ordered_docs.with_running_total(
        "words_so_far", F.col("size")
    ).rows()
    quota = "CAST(round(target) AS BIGINT)"
    epoch_size = "greatest(source_size, 1)"
    return lookup(
        running_totals, targets, ["source"], "left", match_nulls=True
    ).selectExpr(
        "*",
        f"{quota} div {epoch_size} AS epochs",
        f"{quota} % {epoch_size} - (words_so_far - size) AS words_left",
    )


def _sampling_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("key")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = lookup(sources, source_weights, ["source"], "left", match_nulls=True)
    else:
        keyed_sources = sources.withColumns(
            {"corpus": F.lit(0), "unnamed": F.isnull("source")}
        )
        sources = (
            Sequences.slicing_all(keyed_sources, ["corpus"], ["unnamed", "source"])
            .numbered("place")
            .rows()
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        sources = sources.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    return sources.select("source", "source_size", weight.alias("weight"))


def _truncate_words(text_col: str, count_col: str) -> Column:
    num_words = F.col(count_col).cast("int")
    return F.array_join(
        F.slice(F.split(text_col, F.lit(_WORD_END), num_words + 1), 1, num_words), ""
    )
