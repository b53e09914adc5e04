"""Pack document pieces into training sequences with little padding and no further splitting.

Only the length histogram is collected to the driver. The resulting plan is broadcast, and its size depends only on
the number of length classes. Each piece is assigned to a sequence by its rank within its class.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.encoders import ID_TYPE
from courtside.llm.packing_plan import Pattern, plan_patterns
from courtside.llm.tokens import token_pieces
from courtside.operators.sequences import Sequences
from courtside.scratch import materialize

LENGTH_CLASSES = 256

_SLOTS = pa.schema(
    (name, pa.int64())
    for name in ("size", "first_rank", "end_rank", "first_sequence", "sequences")
)


def pack_pieces(
    pieces: DataFrame, window: int, depth: int = 3, length_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, replacing those columns if present.

    Pieces must have a ``length`` from 1 to ``window`` and are packed contiguously. For planning, lengths are rounded
    up to one of ``length_classes`` sizes, and patterns hold up to ``depth`` pieces; remaining pieces are packed with
    no depth limit. Duplicate rows count as separate pieces. The result is deterministic regardless of row order.
    """
    capacity = min(window, length_classes)
    length = F.col("length").cast("long")
    size = F.when(length.between(1, window), F.ceil(length * capacity / window))
    pieces = pieces.drop("sequence_id", "offset")
    bucketed = pieces.select(size.alias("size"), F.struct("*").alias("piece"))
    bucketed = materialize(bucketed.withColumn("draw", F.xxhash64("piece")), "pieces")

    histogram = np.zeros(capacity + 1, np.int64)
    for size_class, count in bucketed.groupBy("size").count().collect():
        if size_class is None:
            raise ValueError(f"{count} pieces have no length between 1 and {window}.")
        histogram[size_class] = count
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, depth))
    )

    ranked = (
        Sequences.slicing_all(bucketed, ["size"], ["draw", "piece"])
        .numbered("rank")
        .rows()
    )
    frame = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("size"), "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranked.join(F.broadcast(slots), "size")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) % sequences")
        )
        .select(
            "piece.*",
            "sequence_id",
            (F.sum("piece.length").over(frame) - F.col("piece.length")).alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int, pad_id: int = 0
) -> DataFrame:
    """Tokenize and pack a corpus into one row per sequence, with ``sequence_id``, ``length``, ``ids`` and ``pieces``.

    ``ids`` holds ``window`` little-endian 32-bit ids: ``length`` tokens, right-padded with ``pad_id``.
    ``pieces`` lists each piece's ``offset``, ``doc_id``, ``start`` and ``length``, for building attention masks. Only
    documents longer than ``window`` are split; see :func:`token_pieces` for edge cases.
    """
    pieces = materialize(
        token_pieces(docs, tokenizer_path, window, end_id), "token-pieces"
    )
    pieces = pieces.withColumn(
        "key", F.struct("doc_id", "start", F.xxhash64("ids").alias("digest"))
    )
    # Join the token ids back at the end to avoid shuffling them during ranking.
    assignments = pack_pieces(pieces.select("key", "length"), window)
    assigned_pieces = assignments.join(
        pieces.select("key", "ids").dropDuplicates(["key"]).hint("merge"), "key"
    )
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "key.doc_id", "key.start", "length", "ids"))
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.rpad(
                ids,
                window * ID_TYPE.itemsize,
                F.lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Map a range of piece ranks to a range of sequence ids for each size in each pattern."""
    assigned: Counter[int] = Counter()
    first_sequence, slots = 0, []
    for pattern, num_sequences in plan.items():
        for size, count in Counter(pattern).items():
            first_rank = assigned[size] + 1
            assigned[size] += count * num_sequences
            slots.append(
                dict(
                    zip(
                        _SLOTS.names,
                        (
                            size,
                            first_rank,
                            assigned[size] + 1,
                            first_sequence,
                            num_sequences,
                        ),
                    )
                )
            )
        first_sequence += num_sequences
    return pa.Table.from_pylist(slots, _SLOTS)
