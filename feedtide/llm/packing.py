"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Documents are split only if they exceed the sequence capacity (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The chunks are then assigned using a batched form of best-fit decreasing:

1. Pending chunks and the remaining capacities of open sequences are range-sorted together by descending length.
2. A scan in that order matches each chunk to the smallest slot that fits it. When several chunks compete
   for a slot, rank breaks the tie and the others take the next larger slots.
3. The longest unmatched chunks open new sequences. Remaining capacities are updated for the next round.

Only lengths are shuffled, never token ids. The number of rounds depends on the capacity and the length
distribution, not on the size of the corpus.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.llm.corpus import sanitize_utf8
from feedtide.llm.kernels.tokenizing import cut_into_pieces
from feedtide.llm.vocabulary import Vocabulary
from feedtide.storage.scratch import MaterializedFrame, read_materialized_steps

_PIECE_KEY = ("doc_id", "piece", "start", "length", "ids_crc32")
# Approximate cap on the number of slots per pending item in a round.
_SLOTS_PER_ITEM = 4
# Once a sequence fits this many of the longest item, sequences are also preallocated based on total item length.
_SMALL_ITEMS_PER_SEQUENCE = 6


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Each output row has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, ``length``,
    ``ids`` as little-endian unsigned 32-bit integers, and their ``ids_crc32`` checksum. Only a document's first
    chunk can be shorter than ``capacity``.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    )
    tokenize_and_chunk = partial(
        cut_into_pieces, vocabulary.definition, end_id, capacity
    )
    chunks = texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Return the packing layout: ``chunk_documents`` rows without ``ids``, plus ``sequence_id`` and ``offset``.

    A null or empty text is encoded as just ``end_id``. Rows with null or duplicate document ids are packed
    independently, other columns are ignored, and empty input produces empty output.
    """
    return pack_best_fit(
        chunk_documents(documents, vocabulary, capacity, end_id).select(*_PIECE_KEY),
        capacity,
    )


def fill_sequences(layout: DataFrame, chunks: DataFrame) -> DataFrame:
    """Assemble token ``ids`` and chunk ``lengths`` per ``sequence_id``. Attention must not cross chunk boundaries."""
    join_key = F.struct(*_PIECE_KEY).alias("key")
    chunk_tokens = chunks.select(join_key, "ids").dropDuplicates(["key"])
    return (
        layout.select(join_key, "sequence_id", "offset", "length")
        .join(chunk_tokens, "key")
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    Offsets are contiguous from 0, but sequence ids are not consecutive. Items of equal length are
    interchangeable. Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    length = F.col("length")
    input_df = items.drop("sequence_id", "offset")
    # Items longer than half the capacity cannot be packed together, so each starts its own sequence.
    initial_id = F.when(2 * length > capacity, F.monotonically_increasing_id())
    initial_df = input_df.select(
        F.struct(input_df["*"]).alias("item"),
        length.cast("long"),
        initial_id.alias("sequence_id"),
    )
    rounds = [
        _materialize_round(initial_df, valid=F.count_if(length.between(1, capacity)))
    ]
    if rounds[0].figures["valid"] != rounds[0].count:
        raise ValueError(f"every length must be between 1 and {capacity}")
    while rounds[-1].figures["waiting"]:
        rounds.append(_next_round(rounds, capacity))
    window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("length"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum(length).over(window) - length
    return (
        _read_assigned_items(rounds)
        .withColumn("offset", offset)
        .select("item.*", "sequence_id", "offset")
    )


def _materialize_round(items: DataFrame, **extra_metrics: Column) -> MaterializedFrame:
    pending_length = F.when(F.col("sequence_id").isNull(), F.col("length"))
    metrics = {
        "waiting": F.count(pending_length),
        "shortest": F.min(pending_length),
        "longest": F.max(pending_length),
    }
    return MaterializedFrame(
        items,
        last_id=F.max("sequence_id"),
        volume=F.sum(pending_length),
        **metrics,
        **extra_metrics,
    )


def _read_assigned_items(rounds: list[MaterializedFrame]) -> DataFrame:
    return read_materialized_steps(rounds).filter(F.col("sequence_id").isNotNull())


def _next_round(rounds: list[MaterializedFrame], capacity: int) -> MaterializedFrame:
    """Run one packing round and return the previously pending items, with ``sequence_id`` set if now assigned."""
    length = F.col("length")
    metrics = rounds[-1].figures
    max_length = metrics["longest"]
    # The top size class contains items that fit about as many times per sequence as the longest item does.
    items_per_sequence = capacity // max_length
    top_class_min = capacity // (items_per_sequence + 1 + items_per_sequence // 8) + 1

    # Divide each sequence's free space into slots sized for the longest item, so no assignment can overflow it.
    num_slots = F.greatest(F.floor(length / max_length), F.lit(1))
    free_space = MaterializedFrame(
        _read_assigned_items(rounds)
        .filter(length < capacity)
        .groupBy("sequence_id")
        .agg((capacity - F.sum(length)).alias("length"))
        .filter(length >= metrics["shortest"]),
        room=F.zeroifnull(F.sum(length)),
        wide=F.count_if(length >= max_length),
        most_slots=F.max(num_slots),
        roomy=F.count_if(F.floor(length / top_class_min) > num_slots),
    )
    max_slots = _SLOTS_PER_ITEM * math.ceil(
        metrics["waiting"] / max(free_space.figures["wide"], 1)
    )
    open_sequences = free_space.rows.select(
        "sequence_id", "length", F.least(num_slots, F.lit(max_slots)).alias("slots")
    )
    next_id = 1 + max(prev_round.figures["last_id"] or 0 for prev_round in rounds)
    min_new_sequences = math.ceil(
        (metrics["volume"] - free_space.figures["room"]) / capacity
    )
    if min_new_sequences > 0 and items_per_sequence >= _SMALL_ITEMS_PER_SEQUENCE:
        # Any packing needs this many new sequences. Preallocating them saves a round per size class of small items.
        new_sequences = free_space.rows.sparkSession.range(
            next_id, next_id + min_new_sequences
        )
        open_sequences = open_sequences.union(
            new_sequences.select("id", F.lit(capacity), F.lit(items_per_sequence))
        )
        next_id += min_new_sequences

    slots = F.explode(F.array_repeat("sequence_id", F.col("slots").cast("int")))
    pending = rounds[-1].rows.filter(F.col("sequence_id").isNull())
    items_and_slots = pending.unionByName(
        open_sequences.select("length", slots.alias("sequence_id")),
        allowMissingColumns=True,
    )
    position_cols = {
        "block": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sort_order = [
        F.desc("length"),
        F.desc_nulls_last("sequence_id"),
        F.xxhash64("item"),
    ]
    sorted_frame = MaterializedFrame(
        items_and_slots.orderBy(*sort_order).withColumns(position_cols)
    )

    # Defer opening new sequences while existing ones may fit more top-class items than they had slots for.
    can_open = (
        free_space.figures["roomy"] <= 1
        and (free_space.figures["most_slots"] or 0) <= max_slots
    )
    new_id = F.when(
        F.lit(can_open) & (length >= top_class_min),
        next_id + F.floor(F.col("rank") / items_per_sequence),
    )
    sequence_id = F.coalesce("match", new_id).alias("sequence_id")
    result = _materialize_round(
        _match_items_to_slots(sorted_frame.rows).select("item", "length", sequence_id)
    )
    free_space.discard()
    sorted_frame.discard()
    return result


def _match_items_to_slots(sorted_df: DataFrame) -> DataFrame:
    """Return each item with its slot's sequence id (``match``), or else its ``rank`` among unmatched items.

    This simulates a stack where slots push and items pop, so the top is always the smallest free slot that
    fits. The stack height is a prefix sum, and each item pops the slot most recently pushed at its own level.
    Each level has at most two rows per length, so partitioning by level avoids skew.
    """
    steps_df = sorted_df.withColumn(
        "step", F.when(F.col("sequence_id").isNull(), -1).otherwise(1)
    )
    run_keys = ["block", "length", "step"]
    height = F.sum("change").over(Window.orderBy("first_serial")) - F.col("change")
    # The number of runs is at most the number of partitions plus two per distinct length.
    runs = (
        steps_df.groupBy(*run_keys)
        .agg(F.sum("step").alias("change"), F.min("serial").alias("first_serial"))
        .select(*run_keys, "first_serial", height.alias("height"))
    )
    level = (
        F.col("height")
        + F.col("step") * (F.col("serial") - F.col("first_serial"))
        + F.greatest("step", F.lit(0))
    )
    return (
        steps_df.join(F.broadcast(runs), run_keys)
        .withColumn("level", level)
        .withColumn(
            "match",
            F.lag("sequence_id").over(Window.partitionBy("level").orderBy("serial")),
        )
        .filter(F.col("step") < 0)
        .withColumn("rank", -F.col("level"))
    )
