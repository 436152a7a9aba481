"""Pack documents into training sequences using shortest-pack-first histogram packing.

Packing runs only on the histogram of chunk lengths, which has at most one row per length. The resulting patterns
define a slot for the n-th chunk of each length, so chunks are assigned to slots by their rank within that length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.llm.corpus import add_column, add_struct_fields, materialize
from lintel.llm.tokens import ID_TYPE
from lintel.operators.frames import create_local_dataframe

SEQUENCE_TOKENS = 2048
CHUNKS_PER_SALT = 100_000
MAX_SALTS = 200_000
_SLOT_SCHEMA = "length long, first_rank long, n_pieces long, per_sequence long, first_sequence long, at long"


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``tokens`` tokens each, as runs of (length, number of chunks)."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, n_chunks: int, count: int) -> PackingPattern:
        runs = Counter(dict(self.runs)) + Counter({length: n_chunks})
        return PackingPattern(
            self.tokens + length * n_chunks, tuple(runs.items()), count
        )


def chunk_documents(
    documents: DataFrame,
    token_ids: Column,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Append ``eos_id`` to each document's binary ``token_ids`` and split them into full-length chunks and a remainder.

    Returns ``doc_id, start, length, doc_tokens, ids``. An empty document yields one chunk containing only ``eos_id``.
    Each row is treated as a separate document, even if its ``doc_id`` is null or duplicated.
    """
    bytes_per_token = ID_TYPE.itemsize
    start = F.col("start")
    terminated_df = add_column(
        documents,
        "ids",
        F.concat(token_ids, F.lit(np.array(eos_id, ID_TYPE).tobytes())),
    )
    terminated_df = terminated_df.select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / bytes_per_token).cast("bigint").alias("doc_tokens"),
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("doc_tokens") - 1, F.lit(capacity).cast("bigint")
    )
    return terminated_df.withColumn("start", F.explode(starts)).select(
        "doc_id",
        start,
        F.least(F.col("doc_tokens") - start, F.lit(capacity)).alias("length"),
        "doc_tokens",
        F.substring(
            "ids",
            (start * bytes_per_token + 1).cast("int"),
            F.lit(capacity * bytes_per_token),
        ).alias("ids"),
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to chunks with ``doc_id, start, length``.

    Existing columns with these two names are replaced; all others pass through. Chunks of equal length are placed in
    an order that depends on ``doc_id`` and ``start``; duplicate rows each get a slot. Empty input yields no rows.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Pieces have to be 1 to {capacity} tokens long.")

    # Small enough to broadcast: at most a few patterns per length, each with at most sqrt(2 * capacity) runs.
    slots_df = F.broadcast(
        create_local_dataframe(
            spark, _assign_slots(shortest_pack_first(histogram, capacity)), _SLOT_SCHEMA
        )
    )
    joined_df = (
        _rank_within_length(chunks, histogram)
        .join(slots_df, "length")
        .withColumn("nth", F.expr("rank - first_rank"))
    )
    return joined_df.filter("nth >= 0 AND nth < n_pieces").selectExpr(
        "piece.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "at + nth % per_sequence * length AS offset",
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assemble packed chunks into ``sequence_id, pieces, n_tokens, ids``.

    ``pieces`` lists each chunk's ``offset, doc_id, start, length`` in order. ``ids`` is padded to ``capacity``,
    unless ``n_tokens`` is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences_df = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = F.expr(
        f"CAST(if(n_tokens & (n_tokens - 1) = 0, 0, {capacity} - n_tokens) AS int)"
    )
    padding = F.substring(
        F.lit(np.full(capacity, pad_id, ID_TYPE).tobytes()),
        F.lit(1),
        pad_length * ID_TYPE.itemsize,
    )
    token_ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    chunk_metadata = F.transform("pieces", lambda chunk: chunk.dropFields("ids"))
    return add_struct_fields(
        sequences_df,
        F.struct(chunk_metadata.alias("pieces"), "n_tokens", token_ids.alias("ids")),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the shortest sequences, starting new sequences only when none has room."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        n_full_sequences, remainder = divmod(remaining, capacity // length)
        for n_chunks, count in ((capacity // length, n_full_sequences), (remainder, 1)):
            if n_chunks and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * n_chunks, ((length, n_chunks),), count),
                )
    return sorted(patterns, reverse=True)


def _assign_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Assign each run of each pattern a range of ranks among the chunks of that length."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, n_chunks in pattern.runs:
            yield length, next_rank[
                length
            ], n_chunks * pattern.count, n_chunks, first_sequence, offset
            next_rank[length] += n_chunks * pattern.count
            offset += n_chunks * length
        first_sequence += pattern.count


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return ``piece, length, rank``, ranked from 0 within each length. Frequent lengths are salted to avoid skew."""
    spark = chunks.sparkSession
    total_chunks = sum(histogram.values())
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total_salts = min(
        MAX_SALTS, max(4 * shuffle_partitions, total_chunks // CHUNKS_PER_SALT)
    )
    salts_per_length = [
        (length, math.ceil(total_salts * count / total_chunks))
        for length, count in histogram.items()
    ]
    salted_df = (
        chunks.select(
            F.struct("*").alias("piece"),
            "length",
            F.xxhash64("doc_id", "start").alias("lot"),
        )
        .join(
            F.broadcast(
                create_local_dataframe(
                    spark, salts_per_length, "length bigint, lanes bigint"
                )
            ),
            "length",
        )
        .select("piece", "length", "lot", F.pmod("lot", "lanes").alias("lane"))
    )
    # There are at most MAX_SALTS salt buckets plus one per length, so their offsets can be broadcast.
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", salt_offset.alias("before"))
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("length", "lane").orderBy("lot"))
        - 1
    )
    return salted_df.join(F.broadcast(salt_offsets_df), ["length", "lane"]).select(
        "piece", "length", rank.alias("rank")
    )
