"""Vectorised kernels for the Jaccard similarity join. Each processes one bounded-size block within a Spark task.

A shingle is represented by a 64-bit hash of its words. For two texts of a million words each, the probability of
any hash collision between their shingles is less than one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lintel.llm.batches import (
    to_binary_array,
    to_python_objects,
    lengths_to_offsets,
    iter_slices,
)

BLOCK_BYTES = 8 * 2**20
SIGNATURE_WORDS = 4
SIGNATURE = [f"suffix_{word}" for word in range(SIGNATURE_WORDS)]

PROFILE_TYPE = "struct<n_shingles: bigint, fingerprint: binary>"
PACKED_COUNTS_SCHEMA = "bucket bigint, lane bigint, single binary, owners binary, repeated binary, tallies binary"
POSTING_SCHEMA = "shingle bigint, position int, set_id bigint, size int, " + ", ".join(
    f"{s} bigint" for s in SIGNATURE
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHARED_COUNT_DTYPE = np.dtype([("doc_id", np.int64), ("n_shared", np.int64)])


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_idx = pc.list_parent_indices(tokens).to_numpy()[is_word]
    words = tokens.flatten().dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_objects(words.dictionary.cast(pa.binary()))),
        np.uint64,
    )

    # Zero-pad after each text so that shingles don't cross text boundaries.
    n_positions = len(text_idx) + len(texts) * (width - 1)
    padded, shingle_hashes = np.zeros(n_positions + width, np.uint64), np.zeros(
        n_positions, np.uint64
    )
    padded[np.arange(len(text_idx)) + text_idx * (width - 1)] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    for offset in range(width):
        shingle_hashes += padded[offset : n_positions + offset]
        shingle_hashes *= _ODD_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(32)

    n_words = np.bincount(text_idx, minlength=len(texts))
    starts = lengths_to_offsets(n_words + width - 1)[:-1]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    sorted_shingles = (
        np.sort(shingle_hashes[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    )
    return [shingles[_run_start_mask(shingles)] for shingles in sorted_shingles]


def profiles(texts: pa.Array, width: int) -> pa.Array:
    """Return the size of each text's shingle set and a 128-bit fingerprint for detecting identical sets."""
    sets = compute_shingle_sets(texts, width)
    fields = [
        pa.array(map(len, sets), pa.int64()),
        pa.array(map(xxh3_128_digest, sets), pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["n_shingles", "fingerprint"])


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    sets = compute_shingle_sets(texts, width)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(map(len, sets)), np.concatenate(sets).view(np.int64)
    )


class ShingleCounts(NamedTuple):
    """A task's partial aggregate of shingle occurrences.

    ``single`` holds shingles seen once, with their document ids in ``owners``. ``repeated`` holds shingles seen
    more than once, each shuffled once regardless of frequency. ``tallies`` counts repeated shingles per document.
    """

    single: np.ndarray
    owners: np.ndarray
    repeated: np.ndarray
    tallies: np.ndarray

    @classmethod
    def unpacked(cls, packed_counts: pa.Table, key_type: type) -> ShingleCounts:
        field_dtypes = zip(
            cls._fields,
            (key_type, np.int64, key_type, _SHARED_COUNT_DTYPE),
            strict=True,
        )
        return cls(
            *(
                np.frombuffer(b"".join(to_python_objects(packed_counts[name])), dtype)
                for name, dtype in field_dtypes
            )
        )

    def merged(self) -> ShingleCounts:
        """Merge partial counts, moving duplicates from ``single`` to ``repeated`` and updating ``tallies``."""
        shingles = np.concatenate([self.single, self.repeated])
        distinct_mask, is_repeated = _distinct_and_duplicate_masks(shingles)
        is_repeated[len(self.single) :], is_singleton = (
            True,
            ~is_repeated[: len(self.single)],
        )
        doc_ids, doc_idx = np.unique(
            np.concatenate([self.tallies["doc_id"], self.owners[~is_singleton]]),
            return_inverse=True,
        )
        weights = np.concatenate(
            [self.tallies["n_shared"], np.ones(len(is_singleton) - is_singleton.sum())]
        )
        shared_counts = np.asarray(
            np.rec.fromarrays(
                [doc_ids, np.bincount(doc_idx, weights)], _SHARED_COUNT_DTYPE
            )
        )
        return ShingleCounts(
            self.single[is_singleton],
            self.owners[is_singleton],
            shingles[distinct_mask & is_repeated],
            shared_counts,
        )


class ShingleCounter:
    """Hash-partitions shingles into at least ``min_buckets`` buckets, with one packed row per sender and bucket.

    Each sender writes to at most ``max_fanout`` buckets, which avoids many small rows and bounds fan-in. Larger
    bucket counts take multiple shuffle stages (``hops``), each of which resolves one more digit of the bucket id
    and merges partial counts. The final stage truncates shingle hashes to 32 bits: a collision can only make a
    shingle appear shared, so no matching pair is missed.
    """

    def __init__(self, width: int, min_buckets: int, max_fanout: int):
        self.width = width
        self.hops = max(1, math.ceil(math.log(min_buckets, max_fanout)))
        self.fan = math.ceil(min_buckets ** (1 / self.hops))

    def send(self, documents: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents:
            for row_slice in iter_slices(batch["text"], BLOCK_BYTES):
                sets = compute_shingle_sets(batch["text"][row_slice], self.width)
                doc_ids = batch["doc_id"][row_slice].to_numpy()
                shingle_doc_ids = doc_ids.repeat(list(map(len, sets)))
                counts = ShingleCounts(
                    np.concatenate(sets),
                    shingle_doc_ids,
                    np.empty(0, np.uint64),
                    np.empty(0, _SHARED_COUNT_DTYPE),
                )
                yield self._dealt(counts.merged(), 1, lane=xxh3_64_intdigest(doc_ids))

    def relay(self, stage: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_repartition(packed_counts: pa.Table) -> pa.Table:
            return pa.table(
                self._dealt(
                    ShingleCounts.unpacked(packed_counts, np.uint64).merged(),
                    stage,
                    packed_counts["lane"][0].as_py(),
                )
            )

        return merge_and_repartition

    def receive(self, packed_counts: pa.Table) -> pa.Table:
        """Return this bucket's contribution to each document's shared-shingle count as ``doc_id, n_shared``."""
        shared_counts = (
            ShingleCounts.unpacked(packed_counts, np.uint32).merged().tallies
        )
        return pa.table(
            {name: shared_counts[name] for name in _SHARED_COUNT_DTYPE.names}
        )

    def _dealt(self, counts: ShingleCounts, stage: int, lane: int) -> pa.RecordBatch:
        n_buckets = self.fan**stage
        key_type = np.uint32 if stage == self.hops else np.uint64
        single_buckets, repeated_buckets, tally_buckets = (
            ((hashes >> np.uint64(32)) % np.uint64(n_buckets)).astype(
                np.min_scalar_type(n_buckets)
            )
            for hashes in (
                counts.single,
                counts.repeated,
                counts.tallies["doc_id"].astype(np.uint64) * _ODD_MULTIPLIER,
            )
        )
        nonempty_buckets = np.unique(
            np.concatenate([single_buckets, repeated_buckets, tally_buckets])
        )
        return pa.record_batch(
            {
                "bucket": nonempty_buckets.astype(np.int64),
                "lane": np.full(
                    len(nonempty_buckets), lane % self.fan ** (self.hops - stage)
                ),
                "single": _partition_by_bucket(
                    counts.single.astype(key_type), single_buckets, nonempty_buckets
                ),
                "owners": _partition_by_bucket(
                    counts.owners, single_buckets, nonempty_buckets
                ),
                "repeated": _partition_by_bucket(
                    counts.repeated.astype(key_type), repeated_buckets, nonempty_buckets
                ),
                "tallies": _partition_by_bucket(
                    counts.tallies, tally_buckets, nonempty_buckets
                ),
            }
        )


def prefix_postings(
    sets: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield a posting for each shared shingle in each set's prefix.

    Input rows contain ``set_id, size`` and the ``shared`` shingles, rarest first. Unshared shingles are treated as
    sorting before them. The suffix signature hashes all subsequent shingles into buckets and stores one parity bit
    per bucket.
    """
    for batch in sets:
        for row_slice in iter_slices(batch["shared"], BLOCK_BYTES // 8):
            block = batch[row_slice]
            shingles = block["shared"].flatten().to_numpy()
            set_idx = pc.list_parent_indices(block["shared"]).to_numpy()
            size = block["size"].to_numpy().astype(np.int64)[set_idx]
            last_idx = (
                lengths_to_offsets(pc.list_value_length(block["shared"]).to_numpy())[
                    1:
                ][set_idx]
                - 1
            )
            n_remaining = last_idx - np.arange(len(shingles)) + 1
            prefix_idx = np.flatnonzero(100 * n_remaining >= percent * size)
            postings = {
                "shingle": shingles[prefix_idx],
                "position": (size - n_remaining)[prefix_idx].astype(np.int32),
                "set_id": block["set_id"].to_numpy()[set_idx[prefix_idx]],
                "size": size[prefix_idx].astype(np.int32),
            }
            for word, name in enumerate(SIGNATURE):
                parity = np.bitwise_xor.accumulate(
                    ((shingles >> 6) % SIGNATURE_WORDS == word) << (shingles & 63)
                )
                postings[name] = parity[prefix_idx] ^ parity[last_idx[prefix_idx]]
            yield pa.record_batch(postings)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def _distinct_and_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks, selecting one occurrence of each value and all occurrences of duplicated values."""
    order = np.argsort(values)
    is_run_start = _run_start_mask(values[order])
    distinct_mask, duplicate_mask = np.empty((2, len(values)), dtype=bool)
    distinct_mask[order], duplicate_mask[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return distinct_mask, duplicate_mask


def _partition_by_bucket(
    values: np.ndarray, bucket_ids: np.ndarray, output_buckets: np.ndarray
) -> pa.Array:
    order = np.argsort(bucket_ids, kind="stable")
    return to_binary_array(
        values[order],
        np.append(np.searchsorted(bucket_ids[order], output_buckets), len(values)),
    )
