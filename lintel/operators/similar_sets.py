"""Exact set similarity join for word sets with a Jaccard similarity of at least 0.8.

Only sets that share a *signature* are compared. In a sparse cell, the signature is the cell itself. In a dense
cell, words are sorted in a global order, rarest first. A set can skip only a few words before reaching the first
ones it shares with a match, and each possible choice of those first words is a signature (the prefix filter
of Xiao et al. 2008, with the longer prefixes of Wang et al. 2012). A bitmap of each set's words then prunes
nearly all false positives before any words are fetched (Sandes et al. 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal
from lintel.operators.components import connected_components
from lintel.operators.frames import (
    materialise,
    with_size_stats,
    repartition_for_parallelism,
    with_columns_once,
)
from lintel.operators.joins import null_safe_join, salted_join, with_lookup_value
from lintel.operators.kernels import minhash_bands
from lintel.operators.ranking import top_per_group

JACCARD_THRESHOLD = Fraction(4, 5)
# Maximum fraction of a set's words that can be missing from its match. The bound is tighter for the smaller set.
_MAX_SKIP_RATIO = 1 - JACCARD_THRESHOLD
_SMALLER_SET_MAX_SKIP_RATIO = (1 - JACCARD_THRESHOLD) / (1 + JACCARD_THRESHOLD)

# Cells with more sets than these thresholds use signatures of two, three and four words respectively. Longer
# signatures produce more index entries but fewer comparisons.
POPULATIONS = (64, 8_192, 262_144)
# Larger sets have too many multi-word prefix combinations, so they use single-word signatures.
MAX_SHORT_SET_SIZE = 20
# The most frequent words sort last, in tiers with these frequency rank cutoffs.
FREQUENCY_TIERS = (32, 192, 1024)
# Sets sharing a frequent signature are compared in rounds: against a sample of about 4, then 16 times as many, etc.
INITIAL_WINDOW_SIZE = 4
WINDOW_GROWTH_FACTOR = 16
# Two sets share a band with probability 96% at the threshold, and 7% at a Jaccard similarity of 0.5.
BANDS, BAND_ROWS = 18, 8

_UNORDERED_SIGNATURE_EXPRS = ("0 AS skips", "true AS leads")


def _signature_positions(size: int, max_length: int) -> list[dict]:
    """List the possible positions of a set's first shared words. ``leads`` marks those valid for the smaller set."""

    def get_signature_length(smaller_size: int) -> int:
        return (
            min(max_length, smaller_size) if smaller_size <= MAX_SHORT_SET_SIZE else 1
        )

    signatures = []
    for num_words in {
        get_signature_length(other_size)
        for other_size in range(max(1, math.ceil(size * JACCARD_THRESHOLD)), size + 1)
    }:
        for positions in combinations(
            range(min(size, int(size * _MAX_SKIP_RATIO) + num_words)), num_words
        ):
            skips = positions[-1] + 1 - num_words
            valid_for_smaller_set = (
                num_words == get_signature_length(size)
                and skips <= size * _SMALLER_SET_MAX_SKIP_RATIO
            )
            signatures.append(
                {"at": positions, "skips": skips, "leads": valid_for_smaller_set}
            )
    return signatures


def _explode_to_shared_cells(sets: DataFrame) -> DataFrame:
    """Return one row per set and non-singleton cell, with the set's words encoded as ``hashes`` and a ``bitmap``."""
    set_cells = sets.withColumn("cell", F.explode("cells")).selectExpr(
        "id", "words", "xxhash64(block, cell) AS cell"
    )
    cell_counts = with_size_stats(
        set_cells.groupBy("cell")
        .agg(F.count("*").alias("population"))
        .filter("population > 1")
    )
    return materialise(
        null_safe_join(set_cells, cell_counts, ["cell"], "inner")
        .selectExpr(
            "id",
            "cell",
            "population",
            "transform(words, word -> xxhash64(word)) AS hashes",
        )
        .withColumn("size", F.size("hashes"))
        .withColumn(
            "bitmap",
            F.expr(
                "reduce(hashes, 0L, (bits, hash) -> bits | shiftleft(1L, int(hash & 63)))"
            ),
        )
    )


def _sort_hashes_by_frequency(sets: DataFrame) -> Column:
    """Return each set's hashes in ascending order, with the word's frequency tier encoded in the high bits."""
    counts = sets.selectExpr("explode(hashes) AS hash").groupBy("hash").count()
    frequent_hashes = [
        f"{row.hash}L"
        for row in counts.orderBy(F.desc("count"), "hash").head(FREQUENCY_TIERS[-1])
    ]
    tier = " + ".join(
        f"bigint(hash IN ({', '.join(frequent_hashes[:rank])}))"
        for rank in FREQUENCY_TIERS
    )
    return F.expr(
        f"sort_array(transform(hashes, hash -> shiftleft({tier}, 61) + shiftrightunsigned(hash, 3)))"
    )


def _build_prefix_entries(sets: DataFrame) -> DataFrame:
    """Build one index entry per set, cell and prefix signature, keeping only signatures shared with another set."""
    lengths = range(2, len(POPULATIONS) + 2)
    sizes = range(int(MAX_SHORT_SET_SIZE / JACCARD_THRESHOLD) + 1)
    short_set_positions = nested_literal(
        [[_signature_positions(size, length) for size in sizes] for length in lengths],
        "array<array<array<struct<at array<int>, skips int, leads boolean>>>>",
    )[
        F.expr(
            " + ".join(
                f"int(population > {threshold})" for threshold in POPULATIONS[1:]
            )
        )
    ]
    long_set_positions = F.expr(
        f"transform(sequence(0, int(size * {_MAX_SKIP_RATIO})),"
        f" at -> named_struct('at', array(at), 'skips', at, 'leads', at <= size * {_SMALLER_SET_MAX_SKIP_RATIO}))"
    )
    prefix_words = ", ".join(
        f"get(ordered, get(at, {index}))" for index in range(lengths[-1])
    )
    entries = (
        with_columns_once(
            repartition_for_parallelism(sets), ordered=_sort_hashes_by_frequency(sets)
        )
        .select(
            "*",
            F.inline(
                F.coalesce(F.get(short_set_positions, "size"), long_set_positions)
            ),
        )
        .selectExpr(
            f"xxhash64(cell, {prefix_words}) AS signature",
            "id",
            "size",
            "bitmap",
            "skips",
            "leads",
        )
    )
    return _shared(entries)


def _build_minhash_entries(sets: DataFrame) -> DataFrame:
    """Build one index entry per set, cell and MinHash band, keeping only signatures shared with another set."""
    bands = F.arrow_udf(
        lambda hashes: minhash_bands(hashes, BANDS, BAND_ROWS), "array<bigint>"
    )("hashes")
    entries = repartition_for_parallelism(sets).withColumn(
        "band", F.explode_outer(bands)
    )
    return _shared(
        entries.selectExpr(
            "xxhash64(cell, band) AS signature",
            "id",
            "size",
            "bitmap",
            *_UNORDERED_SIGNATURE_EXPRS,
        )
    )


def _shared(entries: DataFrame) -> DataFrame:
    signature_stats = entries.groupBy("signature").agg(
        F.count("*").alias("crowd"), F.max("leads").alias("led")
    )
    return materialise(
        null_safe_join(
            entries,
            signature_stats.filter("crowd > 1 AND led").drop("led"),
            ["signature"],
            "inner",
        )
    )


def _meets_threshold(shared: Column, sizes: Column) -> Column:
    """Check the Jaccard threshold in integer arithmetic, given the intersection size and the sum of both set sizes."""
    return (
        shared * JACCARD_THRESHOLD.denominator
        >= (sizes - shared) * JACCARD_THRESHOLD.numerator
    )


class SetSimilarityJoin:
    """Similarity self-join over materialised sets ``(id, block, cells, words, ...)``.

    Two sets match if they have the same ``block``, a common element of ``cells``, similar ``words``, and satisfy
    ``compatible``, a predicate on the structs ``left`` and ``right``. Identical sets should be deduplicated first.
    If ``exact`` is false, candidates in dense cells are generated by MinHash LSH, which misses a few matches.
    """

    def __init__(
        self, sets: DataFrame, compatible: Column | None = None, exact: bool = True
    ):
        self.sets = sets
        self.compatible = F.lit(True) if compatible is None else compatible
        set_cells = _explode_to_shared_cells(sets)
        is_dense = F.col("population") > POPULATIONS[0]
        self.entries = set_cells.filter(~is_dense).selectExpr(
            "cell AS signature",
            "id",
            "size",
            "bitmap",
            *_UNORDERED_SIGNATURE_EXPRS,
            "population AS crowd",
        )
        if not set_cells.filter(is_dense).isEmpty():
            build_entries = _build_prefix_entries if exact else _build_minhash_entries
            self.entries = self.entries.unionByName(
                build_entries(set_cells.filter(is_dense))
            )

    def pairs(self) -> DataFrame:
        """Return every matching pair as ``left_id < right_id`` with its ``similarity``."""
        return self._matches(self.entries, self.entries, "left_id < right_id").drop(
            "locality"
        )

    def earlier_matches(self) -> DataFrame:
        """Return one match (``left_id``, ``right_id``, ``similarity``) for each set that matches one with a lower ID.

        A set stops probing once it has a match, so a large cluster of near-duplicates costs a few comparisons per set.
        """
        result = None
        for probes, targets in self._turns():
            if result is not None:
                probes = probes.join(
                    result.selectExpr("left_id AS id"), "id", "left_anti"
                )
            matches = self._matches(probes, targets, "left_id > right_id").drop(
                "locality"
            )
            best_matches = top_per_group(
                matches, ["left_id"], 1, F.desc("similarity"), "right_id"
            ).drop("rank")
            result = (
                materialise(best_matches)
                if result is None
                else result.union(materialise(best_matches))
            )
        return result

    def components(self) -> DataFrame:
        """Return each matched set as a ``node``, with the lowest ID in its connected component as ``component``.

        Entries already in their signature's largest component stop probing: any missing edge has its other
        endpoint outside that component and is found from that side.
        """
        labels = None
        for probes, targets in self._turns():
            if labels is None:
                edges = self._matches(
                    probes,
                    targets,
                    "left_id > right_id OR (left_id < right_id AND sampled)",
                )
            else:
                known_edges = labels.selectExpr(
                    "node AS left_id", "component AS right_id", "component AS locality"
                )
                edges = self._matches(
                    _exclude_largest_component(probes, labels),
                    targets,
                    "left_id != right_id",
                )
                edges = edges.drop("similarity").unionByName(known_edges)
            labels = connected_components(edges)
        return labels

    def _turns(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield, for each round, the entries of unfinished signatures and the sample to compare them against.

        A signature is finished only after a round that compares against all of its entries, so no match is missed.
        """
        max_group_size = self.entries.agg(F.max("crowd")).first()[0] or 1
        finished_size = 0
        sample_size = INITIAL_WINDOW_SIZE
        while finished_size < max_group_size:
            entries = self.entries.filter(F.col("crowd") > finished_size)
            finished_size = sample_size * WINDOW_GROWTH_FACTOR
            in_sample = (
                F.shiftrightunsigned(F.xxhash64("id"), 1) / 2.0**63 * F.col("crowd")
                < sample_size
            )
            yield entries, entries.withColumn(
                "sampled", F.col("crowd") > finished_size
            ).filter(~F.col("sampled") | in_sample)
            sample_size = finished_size

    def _matches(
        self, probes: DataFrame, targets: DataFrame, pair_filter: str
    ) -> DataFrame:
        # At least one entry of a matching pair must have ``leads`` set, so the join key excludes all other pairs.
        left = probes.selectExpr(
            "signature",
            "explode(IF(leads, array(true, false), array(true))) AS member_leads",
            "crowd",
            "id AS left_id",
            "size AS left_size",
            "skips AS left_skips",
            "bitmap AS left_bitmap",
        )
        right = targets.withColumnsRenamed({"leads": "member_leads", "id": "right_id"})
        # Bound the overlap: skipped words aren't shared, and each differing bitmap bit implies a word in only one set.
        max_overlap = F.expr(
            "least(left_size - left_skips, size - skips, (left_size + size - bit_count(left_bitmap ^ bitmap)) div 2)"
        )
        candidates = (
            salted_join(
                left, right, ["signature", "member_leads"], "crowd", F.col("left_id")
            )
            .filter(pair_filter)
            .filter(_meets_threshold(max_overlap, F.expr("left_size + size")))
            .select("left_id", "right_id")
            .distinct()
        )
        for side in ("left", "right"):
            set_details = self.sets.selectExpr(
                f"id AS {side}_id", f"struct(*) AS {side}"
            )
            candidates = null_safe_join(
                candidates, set_details, [f"{side}_id"], "inner"
            )

        overlap = F.col("shared")
        total_size = F.size("left.words") + F.size("right.words")
        return (
            candidates.filter(
                (F.col("left.block") == F.col("right.block")) & self.compatible
            )
            .transform(
                with_columns_once,
                shared=F.size(F.array_intersect("left.words", "right.words")),
            )
            .filter(_meets_threshold(overlap, total_size))
            .withColumns(
                {
                    "similarity": overlap / (total_size - overlap),
                    "locality": F.xxhash64("left.block"),
                }
            )
            .select("left_id", "right_id", "similarity", "locality")
        )


def _exclude_largest_component(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the entries that aren't in the largest component of their signature."""
    labelled = with_lookup_value(entries, F.col("id"), labels, "component", F.col("id"))
    component_sizes = labelled.groupBy("signature", "component").count()
    largest = top_per_group(
        component_sizes, ["signature"], 1, F.desc("count"), "component"
    ).select("signature", "component")
    return null_safe_join(labelled, largest, ["signature", "component"], "left_anti")
