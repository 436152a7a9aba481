"""An exact Jaccard self-join on word shingles, using rarest-first prefix filtering.

1. Deduplicate identical shingle sets, so a group of duplicates costs the same as one document.
2. Count shingle frequencies across all documents. Shingles that occur once always sort first and match nothing,
   so a set whose prefix contains only those is pruned. This eliminates most of a corpus.
3. Sort each remaining set by ascending frequency and join on the prefix shingles. Length, positional and suffix
   filters are part of the join condition, and each candidate pair is verified once.
"""

from __future__ import annotations

import math
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm import shingles
from lintel.llm.batches import mapped
from lintel.llm.corpus import (
    add_struct_fields,
    materialize_for_join,
    with_deterministic_order,
    materialize,
    sanitize_text,
)
from lintel.operators.components import connected_components
from lintel.operators.joins import null_safe_join

SHINGLES_PER_BUCKET = 2_000_000
MIN_BUCKETS, MAX_FAN = 64, 8192
POSTINGS_PER_SALT = 500

# Composite key that distinguishes rows with the same doc_id.
_ROW_KEY = ["doc_id", "text_hash"]
_POSTING_COLUMNS = ["position", "set_id", "size", *shingles.SIGNATURE]


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` %.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is one shingle. Null
    or blank texts have no shingles and never match, nor do rows with a null ``doc_id``. Repeated rows are treated as
    duplicates; rows that share only their id are separate documents. Other columns are ignored.
    """

    def __init__(self, documents: DataFrame, width: int = 5, percent: int = 80):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "The width has to be positive, and the percentage above 0 and at most 100."
            )
        self._width, self._percent = width, percent
        self._rows = documents.select(
            F.struct("*").alias("row"),
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
            sanitize_text("text").alias("text"),
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id)."""
        labelled = null_safe_join(self._profiles, self._groups, ["fingerprint"])
        return labelled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate the input to one row per component, keeping the smallest ``doc_id`` and all input columns."""
        members = null_safe_join(self._profiles, self._groups, ["fingerprint"], "inner")
        members = members.groupBy(
            *_ROW_KEY, (F.struct(*_ROW_KEY) == F.col("keeper")).alias("stays")
        ).count()
        duplicate_keys = materialize_for_join(
            members.filter("NOT stays OR count > 1").drop("count")
        )
        unique_rows = self._rows.join(duplicate_keys, _ROW_KEY, "left_anti").select(
            "row.*"
        )
        if duplicate_keys.filter("stays").isEmpty():
            return unique_rows
        repeated_rows = self._rows.join(
            duplicate_keys.filter("stays"), _ROW_KEY, "left_semi"
        )
        return unique_rows.union(repeated_rows.dropDuplicates(_ROW_KEY).select("row.*"))

    def members(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id`` (the smallest id with the same shingle set)."""
        representatives = self._sets.select(
            "fingerprint", F.col("doc_id").alias("first")
        )
        labelled = null_safe_join(self._profiles, representatives, ["fingerprint"])
        return labelled.select(
            "doc_id", F.coalesce("first", "doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives as ``left_id, right_id, jaccard``.

        The result is large when the corpus has many near-duplicates.
        """
        edges = self._verified(
            self._across(self._postings.withColumn("component", F.col("set_id")))
        )
        for side in ("left", "right"):
            ids = self._sets.select(
                F.col("set_id").alias(f"{side}_id"), F.col("doc_id").alias(side)
            )
            edges = null_safe_join(edges, ids, [f"{side}_id"], "inner")
        return edges.selectExpr(
            "least(left, right) AS left_id",
            "greatest(left, right) AS right_id",
            "jaccard",
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        """Each row's key, ``n_shingles`` and shingle set ``fingerprint`` (null if the row has no id or shingles)."""
        kernel = partial(shingles.profiles, width=self._width)
        profiled = add_struct_fields(
            self._rows, mapped(F.col("text"), shingles.PROFILE_TYPE, lambda: kernel)
        )
        fingerprint = F.expr(
            "if(n_shingles > 0 AND doc_id IS NOT NULL, fingerprint, NULL) AS fingerprint"
        )
        return materialize(profiled.select(*_ROW_KEY, "n_shingles", fingerprint))

    @cached_property
    def _sets(self) -> DataFrame:
        """The distinct shingle sets, each with a ``set_id``, its smallest row key and its row count (``copies``)."""
        representative = F.min(F.struct(*_ROW_KEY, "n_shingles")).alias("first")
        by_fingerprint = self._profiles.dropna(subset="fingerprint").groupBy(
            "fingerprint"
        )
        distinct_sets = by_fingerprint.agg(representative, F.count("*").alias("copies"))
        return materialize(
            distinct_sets.select(
                F.monotonically_increasing_id().alias("set_id"),
                "fingerprint",
                "first.*",
                "copies",
            )
        )

    def _linkable_sets(self) -> DataFrame:
        """Return ``set_id, shingles`` for sets that share enough shingles with other documents to possibly match."""
        total_shingles = self._profiles.agg(F.sum("n_shingles")).first()[0] or 0
        counter = shingles.ShingleCounter(
            self._width,
            max(MIN_BUCKETS, math.ceil(total_shingles / SHINGLES_PER_BUCKET)),
            MAX_FAN,
        )
        documents = with_deterministic_order(
            self._rows.select("doc_id", "text").dropna(subset="doc_id")
        )
        packed_counts = documents.mapInArrow(
            counter.send, shingles.PACKED_COUNTS_SCHEMA
        )
        for hop in range(2, counter.hops + 1):
            packed_counts = packed_counts.groupBy("bucket", "lane").applyInArrow(
                counter.relay(hop), shingles.PACKED_COUNTS_SCHEMA
            )
        shared_counts = (
            packed_counts.groupBy("bucket", "lane")
            .applyInArrow(
                lambda group: counter.receive(group), "doc_id bigint, n_shared bigint"
            )
            .groupBy("doc_id")
            .agg(F.sum("n_shared").alias("n_shared"))
        )
        candidate_sets = self._sets.join(shared_counts, "doc_id").filter(
            f"100 * n_shared >= {self._percent} * n_shingles"
        )
        texts = self._rows.join(
            materialize_for_join(candidate_sets.select(*_ROW_KEY, "set_id")), _ROW_KEY
        ).select("set_id", "text")
        kernel = partial(shingles.shingle_lists, width=self._width)
        shingle_hashes = mapped(F.col("text"), "array<bigint>", lambda: kernel)
        return materialize(
            texts.dropDuplicates(["set_id"]).select(
                "set_id", shingle_hashes.alias("shingles")
            )
        )

    @cached_property
    def _ordered(self) -> DataFrame:
        """Each candidate set's ``set_id``, ``size`` and ``shared`` (shingles also in other sets, rarest first)."""
        exploded = self._linkable_sets().selectExpr(
            "set_id", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
        frequencies = exploded.groupBy("shingle").count().filter("count > 1")
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ].alias("shared")
        ordered = (
            null_safe_join(exploded, frequencies, ["shingle"], "inner")
            .groupBy("set_id", "size")
            .agg(rarest_first)
        )
        return materialize(
            ordered.filter(f"100L * size(shared) >= {self._percent}L * size")
        )

    @cached_property
    def _postings(self) -> DataFrame:
        kernel = partial(shingles.prefix_postings, percent=self._percent)
        return materialize(self._ordered.mapInArrow(kernel, shingles.POSTING_SCHEMA))

    def _may_link(self) -> Column:
        """Return whether postings ``a`` and ``b`` pass the length, positional and suffix filters.

        A true match always passes at its first common shingle.
        """
        percent = self._percent
        length_filter = (
            f"100L * least(a.size, b.size) >= {percent}L * greatest(a.size, b.size)"
        )
        max_overlap = "least(a.size - a.position, b.size - b.position)"
        positional_filter = (
            f"{100 + percent}L * {max_overlap} >= {percent}L * (a.size + b.size)"
        )
        # Each differing signature bit implies at least one shingle that is in only one of the two suffixes.
        min_distance = " + ".join(
            [
                "a.position",
                "b.position",
                *(f"bit_count(a.{s} ^ b.{s})" for s in shingles.SIGNATURE),
            ]
        )
        suffix_filter = f"{100 + percent}L * ({min_distance}) <= {100 - percent}L * (a.size + b.size)"
        return F.expr(
            f"a.set_id != b.set_id AND {length_filter} AND {positional_filter} AND {suffix_filter}"
        )

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        id_exprs = (
            "least(a.set_id, b.set_id) AS left_id",
            "greatest(a.set_id, b.set_id) AS right_id",
        )
        return posting_pairs.filter(self._may_link()).selectExpr(*id_exprs).distinct()

    def _with_leaders(self) -> DataFrame:
        """Return candidates pairing each posting with its shingle's leader (the posting with the lowest position)."""
        leaders = self._postings.groupBy("shingle").agg(
            F.min(F.struct(*_POSTING_COLUMNS)).alias("b")
        )
        postings = self._postings.select(
            "shingle", F.struct(*_POSTING_COLUMNS).alias("a")
        )
        return self._candidates(null_safe_join(postings, leaders, ["shingle"], "inner"))

    def _across(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose postings differ in ``component``.

        Postings in a shingle's largest component are never joined to each other.
        """
        cross_component_shingles = (
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("n"),
                F.max(F.struct("count", "component")).alias("largest"),
            )
            .filter("largest.count < n")
        )
        candidate_postings = materialize(
            null_safe_join(postings, cross_component_shingles, ["shingle"], "inner")
        )
        num_partitions = int(
            postings.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_keys = ["shingle", "a_lane", "b_lane"]
        salt_counts = {
            "a": f"ceil(n / {POSTINGS_PER_SALT})",
            "b": f"ceil((n - largest.count) / {POSTINGS_PER_SALT})",
        }

        def salt_postings(df: DataFrame, side: str, other_side: str) -> DataFrame:
            """Salt one side and replicate it for each salt of the other, spreading skewed shingles across tasks."""
            salt = f"pmod(xxhash64(set_id), {salt_counts[side]}) AS {side}_lane"
            other_salts = f"explode(sequence(0L, {salt_counts[other_side]} - 1)) AS {other_side}_lane"
            posting = f"struct({', '.join(_POSTING_COLUMNS)}, component) AS {side}"
            return df.selectExpr("shingle", posting, salt, other_salts).repartition(
                num_partitions, *join_keys
            )

        smaller_component_postings = candidate_postings.filter(
            "component != largest.component"
        )
        posting_pairs = salt_postings(candidate_postings, "a", "b").join(
            salt_postings(smaller_component_postings, "b", "a"), join_keys
        )
        return self._candidates(posting_pairs.filter("a.component != b.component"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            sets = self._ordered.toDF(f"{side}_id", f"{side}_size", f"{side}_shared")
            candidates = null_safe_join(candidates, sets, [f"{side}_id"], "inner")
        overlaps = add_struct_fields(
            candidates,
            F.expr(
                "struct(size(array_intersect(left_shared, right_shared)) AS common)"
            ),
        )
        overlaps = overlaps.withColumn(
            "in_either", F.expr("left_size + right_size - common")
        )
        edges = overlaps.filter(f"100L * common >= {self._percent}L * in_either")
        return materialize(
            edges.selectExpr("left_id", "right_id", "common / in_either AS jaccard")
        )

    def _linked_sets(self) -> DataFrame:
        """Return ``set_id, component`` for sets with at least one match.

        Matching against leaders connects most near-duplicates in linear work. After that, only cross-component
        candidates can change the result, and all of those are verified.
        """

        def label_components(edges: DataFrame) -> DataFrame:
            labels = connected_components(
                edges.withColumn("locality", F.col("left_id"))
            )
            return materialize(labels.toDF("set_id", "component"))

        leader_candidates = materialize(self._with_leaders())
        initial_components = label_components(self._verified(leader_candidates))
        labelled = null_safe_join(
            self._postings, initial_components, ["set_id"]
        ).withColumn("component", F.coalesce("component", "set_id"))
        cross_edges = self._verified(
            self._across(labelled).join(
                leader_candidates, ["left_id", "right_id"], "left_anti"
            )
        )
        if cross_edges.isEmpty():
            return initial_components
        return label_components(
            cross_edges.drop("jaccard").union(
                initial_components.select("component", "set_id")
            )
        )

    @cached_property
    def _groups(self) -> DataFrame:
        """``fingerprint`` and ``keeper`` (the component's smallest row key) for each set with duplicates or matches."""
        labelled = self._sets.join(self._linked_sets(), "set_id", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
        canonical_keys = labelled.groupBy("component").agg(
            F.min(F.struct(*_ROW_KEY)).alias("keeper")
        )
        return materialize(
            null_safe_join(labelled, canonical_keys, ["component"], "inner").select(
                "fingerprint", "keeper"
            )
        )
