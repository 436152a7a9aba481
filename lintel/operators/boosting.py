"""Histogram-based gradient-boosted regression trees, with leaf regularisation and patience-based early stopping.

Features are binned once, and the rows are cached on the executors as blocks of arrays. Each tree level then takes one
shuffle-free job: tasks sum their residuals per leaf and bin, and only these histograms, whose size is independent of
the row count, are collected to choose splits. Datasets that fit in a single task are trained there instead, which
avoids thousands of small jobs and produces identical trees.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.frames import materialise
from lintel.operators.quantiles import log_bucket
from lintel.operators.trees import (
    UNIT,
    Block,
    Boosting,
    Sample,
    Tree,
    add_up,
    boost,
    joint_histogram,
    sparse,
    sum_of_leaves,
)
from lintel.operators.workers import broadcast_code, expect_short_task
from lintel.session import (
    register_checkpoint_folder,
    remove_step_folder,
    get_scratch_root,
    temporary_steps,
)

SINGLE_TASK_MAX_ROWS_SETTING = "spark.lintel.boosting.rowsInOneTask"
SINGLE_TASK_MAX_ROWS = 500_000
MAX_BINS = 256
BUCKETS_PER_LOG_UNIT = 4096
# Checkpoint interval for residuals. A lost block is recovered by reading the checkpoint and reapplying newer trees.
TREES_PER_CHECKPOINT = 16
# Subtracting a tree from the cached residuals twice is cheaper than re-caching all blocks after every tree.
TREES_PER_CACHE_REFRESH = 2
# Small blocks allow buffer reuse, and one block can be aggregated while the next is being transferred.
BATCHES_PER_BLOCK = 3
# With more tasks than this, histograms are merged with a multi-level tree reduce.
REDUCE_FAN_IN = 64

_LEVEL_PROPERTY = "lintel.boosting.level"
_TREE_SCHEMA = (
    "tree bigint, features array<bigint>, thresholds array<double>, gains array<double>, leaves array<double>, "
    "held_out_error double"
)


class TreeEnsemble:
    """Fitted trees, one per row. A prediction is the mean label plus the leaf values, clipped to the label range."""

    def __init__(self, spark: SparkSession, trees: pa.Table):
        self.spark = spark
        self.trees = trees
        self.n_trees = trees.num_rows

    @classmethod
    def load(cls, path: str) -> TreeEnsemble:
        spark = SparkSession.active()
        return cls(spark, spark.read.parquet(path).toArrow().sort_by("tree"))

    def save(self, path: str) -> None:
        self.spark.createDataFrame(self.trees).coalesce(1).write.parquet(path)

    def predict(self, features: Sequence[str]) -> Column:
        model_broadcast = self.spark.sparkContext.broadcast(
            list(map(self._matrix, ("features", "thresholds", "leaves")))
        )
        mean, min_label, max_label = (
            self.trees[name][0].as_py() for name in ("mean", "lowest", "highest")
        )

        @F.arrow_udf("double")
        def prediction(*columns: pa.Array) -> pa.Array:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return pa.array(
                np.clip(
                    mean + sum_of_leaves(values, *model_broadcast.value),
                    min_label,
                    max_label,
                )
            )

        return prediction(*(F.col(name).cast("double") for name in features))

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's fraction of the total split gain, or zeros if there are no splits."""
        gains = np.bincount(
            self._matrix("features").ravel(), self._matrix("gains").ravel(), n_features
        )
        return (gains / (gains.sum() or 1)).tolist()

    def _matrix(self, name: str) -> np.ndarray:
        return (
            self.trees[name]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(self.n_trees, -1)
        )


class BinnedRows:
    """A materialised dataset with quantile-binned features. Rows matching ``is_validation`` are held out for evaluation."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        key: str,
        is_validation: Column,
    ):
        train_df = rows.filter(~is_validation)
        train_label = F.when(~is_validation, F.col(label))
        quantised_sum = F.sum(F.rint(train_label / UNIT).cast("decimal(38,0)"))
        self.size, self.fitted, label_sum, *label_range = rows.agg(
            F.count("*"),
            F.count(train_label),
            quantised_sum,
            F.min(train_label),
            F.max(train_label),
        ).first()
        if not self.fitted:
            raise ValueError("There are no training rows to fit a model on.")
        mean = int(label_sum) // self.fitted
        self._labels = dict(
            zip(("mean", "lowest", "highest"), (mean * UNIT, *label_range), strict=True)
        )
        self._edges = edges = _compute_bin_edges(train_df, features)

        def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                feature_values = (
                    column.to_numpy(zero_copy_only=False)
                    for column in batch.columns[3:]
                )
                bins = [
                    np.searchsorted(bounds[:-1], values).astype(np.uint8)
                    for bounds, values in zip(edges, feature_values)
                ]
                buffers = [None, pa.py_buffer(np.column_stack(bins).tobytes())]
                row_bins = pa.Array.from_buffers(
                    pa.binary(len(bins)), len(batch), buffers
                )
                yield batch.select(range(3)).append_column(
                    "bins", row_bins.cast(pa.binary())
                )

        residual = (F.rint(F.col(label) / UNIT) - mean).alias("residual")
        schema = "key bigint, watched boolean, residual double, bins binary"
        unbinned = rows.select(
            F.xxhash64(key).alias("key"),
            is_validation.alias("watched"),
            residual,
            *features,
        )
        self._rows = materialise(unbinned.mapInArrow(bin_features, schema))

    def fit(self, settings: Boosting, core_fraction: float = 1.0) -> TreeEnsemble:
        """Fit the ensemble. If there are validation rows, truncate it at the tree with the lowest validation error.

        Concurrent fits should each use a fraction of the cores, so that their tasks don't queue.
        """
        spark = self._rows.sparkSession
        edges = self._edges
        has_validation = self.fitted < self.size

        def fit_in_single_task(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = Block.of(pa.Table.from_batches(batches))
            yield pa.RecordBatch.from_pylist(
                list(boost(block, edges, settings, has_validation))
            )

        max_task_rows = int(
            spark.conf.get(SINGLE_TASK_MAX_ROWS_SETTING, str(SINGLE_TASK_MAX_ROWS))
        )
        if self.size <= max_task_rows:
            trees = (
                self._rows.coalesce(1)
                .mapInArrow(fit_in_single_task, _TREE_SCHEMA)
                .toArrow()
            )
        else:
            n_cores = max(
                2, math.ceil(spark.sparkContext.defaultParallelism * core_fraction)
            )
            n_tasks = min(n_cores, math.ceil(2 * self.size / max(max_task_rows, 1)))
            with temporary_steps(spark), closing(
                _DistributedResiduals(self._rows, n_tasks, has_validation)
            ) as residuals:
                trees = pa.Table.from_pylist(
                    list(boost(residuals, edges, settings, has_validation))
                )
        if has_validation:
            trees = trees[: int(np.argmin(trees["held_out_error"])) + 1]
        for name, value in self._labels.items():
            trees = trees.append_column(name, pa.repeat(value, trees.num_rows))
        return TreeEnsemble(spark, trees)


class _DistributedResiduals:
    """Residuals cached in blocks across executors. Losing an executor only replays the last few trees on its blocks.

    A fit makes thousands of passes, so it uses RDDs to avoid query planning, file reads and row conversion on each one.
    A tree's passes read only its sample, which is cached separately. The same histogram RDD is collected once per tree
    level, and its tasks read the current level from the job's local properties.
    """

    def __init__(self, rows: DataFrame, n_tasks: int, has_validation: bool):
        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in map(
                pa.Table.from_batches, batched(batches, BATCHES_PER_BLOCK)
            ):
                yield pa.record_batch(
                    {"block": [cloudpickle.dumps(Block.of(table).arrays())]}
                )

        blocks = (
            rows.repartition(n_tasks).mapInArrow(serialise_blocks, "block binary").rdd
        )
        self._spark = rows.sparkSession
        self._tasks = n_tasks
        self._any_watched = has_validation
        self._cached = []
        self._newer_trees = []
        self._trees = 0
        self._own_folder = None
        self._blocks = self._cache(blocks.map(lambda row: cloudpickle.loads(row.block)))
        self._samples = self._histograms = self._being_stored = None
        self._code = broadcast_code(
            self._spark.sparkContext,
            Block,
            Sample,
            expect_short_task,
            joint_histogram,
            sparse,
        )

    def start(self, tree: Tree) -> None:
        code_broadcast = self._code
        sample_spec = tree.lot()

        def compute_histogram(
            samples: Iterator[Sequence[np.ndarray]],
        ) -> Iterator[tuple]:
            code = code_broadcast.value
            code.expect_short_task()
            level = json.loads(TaskContext.get().getLocalProperty(_LEVEL_PROPERTY))
            yield code.sparse(code.joint_histogram(map(code.Sample, samples), level))

        self._samples = self._cache(
            self._up_to_date(lambda block: block.draw(sample_spec))
        )
        self._histograms = self._samples.mapPartitions(compute_histogram)

    def histogram(self, tree: Tree) -> np.ndarray:
        self._spark.sparkContext.setLocalProperty(
            _LEVEL_PROPERTY, json.dumps(tree.level())
        )
        if self._tasks > REDUCE_FAN_IN:
            reduce_depth = math.ceil(math.log(self._tasks, REDUCE_FAN_IN))
            sums = add_up(
                [
                    self._histograms.treeReduce(
                        lambda *pair: sparse(add_up(pair)), reduce_depth
                    )
                ]
            )
        else:
            sums = add_up(self._histograms.collect())
        self._take_up_stored()
        self._keep_cached(self._blocks, self._samples)
        return sums

    def subtract(self, tree: Tree) -> int:
        self._newer_trees.append((tree.splits, tree.leaves))
        self._trees += 1
        if self._trees % TREES_PER_CHECKPOINT == 0:
            self._blocks, self._newer_trees = (
                self._stored(self._cache(self._up_to_date())),
                [],
            )
        elif len(self._newer_trees) == TREES_PER_CACHE_REFRESH:
            self._blocks, self._newer_trees = self._cache(self._up_to_date()), []
        return (
            self._up_to_date(lambda block: block.held_out_error()).sum()
            if self._any_watched
            else 0
        )

    def close(self) -> None:
        self._spark.sparkContext.setLocalProperty(_LEVEL_PROPERTY, None)
        self._take_up_stored()
        self._keep_cached()
        self._code.unpersist()

    def _up_to_date(
        self, transform: Callable[[Block], object] = lambda block: block.arrays()
    ) -> RDD:
        """Subtract the trees added since the residuals were cached, then apply ``transform`` to each block."""
        code_broadcast = self._code
        pending_trees = list(self._newer_trees)

        def update_partition(
            blocks: Iterator[Sequence[np.ndarray]],
        ) -> Iterator[object]:
            code = code_broadcast.value
            code.expect_short_task()
            for block in map(code.Block, blocks):
                for splits, leaves in pending_trees:
                    block.take_off(splits, leaves)
                yield transform(block)

        return self._blocks.mapPartitions(update_partition)

    def _cache(self, rdd: RDD) -> RDD:
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return rdd

    def _keep_cached(self, *active_rdds: RDD) -> None:
        for stale_rdd in set(self._cached) - set(active_rdds):
            stale_rdd.unpersist()
        self._cached = list(active_rdds)

    def _stored(self, blocks: RDD) -> RDD:
        """Schedule a checkpoint at the end of the next pass. It copies the cached bytes without a Python worker."""
        get_scratch_root(self._spark)
        blocks.checkpoint()
        self._being_stored = blocks
        return blocks

    def _take_up_stored(self) -> None:
        if self._being_stored is None or not self._being_stored.isCheckpointed():
            return
        checkpointed, self._being_stored = self._being_stored, None
        stale_folder, self._own_folder = self._own_folder, register_checkpoint_folder(
            checkpointed
        )
        # Tasks are scheduled by cache locality, so reload from the checkpoint to rebalance blocks across executors.
        checkpointed.unpersist(blocking=True).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        if stale_folder:
            remove_step_folder(self._spark, stale_folder)


def _compute_bin_edges(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Compute each feature's upper bin edges from a fine-grained histogram of all rows."""
    values = rows.select(
        F.posexplode(F.array(*(F.col(name).cast("double") for name in features))).alias(
            "at", "value"
        )
    )
    buckets = values.groupBy("at", log_bucket(F.col("value"), BUCKETS_PER_LOG_UNIT))
    bucket_stats = buckets.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )
    feature_indices, low, high, counts = (
        c.to_numpy()
        for c in bucket_stats.toArrow().sort_by("low").select([0, 2, 3, 4]).columns
    )

    def compute_feature_edges(mask: np.ndarray) -> np.ndarray:
        midpoints = (high[mask][:-1] + low[mask][1:]) / 2
        cum_counts = np.cumsum(counts[mask])
        if len(midpoints) >= MAX_BINS:
            midpoints = midpoints[
                np.diff(cum_counts * (MAX_BINS - 1) // cum_counts[-1], prepend=0)[:-1]
                > 0
            ]
        return np.append(midpoints, np.inf)

    return [
        compute_feature_edges(feature_indices == index)
        for index in range(len(features))
    ]
