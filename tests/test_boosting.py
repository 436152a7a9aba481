"""Tests for the cost of boosting passes when training rows are distributed across many tasks."""

import os
import socket
import stat

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintel.operators import boosting

ROWS = 20_000
FEATURES = [f"feature_{index}" for index in range(13)]
MULTI_TASK_SETTINGS = {boosting.SINGLE_TASK_MAX_ROWS_SETTING: ROWS - 1}


@pytest.fixture(scope="module")
def examples(spark) -> boosting.BinnedRows:
    features_df = spark.range(ROWS).select(
        "id", *(F.expr(f"double(xxhash64(id, '{f}') % 20) AS {f}") for f in FEATURES)
    )
    labelled_df = features_df.withColumn(
        "label", F.expr("sin(feature_0) * feature_1 + feature_2 + cos(id)")
    )
    return boosting.BinnedRows(labelled_df, FEATURES, "label", "id", F.lit(False))


def test_feature_bins_are_packed_into_one_binary_column(spark):
    features_df = spark.range(200).selectExpr(
        "double(id) AS rising", "double(-id) AS falling", "0D AS level", "id"
    )
    binned_df = boosting.BinnedRows(
        features_df, ["rising", "falling", "level"], "rising", "id", F.lit(False)
    )._rows
    assert [row[3:] for row in binned_df.orderBy("residual").collect()] == [
        (bytes([n, 199 - n, 0]),) for n in range(200)
    ]
