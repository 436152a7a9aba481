"""Registry of exported models and training runs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple, TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from lintel.operators.boosting import TreeEnsemble
from lintel.operators.frames import create_local_dataframe
from lintel.plans.pricing.encodings import Encodings
from lintel.plans.pricing.features import FEATURES, MODEL_INPUTS, with_features
from lintel.session import get_scratch_folder, run_concurrently
from lintel.sources.inputs import fingerprint_inputs
from lintel.sources.warehouse import WAREHOUSE_SETTING, Manifest, Versions, Warehouse

Verdict = TypeVar("Verdict")

SERVED_MODEL = "price_model"
RUNS_TABLE = "model_runs"
RUNS_SCHEMA = (
    "run_id string, run_name string, finished_at timestamp_ntz, parameters string, "
    "train_rows bigint, test_rows bigint, rmse double, mae double, r2 double"
)
MAPS_SCHEMA = "map_name string, map_key string, train_rows bigint, value double"

_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (TreeEnsemble, RandomForestRegressionModel, PipelineModel)
}


class Run(NamedTuple):
    """A training run's hyperparameters and holdout metrics, computed on prices in EGP."""

    name: str
    parameters: Mapping[str, Any]
    train_rows: int
    test_rows: int
    rmse: float | None
    mae: float | None
    r2: float | None


def record_runs(runs: Sequence[Run], warehouse: Warehouse) -> DataFrame:
    """Append the runs to the runs table, each with a new ID, and return the appended rows."""
    now = datetime.now(UTC).replace(tzinfo=None)
    rows = [
        (uuid.uuid4().hex, name, now, json.dumps(parameters), *metrics)
        for name, parameters, *metrics in runs
    ]
    new_runs = create_local_dataframe(warehouse.spark, rows, RUNS_SCHEMA)
    warehouse.log(RUNS_TABLE).append(new_runs, batch=uuid.uuid4().hex)
    return new_runs
