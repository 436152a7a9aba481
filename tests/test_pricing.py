"""Test model training and scoring on held-out listings."""

import json
import math
import pickle
import threading
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from lintel.operators.frames import materialise
from lintel.plans.chat.estimates import chat_price_estimates
from lintel.plans.pricing import frame, scoring, sql, training
from lintel.plans.pricing.features import FEATURES, LABEL, ModelData, prepare_model_data
from lintel.plans.pricing.registry import RUNS_TABLE
from lintel.sources.inputs import read_table
from lintel.sources.warehouse import WAREHOUSE_SETTING, Warehouse
from lintel.streaming.scoring import stream_score_requests
from tests.odd_rows import BASE_TIMESTAMP, EDGE_CASE_ROWS
from tests.support import (
    add_rows,
    assert_rows,
    copy_tables,
    connect_duckdb,
    index_rows_by,
    settings,
    read_table_rows,
)


@pytest.fixture(scope="module")
def market(samples, tmp_path_factory) -> str:
    """Create a data directory with enough listings to train a model."""
    directory = tmp_path_factory.mktemp("market")
    for table in ("listings", "compounds", "price_requests"):
        copy_tables(samples / "sf0.01", directory, table)
        add_rows(directory, table, EDGE_CASE_ROWS[table])
    return str(directory)


@pytest.fixture(scope="module", autouse=True)
def shared(spark, tmp_path_factory):
    """Share one warehouse across the module so that features are built and the model is released only once."""
    with settings(spark, {WAREHOUSE_SETTING: tmp_path_factory.mktemp("warehouse")}):
        yield Warehouse.of(spark)


@pytest.fixture(scope="module")
def data(market, shared) -> ModelData:
    model_data = prepare_model_data(market, shared)
    return replace(model_data, rows=materialise(model_data.rows))


@pytest.fixture(scope="module")
def released(spark, market):
    return training.price_model_release(spark, market).first()


def column(rows: list, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def errors(test_rows: list, log_predictions: np.ndarray) -> tuple[float, float, float]:
    residuals = column(test_rows, "price") - np.expm1(np.minimum(log_predictions, 25))
    return (
        math.sqrt(np.mean(residuals**2)),
        np.mean(abs(residuals)),
        1 - np.mean(residuals**2) / column(test_rows, "price").var(),
    )


def test_baseline_outperforms_segment_average_on_held_out_rows(
    spark, market, data, shared
):
    predictions_by_id = index_rows_by(
        training.price_model_baseline(spark, market), "listing_id"
    )
    test_rows = data.test.collect()
    assert set(predictions_by_id) == {row.listing_id for row in test_rows}
    predictions = [predictions_by_id[row.listing_id] for row in test_rows]
    log_prices = column(predictions, "predicted_log_price")
    assert column(predictions, "predicted_price") == pytest.approx(np.expm1(log_prices))
    labels = column(test_rows, LABEL)
    segment_averages = column(test_rows, "loc_type_encoded")
    assert np.mean((log_prices - labels) ** 2) < 0.7 * np.mean(
        (segment_averages - labels) ** 2
    )

    run = shared.log(RUNS_TABLE).read().filter("run_name = 'baseline'").first()
    assert (run.rmse, run.mae, run.r2) == pytest.approx(errors(test_rows, log_prices))
    assert (
        json.loads(run.parameters).items()
        >= {"trees_built": 500, "max_depth": 6, "learning_rate": 0.05}.items()
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, tables, warehouse):
    importances = sorted(
        training.feature_importance(spark, tables).collect(),
        key=lambda row: (-row.importance, row.feature),
    )
    assert {row.feature for row in importances} == set(FEATURES)
    assert [row.rank for row in importances] == list(range(1, 14))
    assert (
        column(importances, "importance").sum() == pytest.approx(1)
        and importances[-1].importance >= 0
    )


def test_batch_and_streaming_scoring_use_the_exported_model(
    spark, market, released, data, shared, tmp_path
):
    with mock.patch.object(training, "release") as mock_release:
        predictions = index_rows_by(scoring.score_requests(spark, market), "request_id")
    mock_release.assert_not_called()
    with connect_duckdb(market) as connection:
        requests = connection.sql(
            f"SELECT request_id, status, log_area FROM ({sql.REQUEST_FEATURES})"
        ).fetchall()
    assert_rows(
        [row[:2] for row in predictions.values()], [row[:2] for row in requests]
    )
    assert all(
        (row.price_egp is None) == (row.status != "ok") for row in predictions.values()
    )

    prices, log_areas = zip(
        *(
            (predictions[request_id].price_egp, log_area)
            for request_id, status, log_area in requests
            if status == "ok"
        )
    )
    min_price, max_price = data.train.selectExpr("min(price)", "max(price)").first()
    assert (
        min_price / 4 <= min(prices)
        and max(prices) <= max_price * 4
        and np.corrcoef(np.log(prices), log_areas)[0, 1] > 0.3
    )
    rejected = shared.table("rejected_requests").read().collect()
    assert len(rejected) == len(requests) - len(prices) and all(
        row.reason for row in rejected
    )

    # The second batch overlaps the first to simulate a retry.
    rows = read_table_rows(market, "price_requests")
    for batch in (rows[300:], rows[:600]):
        add_rows(tmp_path, "price_requests", batch)
        streamed_df = stream_score_requests(spark, tmp_path)
    assert_rows(streamed_df.drop("received_at"), predictions.values())


def test_fair_prices_cover_outliers_and_are_centred_on_held_out_rows(
    spark, market, released, data
):
    estimates = index_rows_by(scoring.fair_price_estimates(spark, market), "listing_id")
    valid_filter = "price > 0 AND area > 0 AND bedrooms >= 0 AND bathrooms >= 0 AND location || property_type IS NOT NULL"
    with connect_duckdb(market) as connection:
        assert_rows(
            zip(estimates),
            connection.sql(
                f"SELECT listing_id FROM listings WHERE {valid_filter}"
            ).fetchall(),
        )
    assert_rows(
        [row[:1] for row in estimates.values() if row.in_training],
        data.train.select("listing_id"),
    )
    assert all(0 < row.fair_price < math.inf for row in estimates.values())
    assert (
        0.9
        < np.median(
            [estimates[row.listing_id].price_ratio for row in data.test.collect()]
        )
        < 1.1
    )


def test_chat_estimate_matches_equivalent_price_request(
    spark, market, released, data_dir
):
    copy_tables(market, data_dir, "listings")
    # Synthetic chat messages.
    messages = [
        "A 4-bed villa, 3 baths, 310 m², in New Velmara under 1 million",
        "فيلا ٤ غرف ٣ حمام ٣١٠ متر في فيلمارا الجديدة أقل من 900 مليون",
        "Any villa in New Velmara?",
        "Any villa?",
        None,
        "An apartment with a terrace in New Velmara",
        "A flat in New Velmara",
    ]
    add_rows(
        data_dir,
        "questions",
        [
            (question_id, BASE_TIMESTAMP, message, None)
            for question_id, message in enumerate(messages)
        ],
    )
    payload = {
        "area": 310,
        "bedrooms": 4,
        "bathrooms": 3,
        "location": "New Velmara",
        "property_type": "Villa",
    }
    add_rows(data_dir, "price_requests", [(1, BASE_TIMESTAMP, json.dumps(payload))])

    price = scoring.score_requests(spark, data_dir).first().price_egp
    estimates = index_rows_by(chat_price_estimates(spark, data_dir), "question_id")
    assert {n: row.within_budget for n, row in estimates.items()} == {
        0: False,
        1: True,
        2: None,
        5: None,
        6: None,
    }
    assert estimates[5][1:] == estimates[6][1:]
    assert (
        estimates[0].price_egp == estimates[1].price_egp == price
        and 150 < estimates[2].area < 600
    )


def test_price_cutoffs_are_computed_without_normalizing_locations(
    spark, market, capsys
):
    with mock.patch.object(
        frame, "exact_quantiles", wraps=frame.exact_quantiles
    ) as quantiles_spy:
        frame.ModelRowFilter(read_table(spark, market, "listings"))
    quantiles_spy.call_args.args[0].select("price").explain("formatted")
    plan = capsys.readouterr().out
    assert "isnotnull(location" in plan and "trim(" not in plan


def test_baseline_returns_evaluated_predictions_without_recomputing(
    spark, tables, warehouse, capsys
):
    training.price_model_baseline(spark, tables).explain()
    plan = capsys.readouterr().out
    assert (
        "predicted_log_price" in plan
        and "EvalPython" not in plan
        and "Join" not in plan
    )
