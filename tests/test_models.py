"""Test models for held-out accuracy, robustness to dirty data and target leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from specimenflow import Inventory
from specimenflow.models import queries
from specimenflow.models.closure import predict_closure_risk
from specimenflow.models.intake import forecast_intake
from specimenflow.models.quantity import estimate_quantities
from specimenflow.models.specimen_type import suggest_types
from tests import inventories
from tests.compare import count_rows, records, read_table_records


def with_specimen_value(inventory, specimen_id, column, expression):
    """Return the inventory with one value of one specimen replaced and specimens repartitioned."""
    specimens_df = inventory["specimens"]
    value = when(col("id") == specimen_id, expr(expression)).otherwise(col(column))
    updated_df = specimens_df.withColumn(
        column, value.cast(specimens_df.schema[column].dataType)
    )
    return inventory.replace(specimens=updated_df.repartition(5))


def index_by_specimen_id(df):
    return {row.specimen_id: row for row in records(df)}


def test_quantity_estimates_beat_per_type_median_baseline(spark, sample_folder):
    estimates = index_by_specimen_id(queries.quantity_estimates(spark, sample_folder))
    quantities_by_type = defaultdict(dict)
    for row in read_table_records(sample_folder, "specimens"):
        if row.quantity and row.quantity > 0:
            quantities_by_type[row.specimen_type_id][row.id] = float(row.quantity)
    model_errors, baseline_errors = [], []
    for quantities in quantities_by_type.values():
        type_median = median(quantities.values())
        model_errors += [
            abs(estimates[n].estimated_quantity / q - 1) for n, q in quantities.items()
        ]
        baseline_errors += [abs(type_median / q - 1) for q in quantities.values()]
    assert median(model_errors) < 0.9 * median(baseline_errors)


def test_quantity_estimate_has_no_target_leakage(messy):
    before = index_by_specimen_id(estimate_quantities(messy["specimens"]))
    after = index_by_specimen_id(
        estimate_quantities(
            with_specimen_value(messy, 2, "quantity", "77")["specimens"]
        )
    )
    assert len(before) == messy["specimens"].count()
    assert all(0 < row.estimated_quantity < math.inf for row in before.values())
    assert after[2].estimated_quantity == before[2].estimated_quantity


def test_type_suggestions_meet_accuracy_threshold(spark, sample_folder):
    rows = records(queries.specimen_type_suggestions(spark, sample_folder))
    labelled = [row for row in rows if row.recorded_type_id is not None]
    assert (
        mean(row.suggested_type_id == row.recorded_type_id for row in labelled) > 0.75
    )


def test_type_suggestion_has_no_target_leakage_through_self_reference(
    messy, messy_folder
):
    specimens = read_table_records(messy_folder, "specimens")
    specimen_id = next(row.id for row in specimens if row.parent_specimen_id == row.id)
    before = index_by_specimen_id(suggest_types(messy))
    after = index_by_specimen_id(
        suggest_types(with_specimen_value(messy, specimen_id, "specimen_type_id", "8"))
    )
    recorded_types = {row.recorded_type_id for row in before.values()} - {None}
    assert len(before) == len(specimens)
    assert {row.suggested_type_id for row in before.values()} <= recorded_types
    assert all(0 <= row.confidence <= 1 for row in before.values())
    assert vars(after[specimen_id]) == {
        **vars(before[specimen_id]),
        "recorded_type_id": 8,
    }


def test_closure_risk_meets_auc_threshold_and_is_calibrated(spark, sample_folder):
    risk_pdf = pd.DataFrame(
        map(vars, records(queries.specimen_closure_risk(spark, sample_folder)))
    )
    closed_count = risk_pdf.closed.sum()
    active_count = (~risk_pdf.closed).sum()
    auc = (
        risk_pdf.risk.rank()[risk_pdf.closed].mean() - (closed_count + 1) / 2
    ) / active_count
    assert auc > 0.72
    assert risk_pdf.risk.mean() == pytest.approx(risk_pdf.closed.mean(), abs=0.01)


def test_closure_risk_has_no_target_leakage(messy):
    before = index_by_specimen_id(predict_closure_risk(messy))
    specimen_id = min(before)
    flipped = with_specimen_value(
        messy, specimen_id, "activity_status_id", "3 - activity_status_id"
    )
    after = index_by_specimen_id(predict_closure_risk(flipped))
    assert all(0 < row.risk < 1 for row in before.values())
    assert (
        after[specimen_id].closed != before[specimen_id].closed
        and after[specimen_id].risk == before[specimen_id].risk
    )


def test_models_handle_single_specimen(clinic):
    inventory = clinic.replace(specimens=clinic["specimens"].where("id = 100"))
    assert (
        records(estimate_quantities(inventory["specimens"]))[0].estimated_quantity > 0
    )
    assert list(count_rows(suggest_types(inventory))) == [
        (100, inventories.BLOOD, inventories.BLOOD, 0.0)
    ]
    assert list(count_rows(predict_closure_risk(inventory))) == [(100, False, 0.5)]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    counts = Counter(
        (row.current_center_id, row.created_at.year, row.created_at.month)
        for row in read_table_records(sample_folder, "specimens")
        if row.created_at and row.current_center_id is not None
    )
    rows = records(queries.intake_forecast(spark, sample_folder))
    assert len(rows) == 12 * len(
        {center_id for center_id, year, _ in counts if 2015 <= year <= 2023}
    )
    model_error = baseline_error = 0
    for row in rows:
        assert row.actual_count == counts[row.center_id, 2024, row.month_start.month]
        model_error += abs(row.forecast_count - row.actual_count)
        baseline_error += abs(
            counts[row.center_id, 2023, row.month_start.month] - row.actual_count
        )
    assert model_error < baseline_error


def test_forecast_captures_seasonality_using_only_training_window(spark, tmp_path):
    arrivals = [(1, year, 7) for year in range(2020, 2024) for _ in range(30)]
    arrivals += [(1, 2024, 1)] * 50 + [
        (2, 2021, 3),
        (3, 2024, 5),
        (None, 2022, 1),
        (4, 1970, 1),
    ]
    specimens = [
        {
            "id": n,
            "current_center_id": center_id,
            "created_at": datetime(year, month, 1),
        }
        for n, (center_id, year, month) in enumerate(arrivals)
    ]
    inventory = Inventory.open(
        spark, inventories.write(tmp_path, {"specimens": specimens})
    )
    rows = records(forecast_intake(inventory["specimens"], 2020, 2024))
    assert Counter(row.center_id for row in rows) == {1: 12, 2: 12}
    forecasts = [
        (row.center_id, row.month_start.month, row.forecast_count) for row in rows
    ]
    assert [forecast for forecast in forecasts if forecast[2]] == [(1, 7, 30.0)]
