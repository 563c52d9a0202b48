"""Tests for model accuracy on held-out data and for target leakage."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from acreline.models import queries
from tests.support.compare import index_by_key, run_sql, values
from tests.support.land import LandDataBuilder
from tests.support.tables import read_tables


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted) - np.log(actual.astype(float))).mean()


def concordance(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a random positive outscores a random negative, counting ties as half."""
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_cost_model_beats_median_baseline(spark, data_dir):
    pdf = queries.title_cost_model(spark, data_dir).filter("title_cost > 0").toPandas()
    training_clause = (
        "FROM title_orders WHERE date_ordered < '2022-07-01' AND title_cost > 0"
    )
    median = run_sql(data_dir, f"SELECT median(title_cost)::DOUBLE {training_clause}")[
        0
    ][0].as_py()
    assert mean_absolute_log_error(
        pdf.predicted_cost, pdf.title_cost
    ) <= 0.45 * mean_absolute_log_error(median, pdf.title_cost)


def test_cost_model_handles_high_cardinality_certifier_feature(spark, folder_of):
    rng, land = random.Random(3), LandDataBuilder()
    for certifier_id in range(6000):
        base_fee = 1000 * math.exp(rng.gauss(0, 1))
        for date_ordered in ["2022-01-01"] * 6 + ["2023-01-01"]:
            cost = f"{base_fee * math.exp(rng.gauss(0, 0.05)):.2f}"
            land.order(
                None,
                certifier=f"firm {certifier_id}",
                date_ordered=date_ordered,
                title_cost=cost,
            )
    pdf = queries.title_cost_model(spark, folder_of(**land.tables)).toPandas()
    assert pdf.predicted_cost.nunique() > 5900
    assert mean_absolute_log_error(
        pdf.predicted_cost, pdf.title_cost
    ) <= 0.2 * mean_absolute_log_error(1000, pdf.title_cost)


def test_cost_model_extrapolates_beyond_training_range(spark, folder_of):
    land = LandDataBuilder()
    for estimate in range(100, 1100):
        land.order(
            None,
            date_ordered="2022-01-01",
            estimated_cost=estimate,
            title_cost=2 * estimate,
        )
    for estimate in (5000, 5010):
        land.order(None, date_ordered="2023-01-01", estimated_cost=estimate)
    lower, higher = values(
        queries.title_cost_model(spark, folder_of(**land.tables)), "predicted_cost"
    )
    assert lower == pytest.approx(10_000, rel=0.01) and higher / lower == pytest.approx(
        1.002, abs=1e-4
    )


def test_tract_rights_model_beats_median_baseline(spark, data_dir):
    pdf = (
        queries.tract_rights_model(spark, data_dir).filter("right_count > 0").toPandas()
    )
    counts_sql = """SELECT count(DISTINCT right_id) AS size FROM ownership_rights JOIN tracts USING (tract_id)
               WHERE rtrim(tract_status) ILIKE 'complete' GROUP BY tract_id"""
    median = run_sql(data_dir, f"SELECT median(size) FROM ({counts_sql})")[0][0].as_py()
    assert mean_absolute_log_error(
        pdf.predicted_rights, pdf.right_count
    ) <= 0.95 * mean_absolute_log_error(median, pdf.right_count)


def test_late_delivery_model_meets_auc_threshold(spark, data_dir):
    pdf = queries.late_delivery_model(spark, data_dir).dropna().toPandas()
    assert concordance(pdf.was_late, pdf.late_probability) >= 0.7


def test_heirship_model_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    pdf = queries.heirship_risk_model(spark, data_dir).dropna().toPandas()
    assert concordance(pdf.had_heirship, pdf.heirship_probability) >= 0.7
    assert pdf.heirship_probability.mean() == pytest.approx(
        pdf.had_heirship.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    ("model", "change", "highest"),
    [
        (queries.title_cost_model, {"title_cost": 99999}, math.inf),
        (queries.late_delivery_model, {"date_received": "2030-01-01"}, 1),
    ],
)
def test_scored_order_labels_do_not_leak_into_predictions(
    spark, messy_dir, folder_of, model, change, highest
):
    before = {row[0]: row[2] for row in model(spark, messy_dir).collect()}
    assert before and all(0 < prediction < highest for prediction in before.values())
    tables = read_tables(messy_dir)
    tables["title_orders"] = [
        {**row, **change} if row["order_id"] in before else row
        for row in tables["title_orders"]
    ]
    assert {
        row[0]: row[2] for row in model(spark, folder_of(**tables)).collect()
    } == before


def test_incomplete_tract_rights_do_not_leak_into_predictions(
    spark, messy_dir, folder_of
):
    before = dict(
        values(
            queries.tract_rights_model(spark, messy_dir), "tract_id", "predicted_rights"
        )
    )
    assert before and all(0 < prediction < math.inf for prediction in before.values())
    tables = read_tables(messy_dir)
    tables["ownership_rights"] = [
        row for row in tables["ownership_rights"] if row["tract_id"] not in before
    ]
    after_df = queries.tract_rights_model(spark, folder_of(**tables))
    assert dict(values(after_df, "tract_id", "predicted_rights")) == before


def test_parcel_workflow_does_not_leak_into_its_own_heirship_risk(
    spark, messy_dir, folder_of
):
    before = index_by_key(
        queries.heirship_risk_model(spark, messy_dir), "parcel_number"
    )
    parcel = min(
        parcel_number
        for parcel_number, row in before.items()
        if row.had_heirship is False
    )
    tables = read_tables(messy_dir)
    heirship_event = {
        "workflow_id": -1,
        "gis_link": parcel,
        "workflow_status": "Waiting on Heirship",
    }
    tables["parcel_workflow"].append({**heirship_event, "modified_at": "2023-01-01"})
    after = index_by_key(
        queries.heirship_risk_model(spark, folder_of(**tables)), "parcel_number"
    )
    assert after[parcel].had_heirship
    assert after[parcel].heirship_probability == before[parcel].heirship_probability
    assert all(0 <= row.heirship_probability <= 1 for row in after.values())


@pytest.mark.parametrize(
    ("past_costs", "expected"), [([], None), ([800], 800), ([100, 400], 200)]
)
def test_cost_model_handles_minimal_training_data(
    spark, folder_of, past_costs, expected
):
    land = LandDataBuilder()
    for cost in past_costs:
        land.order(None, date_ordered="2022-06-30", title_cost=cost)
    land.order(None, None, date_ordered="2022-07-01", title_cost=5)
    land.order(None, "Unheard Of", estimated_cost=10**15)
    predicted = values(
        queries.title_cost_model(spark, folder_of(**land.tables)), "predicted_cost"
    )
    assert predicted == [expected and pytest.approx(expected, rel=1e-3)] * 2


def test_late_delivery_model_handles_perfect_separation(spark, folder_of):
    land = LandDataBuilder()
    for date_ordered in ("2022-06-30", "2022-07-01"):
        land.order(
            None,
            date_ordered=date_ordered,
            due_date="2022-07-02",
            date_received="2022-08-01",
        )
        land.order(
            None,
            date_ordered=date_ordered,
            due_date="2022-12-01",
            date_received="2022-08-01",
        )
    scored_df = queries.late_delivery_model(spark, folder_of(**land.tables))
    (_, on_time_score), (_, late_score) = values(
        scored_df, "was_late", "late_probability"
    )
    assert 0 <= on_time_score < late_score <= 1


@pytest.mark.parametrize(
    ("statuses", "expected"),
    [([], None), (["Waiting on Heirship"], 0.5), ([None], 0.5)],
)
def test_heirship_model_handles_single_parcel(spark, folder_of, statuses, expected):
    land = LandDataBuilder()
    land.parcel("42-059-1_1")
    land.workflow("42-059-1_2", *statuses)
    assert values(
        queries.heirship_risk_model(spark, folder_of(**land.tables)),
        "heirship_probability",
    ) == [expected]
