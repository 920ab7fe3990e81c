"""Evaluate trained models on held-out data."""

import numpy as np
import pytest

from quayline.plans.names import genders
from quayline.plans.names.queries import name_gender_predict
from quayline.plans.names.sql import NAME_CSV_INGEST_SQL
from quayline.plans.sessions.activity import Sessions
from quayline.plans.sessions.queries import PREDICTED_MONTH, user_return_predict
from quayline.plans.sessions.return_model import predict_return
from quayline.plans.sessions.sql import ACTIVITY_SQL
from tests.support import at, to_multiset, data_folder, connect_duckdb


def test_gender_predictions_beat_majority_class_baseline(spark):
    folder = data_folder("sf0.1")
    with connect_duckdb(folder) as connection:
        ground_truth = connection.sql(
            f"""SELECT name, string_agg(DISTINCT gender) FILTER (gender IN ('F', 'M')) AS gender
                FROM ({NAME_CSV_INGEST_SQL}) ANTI JOIN name_gender USING (name)
                WHERE name <> '' GROUP BY name"""
        ).df()
    predictions = name_gender_predict(spark, folder).toPandas()
    assert sorted(predictions.name) == sorted(ground_truth.name)
    assert predictions.p_female.between(0, 1).all()
    labelled = predictions.merge(ground_truth[ground_truth.gender.isin(["F", "M"])])
    assert len(labelled) >= 200
    baseline_accuracy = labelled.gender.value_counts(normalize=True).max()
    assert (labelled.predicted == labelled.gender).mean() > baseline_accuracy + 0.15


@pytest.mark.parametrize(
    ("stored", "expected"), [([], (0.5, "F")), ([(1, "Bo", "M")], (1 / 3, "M"))]
)
def test_predict_gender_falls_back_to_smoothed_prior_when_class_is_missing(
    dataset, stored, expected
):
    files = dataset("name_files", [(1, 1, "", None, 200, "header\n123,F")])
    assert to_multiset(
        genders.predict_gender(dataset("name_gender", stored), files)
    ) == to_multiset([("123", *expected)])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_predictions_meet_auc_and_brier_score_thresholds(spark, scale):
    with connect_duckdb(data_folder(scale)) as connection:
        ground_truth = connection.sql(
            f"""SELECT userid, max(ts) FILTER (date < '2022') AS last_seen,
                       count(DISTINCT day) FILTER (date < '2022') AS active_days,
                       bool_or(date = '2022-01') AS returned
                FROM ({ACTIVITY_SQL}) GROUP BY userid HAVING active_days > 0"""
        ).df()
    predictions = user_return_predict(spark, data_folder(scale)).toPandas()
    users = predictions.merge(ground_truth)
    assert len(users) == len(predictions) == len(ground_truth)

    num_returned = users.returned.sum()
    num_churned = (~users.returned).sum()
    roc_auc = (
        users.p_active.rank()[users.returned].mean() - (num_returned + 1) / 2
    ) / num_churned
    assert roc_auc >= 0.8
    assert np.mean((users.p_active - users.returned) ** 2) < np.var(users.returned)


def test_predict_return_has_no_future_data_leakage(spark, odd_folder):
    sessions = Sessions.read(spark, odd_folder)
    with_future = predict_return(sessions, PREDICTED_MONTH).collect()
    without_future = predict_return(
        sessions.before(at("2022-01-01")), PREDICTED_MONTH
    ).collect()
    assert {row[:3]: row[3] for row in with_future} == {
        row[:3]: pytest.approx(row[3]) for row in without_future
    }
