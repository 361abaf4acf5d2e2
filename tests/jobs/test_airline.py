"""Tests for the airline jobs against the sample tables."""

import numpy as np
import pytest

from tablewright.plans.airline import JOBS
from tablewright.plans.airline.fares import TICKET, fare_segment_cube
from tablewright.plans.airline.staging import SNAPSHOT_KEYS
from tablewright.plans.airline.training import (
    MODEL_FEATURES,
    fare_data_report,
    score_booking_snapshots,
    snapshot_training_table,
)
from tablewright.sources.versions import write_snapshot
from tests.support import (
    assert_matches_definition,
    assert_rows,
    get_sql_defined_job_names,
    mae,
    assert_same_rows,
)


@pytest.fixture(scope="module")
def analysis(defined):
    table = defined("fare_analysis_table")
    flags = {
        f"{col}_{day}": table[col] == day
        for col in ("departureweekday", "issueweekday")
        for day in range(7)
    }
    return table.assign(**flags)


def _squared_distances(points, centroids):
    return sum(
        (centroid[:, None] - point) ** 2
        for point, centroid in zip(points.T, np.stack(centroids).T)
    ).T


@pytest.mark.parametrize("name", get_sql_defined_job_names(JOBS))
def test_result_matches_sql_definition(runs, data_dir, name):
    assert_matches_definition(runs[name].result, name, data_dir)


def test_shorter_period_creates_new_snapshot_and_preserves_previous(spark, runs):
    run = runs["fare_training_table"]
    recent = snapshot_training_table(
        spark,
        f"{run.out}/backfill",
        f"{run.out}/fare_training",
        "2021-12",
        60,
        "recent",
    )
    assert (
        recent.count()
        == run.result.filter(
            "capture_date BETWEEN '2021-11-01' AND '2021-12-31'"
        ).count()
        > 0
    )
    assert len(run.table("fare_training")) == run.result.count() + recent.count()


def test_data_report_uses_latest_snapshot_version(spark, data_dir, tmp_path):
    write_snapshot(spark.range(1), f"{tmp_path}/fare_training", "v7")
    fare_data_report(spark, data_dir, str(tmp_path))
    assert [folder.name for folder in tmp_path.glob("fare_data_report/*")] == [
        "version=v7"
    ]


def test_downstream_analysis_requires_only_persisted_table(spark, runs):
    assert_rows(
        fare_segment_cube(spark, str(runs["fare_analysis_table"].out)),
        runs["fare_segment_cube"].result,
    )


def test_weather_correlations_are_stored_per_origin(runs):
    run = runs["fare_weather_features"]
    correlations = run.table("fare_weather_correlations")
    origins = run.frame.groupby("startseg")
    assert len(correlations) == 10 * origins.ngroups
    for row in correlations.itertuples():
        tickets = origins.get_group(row.startseg)
        assert row.r == pytest.approx(tickets[row.field_a].corr(tickets.fix_fare))


def test_fare_model_beats_mean_baseline_and_reports_error_metrics(runs, defined):
    run = runs["fare_model_training"]
    rows = run.frame
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert_same_rows(rows, defined("fare_training_table"), [*TICKET, "fare"])
    assert 0.16 < len(test) / len(rows) < 0.24
    assert mae(test.fare, test.predicted_fare) < 0.9 * mae(test.fare, train.fare.mean())
    percentiles = np.percentile(abs(test.fare - test.predicted_fare), [10, 50, 90])
    for reported in (rows, run.table("fare_model/*/errors")):
        assert np.allclose(reported[["ae_p10", "ae_p50", "ae_p90"]], percentiles)
    assert tuple(run.table("fare_model/*/features").features[0]) == MODEL_FEATURES


def test_saved_model_reproduces_training_predictions(runs, defined):
    scored = runs["fare_batch_scoring"].frame
    features = defined("fare_training_table").drop_duplicates(TICKET, keep=False)
    trained = runs["fare_model_training"].frame.merge(features, on=TICKET)
    joined = scored.merge(
        trained,
        on=[
            *SNAPSHOT_KEYS,
            "startseg",
            "total_sold_seats",
            "remain_seats",
            "minute_of_day",
        ],
    )
    assert (
        len(joined) > 1_000
        and (joined.predicted_fare_x == joined.predicted_fare_y).all()
    )
    assert not scored.duplicated(SNAPSHOT_KEYS).any()


def test_scoring_raises_when_model_is_missing(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished version"):
        score_booking_snapshots(spark, data_dir, str(tmp_path))


def test_segment_experiments_report_consistent_metrics(runs, analysis):
    run = runs["fare_segment_experiments"]
    fares = analysis.groupby(["startseg", "fare_basis", "year"]).fix_fare
    for row in run.result.collect():
        train, test = (
            fares.get_group((row.startseg, row.fare_basis, year))
            for year in (2021, 2022)
        )
        assert (row.n_train, row.n_test) == (len(train), len(test)) and row.train_r2 > 0
        assert row.test_r2 == pytest.approx(1 - row.test_rmse**2 / test.var(ddof=0))
    assert len(run.csv("fare_experiments")) == 16


def test_flight_holdout_model_beats_per_flight_mean_baseline(runs, analysis):
    rows = runs["fare_flight_holdout"].frame
    assert rows.n_rows.sum() == len(analysis) and set(rows.split) == {"train", "test"}
    assert (rows[rows.n_rows > 100].r2 > 0).all()


def test_clusters_have_converged(runs):
    rows = runs["fare_clusters"].frame
    centroids = (
        runs["fare_clusters"].table("fare_centres").sort_values("cluster").centre
    )
    assert (
        _squared_distances(rows[["pc1", "pc2"]].to_numpy(), centroids).argmin(axis=1)
        == rows.cluster
    ).all()
    assert np.allclose(
        rows.groupby("cluster")[["pc1", "pc2"]].transform("mean"),
        rows[["centre1", "centre2"]],
        atol=0.01,
    )


def test_per_cluster_random_forest_beats_mean_baseline_on_training_data(runs, analysis):
    run = runs["fare_cluster_regression"]
    assert_same_rows(
        run.frame, analysis[analysis.year.isin([2021, 2022])], [*TICKET, "fix_fare"]
    )
    for _, rows in run.frame.groupby("cluster"):
        train = rows[rows.split == "train"]
        assert rows.predicted_fare.between(
            train.fix_fare.min(), train.fix_fare.max()
        ).all()
        assert (
            (train.fix_fare - train.predicted_fare) ** 2
        ).mean() < train.fix_fare.var(ddof=0)
    assert len(run.table("fare_cluster_errors")) == 4
