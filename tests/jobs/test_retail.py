"""Tests for the retail jobs, run against the sample tables."""

import numpy as np
import pandas as pd
import pytest
from tablewright.plans.retail import JOBS
from tablewright.sources.sinks import write_csv
from tests.support import run_sql


@pytest.fixture(scope="module")
def baskets(defined):
    """Return each user's set of purchased items before and after the training cutoff."""
    purchases = defined("purchases")
    is_train = purchases.reg_dt < "2022-04-01"
    return [
        purchases[mask].groupby("usr_id").prod_cd.agg(set).to_dict()
        for mask in (is_train, ~is_train)
    ]


def test_approx_distinct_counts_are_within_tolerance(runs, data_dir):
    counts_sql = "count(*), count(DISTINCT usr_id), count(DISTINCT prod_cd), count(DISTINCT ord_no) FROM shop_orders"
    exact_counts = run_sql(
        f"SELECT coalesce(strftime(reg_dt, '%Y-%m'), 'unknown'), {counts_sql} GROUP BY 1 UNION ALL SELECT 'all', {counts_sql}",
        data_dir,
    )
    for estimate, expected in zip(
        sorted(runs["retail_distinct_approx"].result.collect()),
        sorted(exact_counts.fetchall()),
        strict=True,
    ):
        assert estimate[:2] == expected[:2] and estimate[2:] == pytest.approx(
            expected[2:], rel=0.05
        )


def _compute_reference_scores(training, catalog) -> dict:
    """Compute the user-item score matrix for each exact model using dense matrices."""
    purchase_counts = pd.crosstab(training.user_id, training.item_id)
    user_items = purchase_counts.clip(upper=1)
    baskets = pd.crosstab(
        [training.user_id, training.event_time], training.item_id
    ).clip(upper=1)

    def score_from_top_neighbours(weights):
        weights = weights.to_numpy(float) * (1 - np.eye(len(weights)))
        ranks = np.argsort(np.argsort(-weights.round(9), axis=1, kind="stable"), axis=1)
        return user_items.to_numpy() @ np.where(ranks < 10, weights, 0)

    detail_tags = (
        catalog.assign(tag=catalog.detail_l3.str.split("|"))
        .explode("tag")
        .query("tag != ''")
    )
    tags = pd.concat(
        [detail_tags, catalog.assign(tag="brand " + catalog.brnd_nm)], ignore_index=True
    )
    tags = pd.crosstab(tags.item_id, tags.tag).clip(upper=1).loc[user_items.columns]
    cooccurrence = baskets.T @ baskets
    return {
        "purchases": np.tile(purchase_counts.sum(), (len(user_items), 1)),
        "buyers": np.tile(user_items.sum(), (len(user_items), 1)),
        "similar": score_from_top_neighbours(
            user_items.T
            @ user_items
            / np.sqrt(np.outer(user_items.sum(), user_items.sum()))
        ),
        "together": score_from_top_neighbours(
            cooccurrence.where(cooccurrence >= 5, 0).div(baskets.sum(), axis=0)
        ),
        "tags": (user_items @ tags @ tags.T).to_numpy(),
    }
