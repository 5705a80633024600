"""Tests that approximate aggregations and model predictions stay within their error bounds."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from lotbook.analysis import queries
from lotbook.analysis.ledger_risk import fit_risk_model
from lotbook.operators.groups import constant_rows
from tests.comparing import assert_matches_spec, collect_by_key, run_spec
from tests.hostile import write_empty_feeds, write_adversarial_data


@pytest.fixture(params=["large", "hostile", "empty"])
def data_dir(request, large_dir, tmp_path):
    if request.param == "hostile":
        return write_adversarial_data(tmp_path, seed=7)
    return large_dir if request.param == "large" else write_empty_feeds(tmp_path)


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(labels)
    n = is_positive.sum()
    return (ranks[is_positive].sum() - n * (n + 1) / 2) / (n * (len(is_positive) - n))


def test_approx_lag_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    lags = defaultdict(list)
    for feed, institution, _, week, seconds in run_spec(
        "arrival_lags", data_dir
    ).fetchall():
        lags[feed, institution, week].append(seconds)

    rows = queries.approx_ingest_lag(spark, data_dir).collect()

    assert {row[:3] for row in rows} == set(lags)
    for row in rows:
        values = np.array(lags[row[:3]])
        assert (row.row_count, row.max_lag_seconds) == (len(values), values.max())
        for quantile, estimate in (
            (0.5, row.median_lag_seconds),
            (0.95, row.p95_lag_seconds),
        ):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


def test_approx_reach_is_within_five_percent_at_every_grouping_level(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:] for row in run_spec("exact_daily_reach", data_dir).fetchall()
    }

    reach_df = queries.approx_daily_reach(spark, data_dir)

    estimates = collect_by_key(
        "institution_id sync_day", reach_df, *reach_df.columns[2:]
    )
    assert set(estimates) == set(exact_counts)
    for key, (record_count, *distinct_counts) in exact_counts.items():
        assert estimates[key][0] == record_count
        assert estimates[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_risk_is_calibrated_and_ranks_held_out_ledgers(spark, data_dir):
    risk_df = queries.incomplete_ledger_risk(spark, data_dir)

    assert_matches_spec(risk_df.drop("risk"), "labelled_ledgers", data_dir)
    scored = risk_df.toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert scored.risk.between(0, 1).all()
    assert (scored.groupby(["n_qty_receipts", "age_days"]).risk.nunique() == 1).all()
    assert abs(train.risk.sum() - train.label.sum()) <= 0.005 * len(train)
    if test.label.sum() >= 50:
        baseline_auc = area_under_roc(test.n_qty_receipts, test.label)
        assert area_under_roc(test.risk, test.label) >= baseline_auc - 0.01


def training_rows(spark, rows):
    return constant_rows(
        spark, rows, n_qty_receipts="BIGINT", age_days="BIGINT", label="BOOLEAN"
    )


@pytest.mark.parametrize(("labels", "risk"), [([], 0), ([False], 0), ([True, True], 1)])
def test_risk_is_constant_for_empty_or_single_class_training_data(spark, labels, risk):
    model = fit_risk_model(
        training_rows(spark, [(n, 10, label) for n, label in enumerate(labels)])
    )

    assert training_rows(spark, [(3, -5, None)]).select(model).first()[0] == risk


def test_risk_model_learns_from_age_when_movement_count_is_uninformative(spark):
    rng = random.Random(1)
    ages = [rng.randint(-10, 2000) for _ in range(1200)]
    rows = [(rng.randint(1, 9), age, rng.random() < age / 2000) for age in ages]

    model = fit_risk_model(training_rows(spark, rows[:800]))

    held_out = training_rows(spark, rows[800:]).withColumn("risk", model).toPandas()
    assert area_under_roc(held_out.risk, held_out.label) > 0.75
