"""Estimate the probability that a ledger is missing a purchase.

Providers return the initial purchase and about a year of recent history. Older and more active
holdings are more likely to have a purchase in the gap between the two.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.domain import grains
from lotbook.functions.ledger import is_overdrawn
from lotbook.functions.sql import is_in
from lotbook.operators.groups import aggregate_by
from lotbook.operators.sequences import over
from lotbook.plans.admission import filter_admitted
from lotbook.plans.replay import replay_movements
from lotbook.sources.scratch import materialize

# The lookback window that providers are expected to cover.
HISTORY_WINDOW_MONTHS = 12

# Holdings with this many movements or more share the last bucket.
MAX_MOVEMENT_BUCKET = 6

# Account id prefixes held out for testing, covering a quarter of all hexadecimal ids.
HELD_OUT_PREFIXES = ("0", "1", "2", "3")

# Minimal regularization to keep the coefficients finite when the classes are separable.
L2_PENALTY = 1e-4


def compute_incomplete_ledger_rates(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute the share of holdings with an incomplete or missing ledger, by family and movement count."""
    holdings = filter_admitted(lots).select(*grains.HOLDING).distinct()
    return aggregate_by(
        holdings.join(replay_movements(movements), list(grains.HOLDING), "left"),
        [
            "product_family",
            f"least(coalesce(n_movements, 0), {MAX_MOVEMENT_BUCKET}) AS movement_bucket",
        ],
        holdings="count(*)",
        incomplete="count_if(incomplete IS NOT FALSE)",
        negative_ledgers=f"count_if({is_overdrawn('min_running_total')})",
    ).selectExpr("*", "incomplete / holdings AS incomplete_rate")


def profile_movement_ages(movements: DataFrame) -> DataFrame:
    """Profile movement ages per family for holdings' first, second and later transaction dates.

    First dates can be years old. If nearly all later movements fall within the year before
    ingestion, the feed has a limited lookback window and the movements in between are missing.
    """
    is_recent = (
        f"transaction_date >= add_months(date(ingested_at), -{HISTORY_WINDOW_MONTHS})"
    )
    daily_counts = aggregate_by(
        movements.filter("transaction_date IS NOT NULL"),
        [*grains.HOLDING, "transaction_date"],
        delivered="count(*)",
        recent=f"count_if({is_recent})",
    ).selectExpr(
        "*", f"row_number() {over(grains.HOLDING, ['transaction_date'])} AS place"
    )
    ledger_day_expr = (
        "CASE place WHEN 1 THEN 'first' WHEN 2 THEN 'second' ELSE 'later' END"
    )
    return aggregate_by(
        daily_counts,
        ["product_family", f"{ledger_day_expr} AS ledger_day"],
        movements="sum(delivered)",
        within_last_year="sum(recent)",
        recent_share="sum(recent) / sum(delivered)",
        earliest_date="min(transaction_date)",
    )


def labelled_ledgers(movements: DataFrame, as_of: date) -> DataFrame:
    """Build the features at ``as_of``, label and train/test split for each holding with movements."""
    holding_ages = aggregate_by(
        movements,
        grains.HOLDING,
        age_days=f"bigint(coalesce(datediff(DATE '{as_of}', min(transaction_date)), 0))",
    )
    is_held_out = is_in("left(account_id, 1)", HELD_OUT_PREFIXES)
    return (
        replay_movements(movements)
        .join(holding_ages, list(grains.HOLDING))
        .selectExpr(
            *grains.HOLDING,
            "n_qty_receipts",
            "age_days",
            f"{is_overdrawn('min_running_total')} AS label",
            f"IF({is_held_out}, 'test', 'train') AS split",
        )
    )


def _feature_columns() -> list[Column]:
    return [F.log1p("n_qty_receipts"), F.log1p(F.greatest("age_days", F.lit(0)))]


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its prediction as a column expression.

    Both features are small integers, so the training data aggregates to a few thousand weighted
    rows for the solver, regardless of the number of holdings.
    """
    weighted_rows = materialize(
        aggregate_by(
            train_df, ["n_qty_receipts", "age_days", "label"], weight="count(*)"
        ),
        "cells",
    )
    label_summary = aggregate_by(
        weighted_rows, [], some="bool_or(label)", every="bool_and(label)"
    ).first()
    if label_summary.some == label_summary.every:
        return F.lit(1.0 if label_summary.every else 0.0)
    examples = weighted_rows.select(
        array_to_vector(F.array(*_feature_columns())).alias("features"),
        F.col("label").cast("double"),
        "weight",
    )
    model = LogisticRegression(weightCol="weight", regParam=L2_PENALTY).fit(examples)
    terms = (
        x * float(weight)
        for x, weight in zip(_feature_columns(), model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def score_ledgers(movements: DataFrame, as_of: date) -> DataFrame:
    """Add a ``risk`` score to ``labelled_ledgers`` output, fitting on the training split only."""
    ledgers = materialize(labelled_ledgers(movements, as_of), "ledgers")
    return ledgers.withColumn("risk", fit_risk_model(ledgers.filter("split = 'train'")))
