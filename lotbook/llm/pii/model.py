"""Train a classifier that identifies which candidate spans are PII."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.calibration import Calibration
from lotbook.llm.pii.boosting import Tree, fit_trees, build_margin_sql, margins
from lotbook.llm.pii.candidates import FEATURE_VECTOR, PII_TYPES, build_candidates_sql
from lotbook.llm.pii.expressions import let

_CALIBRATION_FOLDS = 3
# Sorted by distance from 0.5 so that cost ties resolve to the least extreme threshold.
_THRESHOLDS = sorted(
    (step / 20 for step in range(2, 19)), key=lambda value: abs(value - 0.5)
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with probability calibration and a redaction threshold per PII type."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]

    def probability_sql(self) -> str:
        """Build SQL for the calibrated probability that candidate ``c`` is PII."""
        margin = let(
            "features", FEATURE_VECTOR, build_margin_sql(self.trees, "features")
        )
        slope, offset = self.calibration
        return f"1 / (1 + exp(-({slope!r}D * {margin} + {offset!r}D)))"


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    def compute_cost(threshold: float) -> float:
        is_redacted = probs >= threshold
        return false_negative_cost * np.sum(labels & ~is_redacted) + np.sum(
            ~labels & is_redacted
        )

    return min(_THRESHOLDS, key=compute_cost)


def train_pii_model(
    annotated_df: DataFrame,
    max_candidates: int = 50_000,
    false_negative_cost: float = 2.0,
    num_trees: int = 30,
    max_depth: int = 5,
) -> PiiModel:
    """Train on texts with PII annotated in ``spans``, in the format of the ``examples`` module.

    A candidate is positive if an annotated span has the same type and offsets. At most
    ``max_candidates`` are used: two thirds to fit the trees, and the rest to calibrate them and
    tune each type's threshold. During tuning, a false negative costs ``false_negative_cost`` times
    as much as a false positive.
    """
    is_match = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    rows = (
        annotated_df.select("text", "spans", F.xxhash64("text").alias("draw"))
        .selectExpr("spans", "draw", f"explode({build_candidates_sql()}) AS c")
        .selectExpr(
            "draw",
            "c.kind",
            f"{is_match} <=> true AS label",
            f"{FEATURE_VECTOR} AS features",
        )
        .orderBy("draw", "features", "label")
        .take(max_candidates)
    )
    if not rows:
        raise ValueError("the annotated texts hold no candidate to learn from")
    text_hashes, kinds, labels, features = map(np.array, zip(*rows))
    is_holdout = text_hashes % _CALIBRATION_FOLDS == 0
    trees = fit_trees(features[~is_holdout], labels[~is_holdout], num_trees, max_depth)

    kinds, labels, holdout_margins = (
        kinds[is_holdout],
        labels[is_holdout],
        margins(trees, features[is_holdout]),
    )
    calibration = Calibration.fit(holdout_margins, labels)
    probs = calibration.probabilities(holdout_margins)
    thresholds = {
        kind: _find_min_cost_threshold(
            probs[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in PII_TYPES
    }
    return PiiModel(trees, calibration, thresholds)
