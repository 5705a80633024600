"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest

from lotbook.operators.checks import (
    QualityGateError,
    diff_schemas,
    enforce_quality_gate,
    run_checks,
)
from lotbook.operators.components import connected_components
from lotbook.operators.groups import (
    constant_rows,
    fill_missing_groups,
    join_groups,
    aggregate_by,
)
from lotbook.operators.latest import get_latest_rows_with_ties
from lotbook.operators.percentiles import exact_percentiles
from lotbook.operators.pruning import MAX_RANGES, build_range_predicate
from lotbook.operators.sequences import with_lag_and_lead, with_running_aggregates
from tests.comparing import assert_same_rows, collect_by_key

KEYS = ["hot"] * 8 + ["cold", None]


def test_join_groups_is_null_safe(spark):
    df = constant_rows(
        spark, [("a", 1), ("", 2), (None, 4), (None, 8)], k="STRING", v="INT"
    )

    joined = join_groups(df, aggregate_by(df, ["k"], total="sum(v)"), ["k"])

    assert collect_by_key("v", joined, "total") == {1: 1, 2: 2, 4: 12, 8: 12}


def test_fill_missing_groups_adds_expected_keys(spark):
    summary = constant_rows(spark, [("a", 3, 4)], k="STRING", n="INT", most="INT")

    filled = fill_missing_groups(summary, "k", ["a", "b"], zero=["n"])

    assert_same_rows(filled.collect(), [("a", 3, 4), ("b", 0, None)])


def test_get_latest_rows_keeps_ties(spark):
    superseded = [("a", 1, 9), ("a", 2, 1)]
    latest = [("a", 2, 2), ("a", 2, 2), (None, 0, None)]
    df = constant_rows(spark, superseded + latest, k="STRING", major="INT", minor="INT")

    assert_same_rows(
        get_latest_rows_with_ties(df, ["k"], ["major", "minor"]).collect(), latest
    )


def test_lag_and_lead_work_within_and_across_hourly_buckets(spark):
    rng = random.Random(1)
    start = datetime(1969, 12, 31, 12)
    rows = [
        (
            rng.choice(KEYS),
            str(start + timedelta(minutes=rng.randrange(0, 3000, 10))),
            row_id,
        )
        for row_id in range(200)
    ]
    expected = {}
    for key in set(KEYS):
        ids = [
            None,
            *(row_id for _, row_id in sorted(r[1:] for r in rows if r[0] == key)),
            None,
        ]
        expected |= {ids[i]: (ids[i - 1], ids[i + 1]) for i in range(1, len(ids) - 1)}
    df = constant_rows(spark, rows, k="STRING", at="TIMESTAMP", id="INT")

    actual = with_lag_and_lead(df, ["k"], ["at", "id"], ["id"])

    assert (
        collect_by_key(
            "id", actual.selectExpr("id", "prev.id AS p", "next.id AS n"), "p", "n"
        )
        == expected
    )


def test_running_aggregates_carry_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), rng.choice([1, 1, 1, 2, None]), row_id, rng.randint(-9, 9))
        for row_id in range(400)
    ]
    expected = {}
    for key in set(KEYS):
        group = sorted(
            (r for r in rows if r[0] == key), key=lambda r: (r[1] or 99, r[2])
        )
        sums = accumulate(r[3] for r in group)
        maxima = accumulate((r[2] if r[2] % 97 == 96 else 0 for r in group), max)
        expected |= {
            r[2]: (s, m or None) for r, s, m in zip(group, sums, maxima, strict=True)
        }
    df = constant_rows(spark, rows, k="STRING", day="INT", id="INT", v="INT")

    actual = with_running_aggregates(
        df,
        ["k"],
        ["day", "id"],
        sums={"total": "nullif(v, 0)"},
        maxima={"rare": "IF(id % 97 = 96, id, NULL)"},
    )

    assert collect_by_key("id", actual, "total", "rare") == expected


def test_exact_percentiles_equal_linear_interpolation(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [(rng.choice(KEYS), rng.randint(-50, 200)) for _ in range(500)] + [
        ("one", 7)
    ]
    df = constant_rows(spark, [*rows, ("one", None)], k="STRING", v="INT")

    actual = exact_percentiles(df, ["k"], "v", low=0.0, median=0.5, high=0.95, top=1.0)

    results = collect_by_key("k", actual, "row_count", "low", "median", "high", "top")
    assert set(results) == {*KEYS, "one"}
    for key, result in results.items():
        values = [v for k, v in rows if k == key]
        assert result == pytest.approx(
            (len(values), *np.percentile(values, [0, 50, 95, 100]))
        )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(999, leaf) for leaf in range(500, 700)]
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges = [*chain, *star, *random_edges, (5000, 5000)]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    actual = connected_components(
        constant_rows(spark, edges, a="INT", b="INT"), "a", "b"
    )

    assert collect_by_key("node", actual, "component") == {
        n: root for n, root in labels.items() if n != root
    }


def test_checks_count_failing_rows_and_duplicate_keys_per_group(spark):
    df = constant_rows(
        spark,
        [
            ("x", "a", 1),
            ("x", "a", -1),
            ("x", "a", None),
            ("x", None, -2),
            ("x", None, 2),
        ],
        part="STRING",
        k="STRING",
        v="INT",
    )

    report = run_checks(
        df, ("key", ["k"]), {"sign": "v < -1"}, per={"part": ["x", "y"]}
    )

    assert collect_by_key(
        "part check_name", report, "failures", "rows_checked", "status"
    ) == {
        ("x", "key"): (2, 5, "error"),
        ("x", "sign"): (1, 5, "error"),
        ("y", "key"): (0, 0, "pass"),
        ("y", "sign"): (0, 0, "pass"),
    }
    enforce_quality_gate("gate", report.filter("part = 'y'"))
    with pytest.raises(QualityGateError, match="check_name=sign"):
        enforce_quality_gate("gate", report)


def test_schema_diff_reports_missing_undeclared_and_retyped_columns_once():
    declared = {"same": "int", "missing": "int", "retyped": "int"}
    actual = {"retyped": "bigint", "same": "int", "undeclared": "int"}

    mismatched_columns = [
        difference.split(":")[0] for difference in diff_schemas(actual, declared)
    ]

    assert mismatched_columns == ["missing", "retyped", "undeclared"]


def test_range_predicate_matches_all_values_within_max_ranges(spark):
    values = [None, "", "it's \\", *(f"{number:03}" for number in range(0, 500, 3))]
    df = constant_rows(spark, zip(values), k="STRING")

    predicate = build_range_predicate(df, "k", prefix=3)

    assert df.filter(predicate).count() == len(values)
    assert str(predicate).count(">=") == MAX_RANGES
    assert df.filter(build_range_predicate(df.limit(0), "k", prefix=3)).isEmpty()
