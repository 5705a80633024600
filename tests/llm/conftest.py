"""Spark configuration fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def spread_out(settings):
    """Keep shuffled rows in multiple partitions, as they would be at scale."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
