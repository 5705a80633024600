"""Feed freshness checks. Stale feeds are reported but never block a build."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from lotbook.functions.sql import timestamp_literal
from lotbook.operators.groups import fill_missing_groups, aggregate_by
from lotbook.plans.staging import parse_envelope_timestamps
from lotbook.sources.feeds import FEED_NAMES, Feeds


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for the time since a feed's last ingestion."""

    warn_after: timedelta = timedelta(hours=1)
    error_after: timedelta = timedelta(hours=6)

    def status(self, age_seconds: str) -> str:
        """Return SQL that maps a feed's age to a freshness status; a null age is an error."""
        return f"""
            CASE
                WHEN {age_seconds} IS NULL THEN 'error'
                WHEN {age_seconds} > {self.error_after.total_seconds()} THEN 'error'
                WHEN {age_seconds} > {self.warn_after.total_seconds()} THEN 'warn'
                ELSE 'pass'
            END"""


DEFAULT_THRESHOLDS = FreshnessThresholds()


def check_feed_freshness(
    feeds: Feeds, as_of: datetime, thresholds: FreshnessThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each feed's latest ingestion time, age at ``as_of`` and freshness status."""
    latest_ingestions = aggregate_by(
        parse_envelope_timestamps(feeds.combined()),
        ["feed"],
        newest_ingested_at="max(ingested_at)",
    )
    age_expr = (
        f"unix_seconds({timestamp_literal(as_of)}) - unix_seconds(newest_ingested_at)"
    )
    return (
        fill_missing_groups(latest_ingestions, "feed", FEED_NAMES)
        .selectExpr("*", f"{age_expr} AS age_seconds")
        .selectExpr("*", f"{thresholds.status('age_seconds')} AS status")
    )
