"""Entry points for the analysis queries, each run against the feeds in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.analysis import (
    conflicts,
    decisions,
    duplicates,
    identity,
    ledger_risk,
    profile,
    reconciliation,
    remedies,
    timelines,
)
from lotbook.domain.families import BANK, FIXED_INCOME, TREASURE, raw_in_families
from lotbook.domain.fields import DETAIL
from lotbook.plans.admission import judged_lots
from lotbook.plans.holdings import compute_valuation
from lotbook.plans.lots import build_keyed_lots, build_canonical_lots
from lotbook.plans.movements import build_movement_facts
from lotbook.plans.transactions import latest_transactions
from lotbook.sources.feeds import read_feeds, read_positions, read_transactions
from lotbook.sources.scratch import materialize
from lotbook.warehouse.layout import HOLDINGS
from lotbook.warehouse.temporary import (
    build_ledger_inputs,
    build_temporary_warehouse,
    build_temporary_movements,
)


def _read_family_positions(
    spark: SparkSession, data_dir: str, families: Sequence[str]
) -> DataFrame:
    return read_positions(spark, data_dir).filter(raw_in_families(families))


def _read_raw_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.build_raw_lots(read_positions(spark, data_dir))


def _materialize_raw_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_read_raw_lots(spark, data_dir), "delivered")


def _materialize_stale_live_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        conflicts.find_stale_live_pairs(_read_raw_lots(spark, data_dir)), "pairs"
    )


def institution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each institution's data volume, customer count and sync frequency."""
    return profile.profile_institutions(read_positions(spark, data_dir))


def institution_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find institution IDs and names that do not map one-to-one."""
    return profile.find_institution_name_conflicts(read_positions(spark, data_dir))


def feed_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's time range and its customer, connection, account and sync counts."""
    return profile.compute_feed_cardinalities(read_feeds(spark, data_dir))


def accounts_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of accounts per customer."""
    return profile.account_histogram(read_positions(spark, data_dir))


def payload_pairing_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of payloads per investment and sync; one of each kind is expected."""
    return profile.payload_count_histogram(read_positions(spark, data_dir))


def transaction_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each transaction type per product family."""
    return profile.count_transaction_types(read_transactions(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 95th percentile of ingestion lag per institution."""
    return profile.compute_lag_percentiles(read_positions(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ingestion lag percentiles per feed, institution and week."""
    return profile.compute_weekly_lag(read_feeds(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, accounts and investments synced per institution and day."""
    return profile.estimate_daily_distinct_counts(read_positions(spark, data_dir))


def identity_churn_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five equities with the most IDs, within one sync and across all history."""
    return identity.rank_equities_by_id_count(read_positions(spark, data_dir))


def natural_key_trust_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each product family's natural key is always present and stable per ID."""
    return identity.profile_key_quality(read_positions(spark, data_dir))


def natural_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts where a key that excludes the ISIN maps to multiple ISINs."""
    return identity.find_key_collisions(read_positions(spark, data_dir))


def id_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings whose ID was replaced and report whether the old and new IDs overlapped."""
    details = read_positions(spark, data_dir).filter(f"payload_kind = '{DETAIL}'")
    return identity.find_id_replacements(
        duplicates.build_raw_lots(details, balance_columns=[])
    )


def handoff_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs, quantities and values per sync for holdings whose ID was replaced."""
    return identity.get_id_replacement_history(_materialize_raw_lots(spark, data_dir))


def investment_id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all IDs of the same holding transitively across ID replacements and key changes."""
    return identity.build_id_lineage(build_keyed_lots(read_positions(spark, data_dir)))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify holdings that have multiple IDs in one sync, before any repairs are applied."""
    return duplicates.classify_duplicate_groups(_read_raw_lots(spark, data_dir))


def duplicate_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate groups by class, per product family and per source institution."""
    return duplicates.count_groups_by_class(duplicate_groups(spark, data_dir))


def duplicate_group_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level differences between the lots in each duplicate group."""
    return duplicates.find_field_differences(read_positions(spark, data_dir))


def conflict_member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each lot in a valuation conflict by whether it changed since its previous sync."""
    return conflicts.classify_conflict_history(_materialize_raw_lots(spark, data_dir))


def conflict_history_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero and non-zero conflicting lots per family as new, unchanged or changed."""
    return conflicts.summarize_conflict_history(
        conflict_member_history(spark, data_dir)
    )


def conflict_pair_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether conflicting IDs have the same first trade and which one traded last."""
    pairs = _materialize_stale_live_pairs(spark, data_dir)
    return conflicts.compare_pair_trades(pairs, read_transactions(spark, data_dir))


def movement_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined movement history for each pair of conflicting IDs."""
    pairs = _materialize_stale_live_pairs(spark, data_dir)
    return conflicts.get_pair_movements(pairs, read_transactions(spark, data_dir))


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quarantined lots with their conflicting lots, redemptions and next-sync status."""
    transactions, lots = build_ledger_inputs(spark, data_dir)
    return conflicts.build_quarantine_report(
        lots, build_movement_facts(transactions, lots)
    )


def holding_zero_flaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw holdings whose value drops to zero for one sync and then recovers."""
    return timelines.find_holding_transient_zeros(_read_raw_lots(spark, data_dir))


def lot_zero_transients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find investment IDs whose value drops to zero for one sync and then recovers."""
    return timelines.find_investment_transient_zeros(read_positions(spark, data_dir))


def zero_value_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-value balances with a positive quantity, and those that later recover."""
    return timelines.summarize_zero_recovery(read_positions(spark, data_dir))


def holding_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings that disappear for exactly one sync and then reappear."""
    return timelines.find_holding_gaps(
        build_keyed_lots(read_positions(spark, data_dir))
    )


def holding_currency_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings whose currency changes between syncs."""
    return timelines.find_currency_changes(
        compute_valuation(judged_lots(read_positions(spark, data_dir)))
    )


def unexplained_quantity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance quantities that changed between syncs without a corresponding movement."""
    feeds = read_feeds(spark, data_dir)
    lots = build_keyed_lots(feeds.positions, ["reference_date", "quantity"])
    return timelines.find_unexplained_changes(
        lots, latest_transactions(feeds.transactions)
    )


def defect_decision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cross-record defect with its count and handling decision."""
    return decisions.build_decision_matrix(_materialize_raw_lots(spark, data_dir))


def conflicting_transaction_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with conflicting duplicates, where deduplication loses information."""
    return reconciliation.find_conflicting_duplicates(
        read_transactions(spark, data_dir)
    )


def lot_running_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each investment ID's movements with a running quantity."""
    return reconciliation.build_running_ledger(read_transactions(spark, data_dir))


def latest_lot_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investment ID's latest quantity and price, and whether either ever changed."""
    return reconciliation.summarize_balance_history(read_positions(spark, data_dir))


def lot_replay_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ID's reported balance as verified, stale or unverifiable using its ledger."""
    return reconciliation.reconcile_balances(read_feeds(spark, data_dir))


def replay_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reconciliation by trade count, including negative ledgers due to missing dates."""
    return reconciliation.summarize_reconciliation(lot_replay_verdicts(spark, data_dir))


def quantity_freeze_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether providers stop updating quantity after the first trade while prices change."""
    return reconciliation.count_stale_quantities(read_feeds(spark, data_dir))


def lost_date_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movements with placeholder dates and the lots whose dates are recoverable."""
    return reconciliation.profile_placeholder_dates(read_feeds(spark, data_dir))


def restore_bank_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank movements with missing dates imputed from the position feed."""
    feeds = read_feeds(spark, data_dir).each(
        lambda df: df.filter(raw_in_families([BANK]))
    )
    return remedies.impute_bank_dates(
        latest_transactions(feeds.transactions), build_canonical_lots(feeds.positions)
    )


def revalue_zero_flaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue holdings flagged as transient zeros at their last non-zero price."""
    return remedies.revalue_transient_zeros(
        build_temporary_warehouse(spark, data_dir, [HOLDINGS]).read(HOLDINGS)
    )


def indexer_percentage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bond's indexer percentage after excluding negative placeholders."""
    return remedies.repair_indexer_percentages(
        judged_lots(_read_family_positions(spark, data_dir, FIXED_INCOME))
    )


def indexer_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each bond's indexer by majority vote across its lots and flag conflicts."""
    return remedies.get_majority_indexers(
        judged_lots(_read_family_positions(spark, data_dir, FIXED_INCOME))
    )


def indexer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bonds whose lots disagree on the indexer, per pair of conflicting indexers."""
    return remedies.summarize_indexer_conflicts(
        judged_lots(_read_family_positions(spark, data_dir, FIXED_INCOME))
    )


def treasury_indexer_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each treasury lot's indexer from its product name."""
    return remedies.infer_indexers_from_name(
        build_canonical_lots(_read_family_positions(spark, data_dir, [TREASURE]))
    )


def incomplete_rate_by_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of incomplete ledgers by number of observed movements."""
    transactions, lots = build_ledger_inputs(spark, data_dir)
    return ledger_risk.compute_incomplete_ledger_rates(
        lots, build_movement_facts(transactions, lots)
    )


def ledger_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feeds' lookback window for a holding's first, second and later movement dates."""
    return ledger_risk.profile_movement_ages(build_temporary_movements(spark, data_dir))


def incomplete_ledger_risk(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 11, 1)
) -> DataFrame:
    """Predict the probability that a ledger is missing a buy from its size and age at ``as_of``."""
    return ledger_risk.score_ledgers(build_temporary_movements(spark, data_dir), as_of)
