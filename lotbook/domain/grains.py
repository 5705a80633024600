"""Key columns for each grain, from coarse to fine, and the sort order for syncs."""

# One account across all families. Lot groups, holdings and their events never span accounts.
ACCOUNT = ("account_id",)

# One provider id across all syncs.
INVESTMENT = ("product_family", "investment_id")

# One family within one sync. It is re-evaluated as a whole when any of its rows arrives.
SYNC = ("product_family", "snapshot_id")

# One provider id in one sync.
LOT = ("product_family", "snapshot_id", "investment_id")

# The lots that one sync delivers for the same security in the same account.
LOT_GROUP = ("product_family", "snapshot_id", "account_id", "natural_key")

# One movement, regardless of how many times it was delivered.
TRANSACTION = ("product_family", "transaction_id")

# One security across all accounts.
SECURITY = ("product_family", "holding_key")

# One security in one account, across all syncs and provider ids.
HOLDING = ("product_family", "account_id", "holding_key")

# One holding in one sync.
HOLDING_IN_SYNC = ("product_family", "snapshot_id", "account_id", "holding_key")

# The holdings that a sync replaces as a whole.
PORTFOLIO = ("product_family", "account_id")

# Two syncs can start at the same time, so the id is the tiebreaker.
SYNC_ORDER = ("snapshot_created_at", "snapshot_id")
