"""Transform raw Open Finance investment feeds into validated holdings and movements with Spark."""

__version__ = "0.1.0"
