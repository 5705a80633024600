"""Feed analyses that support the data model's rules and evaluate candidate repairs."""
