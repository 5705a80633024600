"""Warehouse tables and the jobs that load, build, refresh and maintain them."""
