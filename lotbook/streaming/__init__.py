"""Streaming jobs that incrementally update the warehouse tables from feed files.

No stream sets a watermark, so late data is never dropped. Unbounded state, such as the latest
delivery of each lot, is stored in warehouse tables rather than on the executors.
"""
