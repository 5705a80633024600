"""DataFrame transformations for each layer of the data model.

``staging`` parses payloads into typed columns; ``lots``, ``admission`` and ``transactions`` build
the canonical layer; ``movements``, ``replay``, ``holdings`` and ``dimension`` build the published
tables.
"""
