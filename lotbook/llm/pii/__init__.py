"""PII detection and redaction, using only Spark SQL functions to process the documents.

Regex patterns generate overlapping candidate spans (``candidates``), boosted trees score their
format and context (``boosting``, ``model``), and calibrated thresholds select the spans to redact
(``redaction``).
"""
