"""Data quality checks, with severity determined by the source of the defect.

Pipeline defects (delivery metadata, repair logic, published grain) are errors, checked by
``gates``. Provider defects within a payload are warnings, recorded by ``defects``.
"""
