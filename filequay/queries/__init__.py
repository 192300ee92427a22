"""Predefined jobs and reports over an archive of the housing dataset.

Each takes ``(spark, archive)`` and returns a DataFrame. Jobs that read files first restore them
from the archive into an isolated workspace. Where a result can be expressed in SQL, a constant
next to the job holds the equivalent DuckDB query, which reads the archive's tables as views.
"""
