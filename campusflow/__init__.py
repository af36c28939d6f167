"""Student records analytics on Spark.

Loads nested JSON student records (JSON Lines or JSON-array export files) into a
typed, keyed base table with explicit per-field defaults, keeps the latest record
per student, derives overlapping GPA cohorts and per-year head counts, and saves
them as keyed result tables and text reports.  Everything is expressed with
DataFrame operations and built-in column functions.
"""

from campusflow.session import configure

__all__ = ["configure"]
