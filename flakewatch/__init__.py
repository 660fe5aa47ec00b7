"""flakewatch: find unreliable tests in continuous-integration history with Spark.

The package loads artifact listings and zipped JUnit reports into a history table
(in batch or as a stream, never storing a run twice) and ranks each project's tests
by how often they flip between passing and failing, how much slower their failures
are than their passes, and how tightly their failures cluster in one hour of the day.
Every step is a DataFrame operation; see ``flakewatch.jobs`` for runnable jobs.
"""

__all__ = ["jobs", "schemas"]
