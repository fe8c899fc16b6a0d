"""spinlog: listening-analytics jobs for Apache Spark.

The package turns raw music-listen submissions into a cleaned, keyed star
schema, checks its quality, reports on artists, songs, releases, listeners and
listening patterns, trains repeat-listen classifiers with Spark ML, recommends
unheard tracks and computes windowed metrics over the listen topic with
Structured Streaming.  Every operator is a DataFrame-to-DataFrame function, so
Catalyst plans whole jobs and the work runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
