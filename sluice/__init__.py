"""Stream analytics on Spark.

Batch and Structured Streaming jobs for transfer alerts, rolling interquartile-range
anomaly scores, first-seen deduplication, event-time reordering, time-series rollups,
as-of control joins and per-key logistic models. Every operator is a DataFrame to
DataFrame function with column names as parameters; the jobs in ``sluice.plans`` wire
them to raw tables.
"""

__version__ = "0.1.0"
