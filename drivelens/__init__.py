"""drivelens: driving-behaviour analytics over vehicle telemetry, on Spark.

The library loads daily telemetry CSV files into a typed record table and
answers questions about it with DataFrame functions: per-driver behaviour
summaries, daily speed series, record search/sort/paging, data-quality
audits, exports and Structured Streaming monitors.

Every function takes and returns DataFrames (or writes to paths it is
given), so it composes with ``df.transform`` and runs unchanged from a
laptop to a cluster.
"""

__version__ = "0.1.0"
