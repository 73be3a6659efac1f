"""windowpeak: windowed peak analysis of keyed event data on Apache Spark.

For each key and tumbling time window the library finds the largest value and
when it occurred, on stored tables and on Structured Streaming alike. It also
covers decoding and publishing topic records, late-data handling, chaining and
merging peak aggregations, stage tracing and one text file per window.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
