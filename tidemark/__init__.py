"""tidemark: keyed annual time series from versioned CSV landings, built on Spark.

The library turns header CSV files that land in a versioned object store into
validated lake CSV, typed staging tables and decade-partitioned annual fact
tables, and answers trend, comparison, quality and history questions over them.
Every step is a Spark DataFrame plan; Python only assembles the plans.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
