"""basketflow: retail purchase-event analytics on Apache Spark.

Purchases are landed from a raw line stream into day partitions, buyer IPv4
addresses are resolved to countries with a bucketed range join, and the
category, product and country reports are produced with the DataFrame API and
with Spark SQL.  Every function takes and returns DataFrames (or paths), so the
caller owns the SparkSession and Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
