"""loglens: access-log analytics on Spark.

Reads web-server access logs in Common Log Format, splits each line into
typed fields, cleans out damaged records, reports what was missing or
discarded, and ranks the most active hosts and most requested URLs of each
day, ties included. Every operator is a DataFrame function built from
Spark's own expressions, so the same code runs on a laptop or a cluster.
"""
