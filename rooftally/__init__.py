"""Daily analytics for second-hand home listings, on Spark.

Captured pages are parsed into validated snapshots, which feed change tables, market statistics,
trends, digests and maps. City and date are columns, so a single plan handles any number of both.
"""
