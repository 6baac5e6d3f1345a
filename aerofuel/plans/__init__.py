"""End-to-end jobs.

Each job takes ``(spark, data_dir, **parameters)``, reads the landed tables
it needs from ``data_dir`` and returns a DataFrame; jobs with a sink step
also write their result when given an output location.  The reference SQL
constants beside some jobs state the same result for an independent SQL
engine and are used by the tests.
"""
