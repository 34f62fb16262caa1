"""Named queries: functions of `(spark, data_dir)` that wire the input tables to one analysis or job.

Plans treat the data directory as read-only. Those that run a job give it a scratch warehouse, which
exists for the lifetime of the Spark application. Decimals are returned as doubles.
"""
