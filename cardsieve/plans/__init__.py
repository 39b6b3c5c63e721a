"""End-to-end jobs that read the input tables and produce a result.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write tables, reports or models
take `out_dir`. If it is omitted, they write to a scratch directory that lasts for the application's lifetime.
"""
