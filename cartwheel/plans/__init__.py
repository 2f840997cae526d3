"""Whole jobs and report queries.

Every function here takes (spark, data_dir), reads the tables it needs from the
folder of Parquet tables `data_dir`, and returns a DataFrame. Jobs that write
results (the clean table, mining and model result files) write into a fresh
folder under the session's `spark.checkpoint.dir` unless given `out_dir`.
"""
