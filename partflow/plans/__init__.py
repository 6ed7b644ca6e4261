"""End-to-end batch jobs.

Functions named after a job take ``(spark, tables_dir)``: the folder holding
the feed tables as ``<name>.parquet``.  Functions starting with ``run_`` are
entry points over files (an input root, staging and destination folders).
"""
