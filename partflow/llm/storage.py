"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from partflow.session import new_run_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a run-private folder in the shared scratch space and read it back.

    Later steps start from the files, so they neither repeat the work nor depend on
    executors that may be lost, and Spark knows the table's size when it plans joins."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
