"""Materializing an intermediate result as a table in the shared folder.

Writing a DataFrame as Parquet under ``spark.checkpoint.dir`` and reading
it back cuts the lineage in one pass: later stages and retries after a lost
executor read the files instead of recomputing from the raw lines. (An RDD
checkpoint of an uncached frame computes it twice: once for the action and
again to write the checkpoint.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import fresh_dir


def stage_table(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to a new folder of the shared area and return it read back."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
