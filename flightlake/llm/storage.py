"""Intermediate results in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlake.session import run_dir

_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return what was written.

    Cuts the lineage at a result that several later steps read, in storage
    that outlives any executor. Zstandard takes less disk than the default
    codec, and no buffers outside the heap that stay until it is collected.

    What was shuffled to compute ``df`` is of no use once it is written, so
    Spark removes those files at once rather than when the driver's memory is
    next collected. The disk then holds one step's shuffles, not those of all.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    before = spark.conf.get(_REMOVE_SHUFFLE_FILES)
    spark.conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_REMOVE_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)
