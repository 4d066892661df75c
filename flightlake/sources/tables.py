"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``; projections and filters on the result reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path a file stream source can watch for ``path``.

    A stream source lists a folder or a glob. To follow one file, the last
    character of its name is turned into a one-character class, which matches
    exactly that file and nothing else.
    """
    path = path.rstrip("/")
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]" if last.isalnum() else path
