"""Which landing days of a raw zone have changed, and what is known of each.

A :class:`DayStore` keeps summary rows per landing day, so that a result over
the whole zone follows from the summaries and the newly landed days alone.
Each refresh adds its rows and, as its last step, a record of the landing days
they cover. Rows count only through that record: a refresh that breaks off
leaves no trace in later ones and can simply be run again, and summing up a
landing day again replaces what was known of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = "processing_date string, version string"
COVERED_SCHEMA = f"{VERSION_SCHEMA}, refresh int"


@dataclass(frozen=True)
class DayStore:
    """Summary rows under ``root``; their ``schema`` starts with ``processing_date string``. One refresh runs at a time."""

    root: str
    schema: str

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.root}/{name}")
        return spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def covered(self, spark: SparkSession) -> DataFrame:
        """The landing days known, each with the latest ``refresh`` that read it and the ``version`` it then had."""
        records = self._read(spark, "covered", COVERED_SCHEMA)
        return records.groupBy("processing_date").agg(F.max("refresh").alias("refresh"), F.max_by("version", "refresh").alias("version"))

    def rows(self, spark: SparkSession, days: DataFrame | None = None) -> DataFrame:
        """The summary rows of all landing days covered, or of those that ``days`` names with their ``refresh``."""
        found = self._read(spark, "rows", f"{self.schema}, refresh int")
        days = self.covered(spark) if days is None else days
        days = days.select(F.col("processing_date").alias("day"), F.col("refresh").alias("of"))
        return found.join(days, F.col("processing_date").eqNullSafe(F.col("day")) & (F.col("refresh") == F.col("of")), "left_semi")

    def add(self, rows: DataFrame) -> tuple[int, DataFrame]:
        """Write summary rows; returns the number of their refresh, under which :meth:`cover` makes them count, and the rows."""
        spark = rows.sparkSession
        # A refresh that broke off may have left rows, so its number is not used again.
        used = self._read(spark, "rows", f"{self.schema}, refresh int").select("refresh").union(self.covered(spark).select("refresh"))
        refresh = 1 + (used.agg(F.max("refresh")).first()[0] or 0)
        rows.withColumn("refresh", F.lit(refresh)).write.mode("append").parquet(f"{self.root}/rows")
        return refresh, self._read(spark, "rows", f"{self.schema}, refresh int").where(F.col("refresh") == refresh)

    def cover(self, days: DataFrame) -> None:
        """Record landing days (``processing_date``, ``version``, ``refresh``) as covered."""
        days.select("processing_date", "version", "refresh").write.mode("append").parquet(f"{self.root}/covered")


def landing_day_versions(spark: SparkSession, path: str) -> DataFrame:
    """Each landing day under ``path`` with a ``version`` that changes when its files do.

    ``path`` holds folders ``processing_date=yyyy-MM-dd``. The version names
    the number of files, their bytes and the latest time of change.
    """
    files = spark.read.format("binaryFile").load(path)
    if "processing_date" not in files.columns:
        return spark.createDataFrame([], VERSION_SCHEMA)
    state = F.concat_ws(":", F.count("*"), F.sum("length"), F.unix_millis(F.max("modificationTime")))
    return files.groupBy(F.col("processing_date").cast("string").alias("processing_date")).agg(state.alias("version"))


def changed_days(spark: SparkSession, path: str, known: DataFrame) -> DataFrame:
    """Landing days whose version is not the one in ``known``; ``version`` is NULL for days that are gone."""
    now = landing_day_versions(spark, path)
    known = known.select(F.col("processing_date").alias("day"), F.col("version").alias("was"))
    both = now.join(known, F.col("processing_date").eqNullSafe(F.col("day")), "full_outer")
    changed = both.where(~F.col("version").eqNullSafe(F.col("was")))
    return changed.select(F.coalesce("processing_date", "day").alias("processing_date"), "version")


def of_days(rows: DataFrame, days: Sequence[str | None]) -> DataFrame:
    """The rows of the given landing days; on a partitioned table only their folders are read."""
    day = F.col("processing_date")
    named = day.isin([d for d in days if d is not None])
    return rows.where(named | day.isNull() if None in days else named)
