"""Rewrite a raw zone of many small objects as one of few large ones."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.session import materialize
from flightlake.sources.catalog import PARTITION_COLUMN, register_raw_table

log = logging.getLogger(__name__)

#: Bytes of lines for which one more object may be written.
OBJECT_BYTES = 64 * 1024 * 1024


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("string"))


def _objects(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
    return files.groupBy(F.col(PARTITION_COLUMN).cast("string").alias(PARTITION_COLUMN)).agg(F.count("*").alias("objects"))


def _contents(lines: DataFrame) -> DataFrame:
    """Per landing day: lines, bytes with a newline each, and a checksum that does not depend on their order."""
    return lines.groupBy(PARTITION_COLUMN).agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("value") + F.lit(1).cast("bigint")).alias("bytes"),
        F.sum(F.xxhash64("value").cast("decimal(38,0)")).alias("checksum"),
    )


def compact_raw_zone(spark: SparkSession, path: str, out: str, *, object_bytes: int = OBJECT_BYTES) -> DataFrame:
    """Write every line of the zone at ``path`` to a new zone at ``out`` with few objects per landing day.

    A landing day gets at most one object for each started ``object_bytes``.
    Its lines are dealt over the objects by a hash, so a day that holds most of
    the zone is written by as many tasks as it has objects. Afterwards the
    lines of both zones are compared; any difference raises. Returns
    ``processing_date``, ``lines``, ``bytes``, ``objects_before`` and
    ``objects_after``. ``path`` stays as it is.
    """
    before = materialize(_contents(_lines(spark, path)))
    parts = before.select(F.col(PARTITION_COLUMN).alias("day"), F.ceil(F.col("bytes") / object_bytes).alias("parts"))
    total = int(parts.agg(F.sum("parts")).first()[0] or 1)
    lines = _lines(spark, path).withColumn("file", F.col("_metadata.file_path")).join(F.broadcast(parts), F.col(PARTITION_COLUMN).eqNullSafe(F.col("day")))
    dealt = lines.withColumn("part", F.pmod(F.xxhash64("value", "file"), F.col("parts"))).repartition(total, PARTITION_COLUMN, "part")
    dealt.select("value", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).option("lineSep", "\n").option("compression", "none").text(out)

    after = _contents(_lines(spark, out))
    differing = before.exceptAll(after).union(after.exceptAll(before)).select(PARTITION_COLUMN).distinct().limit(5).collect()
    if differing:
        raise RuntimeError(f"{out} does not hold the same lines as {path} on {[r[0] for r in differing]}")
    counts = [_objects(spark, root).select(F.col(PARTITION_COLUMN).alias(f"day_{name}"), F.col("objects").alias(f"objects_{name}")) for root, name in ((path, "before"), (out, "after"))]
    found = before
    for objects, name in zip(counts, ("before", "after"), strict=True):
        found = found.join(objects, F.col(PARTITION_COLUMN).eqNullSafe(F.col(f"day_{name}")))
    return found.select(PARTITION_COLUMN, "lines", "bytes", "objects_before", "objects_after")


def offer_raw_zone(spark: SparkSession, database: str, table: str, path: str, *, database_location: str | None = None) -> str:
    """Let readers of ``database.table`` find the zone at ``path`` from now on; returns the name.

    The zone is registered under a name of its own, and the name that readers
    use is a view switched to it in one step: a reader sees the old zone or
    the new one, both whole. A plain table of that name is kept as
    ``<table>_before_...``; only in that first switch is the name absent for a moment.
    """
    own = uuid.uuid4().hex[:12]
    name = register_raw_table(spark, database, f"{table}_{own}", path, database_location=database_location)
    if spark.catalog.tableExists(f"{database}.{table}") and spark.catalog.getTable(f"{database}.{table}").tableType != "VIEW":
        spark.sql(f"ALTER TABLE `{database}`.`{table}` RENAME TO `{database}`.`{table}_before_{own}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT * FROM {name}")
    log.info("%s.%s now reads %s", database, table, path)
    return f"{database}.{table}"


def raw_zone_compaction_job(
    spark: SparkSession, database: str, table: str, path: str, out: str, *, object_bytes: int = OBJECT_BYTES, database_location: str | None = None
) -> DataFrame:
    """Compact the zone at ``path`` into ``out`` and, once its lines are checked, offer it as ``database.table``.

    Run it while nothing lands in ``path``, and let later landings go to
    ``out``. A run that breaks off changes nothing for readers. Returns the
    figures of :func:`compact_raw_zone`.
    """
    figures = materialize(compact_raw_zone(spark, path, out, object_bytes=object_bytes))
    offer_raw_zone(spark, database, table, out, database_location=database_location)
    return figures
