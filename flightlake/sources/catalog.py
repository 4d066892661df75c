"""The raw zone as a catalog table.

The raw zone is JSON-lines text under ``processing_date=yyyy-MM-dd/``
folders. It is published as an external table whose columns are the keys of
its lines. Their types follow from a summary of each landing day: which keys
occur, and as what kinds of values. Summaries are merged by widening, so the
columns can be kept up to date from newly landed days alone. Reports read the
table by name and convert it with :func:`scan_raw_table`, which never fails on
a value of the wrong type.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from flightlake.functions.records import integral_bigint, plain_double
from flightlake.schemas import DAILY_READBACK_SCHEMA, MONTHLY_READBACK_SCHEMA, RAW_SCHEMA
from flightlake.session import materialize
from flightlake.sources.landing_days import DayStore, changed_days, of_days
from flightlake.sources.reports import PARTITION_KEYS

log = logging.getLogger(__name__)

PARTITION_COLUMN = "processing_date"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


#: What is known of a key on a landing day: which kinds of values it had, NULLs aside.
KINDS = ("integer", "fraction", "boolean", "other")
KINDS_SCHEMA = "processing_date string, col_name string, " + ", ".join(f"{kind} boolean" for kind in KINDS)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The zone's lines as ``value`` with the partition columns; no rows if nothing has landed."""
    try:
        return spark.read.text(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "value string")


def key_kinds(lines: DataFrame) -> DataFrame:
    """Every top-level key of the JSON lines ``value`` per landing day, with the kinds of its values (``KINDS_SCHEMA``).

    Keys are told apart exactly, case included. A number written with a
    fraction or exponent, or too long for a BIGINT, is a fraction. Lines that
    are not a JSON object add nothing.
    """
    members = F.map_entries(F.try_parse_json("value").try_cast("map<string,variant>"))
    day = F.col(PARTITION_COLUMN).cast("string") if PARTITION_COLUMN in lines.columns else F.lit(None).cast("string")

    def described(member: Column) -> Column:
        kind = F.substring_index(F.schema_of_variant(member.getField("value")), "(", 1)
        return F.struct(member.getField("key").alias("col_name"), kind.alias("kind"))

    # Most lines are alike in their keys and kinds, so only the different ones are taken apart.
    shapes = lines.select(day.alias(PARTITION_COLUMN), F.transform(members, described).alias("members")).distinct()
    # An inner inline would let Spark filter, and so parse, the lines a second time.
    found = shapes.select(PARTITION_COLUMN, F.inline_outer("members")).where("col_name IS NOT NULL")
    named = {"integer": ["BIGINT"], "fraction": ["DECIMAL", "FLOAT", "DOUBLE"], "boolean": ["BOOLEAN"]}
    flags = [F.bool_or(F.col("kind").isin(kinds)).alias(name) for name, kinds in named.items()]
    known = [kind for kinds in named.values() for kind in kinds]
    return found.groupBy(PARTITION_COLUMN, "col_name").agg(*flags, F.bool_or(~F.col("kind").isin([*known, "VOID"])).alias("other"))


def known_keys(root: str) -> DayStore:
    """A store under ``root`` of the keys and kinds found on each landing day."""
    return DayStore(root, KINDS_SCHEMA)


def _refreshed_kinds(spark: SparkSession, path: str, known: DayStore) -> DataFrame:
    """Bring ``known`` up to date with the zone, reading only changed landing days; returns the kinds of all days."""
    days = materialize(changed_days(spark, path, known.covered(spark)))
    changed = [r.processing_date for r in days.collect()]
    if changed:
        refresh, _ = known.add(key_kinds(of_days(_read_lines(spark, path), changed)))
        known.cover(days.withColumn("refresh", F.lit(refresh)))
        log.info("%s: read %d changed landing days for their columns", path, len(changed))
    return known.rows(spark)


def _widened(over: WindowSpec | None = None) -> Column:
    """The type that fits all kinds of the rows of a group, or of a window."""
    integer, fraction, boolean, other = (F.bool_or(kind) if over is None else F.bool_or(kind).over(over) for kind in KINDS)
    number = integer | fraction
    return (
        F.when(other | (boolean & number) | ~(boolean | number), "STRING").when(boolean, "BOOLEAN").when(fraction, "DOUBLE").otherwise("BIGINT")
    )


def column_types(kinds: DataFrame) -> DataFrame:
    """``col_name`` and ``data_type`` of every key, from the kinds of any number of landing days."""
    return kinds.groupBy("col_name").agg(_widened().alias("data_type"))


def column_changes(kinds: DataFrame) -> DataFrame:
    """Each landing day's new columns and changed types, counting all landing days up to it.

    Columns: ``processing_date``, ``col_name``, ``previous_type`` (NULL for a
    new column) and ``data_type``.
    """
    days = Window.partitionBy("col_name").orderBy(PARTITION_COLUMN)
    typed = kinds.select(PARTITION_COLUMN, "col_name", _widened(days).alias("data_type"))
    typed = typed.withColumn("previous_type", F.lag("data_type").over(days))
    changed = typed.where(~F.col("data_type").eqNullSafe(F.col("previous_type")))
    return changed.select(PARTITION_COLUMN, "col_name", "previous_type", "data_type")


def _partition_types(lines: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString().upper()) for f in lines.schema.fields if f.name != "value"]


def infer_raw_schema(spark: SparkSession, path: str) -> DataFrame:
    """Columns and types of the raw zone, as the table will have them.

    One row per column: ``col_name``, ``data_type`` (BIGINT, DOUBLE, BOOLEAN,
    STRING or, for partitions, also DATE) and ``is_partition``. Inference is
    one distributed pass over every line, and keys that differ only in case
    are columns of their own. Objects, arrays and mixed kinds are text.
    """
    lines = _read_lines(spark, path)
    partitions = _partition_types(lines)
    keys = column_types(key_kinds(lines)).where(~F.col("col_name").isin([name for name, _ in partitions]))
    rows = spark.createDataFrame([(*p, True) for p in partitions], "col_name string, data_type string, is_partition boolean")
    return keys.withColumn("is_partition", F.lit(False)).union(rows)


def _create_database(spark: SparkSession, database: str, location: str | None) -> None:
    at = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{at}")


def _drop_external(spark: SparkSession, database: str, table: str) -> None:
    """Forget a table or view of this name; files are not touched, so a table that owns its files is refused."""
    if spark.catalog.tableExists(f"{database}.{table}"):
        kind = spark.catalog.getTable(f"{database}.{table}").tableType
        if kind not in ("EXTERNAL", "VIEW"):
            raise ValueError(f"{database}.{table} exists and is not an external table; not replacing it")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {_quote(database)}.{_quote(table)}")


def distinct_names(keys: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each key, telling apart names that differ only in case.

    An event field keeps its name; other keys get the first number that is
    free, such as ``Cancelled_2`` beside ``cancelled``.
    """
    used, names = {name.lower() for name in taken}, {}
    for key in sorted(keys, key=lambda key: (key not in RAW_SCHEMA.fieldNames(), key)):
        name, number = key, 2
        while name.lower() in used:
            name, number = f"{key}_{number}", number + 1
        used.add(name.lower())
        names[key] = name
    return names


def _create_raw_table(spark: SparkSession, database: str, table: str, path: str, types: dict[str, str], partitions: list[tuple[str, str]]) -> None:
    """Publish the zone with declared columns; keys that differ only in case are read through a view over its lines."""
    names = distinct_names([key for key in types if key not in dict(partitions)], [name for name, _ in partitions])
    clash = any(key != name for key, name in names.items())
    base = f"{table}_lines" if clash else table
    _drop_external(spark, database, table)
    _drop_external(spark, database, f"{table}_lines")
    columns = {"value": "STRING"} if clash else {key: types[key] for key in names}
    declared = ", ".join(f"{_quote(name)} {kind}" for name, kind in [*columns.items(), *partitions])
    by = f" PARTITIONED BY ({', '.join(_quote(name) for name, _ in partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE {_quote(database)}.{_quote(base)} ({declared}) USING {'text' if clash else 'json'}{by} LOCATION '{path}'")
    if partitions:
        spark.catalog.recoverPartitions(f"{_quote(database)}.{_quote(base)}")
    if clash:
        literal = {key: "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'" for key in names}
        fields = [f"try_cast(fields[{literal[key]}] AS {types[key]}) AS {_quote(name)}" for key, name in names.items()]
        own = [_quote(name) for name, _ in partitions]
        spark.sql(
            f"CREATE VIEW {_quote(database)}.{_quote(table)} AS SELECT {', '.join(fields + own)} FROM "
            f"(SELECT from_json(value, 'map<string,string>') AS fields, {', '.join(own)} FROM {_quote(database)}.{_quote(base)})"
        )


def register_raw_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    *,
    fmt: str = "json",
    database_location: str | None = None,
    known: DayStore | None = None,
) -> str:
    """Create the database if absent and publish ``path`` as ``database.table``.

    An existing table of that name is re-pointed (its files are not touched:
    the table is external). Every partition folder present is registered.
    The columns of a JSON zone come from its lines; an empty zone gets the
    event fields. Keys that differ only in case become columns with names of
    their own (see :func:`distinct_names`). With ``known``, which keeps what was
    found on each landing day (:func:`known_keys`), only landing days whose
    files changed since the last call are read; the columns are the same.
    Other formats bring their own columns. Returns the qualified table name.
    """
    _create_database(spark, database, database_location)
    if fmt != "json":
        _drop_external(spark, database, table)
        spark.catalog.createTable(f"{database}.{table}", path=path, source=fmt)
        if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{table}")):
            spark.catalog.recoverPartitions(f"{_quote(database)}.{_quote(table)}")
        return f"{database}.{table}"
    lines = _read_lines(spark, path)
    kinds = key_kinds(lines) if known is None else _refreshed_kinds(spark, path, known)
    types = {r.col_name: r.data_type for r in column_types(kinds).collect()}
    if not types:
        types = {f.name: f.dataType.simpleString().upper() for f in RAW_SCHEMA.fields if f.name != PARTITION_COLUMN}
    _create_raw_table(spark, database, table, path, types, _partition_types(lines) or [(PARTITION_COLUMN, "DATE")])
    return f"{database}.{table}"


def register_report(spark: SparkSession, database: str, path: str, grain: str, *, database_location: str | None = None) -> str:
    """Publish the daily or monthly report at ``path`` as ``database.flights_aggregation_<grain>``; returns that name.

    All partitions are registered, and their key is text whatever it looks
    like. Call it again after the report was written to show its new periods
    and figures. NULL and empty keys share a partition and both read as NULL.
    """
    key, table = PARTITION_KEYS[grain], f"flights_aggregation_{grain}"
    schema = DAILY_READBACK_SCHEMA if grain == "daily" else MONTHLY_READBACK_SCHEMA
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name != key)
    _create_database(spark, database, database_location)
    _drop_external(spark, database, table)
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"CREATE TABLE {name} ({columns}, {_quote(key)} STRING) USING parquet PARTITIONED BY ({_quote(key)}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return f"{database}.{table}"


def refresh_raw_table(spark: SparkSession, name: str, path: str, known: DayStore | None = None) -> None:
    """Make partitions, fields and wider types that landed after registration visible in ``name`` (``database.table``).

    The table equals a newly registered one: a column that was numeric turns
    to text once text has landed in it. See :func:`register_raw_table` for
    ``known``, without which all lines are read.
    """
    register_raw_table(spark, *name.split(".", 1), path, known=known)


def _convert(c: Column, src: T.DataType, dst: T.DataType) -> Column:
    if isinstance(dst, T.StringType):
        if isinstance(src, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            return F.date_format(c, "yyyy-MM-dd")
        return c.cast("string")
    if isinstance(dst, T.LongType):
        return integral_bigint(c.cast("string"))
    if isinstance(dst, T.DoubleType) and isinstance(src, T.StringType):
        return plain_double(c)
    return c.try_cast(dst)


def cast_to_raw_schema(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Convert any raw-table layout to ``schema``: numbers written as text
    convert, text that is not a number becomes NULL, absent columns are NULL,
    other columns are dropped. No conversion can fail the query."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(_convert(F.col(_quote(f.name)), present[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan_raw_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name as the 14 event fields plus processing_date."""
    return cast_to_raw_schema(spark.table(name))


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read ``database.table`` whole, as the 14 event fields plus processing_date."""
    return scan_raw_table(spark, f"{_quote(database)}.{_quote(table)}")
