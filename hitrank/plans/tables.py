"""The ranking and quarantine tables: creation, writes and read-back queries.

The ranking table is an external Parquet table partitioned by ``(dt,
sort_col)``, created with the ``partitionOverwriteMode=dynamic`` table option:
an overwrite then replaces only the partitions present in the new result and
keeps every other stored day.  The quarantine table is a managed,
unpartitioned Parquet table of raw lines, replaced whole by each run.  Reports
that grow load by load keep a quarantine with one partition for each load.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank import RANKING_COLUMNS

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*\Z")

RANKING_DDL = (
    "`count` BIGINT COMMENT 'Hits of the value on that day', "
    "`value` STRING COMMENT 'Value of the ranked column', "
    "`rnk` INT COMMENT 'Dense rank within day and column, 1 = most hits', "
    "`dt` DATE COMMENT 'Day as written in the log', "
    "`sort_col` STRING COMMENT 'Name of the ranked column'"
)
RANKING_LAYOUT = [("count", "bigint"), ("value", "string"), ("rnk", "int"), ("dt", "date"), ("sort_col", "string")]
NARROW_RANKING_LAYOUT = [("count", "int"), *RANKING_LAYOUT[1:]]
RANKING_PARTITIONS = ["dt", "sort_col"]
QUARANTINE_LAYOUT = [("str", "string")]
LOAD_QUARANTINE_LAYOUT = [("str", "string"), ("load", "string")]


def split_table_name(name: str) -> tuple[str | None, str]:
    """``(database, table)`` of ``db.table`` or a bare ``table``; raises on anything else."""
    if not isinstance(name, str):
        raise ValueError(f"table name must be a string, got {name!r}")
    parts = name.split(".")
    if len(parts) > 2 or not all(_IDENTIFIER.match(p) for p in parts):
        raise ValueError(
            f"invalid table name {name!r}: expected one or two dot-separated identifiers "
            "of letters, digits and underscores, not starting with a digit"
        )
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def quoted(name: str) -> str:
    """The backquoted form of a validated table name."""
    db, table = split_table_name(name)
    return f"`{db}`.`{table}`" if db else f"`{table}`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` when absent; ``location`` places its managed tables."""
    if not _IDENTIFIER.match(database or ""):
        raise ValueError(f"invalid database name {database!r}")
    if spark.catalog.databaseExists(database):
        return
    where = f" LOCATION {_sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _ensure_table_database(spark: SparkSession, name: str) -> None:
    db, _ = split_table_name(name)
    if db:
        ensure_database(spark, db)


def _describe(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").collect()
    info, in_detail = {}, False
    for row in rows:
        key = (row["col_name"] or "").strip()
        if key.startswith("# Detailed Table Information"):
            in_detail = True
        elif in_detail and key:
            info[key] = (row["data_type"] or "").strip()
    return info


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and all folders, as its file system spells it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(found).toString()


def _check_layout(spark: SparkSession, name: str, layout, partitions) -> dict[str, str]:
    table = spark.table(name)
    found = [(f.name, f.dataType.simpleString()) for f in table.schema.fields]
    if found != layout:
        raise ValueError(f"table {name} has columns {found}, expected {layout}")
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if parts != partitions:
        raise ValueError(f"table {name} is partitioned by {parts}, expected {partitions}")
    info = _describe(spark, name)
    if info.get("Provider", "").lower() not in ("parquet", "hive"):
        raise ValueError(f"table {name} is stored as {info.get('Provider')}, expected parquet")
    return info


def ensure_result_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the external ranking table at ``location`` when absent, else check it.

    An existing table must have the ranking layout, the ``(dt, sort_col)``
    partitioning, Parquet storage, dynamic partition overwrite and the same
    location; otherwise this raises before anything is written.  Partitions
    already present as folders at a new table's location are registered.
    """
    if not location:
        raise ValueError("the ranking table needs a location")
    location = _qualified(spark, location)
    _ensure_table_database(spark, name)
    if spark.catalog.tableExists(name):
        info = _check_layout(spark, name, RANKING_LAYOUT, RANKING_PARTITIONS)
        if _qualified(spark, info["Location"]) != location:
            raise ValueError(
                f"table {name} exists at {info.get('Location')}, not at {location}"
            )
        if "partitionOverwriteMode=dynamic" not in info.get("Storage Properties", "").replace(" ", ""):
            raise ValueError(
                f"table {name} lacks dynamic partition overwrite; an overwrite would erase other days"
            )
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({RANKING_DDL}) USING parquet "
        "OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY (dt, sort_col) LOCATION {_sql_string(location)}"
    )
    if path_exists(spark, location):
        spark.sql(f"ALTER TABLE {quoted(name)} RECOVER PARTITIONS")


def upgrade_result_table(spark: SparkSession, name: str, location: str) -> None:
    """Let a ranking table with 32-bit counts at ``location`` hold 64-bit ones, like a new table.

    Only the catalog entry is replaced: Parquet widens stored counts when they
    are read, so no file is touched.  The new entry has every partition that
    has a folder under ``location``.  A table in the present layout is checked
    as in :func:`ensure_result_table`; any other layout, location or a managed
    table raises before a change.  After a stop between the two catalog steps
    the table is missing, and another call brings it back whole.
    """
    if spark.catalog.tableExists(name):
        found = [(field.name, field.dataType.simpleString()) for field in spark.table(name).schema.fields]
        if found != RANKING_LAYOUT:
            info = _check_layout(spark, name, NARROW_RANKING_LAYOUT, RANKING_PARTITIONS)
            if info.get("Type") != "EXTERNAL":
                raise ValueError(f"table {name} is not external, so its files would go with its catalog entry")
            if _qualified(spark, info["Location"]) != _qualified(spark, location):
                raise ValueError(f"table {name} exists at {info['Location']}, not at {location}")
            spark.sql(f"DROP TABLE {quoted(name)}")
    ensure_result_table(spark, name, location)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def clear_rankings(spark: SparkSession, name: str, dt: _dt.date, sort_col: str) -> None:
    """Take one ``(dt, sort_col)`` out of the ranking table, rows and partition."""
    part = f"PARTITION (dt = DATE '{dt.isoformat()}', sort_col = {_sql_string(sort_col)})"
    # Dropping a partition of an external table leaves its files, so they are emptied first.
    spark.sql(f"INSERT OVERWRITE TABLE {quoted(name)} {part} SELECT 0L, '', 0 WHERE false")
    spark.sql(f"ALTER TABLE {quoted(name)} DROP IF EXISTS {part}")


def ensure_quarantine_table(spark: SparkSession, name: str) -> None:
    """Create the managed quarantine table ``(str STRING)`` when absent, else check it."""
    _ensure_table_database(spark, name)
    if spark.catalog.tableExists(name):
        _check_layout(spark, name, QUARANTINE_LAYOUT, [])
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(name)} "
        "(`str` STRING COMMENT 'Malformed line, as read') USING parquet"
    )


def write_rankings(rankings: DataFrame, name: str) -> None:
    """Overwrite only the ``(dt, sort_col)`` partitions present in ``rankings``.

    Columns are written in table order.  An empty result leaves the table as it was.
    """
    spark = rankings.sparkSession
    info = _describe(spark, name)
    if "partitionOverwriteMode=dynamic" not in info.get("Storage Properties", "").replace(" ", ""):
        raise ValueError(f"table {name} lacks dynamic partition overwrite")
    rankings.select(*RANKING_COLUMNS).write.insertInto(name, overwrite=True)


def write_quarantine(lines: DataFrame, name: str) -> None:
    """Replace the whole quarantine table with ``lines`` (column ``str``) in one overwrite."""
    lines.select("str").write.insertInto(name, overwrite=True)


def ensure_load_quarantine(spark: SparkSession, name: str) -> None:
    """Create the quarantine table that grows load by load when absent, else check it.

    It is a managed Parquet table of malformed lines (``str``) with a partition
    for each load, so a load that is applied again replaces its own lines.
    """
    _ensure_table_database(spark, name)
    if spark.catalog.tableExists(name):
        _check_layout(spark, name, LOAD_QUARANTINE_LAYOUT, ["load"])
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(name)} (`str` STRING COMMENT 'Malformed line, as read', "
        "`load` STRING COMMENT 'State folder and number of the load') USING parquet PARTITIONED BY (`load`)"
    )


def write_quarantine_part(lines: DataFrame, name: str, part: str) -> None:
    """Replace partition ``part`` of a quarantine that grows by loads with ``lines``, also when there are none."""
    lines.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {quoted(name)} PARTITION (`load` = {_sql_string(part)}) SELECT `str` FROM {{lines}}", lines=lines
    )


def replace_quarantined_load(lines: DataFrame, name: str, state: str, load: int) -> None:
    """Store ``lines`` as the malformed lines of one load; loads of other state folders have parts of their own."""
    owner = uuid.uuid5(uuid.NAMESPACE_URL, _qualified(lines.sparkSession, state)).hex[:12]
    write_quarantine_part(lines, name, f"{owner}-{load}")


def _day(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def report_for_day(spark: SparkSession, name: str, day: str | _dt.date) -> DataFrame:
    """Stored rankings of one day, ordered by ``sort_col, rnk, value``.

    The day predicate prunes the scan to that day's partitions.
    """
    table = spark.table(name)
    return table.where(F.col("dt") == F.lit(_day(day))).orderBy("sort_col", "rnk", "value")


def report_for_day_range(
    spark: SparkSession,
    name: str,
    first: str | _dt.date,
    last: str | _dt.date,
    dimension: str | None = None,
) -> DataFrame:
    """Stored rankings with ``first <= dt <= last`` (and ``sort_col = dimension``), display order."""
    table = spark.table(name)
    cond = F.col("dt").between(F.lit(_day(first)), F.lit(_day(last)))
    if dimension is not None:
        cond = cond & (F.col("sort_col") == F.lit(dimension))
    return table.where(cond).orderBy("dt", "sort_col", "rnk", "value")


def quarantine_sample(spark: SparkSession, name: str, n: int = 100) -> DataFrame:
    """The ``n`` smallest stored lines in code-point order, repeats kept.

    Spark plans the sort and limit as a per-task top-n followed by one merge,
    so no task holds more than ``n`` rows.
    """
    return spark.table(name).orderBy("str").limit(n)
