"""Wide-column review sources.

A wide-column review table is read as one row per cell version:
``(row_key binary, family string, qualifier binary, version bigint, value binary)``.
Any Spark source with that shape works; filters on ``family`` and ``row_key``
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope import schema as S


def scan_wide_table(spark: SparkSession, table: str | None = None, path: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Every cell version of a wide table, unchanged, by table name or by path."""
    if table is not None:
        df = spark.read.table(table)
    elif path is not None:
        df = spark.read.format(fmt).load(path)
    else:
        raise ValueError("give a table name or a path")
    return df.select(*S.CELL_COLUMNS)


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, table: str, schema=S.CELLS, location: str | None = None) -> DataFrame:
    """Create ``table`` as a Parquet table when it is missing, then read it.

    An existing table is left untouched. ``location`` places a new table in a
    folder of its own choosing instead of the warehouse.
    """
    if not spark.catalog.tableExists(table):
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{where}")
    return spark.read.table(table)


def register_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Register existing files as a table when the name is free; files are not touched."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} LOCATION '{path}'")
