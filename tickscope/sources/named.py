"""Tables that keep their name while their contents are replaced.

New contents are written to a folder of their own before the name leads to them. So a run that stops
early changes nothing, readers of the old contents can finish, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.sources.datasets import run_dir, write_dataset


def publish(rows: DataFrame, table: str) -> DataFrame:
    """Make ``rows`` the whole contents of ``table``, in one step; ``rows`` may read the table itself."""
    spark = rows.sparkSession
    folder = run_dir(spark, "named_tables")
    write_dataset(rows, folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, folder, "parquet", rows.schema)
    return spark.table(table)


def publish_sessions(rows: DataFrame, table: str, only: str | None = None) -> DataFrame:
    """Make ``rows`` the contents of ``table``, which has one partition for each ``session`` (a date).

    Each session is replaced in one step, and those without rows are taken off the table. With ``only``, a
    date, just that session changes and ``rows`` has no others.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "named_tables")
    write_dataset(rows, folder, ["session"])
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (session) LOCATION '{folder}'")
    written = spark.read.schema(rows.schema).parquet(folder).select(F.col("session").cast("string")).distinct()
    new = {r.session for r in written.collect()}  # one row a day
    old = {r.partition.partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for day in sorted(new):
        part = f"PARTITION (session = DATE'{day}')"
        if day not in old:
            spark.sql(f"ALTER TABLE {table} ADD {part} LOCATION '{folder}/session={day}'")
        else:
            spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{folder}/session={day}'")
    for day in sorted((old if only is None else old & {str(only)}) - new):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (session = DATE'{day}')")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*rows.columns)


def current(spark: SparkSession, table: str, otherwise: DataFrame) -> DataFrame:
    """The contents of ``table``, or ``otherwise`` where there is no such table yet."""
    return spark.table(table) if spark.catalog.tableExists(table) else otherwise
