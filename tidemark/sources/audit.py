"""The download audit table: created when absent, upgraded in place, appended by name.

The table is a Parquet table registered in the session catalog with its files under
a folder on shared storage.  Older files written before a column existed read that
column as NULL, so upgrading only changes the table definition, never rewrites data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine audit columns, in stored order (change_type was added after the first release).
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("source_modified_at", T.TimestampType()),
        T.StructField("downloaded_at_utc", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("ingestion_run_id", T.StringType()),
    ]
)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str, location: str, schema: T.StructType = AUDIT_SCHEMA) -> None:
    """Create the table over ``location`` when the catalog does not know it yet.

    Existing files at ``location`` are kept; their columns define the table when it is
    registered over them.
    """
    if spark.catalog.tableExists(name):
        return
    has_files = True
    try:
        spark.read.parquet(location).schema
    except Exception:
        has_files = False
    if has_files:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def add_missing_columns(spark: SparkSession, name: str, schema: T.StructType = AUDIT_SCHEMA) -> list[str]:
    """Add every column of ``schema`` the table lacks (appended last); returns their names."""
    present = {f.name for f in spark.table(name).schema.fields}
    missing = [f for f in schema.fields if f.name not in present]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(T.StructType(missing))})")
    return [f.name for f in missing]


def append_by_name(batch: DataFrame, name: str) -> bool:
    """Append ``batch`` to the table matching columns by name; an empty batch writes
    nothing.  Returns whether anything was written."""
    if batch.isEmpty():
        return False
    columns = batch.sparkSession.table(name).columns
    batch.select(*columns).write.insertInto(name)
    return True


def append_audit(
    spark: SparkSession, batch: DataFrame, name: str, location: str, schema: T.StructType = AUDIT_SCHEMA
) -> DataFrame:
    """Create the audit table if absent, add missing columns, append ``batch`` by name
    and return the stored table."""
    ensure_table(spark, name, location, schema)
    add_missing_columns(spark, name, schema)
    append_by_name(batch, name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
