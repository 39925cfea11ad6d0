"""Relational serving tables over JDBC.

Rows always travel through Spark's JDBC writer as statement parameters; the
only SQL text built here names tables and columns, never values, so a title
with an apostrophe is stored intact and cannot change a statement.  A failed
write raises and fails the batch.

The upsert writes the batch to a staging table named by the batch id and
then merges it into the target in one statement, so a replayed batch merges
the same absolute counts again and leaves the target unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _execute(spark: SparkSession, url: str, properties: Mapping[str, str], sql: str) -> None:
    """Run one statement on the database from the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(sql)
        finally:
            stmt.close()
    finally:
        conn.close()


def quote(name: str, dialect: str) -> str:
    """Quote an identifier the way Spark's JDBC writer quotes the columns it
    creates: backticks for MySQL, double quotes otherwise."""
    return f"`{name}`" if dialect == "mysql" else f'"{name}"'


def merge_statement(target: str, staging: str, key: str, value: str, dialect: str) -> str:
    """The statement that upserts ``staging`` into ``target`` on ``key``."""
    k, v = quote(key, dialect), quote(value, dialect)
    if dialect == "mysql":
        return (f"INSERT INTO {target} ({k}, {v}) SELECT {k}, {v} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {v} = VALUES({v})")
    return (f"MERGE INTO {target} t USING {staging} s ON t.{k} = s.{k} "
            f"WHEN MATCHED THEN UPDATE SET {v} = s.{v} "
            f"WHEN NOT MATCHED THEN INSERT ({k}, {v}) VALUES (s.{k}, s.{v})")


def create_serving_table(spark: SparkSession, url: str, table: str,
                         properties: Mapping[str, str], key: str = "titleName",
                         value: str = "count", dialect: str = "ansi") -> None:
    """Create the serving table with the title as a unique key and a 64-bit count."""
    k, v = quote(key, dialect), quote(value, dialect)
    _execute(spark, url, properties,
             f"CREATE TABLE {table} ({k} VARCHAR(255) NOT NULL PRIMARY KEY, {v} BIGINT)")


def upsert_jdbc(batch: DataFrame, batch_id: int, url: str, table: str,
                properties: Mapping[str, str], key: str = "titleName", value: str = "count",
                dialect: str = "ansi") -> None:
    """Upsert absolute counts into ``table``: replace an existing key's value,
    insert a new key.  Usable as a ``foreachBatch`` body via a lambda.

    Null keys cannot be a unique key and are rejected before the write.
    """
    staging = f"{table}_batch_{batch_id}"
    rows = batch.filter(batch[key].isNotNull()).select(key, value)
    rows.write.jdbc(url, staging, mode="overwrite", properties=dict(properties))
    _execute(spark=batch.sparkSession, url=url, properties=properties,
             sql=merge_statement(table, staging, key, value, dialect))
    _execute(batch.sparkSession, url, properties, f"DROP TABLE {staging}")


def append_jdbc(batch: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Append every row of the batch, without matching (at least once: a
    replayed batch appends its rows again)."""
    batch.write.jdbc(url, table, mode="append", properties=dict(properties))
