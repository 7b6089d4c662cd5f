"""Upserts into a keyed database table over JDBC (PostgreSQL dialect).

Per batch: Spark's JDBC writer puts the rows (already one per key) into a
staging table in batches of 1000, then one ``INSERT ... ON CONFLICT`` statement
merges staging into the target, so the database never sees two rows with one
key in a statement and a replayed batch writes the same values again. The
table is created with its primary key if absent. Failed batches are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

SQL_TYPES = {"string": "VARCHAR(255)", "timestamp": "TIMESTAMP", "double": "DOUBLE PRECISION",
             "boolean": "BOOLEAN", "bigint": "BIGINT", "int": "INTEGER", "date": "DATE"}


def create_table_sql(table: str, columns: Sequence[tuple[str, str]], key: Sequence[str]) -> str:
    """DDL for the keyed table; ``columns`` are (name, Spark simple type) pairs."""
    body = ", ".join(f"{name} {SQL_TYPES[kind]}" for name, kind in columns)
    return f"CREATE TABLE IF NOT EXISTS {table} ({body}, PRIMARY KEY ({', '.join(key)}))"


def text_column_types(columns: Sequence[tuple[str, str]]) -> str:
    """Types of the staging table's text columns in Spark's notation; the dialect picks the others."""
    return ", ".join(f"{name} VARCHAR(255)" for name, kind in columns if kind == "string")


def merge_sql(table: str, staging: str, columns: Sequence[str], key: Sequence[str]) -> str:
    """Statement moving staging rows into the table, replacing the values of existing keys."""
    names = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in key)
    action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
    return (f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} "
            f"ON CONFLICT ({', '.join(key)}) {action}")


def upsert(rows: DataFrame, url: str, table: str, key: Sequence[str], user: str, password: str,
           attempts: int = 5) -> None:
    """Create ``table`` if absent and upsert ``rows`` (one per key) through a staging table."""
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    staging = f"{table}_staging"
    columns = [(f.name, f.dataType.simpleString()) for f in rows.schema.fields]
    types = text_column_types(columns)
    for attempt in range(1, attempts + 1):
        try:
            (rows.write.mode("overwrite").option("batchsize", "1000")
             .option("createTableColumnTypes", types)
             .jdbc(url, staging, properties={"user": user, "password": password}))
            connection = jvm.java.sql.DriverManager.getConnection(url, user, password)
            try:
                statement = connection.createStatement()
                statement.executeUpdate(create_table_sql(table, columns, key))
                statement.executeUpdate(merge_sql(table, staging, [c for c, _ in columns], key))
            finally:
                connection.close()
            return
        except Exception:
            if attempt == attempts:
                raise
