"""Dashboard tables in a relational database, through Spark's JDBC data source.

Connection settings (URL, user, password, driver) are supplied by the caller for each
call and never stored. ``upsert_table`` writes the rows to a staging table with Spark's
parallel JDBC writer, then applies one keyed ``MERGE`` (or MySQL's ``INSERT … ON
DUPLICATE KEY UPDATE``) inside a single database transaction: matched keys get every
other column replaced, new keys are inserted, nothing is deleted, and a repeated write
leaves the same table. The rows never pass through the Spark driver; only the one
statement does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, connection: Mapping[str, str]) -> DataFrame:
    """Read a database table (a scan, optionally partitioned by the caller's options)."""
    return spark.read.jdbc(url, table, properties=dict(connection))


def append_table(df: DataFrame, url: str, table: str, connection: Mapping[str, str]) -> None:
    """Append rows, creating the table on first use."""
    df.write.jdbc(url, table, mode="append", properties=dict(connection))


def merge_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str], dialect: str) -> str:
    """The keyed-upsert statement from ``staging`` into ``target``."""
    others = [c for c in columns if c not in keys]
    cols = ", ".join(columns)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in others)
        return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in others)
    values = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")


def upsert_table(df: DataFrame, url: str, table: str, keys: Sequence[str], connection: Mapping[str, str],
                 dialect: str = "merge") -> None:
    """Keyed upsert of ``df`` into ``table``; the table is created from ``df`` when missing."""
    spark = df.sparkSession
    props = dict(connection)
    staging = f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            info.setProperty(k, v)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        meta = conn.getMetaData()
        exists = False
        for name in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, name, None)
            exists = exists or bool(rs.next())
            rs.close()
        if not exists:
            df.limit(0).write.jdbc(url, table, mode="errorifexists", properties=props)
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(table, staging, df.columns, keys, dialect))
        stmt.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
