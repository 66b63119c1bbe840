"""Replace a relational table with the silver rows over JDBC, then read it back.

Connection settings come from the environment, never from code:
``TARMAC_JDBC_URL``, ``TARMAC_JDBC_USER``, ``TARMAC_JDBC_PASSWORD`` and optionally
``TARMAC_JDBC_DRIVER``.  Executors insert in parallel, one connection per write
partition (``numPartitions`` caps them), ``batchsize`` rows per insert batch.
A Spark JDBC overwrite commits per partition, so it is not atomic: the row count
is reconciled after the write and a shortfall is raised as a failure.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.reconcile import row_counts

INDEX_COLUMNS = ("year", "month", "carrier", "airport", "flight_date")


@dataclass
class JdbcSettings:
    url: str
    user: str | None
    password: str | None
    driver: str | None

    @classmethod
    def from_env(cls, prefix: str = "TARMAC_JDBC_") -> "JdbcSettings":
        url = os.environ.get(prefix + "URL")
        if not url:
            raise RuntimeError(f"set {prefix}URL (and {prefix}USER, {prefix}PASSWORD) to name the database")
        return cls(url, os.environ.get(prefix + "USER"), os.environ.get(prefix + "PASSWORD"),
                   os.environ.get(prefix + "DRIVER"))

    def options(self) -> dict[str, str]:
        out = {"url": self.url}
        if self.user:
            out["user"] = self.user
        if self.password:
            out["password"] = self.password
        if self.driver:
            out["driver"] = self.driver
        return out


def write_table(df: DataFrame, settings: JdbcSettings, schema: str, table: str,
                batch_size: int = 5000, connections: int = 8) -> list[str]:
    """Replace ``schema.table`` with ``df`` (NaN stored as NULL); return index failures.

    The schema is created if absent and one single-column lookup index is built on
    each of year, month, carrier, airport and flight_date; an index that fails is
    reported and skipped.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in settings.options().items():
        if k != "url":
            props.setProperty(k, v)
    if settings.driver:
        jvm.java.lang.Class.forName(settings.driver)
    conn = jvm.java.sql.DriverManager.getConnection(settings.url, props)
    try:
        st = conn.createStatement()
        try:
            st.execute(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        except Exception:
            pass
    finally:
        conn.close()
    clean = df.select(*[
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
        if f.dataType.typeName() in ("double", "float") else F.col(f.name)
        for f in df.schema.fields
    ])
    (clean.coalesce(connections).write.format("jdbc").options(**settings.options())
     .option("dbtable", f"{schema}.{table}").option("batchsize", batch_size)
     .option("truncate", "false").mode("overwrite").save())
    failures = []
    conn = jvm.java.sql.DriverManager.getConnection(settings.url, props)
    try:
        st = conn.createStatement()
        for c in INDEX_COLUMNS:
            if c in df.columns:
                try:
                    st.execute(f"CREATE INDEX idx_{table}_{c} ON {schema}.{table} ({c})")
                except Exception as e:
                    failures.append(f"{c}: {e}")
    finally:
        conn.close()
    return failures


def read_table(spark: SparkSession, settings: JdbcSettings, schema: str, table: str,
               like: DataFrame | None = None) -> DataFrame:
    """Read the table back; with ``like``, restore that frame's column types."""
    back = spark.read.format("jdbc").options(**settings.options()).option("dbtable", f"{schema}.{table}").load()
    if like is not None:
        back = back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])
    return back


def load_and_check(df: DataFrame, schema: str = "silver", table: str = "silver_airline_on_time",
                   settings: JdbcSettings | None = None) -> DataFrame:
    """Write, read back and reconcile the row count; raise if the stored rows fall short."""
    settings = settings or JdbcSettings.from_env()
    failures = write_table(df, settings, schema, table)
    back = read_table(df.sparkSession, settings, schema, table, like=df)
    check = row_counts(df, back).first()
    if not check["matches"]:
        raise RuntimeError(f"JDBC load incomplete: {check['source_rows']} rows sent, {check['target_rows']} stored")
    for f in failures:
        print(f"index skipped: {f}")
    return back
