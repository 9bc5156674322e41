"""Relational serving tables over JDBC.

Credentials are read from the environment (``EXAMFORGE_JDBC_USER`` and
``EXAMFORGE_JDBC_PASSWORD`` by default), never from code. Writes run in parallel: each task
opens one connection, and ``spark.examforge.jdbc.writers`` bounds how many there are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

URL_CONF = "spark.examforge.jdbc.url"
URL_ENV = "EXAMFORGE_JDBC_URL"
WRITERS_CONF = "spark.examforge.jdbc.writers"
USER_ENV = "EXAMFORGE_JDBC_USER"
PASSWORD_ENV = "EXAMFORGE_JDBC_PASSWORD"

# Default target for local runs: an in-memory embedded database living in this JVM only.
LOCAL_URL = "jdbc:derby:memory:examforge;create=true"


def jdbc_url(spark: SparkSession) -> str:
    """The serving database: session setting, then environment, then (local mode only)
    an in-memory embedded database."""
    url = spark.conf.get(URL_CONF, None) or os.environ.get(URL_ENV)
    if url:
        return url
    if spark.sparkContext.master.startswith("local"):
        return LOCAL_URL
    raise RuntimeError(f"set {URL_CONF} or {URL_ENV} to the serving database")


def connection_properties(user_env: str = USER_ENV, password_env: str = PASSWORD_ENV) -> dict:
    props = {}
    if os.environ.get(user_env):
        props["user"] = os.environ[user_env]
    if os.environ.get(password_env):
        props["password"] = os.environ[password_env]
    return props


def _writer(df: DataFrame, url: str, table: str, writers: int | None, batch_size: int,
            column_types: dict[str, str] | None = None):
    """A JDBC writer with at most ``writers`` tasks; partitions are merged, never shuffled."""
    writers = writers or int(df.sparkSession.conf.get(WRITERS_CONF, "6"))
    writer = (df.write.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("numPartitions", writers).option("batchsize", batch_size)
              .options(**connection_properties()))
    declared = ", ".join(f"{c} {t}" for c, t in (column_types or {}).items() if c in df.columns)
    if declared:
        writer = writer.option("createTableColumnTypes", declared)
    return writer


def declared_text_types(url: str, widths: dict[str, int]) -> dict[str, str] | None:
    """``VARCHAR(n)`` declarations for text columns of declared width, used when a table
    is first created. The embedded database keeps its default text type, the only one
    into which it accepts NULL text from a JDBC write."""
    if url.startswith("jdbc:derby:"):
        return None
    return {c: f"VARCHAR({n})" for c, n in widths.items()}


def jdbc_append(df: DataFrame, url: str, table: str, writers: int | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows to ``table`` (created on first use); columns are matched by name."""
    _writer(df, url, table, writers, batch_size).mode("append").save()


def jdbc_reload(df: DataFrame, url: str, table: str, writers: int | None = None,
                batch_size: int = 10_000, column_types: dict[str, str] | None = None) -> None:
    """Empty ``table`` keeping its definition (TRUNCATE), then load ``df`` into it.

    Emptying and loading are one write, so running it again gives the same table.
    ``column_types`` declares column types when the table does not exist yet.
    """
    (_writer(df, url, table, writers, batch_size, column_types).mode("overwrite")
     .option("truncate", True).save())


def jdbc_read(spark: SparkSession, url: str, table: str) -> DataFrame:
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("pushDownPredicate", False).options(**connection_properties()).load())


def jdbc_row_count(spark: SparkSession, url: str, table: str) -> int:
    """Rows in ``table``, counted by the database; 0 when the table does not exist."""
    try:
        query = f"(SELECT COUNT(*) AS N FROM {table}) counted"
        return int(jdbc_read(spark, url, query).first()[0])
    except Exception as err:
        if "does not exist" in str(err) or "not found" in str(err).lower():
            return 0
        raise
