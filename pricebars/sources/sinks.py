"""Writing results: Parquet folders, appendable result tables and JDBC.

Every writer counts the rows it writes in the same pass (an observed metric
on the write), so reporting the count never computes the result twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.profit import count_rows

log = logging.getLogger(__name__)


def write_new_parquet(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to a new folder and return the row count.

    An existing ``path`` is an error and is left unchanged.
    """
    observed, obs = count_rows(df, "parquet_write")
    observed.write.mode("errorifexists").parquet(path)
    rows = int(obs.get["ROWS"])
    log.info("wrote %d rows to %s", rows, path)
    return rows


def append_parquet(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet table at ``path`` (created if absent); returns the row count."""
    observed, obs = count_rows(df, "parquet_append")
    observed.write.mode("append").parquet(path)
    rows = int(obs.get["ROWS"])
    log.info("appended %d rows to %s", rows, path)
    return rows


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    connections: int = 8,
    column_types: str | None = None,
    batch_size: int = 10000,
    mode: str = "append",
) -> int:
    """Append ``df`` to a database table from the executors; returns the row count.

    Appending is the default, so a rerun adds its rows again; pass another
    save ``mode`` to replace the table instead.

    The table is created on first write. Credentials travel as connection
    properties, never inside the address. ``connections`` caps concurrent
    connections (Spark coalesces to that many partitions); each executor
    commits its own partition in batches, so a failed load can leave some
    partitions' rows behind -- rerunning appends again.
    """
    observed, obs = count_rows(df, "jdbc_append")
    writer = (
        observed.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", connections)
        .option("batchsize", batch_size)
        .mode(mode)
    )
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
    rows = int(obs.get["ROWS"])
    log.info("appended %d rows to table %s", rows, table)
    return rows


def stamp_load(df: DataFrame, loaded_at) -> DataFrame:
    """Add LOADED_AT, the time of this load, as the last column."""
    return df.withColumn("LOADED_AT", F.lit(loaded_at).cast("timestamp"))
