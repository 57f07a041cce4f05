"""Published outputs (gzip JSON lines, overwritten as a whole) and stored steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from covisit.session import new_run_dir


def write_json_gz(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def materialize_table(df: DataFrame, name: str, path: str | None = None,
                      partition_by: list[str] | None = None) -> None:
    """Replace a staging table with a query result (stored at ``path`` when
    given, so the table lives in the shared folder rather than a local
    warehouse)."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result once to the shared checkpoint folder and read it back.

    Later steps then neither compute it again nor depend on the executors that
    made it, and Spark knows its real size when it plans joins with it."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
