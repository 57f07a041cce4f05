"""Reading inputs and storing intermediate results."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from covisit.sources.sinks import stored

__all__ = ["in_small_batches", "read_table", "release_shuffles", "stored"]

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same rows, which Python tasks will get in batches of a few MB.

    By default a batch has 10,000 rows. With long texts that is much memory, which a task
    holds several times: in Spark's buffers, in the worker process and in its results. A
    limit that the session has already stays."""
    conf = documents.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return documents


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored. It
    does so once the driver has collected their plans as garbage, which takes two
    turns: the first one frees what Python still names."""
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
