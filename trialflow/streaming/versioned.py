"""Batch-versioned tables written from ``foreachBatch``.

A micro-batch writes to ``<table>/batch_id=<id>``; a replayed batch (after a
failure or restart) overwrites its own folder, which makes the sink
idempotent.  Readers take, per key, the rows of the latest batch that
wrote that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_version(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_versions(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All versions with their ``batch_id`` (empty if nothing was written)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not _exists(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


def latest_by_key(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the latest batch per key (a key's rows come from one batch)."""
    keys = list(keys)
    newest = versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, on=keys + ["batch_id"], how="left_semi").drop("batch_id")
