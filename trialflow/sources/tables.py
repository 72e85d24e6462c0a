"""Reading the lab's Parquet tables.

Tables are read with their fixed schema, so a partial or evolving folder of
files cannot silently change column types, and Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialflow import schema as S

_FIXED = {
    "readings": S.READINGS,
    "trial_samples": S.SAMPLES,
    "followup_samples": S.SAMPLES,
    "trial_files": S.TRIAL_FILES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; known tables get their fixed schema."""
    reader = spark.read
    if name in _FIXED:
        reader = reader.schema(_FIXED[name])
    return reader.parquet(table_path(root, name))


def read_readings(spark: SparkSession, path: str, streaming: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Captured force, temperature, feed and control readings of many rigs.

    With ``streaming=True`` the readings are read as a file stream: ``path``
    is a folder that new files land in, or a single file (its folder is
    watched for that name only).  ``files_per_batch`` caps each micro-batch.
    """
    if not streaming:
        return spark.read.schema(S.READINGS).parquet(path)
    reader = spark.readStream.schema(S.READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
