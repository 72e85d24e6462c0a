"""Writing runs back out as logger CSV files, one file per run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.sources.run_files import ENCODING, format_lines, header_line


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def write_run_csv(
    spark: SparkSession, samples: DataFrame, layouts: DataFrame, out: str, staging: str, rename_threads: int = 8
) -> DataFrame:
    """Write each run of ``samples`` to ``<out>/<cohort>/<run_id>.csv``.

    ``layouts`` holds ``cohort, run_id, layout``.  A run is one file, so its
    lines are gathered in one task (a run is bounded by its logging time);
    the header goes first and lines follow in ``seq`` order.  Text is encoded
    to ISO-8859-1 bytes before the text writer, which writes bytes as given,
    with CRLF line ends.  Files are written under ``staging`` and then moved
    into place by name (a metadata operation per run).
    Returns one row per file: ``cohort, run_id, path, layout, n_lines``.
    """
    keyed = samples.join(layouts, on=["cohort", "run_id"])
    lines = format_lines(keyed).withColumn("_order", F.col("seq"))
    headers = layouts.select("cohort", "run_id", F.lit(-1).cast("bigint").alias("_order"), header_line().alias("line"))
    body = lines.select("cohort", "run_id", "_order", "line").unionByName(headers)
    encoded = body.withColumn("value", F.encode(F.col("line"), ENCODING).cast("string"))
    # Shuffle on one key derived from the run: a union of inputs that are
    # each hash-partitioned by (cohort, run_id) must not count as one
    # co-partitioned input, since each file has to come from a single task.
    file_key = F.concat_ws("/", F.col("cohort"), F.col("run_id"))
    (
        encoded.repartition(file_key)
        .sortWithinPartitions("cohort", "run_id", "_order")
        .select("cohort", "run_id", "value")
        .write.mode("overwrite")
        .option("lineSep", "\r\n")
        .partitionBy("cohort", "run_id")
        .text(staging)
    )
    fs, jvm = _hadoop_fs(spark, staging)
    hpath = jvm.org.apache.hadoop.fs.Path

    def place(status) -> None:
        src = status.getPath()
        run_dir = src.getParent()
        cohort = unquote(run_dir.getParent().getName().split("=", 1)[1])
        run_id = unquote(run_dir.getName().split("=", 1)[1])
        dest = hpath(f"{out}/{cohort}/{run_id}.csv")
        fs.mkdirs(dest.getParent())
        if not fs.rename(src, dest):
            raise FileExistsError(f"run file could not be placed at {dest}")

    # Renames are metadata calls on the file system; a few run in parallel.
    with ThreadPoolExecutor(max_workers=rename_threads) as pool:
        list(pool.map(place, fs.globStatus(hpath(f"{staging}/cohort=*/run_id=*/part-*"))))
    counts = samples.groupBy("cohort", "run_id").agg(F.count(F.lit(1)).alias("n_lines"))
    path = F.concat(F.lit(f"{out.rstrip('/')}/"), F.col("cohort"), F.lit("/"), F.col("run_id"), F.lit(".csv"))
    return layouts.join(counts, on=["cohort", "run_id"], how="left").select(
        "cohort", "run_id", path.alias("path"), "layout",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )
