"""Tables that an operator stores between its steps, and a filter before joins."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.session import work_dir

#: Spark's setting to delete the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The stored rows are fixed once, so a lost executor costs no earlier step
    and later readers all see the same rows.  The shuffle files behind them are
    deleted as soon as the table is written.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    cleanup = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, cleanup)
    table = spark.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def drop_stored(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and that no later step reads."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


#: Bits of the filter (16 MB at most), and those in one of Spark's bitmaps.
FILTER_BITS = 1 << 27
BITMAP_BITS = 32_768


def mark_likely(df: DataFrame, column: str, wanted: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether ``column`` may be in the only column of ``wanted``.

    The filter has a fixed size, is never false for a value that is wanted, and is
    true for more others as it fills.
    """
    bit = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
    part = lambda name: F.floor(bit(name) / BITMAP_BITS)
    bits = wanted.groupBy(part(wanted.columns[0]).alias("_part")).agg(
        F.bitmap_construct_agg(F.pmod(bit(wanted.columns[0]), F.lit(BITMAP_BITS))).alias("_bits")
    )
    at = F.pmod(bit(column), F.lit(BITMAP_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    marked = df.withColumn("_part", part(column)).join(F.broadcast(bits), "_part", "left")
    return marked.select(*df.columns, F.coalesce(held, F.lit(False)).alias(name))


def keep_likely(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` may be in the only column of ``wanted``.

    This spares most other rows, which may be wide, a shuffle before a join.
    """
    return mark_likely(df, column, wanted, "_likely").where("_likely").drop("_likely")
