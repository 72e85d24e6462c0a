"""Ordered scans that stay parallel when one key holds a large share of rows.

A plain window ``partitionBy(key).orderBy(...)`` sorts a whole key inside one
task.  The scans here split each key into ordered buckets (for example a
minute of readings): a window runs inside each (key, bucket), and a small
per-bucket summary carries values across bucket borders.  The bucket column
must be monotonic in the ordering, e.g. ``floor(ts / bucket)`` when the
ordering starts with ``ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one task may have to sort, about.
TASK_ROWS = 1_000_000


def share_out(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` for a scan, to more tasks than usual if a task would
    otherwise hold over ``TASK_ROWS`` of about ``n_rows``."""
    tasks = -(-n_rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
    inclusive: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Add ``out``: the ``value`` of the nearest earlier row with a non-null ``value``.

    Earlier means smaller ``order`` within ``keys``; with ``inclusive`` the row
    itself counts; with ``reverse`` the nearest *later* row is taken instead.
    """
    keys = list(keys)
    sort_cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    frame_end = 0 if inclusive else -1
    w_in = (
        Window.partitionBy(*keys, bucket)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    inside = F.last(F.col(value), ignorenulls=True).over(w_in)
    ordering = F.when(F.col(value).isNotNull(), _order_struct(order))
    pick = F.min_by if reverse else F.max_by
    summary = df.groupBy(*keys, bucket).agg(pick(F.col(value), ordering).alias("_edge"))
    w_carry = (
        Window.partitionBy(*keys)
        .orderBy(F.col(bucket).desc() if reverse else F.col(bucket).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summary.select(
        *keys, bucket, F.last("_edge", ignorenulls=True).over(w_carry).alias("_carry")
    )
    return (
        df.withColumn("_inside", inside)
        .join(carried, on=keys + [bucket], how="left")
        .withColumn(out, F.coalesce(F.col("_inside"), F.col("_carry")))
        .drop("_inside", "_carry")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    out: str,
) -> DataFrame:
    """Add ``out``: the row's position (from 0) within ``keys`` by ``order``.

    Bucket sizes are counted first; each bucket's offset is the running sum
    of the sizes of the buckets before it, so no task sorts a whole key.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, bucket, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset")
    )
    w_in = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order])
    return (
        df.withColumn("_pos", F.row_number().over(w_in) - 1)
        .join(offsets, on=keys + [bucket], how="left")
        .withColumn(out, (F.col("_pos") + F.col("_offset")).cast("bigint"))
        .drop("_pos", "_offset")
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
    include_ties: bool = False,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows within ``keys``.

    Earlier means strictly before the row by ``order``.  With ``include_ties``
    the frame is every row whose single ``order`` column is at most the row's
    own (the row and its ties included).  ``value`` may be a struct, so the
    running maximum of ``struct(t, seq, x)`` finds the latest ``x`` at a time.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order])
    if include_ties:
        if len(order) != 1:
            raise ValueError("include_ties needs a single order column")
        w_in = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w_in = w.rowsBetween(Window.unboundedPreceding, -1)
    summary = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
    w_carry = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, bucket, F.max("_bmax").over(w_carry).alias("_carry"))
    return (
        df.withColumn("_inside", F.max(value).over(w_in))
        .join(carried, on=keys + [bucket], how="left")
        .withColumn(out, F.greatest(F.col("_inside"), F.col("_carry")))
        .drop("_inside", "_carry")
    )
