"""Runs of every session, kept up to date from control signals as they arrive.

What a signal does depends on the signals before it, but not on those before an opening
START that took effect on time: the session was idle then, and nothing was waiting.  New
signals therefore replay their session only from the last such START before them.
Signals are stored by day, so older days are not even opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialflow.functions.values import micros
from trialflow.operators import sessions as SE
from trialflow.sources.snapshots import SnapshotTable, greatest, newest

DAY_US = 86_400_000_000

SIGNALS = T.StructType(
    [
        T.StructField("acq_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("signal", T.StringType()),
    ]
)
FIRST_SIGNALS = T.StructType([T.StructField("acq_id", T.StringType()), T.StructField("first_us", T.LongType()), T.StructField("rank", T.LongType())])
SEGMENTS = T.StructType(
    [
        T.StructField("acq_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("seg_start_us", T.LongType()),
        T.StructField("seg_end_us", T.LongType()),
        T.StructField("stop_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("signal_us", T.LongType()),
    ]
)


def day_of(us) -> F.Column:
    """Days since 1970 of epoch microseconds."""
    return F.floor(us / F.lit(DAY_US)).cast("int")


def land(rows: DataFrame, path: str) -> None:
    """Add rows with a ``ts`` to a table stored by day.  A replayed micro-batch adds copies,
    which readers drop by their key."""
    rows.withColumn("day", day_of(micros("ts"))).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def landed(spark: SparkSession, path: str, schema: T.StructType, days) -> DataFrame:
    """The rows of the days that meet the condition ``days``; others aren't opened."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("day", T.IntegerType())])).parquet(path).where(days).select(*schema.names)


def segment_table(spark: SparkSession, out: str) -> SnapshotTable:
    """Clock pieces of all runs; a run that is no more has one row without a start."""
    return SnapshotTable(spark, f"{out}/segments", SEGMENTS, newest("acq_id", "run_id"))


def _openings(segments: DataFrame) -> DataFrame:
    """``acq_id, run_id, open_us``, and whether the opening START took effect ``on_time``."""
    first = F.min(F.struct("seg_start_us", "signal_us"))
    runs = segments.groupBy("acq_id", "run_id").agg(first.alias("first"))
    return runs.select("acq_id", "run_id", F.col("first.seg_start_us").alias("open_us"), (F.col("first.seg_start_us") == F.col("first.signal_us")).alias("on_time"))


def track_runs(spark: SparkSession, signals: DataFrame, batch_id: int, out: str, tail_s: float = SE.TAIL_S) -> DataFrame:
    """Bring the stored runs up to date with a micro-batch's ``signals``.

    Returns ``acq_id, run_id`` of the runs that are new, changed or gone."""
    table = segment_table(spark, out)
    starts = SnapshotTable(spark, f"{out}/first_signals", FIRST_SIGNALS, greatest(["acq_id"], ["rank"]))
    table.compact(batch_id)
    starts.compact(batch_id)
    land(signals, f"{out}/signals")
    new = SE.materialize(signals.groupBy("acq_id").agg(F.min(micros("ts")).alias("new_us")))
    starts.append(new.select("acq_id", F.col("new_us").alias("first_us"), (-F.col("new_us")).alias("rank")), batch_id)

    stored = SE.materialize(table.read(before=batch_id).where("seg_start_us is not null").join(new, "acq_id", "left_semi"))
    openings = _openings(stored)
    settled = openings.join(new, "acq_id").where("on_time and open_us < new_us").groupBy("acq_id").agg(F.max("open_us").alias("settled_us"))
    since = starts.read().join(new, "acq_id", "left_semi").join(settled, "acq_id", "left")
    since = SE.materialize(since.select("acq_id", F.coalesce("settled_us", "first_us").alias("since_us")))

    earliest = since.agg(F.min("since_us")).first()[0]
    if earliest is None:
        table.append(stored.limit(0), batch_id)
        return stored.select("acq_id", "run_id").limit(0)
    replayed = landed(spark, f"{out}/signals", SIGNALS, F.col("day") >= earliest // DAY_US).dropDuplicates(["acq_id", "seq"])
    replayed = replayed.join(since, "acq_id").where(micros("ts") >= F.col("since_us")).drop("since_us")
    segments = SE.materialize(SE.clock_segments(replayed, tail_s).select(*SEGMENTS.names))

    # A run is told by all of its pieces.
    pieces = lambda rows: rows.groupBy("acq_id", "run_id").agg(F.sort_array(F.collect_set(F.struct(*SEGMENTS.names[2:]))).alias("pieces"))
    old = stored.join(openings.join(since, "acq_id").where("open_us >= since_us"), ["acq_id", "run_id"], "left_semi")
    same = pieces(old).join(pieces(segments), ["acq_id", "run_id", "pieces"], "left_semi")
    runs = old.select("acq_id", "run_id").union(segments.select("acq_id", "run_id")).distinct()
    changed = SE.materialize(runs.join(same, ["acq_id", "run_id"], "left_anti"))
    table.append(changed.join(segments, ["acq_id", "run_id"], "left"), batch_id)
    return changed


def current_segments(spark: SparkSession, out: str) -> DataFrame:
    return segment_table(spark, out).read().where("seg_start_us is not null")
