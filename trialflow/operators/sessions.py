"""Cutting logger sessions into runs, tagging readings with their run and
run clock, the feed-rate latch, and assembling run sample rows.

Signals take effect in (ts, seq) order.  The controller link is blocked while
a run's logging tail runs, so a signal arriving in the tail takes effect when
the tail ends: ``e[i] = max(ts[i], e[i-1] + tail if signal i-1 is STOP else
e[i-1])``.  With ``c`` = tail times the number of earlier STOPs this is
``e = c + running_max(ts - c)``: two running window aggregates over the
(few) control signals of a session.

Readings are matched to runs with an equi-join on (session, time bucket)
plus a range condition, so a long session spreads over many tasks and no
reading is paired with more than the handful of runs overlapping its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialflow.functions.values import micros, utc_format
from trialflow.operators.ordered import share_out
from trialflow.operators import signals as SG
from trialflow.schema import SAMPLE_COLUMNS
from trialflow.session import work_dir

TAIL_S = 11.0
JOIN_BUCKET_S = 60.0
SCAN_BUCKET_S = 600.0


SIGNAL_BUCKET_S = 3600.0


def effective_signals(signals: DataFrame, tail_s: float = TAIL_S, bucket_s: float = SIGNAL_BUCKET_S) -> DataFrame:
    """Signals with ``effective_us`` and ``stops_before`` (the number of
    earlier STOPs, which also numbers the idle/open cycles).

    Both running values are computed per (session, hour of signals) and
    carried across hours through small per-hour summaries, so a session that
    runs for months is not sorted in one task."""
    tail_us = int(round(tail_s * 1e6))
    bucket_us = int(round(bucket_s * 1e6))
    keys = ["acq_id", "_b"]
    rows = signals.withColumn("_us", micros("ts")).withColumn(
        "_b", F.floor(F.col("_us") / F.lit(bucket_us)).cast("bigint")
    )
    is_stop = (F.col("signal") == "STOP").cast("bigint")
    inside = Window.partitionBy(*keys).orderBy("ts", "seq")
    across = Window.partitionBy("acq_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)

    # STOPs before each signal: earlier hours' counts plus earlier ones in its hour.
    hours = rows.groupBy(*keys).agg(F.sum(is_stop).alias("_n"))
    offsets = hours.select(*keys, F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_offset"))
    local = F.coalesce(F.sum(is_stop).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.join(offsets, on=keys).withColumn("stops_before", (F.col("_offset") + local).cast("bigint"))

    # e = c + running max of (ts - c), with c = tail * stops_before.
    shifted = F.col("_us") - F.col("stops_before") * F.lit(tail_us)
    rows = rows.withColumn("_shifted", shifted)
    peaks = rows.groupBy(*keys).agg(F.max("_shifted").alias("_m"))
    carried = peaks.select(*keys, F.max("_m").over(across).alias("_carry"))
    running = F.max("_shifted").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.join(carried, on=keys).withColumn(
        "effective_us",
        F.col("stops_before") * F.lit(tail_us) + F.greatest(running, F.col("_carry")),
    )
    return rows.drop("_us", "_b", "_offset", "_shifted", "_carry")


def run_intervals(signals: DataFrame, tail_s: float = TAIL_S) -> DataFrame:
    """One row per run: ``acq_id, run_id, opened_at, stop_at, closed_at, n_starts``.

    Between two STOPs the session is first idle; the first START opens a run,
    later STARTs only restart its clock, and the STOP closes it ``tail_s``
    later.  A STOP while idle closes nothing; a run never stopped stays open.
    """
    tail_us = int(round(tail_s * 1e6))
    eff = effective_signals(signals, tail_s)
    start = F.col("signal") == "START"
    cycles = eff.groupBy("acq_id", "stops_before").agg(
        F.count(F.when(start, 1)).alias("n_starts"),
        F.min(F.when(start, F.col("effective_us"))).alias("_open_us"),
        F.max(F.when(~start, F.col("effective_us"))).alias("_stop_us"),
    )
    runs = cycles.filter(F.col("n_starts") > 0)
    opened = F.timestamp_micros("_open_us")
    return runs.select(
        "acq_id",
        F.concat(F.col("acq_id"), F.lit("_output_"), utc_format(opened, "yyyyMMdd_HHmmss")).alias("run_id"),
        opened.alias("opened_at"),
        F.timestamp_micros("_stop_us").alias("stop_at"),
        F.timestamp_micros(F.col("_stop_us") + F.lit(tail_us)).alias("closed_at"),
        F.col("n_starts").cast("bigint").alias("n_starts"),
    )


def deferred_signals(signals: DataFrame, tail_s: float = TAIL_S) -> DataFrame:
    eff = effective_signals(signals, tail_s)
    delay_us = F.col("effective_us") - micros("ts")
    return eff.filter(delay_us > 0).select(
        "acq_id",
        "seq",
        "signal",
        "ts",
        F.timestamp_micros("effective_us").alias("effective_at"),
        (delay_us / F.lit(1e6)).cast("double").alias("delay_s"),
    )


def clock_segments(signals: DataFrame, tail_s: float = TAIL_S) -> DataFrame:
    """Runs split at every START: ``[seg_start_us, seg_end_us)`` pieces that
    tile ``[opened_at, closed_at)``; each piece's clock starts at its START.
    ``seg_end_us`` is null for the last piece of a run that never stopped, and
    ``signal_us`` is when the piece's START was sent."""
    tail_us = int(round(tail_s * 1e6))
    eff = effective_signals(signals, tail_s)
    cycle = Window.partitionBy("acq_id", "stops_before")
    start = F.col("signal") == "START"
    eff = eff.withColumn("_open_us", F.min(F.when(start, F.col("effective_us"))).over(cycle)).withColumn(
        "_stop_us", F.max(F.when(~start, F.col("effective_us"))).over(cycle)
    )
    starts = eff.filter(start)
    w = cycle.orderBy("effective_us", "ts", "seq")
    close_us = F.col("_stop_us") + F.lit(tail_us)
    opened = F.timestamp_micros("_open_us")
    return starts.select(
        "acq_id",
        F.concat(F.col("acq_id"), F.lit("_output_"), utc_format(opened, "yyyyMMdd_HHmmss")).alias("run_id"),
        F.col("effective_us").alias("seg_start_us"),
        F.coalesce(F.lead("effective_us").over(w), close_us).alias("seg_end_us"),
        F.timestamp_micros("_stop_us").alias("stop_at"),
        F.timestamp_micros(close_us).alias("closed_at"),
        micros("ts").alias("signal_us"),
    )


def piece_buckets(readings: DataFrame, segments: DataFrame, bucket_s: float = JOIN_BUCKET_S) -> DataFrame:
    """The clock pieces in ``segments``, once per time bucket ``_b`` that they touch.  An
    open piece ends with its session's last reading."""
    bucket_us = int(round(bucket_s * 1e6))
    last_us = readings.groupBy("acq_id").agg(F.max(micros("ts")).alias("_last_us"))
    segs = segments.filter(F.col("seg_end_us").isNull() | (F.col("seg_end_us") > F.col("seg_start_us")))
    segs = segs.join(last_us, on="acq_id")
    end_us = F.coalesce(F.col("seg_end_us") - 1, F.col("_last_us"))
    return segs.filter(end_us >= F.col("seg_start_us")).select(
        "acq_id",
        F.explode(
            F.sequence(
                F.floor(F.col("seg_start_us") / F.lit(bucket_us)).cast("bigint"),
                F.floor(end_us / F.lit(bucket_us)).cast("bigint"),
            )
        ).alias("_b"),
        "run_id",
        "seg_start_us",
        "seg_end_us",
    )


def in_pieces(readings: DataFrame, pieces: DataFrame, bucket_s: float = JOIN_BUCKET_S) -> DataFrame:
    """Readings inside the clock pieces that ``piece_buckets`` gave."""
    bucket_us = int(round(bucket_s * 1e6))
    rows = readings.filter(F.col("ts").isNotNull()).withColumn("_us", micros("ts"))
    rows = rows.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us)).cast("bigint"))
    inside = (F.col("_us") >= F.col("seg_start_us")) & (
        F.col("seg_end_us").isNull() | (F.col("_us") < F.col("seg_end_us"))
    )
    return rows.join(pieces, on=["acq_id", "_b"]).filter(inside).drop("_b")


def assign_runs(readings: DataFrame, segments: DataFrame, bucket_s: float = JOIN_BUCKET_S) -> DataFrame:
    """Readings inside a run, with ``run_id`` and ``seg_start_us`` (their clock
    piece).  A reading belongs to a run when ``opened_at <= ts < closed_at``;
    idle readings are dropped."""
    return in_pieces(readings, piece_buckets(readings, segments, bucket_s), bucket_s)


def run_values(readings: DataFrame, segments: DataFrame, bucket_s: float = JOIN_BUCKET_S) -> DataFrame:
    """Store the values of the readings inside runs: ``acq_id, seq, ts, kind, z, feed_mm_s,
    temp_ch1_c, temp_ch2_c, _us, run_id, seg_start_us``.

    Only force readings with an axial count, temperatures and feed rates that are numbers
    have any.  Copies stay.  As few bytes a row are left, the joins and sorts that follow
    move and hold little; the pieces are stored first, so that a small table of them goes
    to the readings and not the other way round."""
    values = SG.reading_values(readings)
    return materialize(in_pieces(values, materialize(piece_buckets(readings.filter(F.col("ts").isNotNull()), segments, bucket_s)), bucket_s).drop("seg_end_us"))


def first_force_origins(assigned: DataFrame) -> DataFrame:
    """Per clock piece, the first force reading with an axial count: the
    regulated logger starts its clock there, not at the START itself."""
    force = assigned.filter((F.col("kind") == "force") & SG.has_axial())
    return force.groupBy("run_id", "seg_start_us").agg(F.min("_us").alias("origin_us"))


def with_clock(assigned: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add ``origin_us`` and ``t_s``.  Layout A counts from the latest START;
    layout B from the first force reading after it (earlier readings get
    null).  ``layouts`` holds ``acq_id, layout``; unknown sessions are A."""
    origins = first_force_origins(assigned)
    rows = assigned.join(layouts.select("acq_id", "layout"), on="acq_id", how="left").withColumn(
        "layout", F.coalesce(F.col("layout"), F.lit("A"))
    )
    rows = rows.join(origins, on=["run_id", "seg_start_us"], how="left")
    origin = F.when(F.col("layout") == "B", F.col("origin_us")).otherwise(F.col("seg_start_us"))
    rows = rows.withColumn("origin_us", origin)
    t = F.when(F.col("_us") >= F.col("origin_us"), (F.col("_us") - F.col("origin_us")) / F.lit(1e6))
    return rows.withColumn("t_s", t.cast("double"))


def follow_runs(rows: DataFrame, bucket_s: float = SCAN_BUCKET_S, n_rows: int = 0) -> DataFrame:
    """The rows of each run in order: numbered from 0 (``_row``), and force rows with the
    feed rate that came since the force row before them (``feed_mm_s``).

    ``rows`` has ``run_id, _us, _marker, seq`` (which order a run), ``kind``, ``feed_mm_s``
    and any others.  Rows of the kind ``feed`` hold a rate; they get no number and are not
    returned.  Copies of a row count once.  A rate is used at most once and never crosses
    runs.  ``n_rows``, about how many rows there are, lets many be dealt to more tasks.

    One sort of each (run, time bucket) does all this; what came before a bucket is
    then added from one row per bucket, so a long run is spread over several tasks."""
    bucket_us, keys = int(round(bucket_s * 1e6)), ["run_id", "_b"]
    rows = rows.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us)).cast("bigint"))
    inside = Window.partitionBy(*keys).orderBy("_us", "_marker", "seq")
    place = F.struct("_us", "_marker", "seq")
    rows = share_out(rows, n_rows, *keys).withColumn("_copy", F.lag(place).over(inside).eqNullSafe(place)).filter(~F.col("_copy"))
    is_feed = F.col("kind") == "feed"
    sent = F.when(is_feed | (F.col("kind") == "force"), F.struct(F.when(is_feed, F.col("feed_mm_s")).alias("mm_s")))
    rows = rows.drop("_copy").withColumn("_sent", sent).withColumns(
        {
            "_row": F.count(F.when(~is_feed, 1)).over(inside.rowsBetween(Window.unboundedPreceding, 0)),
            "_before": F.last("_sent", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)),
            "_end": F.lead("seq").over(inside).isNull(),
        }
    )
    rows = materialize(rows.filter(~is_feed | F.col("_end")).drop("_us", "_marker"))

    earlier = Window.partitionBy("run_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.filter("_end").select(*keys, "_row", F.coalesce("_sent", "_before").alias("_sent"))
    carried = ends.select(
        *keys, F.coalesce(F.sum("_row").over(earlier), F.lit(0)).alias("_offset"), F.last("_sent", ignorenulls=True).over(earlier).alias("_carried")
    )
    rows = rows.filter(~is_feed).join(materialize(carried), keys)
    rate = F.when(F.col("kind") == "force", F.coalesce("_before", "_carried")["mm_s"])
    return rows.withColumns({"_row": F.col("_row") - 1 + F.col("_offset"), "feed_mm_s": rate}).drop(
        "_b", "_sent", "_before", "_end", "_offset", "_carried"
    )


def feed_latch(force: DataFrame, feed: DataFrame, bucket_s: float = SCAN_BUCKET_S, n_rows: int = 0) -> DataFrame:
    """Consume-once feed rate for each force reading of a run.

    ``force`` has ``run_id, seq, _us`` and any others; ``feed`` has ``run_id, seq, _us,
    feed_mm_s`` (non-null values).  A force reading gets the last feed value
    received after the previous force reading; a value is used at most once
    and never crosses runs.  Returns the force rows with ``feed_mm_s`` and without ``_us``.
    """
    rows = force.withColumn("kind", F.lit("force")).unionByName(
        feed.select("run_id", "seq", "_us", "feed_mm_s", F.lit("feed").alias("kind")), allowMissingColumns=True
    )
    return follow_runs(rows.withColumn("_marker", F.lit(0)), bucket_s, n_rows).drop("kind", "_row")


_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Store a table that several branches read in the shared work folder, so that they
    neither work it out again nor depend on executors that may be lost.  Later steps read
    only the columns they need."""
    path = work_dir(df.sparkSession, "step")
    df.write.option("compression", "zstd").parquet(path)
    if (steps := _STEPS.get()) is not None:
        steps.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete what ``materialize`` stores inside this block when it ends.

    For jobs that write their result before then; without it, such tables stay for
    whoever reads the returned DataFrame."""
    steps: list[str] = []
    token = _STEPS.set(steps)
    try:
        yield
    finally:
        _STEPS.reset(token)
        for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, steps):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sample_rows(
    readings: DataFrame,
    acquisitions: DataFrame,
    layouts=("A", "B"),
    tail_s: float = TAIL_S,
    join_bucket_s: float = JOIN_BUCKET_S,
    scan_bucket_s: float = SCAN_BUCKET_S,
) -> DataFrame:
    """Run sample rows as the loggers of ``layouts`` write them.

    Force rows (calibrated against the session tare), temperature rows and a
    marker row at each STOP, on the run clock, numbered from 0 by time, then
    reading seq, with a marker after readings at the same time.  Sessions
    are picked by their layout in ``acquisitions`` (missing sessions count as
    A).  Layout B adds the consume-once feed rate on force rows, starts its
    clock at the first force reading after a START and drops temperatures
    before it.  A session with a rejected tare gives nothing; repeated
    readings count once.
    """
    # Small per-session and per-run tables, each read by several branches.
    tares = materialize(SG.acquisition_tares(readings))
    signals = SG.control_signals(readings).join(acquisitions.select("acq_id", "layout"), on="acq_id", how="left")
    signals = signals.filter(F.coalesce("layout", F.lit("A")).isin(*layouts)).drop("layout")
    signals = signals.join(tares.filter(F.col("status") == "rejected").select("acq_id"), on="acq_id", how="left_anti")
    segments = materialize(clock_segments(signals, tail_s))
    samples = assemble_samples(readings, tares, segments, acquisitions, join_bucket_s, scan_bucket_s)
    return samples.select(*SAMPLE_COLUMNS)


def assemble_samples(
    readings: DataFrame,
    tares: DataFrame,
    segments: DataFrame,
    acquisitions: DataFrame,
    join_bucket_s: float = JOIN_BUCKET_S,
    scan_bucket_s: float = SCAN_BUCKET_S,
) -> DataFrame:
    """Sample rows of the runs in ``segments`` (without those of rejected sessions) from
    ``readings``, whose copies count once, and the sessions' ``tares``.  Returns the
    samples columns plus ``acq_id``."""
    values = run_values(readings, segments, join_bucket_s)
    first_force = values.filter(F.col("kind") == "force").groupBy("run_id", "seg_start_us").agg(F.min("_us").alias("first_force_us"))
    # All that is known of a clock piece.  STARTs that waited in one tail open pieces
    # at the same moment.
    pieces = (
        segments.select("acq_id", "run_id", "seg_start_us", micros("stop_at").alias("stop_us"))
        .dropDuplicates(["run_id", "seg_start_us"])
        .join(first_force, on=["run_id", "seg_start_us"], how="left")
        .join(acquisitions.select("acq_id", "layout", "cohort"), on="acq_id", how="left")
        .join(SG.accepted_tares(tares), on="acq_id", how="left")
        .withColumn("regulated", F.coalesce(F.col("layout") == "B", F.lit(False)))
        .withColumn("origin_us", F.when(F.col("regulated"), F.col("first_force_us")).otherwise(F.col("seg_start_us")))
    )
    pieces = materialize(pieces)

    elapsed = (F.col("_us") - F.col("origin_us")) / F.lit(1e6)
    rows = values.join(
        pieces.select("run_id", "seg_start_us", "regulated", "origin_us", "tare_seq", "tare_z"), on=["run_id", "seg_start_us"]
    ).withColumn("t_s", F.when(F.col("_us") >= F.col("origin_us"), elapsed))
    kind = F.col("kind")
    rows = rows.filter(
        F.when(kind == "force", F.col("seq") != F.col("tare_seq"))
        .when(kind == "feed", F.col("regulated"))
        .otherwise(~F.col("regulated") | F.col("t_s").isNotNull())
    ).select(
        "run_id", "_us", F.lit(0).alias("_marker"), "seq", "kind", "t_s", SG.newtons("z").alias("force_n"), "feed_mm_s", "temp_ch1_c", "temp_ch2_c"
    )
    # Marker rows: at the stop, on the clock of the run's last piece.
    last = pieces.filter(F.col("stop_us").isNotNull()).groupBy("run_id", "stop_us", "regulated").agg(
        F.max_by("origin_us", "seg_start_us").alias("origin_us")
    )
    started = F.col("origin_us") <= F.col("stop_us")
    marker_t = F.when(~F.col("regulated") | started, (F.col("stop_us") - F.col("origin_us")) / F.lit(1e6)).otherwise(F.lit(0.0))
    markers = last.select(
        "run_id", F.col("stop_us").alias("_us"), F.lit(1).alias("_marker"), F.lit(0).cast("bigint").alias("seq"), F.lit("stop").alias("kind"), marker_t.alias("t_s")
    )
    ordered = follow_runs(rows.unionByName(markers, allowMissingColumns=True), scan_bucket_s, values.count())
    runs = materialize(pieces.select("run_id", "acq_id", F.coalesce("cohort", "acq_id").alias("cohort")).distinct())
    return ordered.join(runs, on="run_id").select(
        "acq_id",
        "cohort",
        "run_id",
        F.col("_row").alias("seq"),
        "t_s",
        "force_n",
        "feed_mm_s",
        "temp_ch1_c",
        "temp_ch2_c",
        (kind == "stop").alias("is_stop"),
    )
