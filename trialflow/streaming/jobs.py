"""The streaming jobs.

Each job handles all readings that are there and returns the stored result.  With a
``trigger`` (as for ``DataStreamWriter.trigger``, such as ``{"processingTime": "10
seconds"}``) it keeps running instead, as one of ``spark.streams.active``, and its table
changes with every micro-batch; the function named for the table reads it.

Most jobs store partial results of each micro-batch in a snapshot table, which puts
them together when it is read: their streams need no state, and every reading counts
however late it arrives.  Jobs whose rows depend on the whole order of a run (a late
reading can move the tare, the run's boundaries or its numbering) land the readings and
rebuild only the runs that a micro-batch affects (``run_ingest``).  So the stored
rows always equal the batch result over everything seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialflow import schema as S
from trialflow.functions.values import exact_decimal, half_even_2, micros
from trialflow.operators import run_values as RV
from trialflow.operators import sessions as SE
from trialflow.operators import signals as SG
from trialflow.session import work_dir
from trialflow.sources.snapshots import SnapshotTable, added, greatest
from trialflow.sources.tables import read_readings, read_table, table_path
from trialflow.streaming import live_runs, run_ingest
from trialflow.streaming import versioned as V

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    # RocksDB keeps large per-key state off the JVM heap.
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == STATE_STORE:
        try:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        except Exception:
            pass


def _each_batch(rows: DataFrame, sink):
    """Pass micro-batches to ``sink`` and delete what its steps stored in between."""

    def run(batch: DataFrame, batch_id: int) -> None:
        with SE.temporary_steps(rows.sparkSession):
            sink(batch, batch_id)

    return rows.writeStream.foreachBatch(run)


def _run(query_writer, checkpoint: str, trigger: dict | None = None) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    if not trigger:
        q.awaitTermination()


def _source(spark, root, source, files_per_batch):
    return read_readings(spark, source or table_path(root, "readings"), streaming=True, files_per_batch=files_per_batch)


# --- thinning ---------------------------------------------------------------

THINNED = T.StructType([T.StructField("_w", T.LongType()), *S.READINGS.fields])


def _thinned_table(spark: SparkSession, out: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{out}/table", THINNED, greatest(["acq_id", "kind", "_w"], ["ts", "seq"]))


def thinned_readings(spark: SparkSession, out: str) -> DataFrame:
    """What ``stream_thinned_readings`` has stored in ``out`` so far."""
    return _thinned_table(spark, out).read().select(*S.READING_COLUMNS)


def stream_thinned_readings(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Thin a live readings stream to one reading per source and period.

    Each micro-batch stores its latest reading of each (session, kind, period); the
    latest of all is picked when the table is read."""
    out = out or work_dir(spark, "stream-thinned")
    layouts = read_table(spark, root, "acquisitions").select("acq_id", "layout")
    table = _thinned_table(spark, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.compact(batch_id)
        latest = SG.thinning_window(batch, layouts).groupBy("acq_id", "kind", "_w").agg(SG.latest_in_window())
        table.append(latest.select("_w", *[F.col(f"_r.{c}").alias(c) for c in S.READING_COLUMNS]), batch_id)

    _run(_each_batch(_source(spark, root, source, files_per_batch), sink), f"{out}/_checkpoint", trigger)
    return thinned_readings(spark, out)


# --- validation ---------------------------------------------------------------


def stream_quarantine(
    spark: SparkSession, root: str, out: str | None = None, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Validate a live stream: valid readings to ``<out>/clean``, failing ones
    with their reason to ``<out>/quarantine``.  Copies of a reading are
    dropped with streaming de-duplication state."""
    _prepare(spark)
    out = out or work_dir(spark, "stream-quarantine")
    rows = _source(spark, root, source, files_per_batch).dropDuplicates(["acq_id", "seq"])
    rows = rows.withColumn("reason", SG.failure_reason())

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        V.write_version(batch.filter(F.col("reason").isNull()).select(*S.READING_COLUMNS), f"{out}/clean", batch_id)
        V.write_version(
            batch.filter(F.col("reason").isNotNull()).select("acq_id", "seq", "kind", "reason"),
            f"{out}/quarantine",
            batch_id,
        )
        batch.unpersist()

    _run(rows.writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    schema = T.StructType(
        [
            T.StructField("acq_id", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("kind", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return V.read_versions(spark, f"{out}/quarantine", schema).drop("batch_id")


# --- per-rig minute counts ----------------------------------------------------

MINUTE_KEYS = ["rig", "minute_start"]
MINUTE_COUNTS = ["n_force", "n_temp", "n_feed", "n_control", "n_other"]


def stream_rig_minute_counts(
    spark: SparkSession, root: str, out: str | None = None, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Live per-rig, per-minute counts of readings by source."""
    _prepare(spark)
    out = out or work_dir(spark, "stream-minutes")
    rigs = read_table(spark, root, "acquisitions").select("acq_id", "rig")
    rows = (
        _source(spark, root, source, files_per_batch)
        .dropDuplicates(["acq_id", "seq"])
        .filter(F.col("ts").isNotNull())
        .join(rigs, on="acq_id", how="left")
    )
    minute = F.timestamp_micros(F.floor(micros("ts") / F.lit(60_000_000)) * F.lit(60_000_000))
    kind = F.col("kind")

    def n(cond):
        return F.count(F.when(cond, 1))

    counts = rows.groupBy("rig", minute.alias("minute_start")).agg(
        n(kind == "force").alias("n_force"),
        n(kind == "temp").alias("n_temp"),
        n(kind == "feed").alias("n_feed"),
        n(kind == "control").alias("n_control"),
        n(~F.coalesce(kind.isin(*S.KINDS), F.lit(False))).alias("n_other"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        V.write_version(batch, f"{out}/table", batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    schema = T.StructType(
        [T.StructField("rig", T.StringType()), T.StructField("minute_start", T.TimestampType())]
        + [T.StructField(c, T.LongType()) for c in MINUTE_COUNTS]
    )
    versions = V.read_versions(spark, f"{out}/table", schema)
    # A null rig is a key of its own: compare keys null-safely.
    newest = versions.groupBy(*MINUTE_KEYS).agg(F.max("batch_id").alias("_max"))
    cond = [versions[k].eqNullSafe(newest[k]) for k in MINUTE_KEYS] + [versions["batch_id"] == newest["_max"]]
    return versions.join(newest, on=cond, how="left_semi").select(*MINUTE_KEYS, *MINUTE_COUNTS)


# --- force feed -----------------------------------------------------------------

FEED = T.StructType(
    [
        T.StructField("acq_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("z", T.LongType()),
        T.StructField("force_n", T.FloatType()),
    ]
)


def _feed_table(spark: SparkSession, out: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{out}/feed", FEED, greatest(["acq_id", "window_start"], ["ts", "seq"]))


def force_feed(spark: SparkSession, out: str) -> DataFrame:
    """What ``stream_force_feed`` has stored in ``out`` so far."""
    # The tare is a session's earliest reading, so it is the latest of its
    # window only when it is alone there; such a window has no force value.
    return _feed_table(spark, out).read().where("force_n is not null").select("acq_id", "window_start", "force_n")


def stream_force_feed(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    period_us: int = 15_380,
    trigger: dict | None = None,
) -> DataFrame:
    """Calibrated axial force at the controller's 65 Hz, per session.

    Each session's tare (its first force reading by (ts, seq)) is kept between
    micro-batches.  A micro-batch stores the calibrated force of the latest reading in
    each 15,380 microsecond window that it has readings of.  If a late reading becomes
    the tare, the session's stored values are calibrated again and stored with it."""
    out = out or work_dir(spark, "stream-force-feed")
    table = _feed_table(spark, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.compact(batch_id)
        force = SE.materialize(SG.timed(batch, "force").select("acq_id", "ts", "seq", "counts"))
        tares, moved = run_ingest.update_tares(spark, force, batch_id, out)
        start = F.timestamp_micros(F.floor(micros("ts") / F.lit(period_us)) * F.lit(period_us))
        fresh = force.filter(SG.has_axial()).select("acq_id", start.alias("window_start"), "ts", "seq", F.get("counts", F.lit(SG.AXIAL)).alias("z"))
        known = table.read(before=batch_id).join(moved, "acq_id", "left_semi").select(*fresh.columns)
        latest = F.max(F.struct("ts", "seq", "z")).alias("latest")
        windows = fresh.unionByName(known).groupBy("acq_id", "window_start").agg(latest).select("acq_id", "window_start", "latest.*")
        newtons = ((F.col("tare_z") - F.col("z")).cast("double") / F.lit(SG.COUNTS_PER_N)).cast("float")
        calibrated = windows.join(run_ingest.with_status(tares).drop("tare_ts"), "acq_id", "left")
        table.append(calibrated.withColumn("force_n", F.when(F.col("seq") != F.col("tare_seq"), newtons)), batch_id)

    rows = _source(spark, root, source, files_per_batch).filter((F.col("kind") == "force") & F.col("ts").isNotNull())
    _run(_each_batch(rows, sink), f"{out}/_checkpoint", trigger)
    return force_feed(spark, out)


# --- run intervals ----------------------------------------------------------------


def live_run_intervals(spark: SparkSession, out: str) -> DataFrame:
    """The runs that a live job has found so far, from the clock pieces in ``out``."""
    runs = live_runs.current_segments(spark, out).groupBy("acq_id", "run_id").agg(
        F.timestamp_micros(F.min("seg_start_us")).alias("opened_at"),
        F.max("stop_at").alias("stop_at"),
        F.max("closed_at").alias("closed_at"),
        F.count("*").alias("n_starts"),
    )
    return runs.select("acq_id", "run_id", "opened_at", "stop_at", "closed_at", "n_starts")


def stream_run_intervals(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    tail_s: float = SE.TAIL_S,
    trigger: dict | None = None,
) -> DataFrame:
    """Track run openings and closings per session from live control signals.

    New signals replay their session only from the last run before them that opened on
    time (``live_runs``), however long the session has been running."""
    out = out or work_dir(spark, "stream-run-intervals")

    def sink(batch: DataFrame, batch_id: int) -> None:
        signals = SE.materialize(SG.control_signals(batch).select(*live_runs.SIGNALS.names))
        live_runs.track_runs(spark, signals, batch_id, out, tail_s)

    rows = _source(spark, root, source, files_per_batch).filter((F.col("kind") == "control") & F.col("ts").isNotNull())
    _run(_each_batch(rows, sink), f"{out}/_checkpoint", trigger)
    return live_run_intervals(spark, out)


# --- run recompute: ingest, run metrics, cohort report ----------------------------


def stream_ingest(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Ingest live readings of both layouts into stored run samples; the
    stored rows equal the batch ingest of everything received, and each
    micro-batch rebuilds only the runs it affects."""
    out = out or work_dir(spark, "stream-ingest")
    acquisitions = read_table(spark, root, "acquisitions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        run_ingest.process_batch(spark, batch, batch_id, out, acquisitions)

    _run(_each_batch(_source(spark, root, source, files_per_batch), sink), f"{out}/_checkpoint", trigger)
    return run_ingest.stored_samples(spark, out)


METRICS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("acq_id", T.StringType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("peak_force", T.DoubleType()),
        T.StructField("onset_at", T.TimestampType()),
        T.StructField("stop_at", T.TimestampType()),
        T.StructField("drill_s", T.DoubleType()),
        T.StructField("peak_temp", T.DoubleType()),
        T.StructField("temp_rise", T.DoubleType()),
    ]
)


def closed_run_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The metrics of all closed runs that a live job has stored in ``out`` so far."""
    return run_ingest.derived_table(spark, out, METRICS).read().where("stop_at is not null")


def _update_metrics(spark: SparkSession, acquisitions: DataFrame, out: str):
    def build(rows: DataFrame, *of_runs: DataFrame) -> DataFrame:
        return RV.run_metrics_of(SE.materialize(SG.distinct_readings(rows)), *of_runs)

    def sink(batch: DataFrame, batch_id: int) -> None:
        run_ingest.process_batch(spark, batch, batch_id, out, acquisitions, build, METRICS, drop_rejected=False)

    return sink


def stream_run_metrics(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Metrics of each run once it has closed, kept current as readings
    arrive; each micro-batch recomputes only the runs it affects."""
    out = out or work_dir(spark, "stream-run-metrics")
    sink = _update_metrics(spark, read_table(spark, root, "acquisitions"), out)
    _run(_each_batch(_source(spark, root, source, files_per_batch), sink), f"{out}/_checkpoint", trigger)
    return closed_run_metrics(spark, out)


#: Result column and the run value that it averages.
AVERAGES = {"avg_max_force": "peak_force", "avg_temp_rise": "temp_rise", "avg_max_temp": "peak_temp", "avg_drill_time": "drill_s"}
COHORT_SUMS = T.StructType(
    [T.StructField("cohort", T.StringType()), T.StructField("n_runs", T.LongType())]
    + [T.StructField(f"n_{c}", T.LongType()) for c in AVERAGES.values()]
    + [T.StructField(f"sum_{c}", T.DecimalType(38, 18)) for c in AVERAGES.values()]
)


def _cohort_table(spark: SparkSession, out: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{out}/cohorts", COHORT_SUMS, added("cohort"))


def live_cohort_report(spark: SparkSession, out: str) -> DataFrame:
    """The summary that ``stream_cohort_report`` has stored in ``out`` so far."""
    mean = lambda c: F.when(F.col(f"n_{c}") > 0, half_even_2(F.col(f"sum_{c}") / F.col(f"n_{c}")))
    return _cohort_table(spark, out).read().where("n_runs > 0").select("cohort", "n_runs", *[mean(c).alias(name) for name, c in AVERAGES.items()])


def _sums(runs: DataFrame, sign: int) -> DataFrame:
    """Counts and sums per cohort, to add to the stored ones or to take from them."""
    n = lambda c: (F.count(c) * sign).alias("n_runs" if c == "*" else f"n_{c}")
    value = lambda c: exact_decimal(c) if sign > 0 else -exact_decimal(c)
    total = lambda c: F.coalesce(F.sum(value(c)), F.lit(0)).cast("decimal(38,18)").alias(f"sum_{c}")
    return runs.groupBy("cohort").agg(n("*"), *[n(c) for c in AVERAGES.values()], *[total(c) for c in AVERAGES.values()])


def stream_cohort_report(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Live cohort summary over closed runs.

    Each micro-batch adds the values of the runs it closed or changed to the cohorts'
    stored sums, and takes back what those runs had added before."""
    out = out or work_dir(spark, "stream-cohort-report")
    update = _update_metrics(spark, read_table(spark, root, "acquisitions"), out)
    metrics, cohorts = run_ingest.derived_table(spark, out, METRICS), _cohort_table(spark, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        update(batch, batch_id)
        cohorts.compact(batch_id)
        now = metrics.written(batch_id)
        before = metrics.read(before=batch_id).join(now, ["acq_id", "run_id"], "left_semi")
        change = _sums(now.where("stop_at is not null"), 1).unionByName(_sums(before.where("stop_at is not null"), -1))
        cohorts.append(added("cohort")(change), batch_id)

    _run(_each_batch(_source(spark, root, source, files_per_batch), sink), f"{out}/_checkpoint", trigger)
    return live_cohort_report(spark, out)
