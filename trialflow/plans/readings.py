"""Jobs over raw rig readings: decoding, validation, runs and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialflow.functions.values import micros
from trialflow.operators import sessions as SE
from trialflow.operators import signals as SG
from trialflow.operators.metrics import cohort_averages, run_metrics
from trialflow.schema import READING_COLUMNS
from trialflow.session import work_dir
from trialflow.sources import store
from trialflow.sources.tables import read_table

REPORT_COLUMNS = ["cohort", "n_runs", "avg_max_force", "avg_temp_rise", "avg_max_temp", "avg_drill_time"]


def _readings(spark, root):
    return read_table(spark, root, "readings")


def _distinct(spark, root):
    return SG.distinct_readings(_readings(spark, root))


def _acq(spark, root):
    return read_table(spark, root, "acquisitions")


def _signals(spark, root):
    return SG.control_signals(_readings(spark, root))


def acquisition_tares(spark: SparkSession, root: str) -> DataFrame:
    """Each session's tare: its first force reading, accepted when it has an axial count."""
    # Copies of a reading cannot change which reading comes first, so the
    # tare needs no de-duplication shuffle.
    return SG.acquisition_tares(_readings(spark, root))


def calibrated_force(spark: SparkSession, root: str) -> DataFrame:
    """Axial force in newtons of every force reading against its session's tare."""
    return SG.calibrated_force(_readings(spark, root))


def thermocouple_readings(spark: SparkSession, root: str) -> DataFrame:
    """Specimen and room temperature of every thermocouple reading."""
    return SG.thermocouple_readings(_readings(spark, root))


def control_signals(spark: SparkSession, root: str) -> DataFrame:
    """START and STOP events decoded from control frames."""
    return _signals(spark, root)


def feed_rate_frames(spark: SparkSession, root: str) -> DataFrame:
    """Feed rate in mm/s decoded from 4-byte controller frames."""
    return SG.feed_rate_frames(_readings(spark, root))


def run_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Runs of every session: opening, stop, closing time and number of STARTs."""
    return SE.run_intervals(_signals(spark, root))


def deferred_signals(spark: SparkSession, root: str) -> DataFrame:
    """Control signals whose effect waited for a run's logging tail."""
    return SE.deferred_signals(_signals(spark, root))


def _assigned(spark, root, rows=None):
    """Distinct readings inside runs (``rows`` if given, already distinct)."""
    rows = _distinct(spark, root) if rows is None else rows
    segments = SE.clock_segments(SG.control_signals(_readings(spark, root)))
    return SE.assign_runs(rows, segments)


def run_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every reading inside a run, tagged with that run."""
    return _assigned(spark, root).select("acq_id", "seq", "ts", "kind", "run_id")


def run_clock(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed time on the run clock of every reading inside a run, per logger layout."""
    clocked = SE.with_clock(_assigned(spark, root), _acq(spark, root))
    return clocked.select("acq_id", "seq", "run_id", "kind", "t_s")


def force_feed_join(spark: SparkSession, root: str) -> DataFrame:
    """Each calibrated force reading of a run with the feed value received
    since the previous force reading (each value used at most once)."""
    readings = _readings(spark, root)
    values = SE.run_values(readings, SE.materialize(SE.clock_segments(SG.control_signals(readings))))
    tares = SE.materialize(SG.accepted_tares(SG.acquisition_tares(readings)))
    force = values.filter(F.col("kind") == "force").join(tares, on="acq_id").filter(F.col("seq") != F.col("tare_seq"))
    force = force.select("acq_id", "seq", "run_id", "ts", "_us", SG.newtons("z").alias("force_n"))
    latched = SE.feed_latch(force, values.filter(F.col("kind") == "feed"), n_rows=values.count())
    return latched.select("acq_id", "seq", "run_id", "ts", "force_n", "feed_mm_s")


def idle_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings captured while no run was open, counted per session and kind."""
    captured = SG.timed(_distinct(spark, root)).select("acq_id", "kind", F.lit(1).alias("n"))
    inside = _assigned(spark, root).select("acq_id", "kind", F.lit(-1).alias("n"))
    idle = captured.unionByName(inside).groupBy("acq_id", "kind").agg(F.sum("n").alias("n_idle"))
    return idle.filter(F.col("n_idle") > 0)


def ingest_samples(readings: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Sample rows of both logger layouts (layout A also for unknown sessions)."""
    return SE.sample_rows(readings, acquisitions, ("A", "B"))


def _ingest(spark, root, layout, out):
    out = out or work_dir(spark, f"samples-{layout}")
    with SE.temporary_steps(spark):
        samples = SE.sample_rows(_readings(spark, root), _acq(spark, root), (layout,))
        store.write_samples(samples, out)
    return store.read_samples(spark, out)


def ingest_constant_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run sample rows of constant-feed (layout A) sessions, stored per run."""
    return _ingest(spark, root, "A", out)


def ingest_regulated(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run sample rows with feed rate of force-regulated (layout B) sessions, stored per run."""
    return _ingest(spark, root, "B", out)


def readings_cohort_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cohort summary end to end: ingest both layouts into stored samples,
    then per-run metrics and the folder-summary averages."""
    out = out or work_dir(spark, "samples")
    with SE.temporary_steps(spark):
        store.write_samples(ingest_samples(_readings(spark, root), _acq(spark, root)), out)
    stored = store.read_samples(spark, out)
    metrics = run_metrics(stored)
    return cohort_averages(metrics, read_table(spark, root, "cohorts")).select(*REPORT_COLUMNS)


def thin_readings(spark: SparkSession, root: str) -> DataFrame:
    """At most one reading per session, source and sampling period."""
    return SG.thin(_readings(spark, root), _acq(spark, root)).select(*READING_COLUMNS)


def dedupe_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readings with replayed copies removed, stored as a table."""
    out = out or work_dir(spark, "readings-distinct")
    rows = _distinct(spark, root)
    store.write_table(rows, out)
    return store.read_back(spark, rows, out)


def failing_readings(readings: DataFrame) -> DataFrame:
    """Readings that fail validation, with the reason."""
    # Copies fail alike, so only failing readings need to be freed of them.
    failing = readings.select("acq_id", "seq", "kind", SG.failure_reason().alias("reason")).filter(F.col("reason").isNotNull())
    return SG.distinct_readings(failing)


def quarantine_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate readings: valid ones to ``<out>/clean``, failing ones with
    their reason to ``<out>/quarantine``; returns the quarantine table."""
    out = out or work_dir(spark, "readings-checked")
    checked = SG.classify(_readings(spark, root))
    store.write_table(checked.select(*READING_COLUMNS, "reason"), f"{out}/_checked")
    stored = spark.read.parquet(f"{out}/_checked")
    store.write_table(stored.filter(F.col("reason").isNull()).select(*READING_COLUMNS), f"{out}/clean")
    bad = stored.filter(F.col("reason").isNotNull()).select("acq_id", "seq", "kind", "reason")
    store.write_table(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def readings_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per session: readings, replayed copies, missing times, late arrivals and invalid readings."""
    return SG.quality_report(_readings(spark, root))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings stamped more than a second before a reading that arrived earlier."""
    return SG.late_readings(_readings(spark, root))


def acquisition_rates(spark: SparkSession, root: str) -> DataFrame:
    """Observed logging rate of each source per session."""
    return SG.acquisition_rates(_readings(spark, root))


def tare_history(spark: SparkSession, root: str) -> DataFrame:
    """Accepted tares per rig across sessions, with the change from the
    rig's previous session."""
    tares = SG.accepted_tares(SG.acquisition_tares(_readings(spark, root)))
    acq = _acq(spark, root).select("acq_id", "rig", "opened_at")
    rows = tares.join(acq, on="acq_id")
    # One row per session: the window orders a rig's sessions, not its readings.
    w = Window.partitionBy("rig").orderBy("opened_at", "acq_id")
    return rows.select(
        "rig",
        "acq_id",
        "opened_at",
        "tare_z",
        (F.col("tare_z") / F.lit(SG.COUNTS_PER_N)).alias("tare_n"),
        (F.col("tare_z") - F.lag("tare_z").over(w)).alias("tare_change"),
    )


def _runs(spark, root):
    return SE.run_intervals(_signals(spark, root))


def run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every run found in the readings, with rig, cohort, layout, times and
    reading counts per source."""
    runs = _runs(spark, root)
    acq = _acq(spark, root).select("acq_id", "rig", "cohort", "layout")
    counts = _assigned(spark, root).groupBy("run_id").agg(
        F.count(F.when(F.col("kind") == "force", 1)).alias("n_force"),
        F.count(F.when(F.col("kind") == "temp", 1)).alias("n_temp"),
        F.count(F.when(F.col("kind") == "feed", 1)).alias("n_feed"),
    )
    out = runs.join(acq, on="acq_id", how="left").join(counts, on="run_id", how="left")
    drill = (micros("stop_at") - micros("opened_at")) / F.lit(1e6)
    return out.select(
        "run_id",
        "acq_id",
        "rig",
        F.coalesce(F.col("cohort"), F.col("acq_id")).alias("cohort"),
        F.coalesce(F.col("layout"), F.lit("A")).alias("layout"),
        "opened_at",
        "closed_at",
        F.col("stop_at").isNotNull().alias("has_stop"),
        drill.cast("double").alias("drill_s"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_force", "n_temp", "n_feed")],
    )


def rig_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per rig and UTC day: sessions with readings, readings, runs opened and
    drilling seconds of those runs."""
    acq = _acq(spark, root).select("acq_id", "rig")
    rows = SG.timed(_distinct(spark, root)).join(acq, on="acq_id")
    day = F.to_date(F.convert_timezone(F.lit(spark.conf.get("spark.sql.session.timeZone")), F.lit("UTC"), F.col("ts").cast("timestamp_ntz")))
    per_session = rows.groupBy("rig", day.alias("day"), "acq_id").agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_session.groupBy("rig", "day").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("_n").cast("bigint").alias("n_readings")
    )
    runs = _runs(spark, root).join(acq, on="acq_id")
    run_day = F.to_date(F.convert_timezone(F.lit(spark.conf.get("spark.sql.session.timeZone")), F.lit("UTC"), F.col("opened_at").cast("timestamp_ntz")))
    drill = (micros("stop_at") - micros("opened_at")) / F.lit(1e6)
    runs_per_day = runs.groupBy("rig", run_day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.coalesce(F.sum(drill), F.lit(0.0)).alias("drilling_s")
    )
    return per_day.join(runs_per_day, on=["rig", "day"], how="left").select(
        "rig",
        "day",
        "n_sessions",
        "n_readings",
        F.coalesce(F.col("n_runs"), F.lit(0)).cast("bigint").alias("n_runs"),
        F.coalesce(F.col("drilling_s"), F.lit(0.0)).cast("double").alias("drilling_s"),
    )


def ingested_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-run metrics of the runs ingested from raw readings, with the same
    rules as for stored runs, so live-rig runs and stored runs compare."""
    samples = ingest_samples(_readings(spark, root), _acq(spark, root))
    return run_metrics(samples)
