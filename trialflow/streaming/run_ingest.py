"""Live ingest that recomputes only the runs a micro-batch affects.

Readings and control signals are landed by day.  Snapshot tables hold each session's
tare (its earliest force reading so far), the clock pieces of its runs, and the rows
derived for each run.

A micro-batch recomputes a run when its START/STOP pieces are new or changed, when a
reading of the batch falls inside it, or when the batch moved its session's tare.  Only
the days of those runs are read again.  Other runs keep their rows, so the stored
rows always equal the batch ingest of everything received.  Each table leaves the
rows of a failed attempt out when its micro-batch runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialflow import schema as S
from trialflow.operators import sessions as SE
from trialflow.operators import signals as SG
from trialflow.sources.snapshots import SnapshotTable, newest
from trialflow.streaming import live_runs as LR

TARES = T.StructType(
    [
        T.StructField("acq_id", T.StringType()),
        T.StructField("tare_ts", T.TimestampType()),
        T.StructField("tare_seq", T.LongType()),
        T.StructField("tare_counts", T.ArrayType(T.LongType())),
    ]
)
SAMPLES_WITH_SESSION = T.StructType(list(S.SAMPLES.fields) + [T.StructField("acq_id", T.StringType())])


def build_samples(rows: DataFrame, tares: DataFrame, wanted: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Sample rows (with ``acq_id``) of the runs in ``wanted``."""
    return SE.assemble_samples(rows, tares, wanted, acquisitions).select(*SAMPLES_WITH_SESSION.fieldNames())


def derived_table(spark: SparkSession, out: str, schema: T.StructType = SAMPLES_WITH_SESSION) -> SnapshotTable:
    """The rows derived for each run, and one row without values per run that has none."""
    return SnapshotTable(spark, f"{out}/derived", schema, newest("acq_id", "run_id"))


def update_tares(spark: SparkSession, force: DataFrame, batch_id: int, out: str) -> tuple[DataFrame, DataFrame]:
    """Keep each session's tare: its first force reading by (ts, seq).

    Returns the current tares of the sessions in ``force`` (timed force readings), and the
    sessions whose tare is new or has moved to an earlier reading."""
    table = SnapshotTable(spark, f"{out}/tares", TARES, newest("acq_id"))
    table.compact(batch_id)
    first = F.min(F.struct("ts", "seq", "counts")).alias("first")
    found = force.groupBy("acq_id").agg(first).select(
        "acq_id", F.col("first.ts").alias("tare_ts"), F.col("first.seq").alias("tare_seq"), F.col("first.counts").alias("tare_counts")
    )
    found = SE.materialize(found)
    known = SE.materialize(table.read(before=batch_id).join(found, "acq_id", "left_semi"))
    earliest = F.min(F.struct("tare_ts", "tare_seq", "tare_counts")).alias("first")
    tares = SE.materialize(known.unionByName(found).groupBy("acq_id").agg(earliest).select("acq_id", "first.*"))
    moved = tares.join(known, ["acq_id", "tare_seq"], "left_anti")
    table.append(moved, batch_id)
    return tares, moved.select("acq_id")


def with_status(tares: DataFrame) -> DataFrame:
    """Tares as ``operators.signals.acquisition_tares`` gives them."""
    axial = SG.has_axial("tare_counts")
    return tares.select(
        "acq_id", "tare_seq", "tare_ts",
        F.when(axial, F.get(F.col("tare_counts"), SG.AXIAL)).alias("tare_z"),
        F.when(axial, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )


def _days(runs: DataFrame):
    """Condition for the days on which any of the runs was open."""
    spans = runs.select(
        LR.day_of(F.col("seg_start_us")).alias("first"), LR.day_of(F.coalesce("seg_end_us", "seg_start_us")).alias("last"), F.col("seg_end_us").isNull().alias("open")
    )
    found = spans.select(F.explode(F.sequence("first", "last")).alias("day"), "open").groupBy("day").agg(F.max("open").alias("open")).collect()
    still_open = min((r["day"] for r in found if r["open"]), default=None)
    days = F.col("day").isin([r["day"] for r in found])
    return days if still_open is None else days | (F.col("day") >= still_open)


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    out: str,
    acquisitions: DataFrame,
    build=build_samples,
    schema: T.StructType = SAMPLES_WITH_SESSION,
    drop_rejected: bool = True,
) -> None:
    """Land one micro-batch and bring the stored runs of its sessions up to date.

    ``build(rows, tares, segments, acquisitions)`` turns the readings of the
    runs to rebuild, which may hold copies, into stored rows keyed by ``acq_id`` and
    ``run_id``.
    With ``drop_rejected`` a session whose tare is rejected has no runs."""
    derived = derived_table(spark, out, schema)
    derived.compact(batch_id)
    fresh = SG.used_parts(batch.filter(F.col("ts").isNotNull()))
    LR.land(fresh, f"{out}/landing")
    changed = LR.track_runs(spark, SE.materialize(SG.control_signals(fresh)), batch_id, out)
    _, moved = update_tares(spark, SG.timed(fresh, "force"), batch_id, out)

    # Runs to rebuild: changed ones, those a reading falls into, all of a moved tare.
    touched = fresh.select("acq_id").distinct()
    segments = SE.materialize(LR.current_segments(spark, out).join(touched, "acq_id", "left_semi"))
    hit = SE.in_pieces(fresh.select("acq_id", "ts"), SE.materialize(SE.piece_buckets(fresh, segments))).select("acq_id", "run_id")
    recalibrated = segments.join(moved, "acq_id", "left_semi").select("acq_id", "run_id")
    stale = SE.materialize(changed.union(hit).union(recalibrated).distinct())
    wanted = SE.materialize(segments.join(stale, ["acq_id", "run_id"], "left_semi"))

    tares = SnapshotTable(spark, f"{out}/tares", TARES, newest("acq_id")).read().join(stale, "acq_id", "left_semi")
    tares = SE.materialize(with_status(tares))
    rows = landed_readings(spark, out, wanted)
    if drop_rejected:
        rejected = tares.filter(F.col("status") == "rejected").select("acq_id")
        wanted, rows = (x.join(rejected, "acq_id", "left_anti") for x in (wanted, rows))
    # Runs without rows now still replace what they had before.
    built = stale.join(build(rows, tares, wanted, acquisitions), ["acq_id", "run_id"], "left")
    derived.append(built, batch_id)


def landed_readings(spark: SparkSession, out: str, runs: DataFrame) -> DataFrame:
    """The readings of the runs' sessions on the days on which the runs were open."""
    rows = LR.landed(spark, f"{out}/landing", S.READINGS, _days(runs))
    return rows.join(runs.select("acq_id").distinct(), "acq_id", "left_semi")


def stored_samples(spark: SparkSession, out: str) -> DataFrame:
    """The sample rows of all runs as they are now."""
    return derived_table(spark, out).read().where("seq is not null").select(*S.SAMPLE_COLUMNS)
