"""Raw readings: de-duplication, tares, calibration, thermocouples, frame
decoding, validation and thinning.

Captured readings hold replayed copies (rows with the same ``acq_id`` and
``seq``); every operator here counts a reading once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.functions.frames import control_signal, float32_be, float32_is_finite
from trialflow.functions.values import micros, nan_to_null
from trialflow.operators.ordered import running_max
from trialflow.schema import KINDS, READING_COLUMNS

COUNTS_PER_N = 1e6
AXIAL = 2  # zero-based slot of the axial (Z) component in a force reading
SPECIMEN_SLOT = 1
ROOM_SLOT = 2
SEQ_BUCKET = 1 << 16


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per (acq_id, seq): replayed copies of a reading collapse."""
    return readings.dropDuplicates(["acq_id", "seq"])


def timed(readings: DataFrame, kind: str | None = None) -> DataFrame:
    out = readings.filter(F.col("ts").isNotNull())
    if kind is not None:
        out = out.filter(F.col("kind") == kind)
    return out


def distinct_of_kind(readings: DataFrame, kind: str, assume_distinct: bool = False) -> DataFrame:
    """Distinct timed readings of one kind.  Filtering before removing copies
    keeps the de-duplication shuffle to that kind's rows; input that is
    already free of copies skips it."""
    rows = timed(readings, kind)
    return rows if assume_distinct else distinct_readings(rows)


def has_axial(counts="counts"):
    return F.coalesce(F.size(F.col(counts)) >= 3, F.lit(False))


def acquisition_tares(readings: DataFrame) -> DataFrame:
    """Each session's zero: its first force reading by (ts, seq).  A tare
    without an axial component rejects the whole session."""
    axial = F.when(has_axial(), F.get(F.col("counts"), AXIAL))
    force = timed(readings, "force").select("acq_id", "ts", "seq", axial.alias("z"), has_axial().alias("ok"))
    first = force.groupBy("acq_id").agg(F.min(F.struct("ts", "seq", "z", "ok")).alias("_t"))
    return first.select(
        "acq_id",
        F.col("_t.seq").alias("tare_seq"),
        F.col("_t.ts").alias("tare_ts"),
        F.col("_t.z").alias("tare_z"),
        F.when(F.col("_t.ok"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )


def accepted_tares(tares: DataFrame) -> DataFrame:
    return tares.filter(F.col("status") == "accepted").select("acq_id", "tare_seq", "tare_z")


def calibrated_force(readings: DataFrame, tares: DataFrame | None = None, assume_distinct: bool = False) -> DataFrame:
    """Axial force in newtons: ``(tare_z - counts[2]) / 1e6``; negative values
    are kept.  The tare reading itself and readings without an axial count
    give no row; sessions with a rejected tare give nothing."""
    tares = acquisition_tares(readings) if tares is None else tares
    force = distinct_of_kind(readings, "force", assume_distinct).filter(has_axial())
    return (
        force.join(accepted_tares(tares), on="acq_id")
        .filter(F.col("seq") != F.col("tare_seq"))
        .select(
            "acq_id",
            "seq",
            "ts",
            ((F.col("tare_z") - F.get(F.col("counts"), AXIAL)).cast("double") / F.lit(COUNTS_PER_N)).alias(
                "force_n"
            ),
        )
    )


def newtons(z: str):
    """Axial force of the count ``z`` against the tare ``tare_z``."""
    return (F.col("tare_z") - F.col(z)).cast("double") / F.lit(COUNTS_PER_N)


def reading_values(readings: DataFrame) -> DataFrame:
    """What runs use of their readings: the axial count ``z``, the feed rate and the two
    temperatures.  Readings that have none of these by their kind are left out."""
    kind, slot = F.col("kind"), lambda i: F.when(F.col("kind") == "temp", nan_to_null(F.get(F.col("temps"), i).cast("double")))
    rate = F.when((kind == "feed") & (F.length("payload") == 4), nan_to_null(float32_be("payload")))
    values = timed(readings).filter((kind == "temp") | (kind == "force") & has_axial() | rate.isNotNull())
    return values.select(
        "acq_id", "seq", "ts", "kind", F.when(kind == "force", F.get(F.col("counts"), AXIAL)).alias("z"), rate.alias("feed_mm_s"),
        slot(SPECIMEN_SLOT).alias("temp_ch1_c"), slot(ROOM_SLOT).alias("temp_ch2_c"),
    )


def used_parts(readings: DataFrame) -> DataFrame:
    """Readings with only those slots that ``reading_values`` and tares use; others are null."""
    null, counts, temps = F.lit(None), F.col("counts"), F.col("temps")
    return readings.withColumns(
        {
            "counts": F.when(has_axial(), F.array(null, null, F.get(counts, AXIAL))).otherwise(counts),
            "temps": F.when(temps.isNotNull(), F.array(null, F.get(temps, SPECIMEN_SLOT), F.get(temps, ROOM_SLOT))),
        }
    )


def thermocouple_readings(readings: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """Specimen (slot 1) and room (slot 2) temperature of each reading."""
    temps = distinct_of_kind(readings, "temp", assume_distinct)

    def slot(i):
        return nan_to_null(F.get(F.col("temps"), i).cast("double"))

    return temps.select(
        "acq_id", "seq", "ts", slot(SPECIMEN_SLOT).alias("temp_ch1_c"), slot(ROOM_SLOT).alias("temp_ch2_c")
    )


def control_signals(readings: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """START and STOP events from two-byte control frames; others dropped."""
    return (
        distinct_of_kind(readings, "control", assume_distinct)
        .select("acq_id", "seq", "ts", control_signal("payload").alias("signal"))
        .filter(F.col("signal").isNotNull())
    )


def feed_rate_frames(readings: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """Feed rate in mm/s from 4-byte big-endian float frames.  A NaN frame
    gives a null value; frames of other lengths give no row."""
    feed = distinct_of_kind(readings, "feed", assume_distinct).filter(F.length("payload") == 4)
    return feed.select("acq_id", "seq", "ts", nan_to_null(float32_be("payload")).alias("feed_mm_s"))


# Validation reasons, in the order they are tested.
REASONS = [
    "null_ts",
    "unknown_kind",
    "force_short",
    "temp_short",
    "temp_nan",
    "feed_length",
    "feed_nan",
    "control_frame",
]


def failure_reason():
    """The first validation rule a reading breaks, or null for a valid one."""
    kind = F.col("kind")
    temps = F.col("temps")
    payload = F.col("payload")
    temp_ok = F.coalesce(F.size(temps) >= 3, F.lit(False))
    slot_nan = F.isnan(F.get(temps, 1)) | F.isnan(F.get(temps, 2))
    feed_4 = F.coalesce(F.length(payload) == 4, F.lit(False))
    control_ok = F.coalesce(F.hex(payload).isin("0100", "0000"), F.lit(False))
    return (
        F.when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), F.lit("unknown_kind"))
        .when((kind == "force") & ~has_axial(), F.lit("force_short"))
        .when((kind == "temp") & ~temp_ok, F.lit("temp_short"))
        .when((kind == "temp") & F.coalesce(slot_nan, F.lit(False)), F.lit("temp_nan"))
        .when((kind == "feed") & ~feed_4, F.lit("feed_length"))
        .when((kind == "feed") & ~F.coalesce(float32_is_finite(payload), F.lit(False)), F.lit("feed_nan"))
        .when((kind == "control") & ~control_ok, F.lit("control_frame"))
    )


def classify(readings: DataFrame) -> DataFrame:
    """Distinct readings with a ``reason`` column (null when valid)."""
    return distinct_readings(readings).withColumn("reason", failure_reason())


def thinning_window(rows: DataFrame, layouts: DataFrame | None = None, fast_us: int = 10_000, slow_temp_us: int = 100_000) -> DataFrame:
    """Add ``_w``, the sampling period a reading falls in.

    Force and feed use ``fast_us``; temperatures use ``fast_us`` on layout A
    sessions (or unknown ones) and ``slow_temp_us`` on layout B.  Control
    readings are never thinned: each keeps a period of its own.  Periods are
    aligned to the epoch.  ``layouts`` holds ``acq_id, layout``.
    """
    rows = rows.filter(F.col("ts").isNotNull() & F.col("kind").isin(*KINDS))
    if layouts is not None:
        rows = rows.join(layouts.select("acq_id", "layout"), on="acq_id", how="left")
    else:
        rows = rows.withColumn("layout", F.lit(None).cast("string"))
    period = (
        F.when(F.col("kind") == "control", F.lit(None).cast("bigint"))
        .when((F.col("kind") == "temp") & (F.col("layout") == "B"), F.lit(slow_temp_us))
        .otherwise(F.lit(fast_us))
    )
    window = F.when(period.isNull(), -1 - F.col("seq")).otherwise(F.floor(micros("ts") / period))
    return rows.withColumn("_w", window).drop("layout")


def latest_in_window():
    """The latest reading by (ts, seq), as a struct of all reading columns."""
    return F.max_by(F.struct(*READING_COLUMNS), F.struct("ts", "seq")).alias("_r")


def thin(readings: DataFrame, layouts: DataFrame | None = None, fast_us: int = 10_000, slow_temp_us: int = 100_000) -> DataFrame:
    """At most one reading per session, source and sampling period: the
    latest by (ts, seq).  Copies of a reading collapse in the same period."""
    keyed = thinning_window(readings, layouts, fast_us, slow_temp_us)
    kept = keyed.groupBy("acq_id", "kind", "_w").agg(latest_in_window())
    return kept.select(*[F.col(f"_r.{c}").alias(c) for c in READING_COLUMNS])


def with_prev_max_ts(readings: DataFrame) -> DataFrame:
    """Add ``prev_max_ts``: the latest ts among the session's readings with a
    smaller seq (arrival order)."""
    rows = readings.withColumn("_b", F.floor(F.col("seq") / F.lit(SEQ_BUCKET)).cast("bigint"))
    rows = rows.withColumn("_us", micros("ts"))
    rows = running_max(rows, ["acq_id"], "_b", ["seq"], "_us", "_prev_us")
    return rows.withColumn("prev_max_ts", F.timestamp_micros("_prev_us")).drop("_b", "_us", "_prev_us")


def late_readings(readings: DataFrame, min_lag_s: float = 1.0) -> DataFrame:
    rows = with_prev_max_ts(timed(distinct_readings(readings)))
    lag = (micros("prev_max_ts") - micros("ts")) / F.lit(1e6)
    return (
        rows.withColumn("lag_s", lag.cast("double"))
        .filter(F.col("lag_s") > F.lit(min_lag_s))
        .select("acq_id", "seq", "kind", "ts", "lag_s")
    )


def quality_report(readings: DataFrame) -> DataFrame:
    """Per session: readings, replayed copies, missing times, late arrivals
    and readings failing validation."""
    copies = readings.groupBy("acq_id", "seq").agg(F.count(F.lit(1)).alias("_copies"))
    repeats = copies.groupBy("acq_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("_copies") - 1).alias("n_repeats")
    )
    rows = classify(readings)
    timed_rows = with_prev_max_ts(rows.filter(F.col("ts").isNotNull()))
    late = timed_rows.groupBy("acq_id").agg(
        F.count(F.when(F.col("ts") < F.col("prev_max_ts"), 1)).alias("n_late")
    )
    checks = rows.groupBy("acq_id").agg(
        F.count(F.when(F.col("ts").isNull(), 1)).alias("n_null_ts"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_invalid"),
    )
    return (
        repeats.join(checks, on="acq_id", how="left")
        .join(late, on="acq_id", how="left")
        .select(
            "acq_id",
            "n_rows",
            F.col("n_repeats").cast("bigint").alias("n_repeats"),
            "n_null_ts",
            "n_invalid",
            F.coalesce(F.col("n_late"), F.lit(0)).cast("bigint").alias("n_late"),
        )
    )


def acquisition_rates(readings: DataFrame) -> DataFrame:
    rows = timed(distinct_readings(readings)).filter(F.col("kind").isin(*KINDS))
    agg = rows.groupBy("acq_id", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    span = (micros("last_ts") - micros("first_ts")) / F.lit(1e6)
    rate = F.when((F.col("n") >= 2) & (span > 0), (F.col("n") - 1) / span)
    return agg.select("acq_id", "kind", "n", "first_ts", "last_ts", rate.cast("double").alias("rate_hz"))
