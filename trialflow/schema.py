"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

RUN = ["cohort", "run_id"]

READINGS = T.StructType(
    [
        T.StructField("acq_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("temps", T.ArrayType(T.FloatType())),
        T.StructField("payload", T.BinaryType()),
    ]
)
READING_COLUMNS = [f.name for f in READINGS.fields]

ACQUISITIONS = T.StructType(
    [
        T.StructField("acq_id", T.StringType()),
        T.StructField("rig", T.StringType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

SAMPLES = T.StructType(
    [
        T.StructField("cohort", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("t_s", T.DoubleType()),
        T.StructField("force_n", T.DoubleType()),
        T.StructField("feed_mm_s", T.DoubleType()),
        T.StructField("temp_ch1_c", T.DoubleType()),
        T.StructField("temp_ch2_c", T.DoubleType()),
        T.StructField("is_stop", T.BooleanType()),
    ]
)
SAMPLE_COLUMNS = [f.name for f in SAMPLES.fields]
VALUE_CHANNELS = ["force_n", "feed_mm_s", "temp_ch1_c", "temp_ch2_c"]

TRIAL_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Kinds of readings a logger session produces.
KINDS = ["force", "temp", "feed", "control"]

# Column headers the two loggers write, in file order.
HEADER_TIME = "Vrijeme (s)"
HEADER_FORCE = "Aksijalna sila (N)"
HEADER_FEED = "Posmicna brzina (mm/s)"
HEADER_CH1 = "Temperatura Ch1 (°C)"
HEADER_CH2 = "Temperatura Ch2 (°C)"
HEADER_MARKER_A = "Signal OFF Received"
HEADER_MARKER_B = "Signal Received Time"
LAYOUT_A_HEADER = [HEADER_TIME, HEADER_FORCE, HEADER_CH1, HEADER_CH2, HEADER_MARKER_A]
LAYOUT_B_HEADER = [HEADER_TIME, HEADER_FORCE, HEADER_FEED, HEADER_CH1, HEADER_CH2, HEADER_MARKER_B]
# Text of the stop-marker cell.
MARKER_TEXT = "False Signal Received"
