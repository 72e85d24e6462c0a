"""trialflow: Spark jobs for instrumented drilling trials.

Rigs log axial force, feed rate, two thermocouples and START/STOP signals from
the machine controller.  The jobs in this package calibrate those readings,
cut them into runs, align the channels, find contact onset and breakthrough,
and summarise and compare runs per cohort, material and drilling mode, in
batch (``trialflow.plans``) and as Structured Streaming jobs
(``trialflow.streaming``).

Every job takes and returns DataFrames; table folders and output folders are
always arguments.
"""

__all__ = ["session", "schema"]
