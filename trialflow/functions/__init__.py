"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from trialflow.functions.values import (
    exact_decimal,
    floor_step,
    half_even_2,
    nan_to_null,
    utc_format,
    micros,
)
from trialflow.functions.frames import control_signal, float32_be

__all__ = [
    "exact_decimal",
    "floor_step",
    "half_even_2",
    "nan_to_null",
    "utc_format",
    "micros",
    "control_signal",
    "float32_be",
]
