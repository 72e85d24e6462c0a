"""Decoders for the controller's binary frames, written as column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-byte control frames, as hex: START and STOP.
START_FRAME = "0100"
STOP_FRAME = "0000"


def control_signal(payload) -> Column:
    """``START`` for 01 00, ``STOP`` for 00 00, null for any other frame."""
    p = F.col(payload) if isinstance(payload, str) else payload
    h = F.hex(p)
    return F.when(h == START_FRAME, F.lit("START")).when(h == STOP_FRAME, F.lit("STOP"))


def float32_bits(payload) -> Column:
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.when(F.length(p) == 4, F.conv(F.hex(p), 16, 10).cast("bigint"))


def float32_be(payload) -> Column:
    """A 4-byte big-endian IEEE-754 single, widened exactly to double.

    Frames of any other length give null.  NaN and infinities decode to
    themselves; callers decide how to treat them.
    """
    bits = float32_bits(payload)
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mantissa = bits.bitwiseAND(0x7FFFFF)
    normal = (mantissa + F.lit(8388608)).cast("double") * F.pow(F.lit(2.0), exponent - F.lit(150))
    subnormal = mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-149))
    special = F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    magnitude = (
        F.when(exponent == 255, special).when(exponent == 0, subnormal).otherwise(normal)
    )
    return F.when(bits.isNotNull(), sign * magnitude)


def float32_is_finite(payload) -> Column:
    bits = float32_bits(payload)
    return F.shiftright(bits, 23).bitwiseAND(0xFF) != 255
