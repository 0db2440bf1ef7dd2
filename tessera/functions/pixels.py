"""Packed pixel channels.

RGBA layout: red in bits 24-31, green 16-23, blue 8-15, alpha 0-7 of a signed 32-bit int.
ARGB layout: alpha in bits 24-31, then red, green, blue.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def channel(packed: Column, shift: int) -> Column:
    """The 8-bit channel at bit offset ``shift`` (0-255, also for negative packed values)."""
    return F.shiftrightunsigned(packed, shift).bitwiseAND(F.lit(255)).cast("int")


def unpack_rgba(rgba: Column) -> dict[str, Column]:
    return {"r": channel(rgba, 24), "g": channel(rgba, 16), "b": channel(rgba, 8), "a": channel(rgba, 0)}


def pack(c24: Column, c16: Column, c8: Column, c0: Column) -> Column:
    """Pack four 0-255 ints into a signed 32-bit int, first argument in the top byte."""
    return (F.shiftleft(c24.cast("int"), 24).bitwiseOR(F.shiftleft(c16.cast("int"), 16))
            .bitwiseOR(F.shiftleft(c8.cast("int"), 8)).bitwiseOR(c0.cast("int")))


def pack_rgba(r: Column, g: Column, b: Column, a: Column) -> Column:
    return pack(r, g, b, a)


def pack_argb(a: Column, r: Column, g: Column, b: Column) -> Column:
    return pack(a, r, g, b)


def clamp_channel(v: Column) -> Column:
    """A fractional channel times 256, clamped to 0-255 and truncated."""
    return F.least(F.lit(255.0), F.greatest(F.lit(0.0), v * 256)).cast("int")
