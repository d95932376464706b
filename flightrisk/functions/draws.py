"""Reproducible pseudo-random draws from hashes, independent of partitioning.

``rand(seed)`` depends on how rows are split into partitions. Hashing the
seed, a stream number and the draw index with ``xxhash64`` gives the same
value for the same draw wherever it is computed, inside whole-stage
codegen. One 64-bit hash yields two 32-bit uniforms, and the Box-Muller
transform turns a pair of uniforms into two independent standard normals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)
_TWO_52 = float(2**52)

# Stream numbers of the independent random streams.
STREAM_SPLIT = 1
STREAM_P_TRANSPORT = 2
STREAM_HOURS_WAGE = 3
STREAM_DENIED = 4


def hash64(seed: int, stream: int, *keys: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), *keys)


def uniform(seed: int, stream: int, *keys: Column) -> Column:
    """Uniform draw in the open interval (0, 1) with 52 bits of resolution."""
    top52 = F.shiftrightunsigned(hash64(seed, stream, *keys), 12)
    return (top52.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def uniform_pair(seed: int, stream: int, *keys: Column) -> tuple[Column, Column]:
    """Two independent uniforms in (0, 1) from the two halves of one hash."""
    h = hash64(seed, stream, *keys)
    hi = F.shiftrightunsigned(h, 32).cast("double")
    lo = h.bitwiseAND(F.lit(0xFFFFFFFF)).cast("double")
    return (hi + F.lit(0.5)) / F.lit(_TWO_32), (lo + F.lit(0.5)) / F.lit(_TWO_32)


def normal_pair(seed: int, stream: int, *keys: Column) -> tuple[Column, Column]:
    """Two independent standard normals by the Box-Muller transform."""
    u1, u2 = uniform_pair(seed, stream, *keys)
    r = F.sqrt(F.lit(-2.0) * F.log(u1))
    theta = F.lit(2 * math.pi) * u2
    return r * F.cos(theta), r * F.sin(theta)


def clip(c: Column, low: float, high: float) -> Column:
    """Clip to [low, high]; NULL stays NULL (unlike ``least``/``greatest``)."""
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)

