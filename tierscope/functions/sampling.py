"""Seeded, partition-independent random keys for sampling without replacement.

Taking the ``size`` rows with the smallest independent uniform keys draws a
subset in which every subset of that size is equally likely. Keys are hashes
of the seed and the row's own values, so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**53)


def uniform_key(seed: int, *cols: Column) -> Column:
    """A pseudo-random number in (0, 1) determined by ``seed`` and the values of ``cols``.

    Each value is hashed with its null flag, so nulls in different positions
    give different keys.
    """
    parts: list[Column] = [F.lit(seed)]
    for c in cols:
        parts.extend([c, c.isNull()])
    h = F.xxhash64(*parts)
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / _SCALE


def smallest_copy_keys(seed: int, copies: Column, size: int, *cols: Column) -> Column:
    """The ``min(copies, size)`` smallest of ``copies`` independent uniform keys, ascending.

    A row delivered ``copies`` times takes part in a sample as that many rows,
    each with its own key. Only the smallest ``size`` can ever be drawn, and
    they are generated directly as order statistics of ``copies`` uniforms
    (1 - U(j) is the product of V(i) ** (1 / (copies - i + 1)) for i <= j), so
    a row repeated a billion times still costs ``size`` keys.
    """
    take = F.least(copies, F.lit(size)).cast("int")
    steps = F.transform(
        F.sequence(F.lit(1), take),
        lambda i: F.log(uniform_key(seed, *cols, i)) / (copies - i + 1).cast("double"),
    )
    return F.transform(
        F.sequence(F.lit(1), take),
        lambda j: -F.expm1(F.aggregate(F.slice(steps, 1, j), F.lit(0.0), lambda a, x: a + x)),
    )
