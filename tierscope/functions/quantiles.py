"""Exact and approximate per-group distribution statistics.

Exact quantiles are nearest-rank: the value at position ceil(p * n) of the
group's n non-null values in ascending order, never interpolated.

The exact path never gathers a group's rows in one place. Rows are first
counted per (group, value) with map-side partial aggregation, so a hot group
shrinks to its distinct values before any shuffle; a running count over those
distinct values (a sort-based window that spills to disk) then finds each rank.
Mean and sample deviation come from the same counts, in two passes for
numerical stability.

The approximate path keeps one bounded quantile sketch per group and suits
groups too large even for their distinct values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_V = "__value"
_N = "__rows"
_W = "__weight"


def nearest_rank_stats(
    df: DataFrame,
    keys: list[str],
    value: str | Column,
    quantiles: dict[str, float],
    *,
    moments: dict[str, str] | None = None,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per group of ``keys`` (nulls grouping together) with exact statistics.

    ``quantiles`` maps output names to fractions. ``moments`` maps any of
    ``count``, ``min``, ``max``, ``mean``, ``stddev`` to output names. ``sums``
    adds per-group sums of further row expressions, computed in the same pass.
    Groups whose values are all null appear with null statistics and a count of 0.
    """
    v = F.col(value) if isinstance(value, str) else value
    moments = moments or {}
    sums = sums or {}
    counted = (
        df.select(*keys, v.alias(_V), *[c.alias(name) for name, c in sums.items()])
        .groupBy(*keys, _V)
        .agg(F.count(F.lit(1)).alias(_N), *[F.sum(name).alias(name) for name in sums])
    )
    ranked = _ranked(counted, keys, sums)
    aggs = _statistics(quantiles, moments, lambda found: found)
    return ranked.groupBy(*keys).agg(*aggs, *[F.sum(name).alias(name) for name in sums])


def _ranked(counted: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Distinct values with their weight, the running weight, and the group's weight and sum."""
    weight = F.when(F.col(_V).isNotNull(), F.col(_N)).otherwise(F.lit(0))
    ordered, whole = _windows(keys)
    return counted.select(
        *keys,
        _V,
        weight.alias(_W),
        F.sum(weight).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__cum"),
        F.sum(weight).over(whole).alias("__n"),
        F.sum(weight * F.col(_V)).over(whole).alias("__sum"),
        *sums,
    )


def _windows(keys: list[str]) -> tuple[WindowSpec, WindowSpec]:
    """A group's values in ascending order, and all of them at once."""
    ordered = Window.partitionBy(*keys).orderBy(F.col(_V).asc_nulls_first())
    return ordered, ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _statistics(quantiles: dict[str, float], moments: dict[str, str], of: Callable[[Column], Column]) -> list[Column]:
    """The statistics of ranked values; ``of`` says over which rows an aggregate runs."""
    n = of(F.max("__n"))
    found: list[Column] = []
    for name, p in quantiles.items():
        target = F.ceil(F.lit(float(p)) * F.col("__n"))
        found.append(of(F.min(F.when(F.col("__cum") >= target, F.col(_V)))).alias(name))
    if "count" in moments:
        found.append(n.alias(moments["count"]))
    if "min" in moments:
        found.append(of(F.min(_V)).alias(moments["min"]))
    if "max" in moments:
        found.append(of(F.max(_V)).alias(moments["max"]))
    if "mean" in moments:
        found.append(F.try_divide(of(F.max("__sum")), n).alias(moments["mean"]))
    if "stddev" in moments:
        centred = F.col(_W) * F.pow(F.col(_V) - F.try_divide(F.col("__sum"), F.col("__n")), 2)
        ss = of(F.sum(F.when(F.col(_W) > 0, centred)))
        found.append(F.sqrt(F.try_divide(ss, n - 1)).alias(moments["stddev"]))
    return found


def sorted_rank_stats(
    df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], *, moments: dict[str, str] | None = None
) -> DataFrame:
    """As :func:`nearest_rank_stats`, for rows that are already dealt to tasks by some of ``keys``.

    Where few rows share a value, counting them in a hash table only fills
    memory. Here each task sorts its rows once and reads every statistic from
    that order, holding one group at a time, on disk where it is large.
    """
    ordered, whole = _windows(keys)
    alike = F.count(F.lit(1)).over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
    is_first = F.row_number().over(ordered) == F.rank().over(ordered)
    values = df.select(*keys, F.col(value).alias(_V))
    counted = values.select(*keys, _V, alike.alias(_N), is_first.alias("__first")).where("__first")
    found = _statistics(quantiles, moments or {}, lambda aggregate: aggregate.over(whole))
    stats = _ranked(counted, keys, {}).select(*keys, *found, F.row_number().over(ordered).alias("__row"))
    return stats.where(F.col("__row") == 1).drop("__row")


def approx_quantile_stats(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    *,
    accuracy: int = 1000,
    moments: dict[str, str] | None = None,
) -> DataFrame:
    """As :func:`nearest_rank_stats`, quantiles from one bounded sketch per group.

    Each quantile is an input value whose rank is within n / ``accuracy`` of
    the exact rank; min, max, mean and deviation are exact aggregates.
    """
    moments = moments or {}
    names = list(quantiles)
    sketch = F.percentile_approx(F.col(value), [float(quantiles[k]) for k in names], accuracy)
    aggs: list[Column] = [sketch.alias("__q")]
    simple = {
        "count": F.count(value),
        "min": F.min(value),
        "max": F.max(value),
        "mean": F.avg(value),
        "stddev": F.stddev_samp(value),
    }
    for kind, out in moments.items():
        aggs.append(simple[kind].alias(out))
    grouped = df.groupBy(*keys).agg(*aggs)
    picked = [F.get(F.col("__q"), i).alias(k) for i, k in enumerate(names)]
    rest = [c for c in grouped.columns if c not in keys and c != "__q"]
    return grouped.select(*keys, *picked, *rest)
