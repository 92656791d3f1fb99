"""Click activity: monthly totals, the most-clicked parts and seeded category samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierscope.functions.sampling import smallest_copy_keys, uniform_key
from tierscope.schema import SITE_CLICKS

DEFAULT_MONTH = "2024/05"
DEFAULT_SITE = "main"
TOP_K = 1500
SAMPLE_SIZE = 10
SAMPLE_SEED = 20240501
CATEGORY = ["part_class", "part_category"]
CLICK_COLUMNS = [f.name for f in SITE_CLICKS.fields]


def site_month_clicks(clicks: DataFrame, month: str = DEFAULT_MONTH, site: str = DEFAULT_SITE) -> DataFrame:
    """Click records of one month folder on one site, compared exactly."""
    return clicks.where((F.col("click_month") == month) & (F.col("site") == site))


def click_totals(month_clicks: DataFrame) -> DataFrame:
    """Sum of clicks per part and manufacturer as written; null when every count is null."""
    return month_clicks.groupBy("part", "manufacturer").agg(F.sum("clicks").alias("click_count"))


def top_clicked_parts(totals: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """The ``top_k`` pairs with the most clicks; ties by part, then manufacturer, nulls last."""
    order = [
        F.col("click_count").desc_nulls_last(),
        F.col("part").asc_nulls_last(),
        F.col("manufacturer").asc_nulls_last(),
    ]
    return totals.orderBy(*order).limit(top_k).select("part", "manufacturer", "click_count")


def _first_per_group(keyed: DataFrame, size: int, *tie_break: str) -> DataFrame:
    w = Window.partitionBy(*CATEGORY).orderBy("__key", *tie_break)
    return keyed.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= size)


def category_row_samples(month_clicks: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``size`` click rows per class and category, a uniform draw without replacement.

    Identical rows are first counted, so a row delivered many times is one
    record with a multiplicity; it then takes part as that many rows through
    the smallest of its copies' random keys. The keyed rows are ranked per
    category with a per-group limit that Spark applies before the shuffle.
    """
    copies = month_clicks.groupBy(*CLICK_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    row = [F.col(c) for c in CLICK_COLUMNS]
    keyed = copies.select(
        *CLICK_COLUMNS, F.explode(smallest_copy_keys(seed, F.col("__copies"), size, *row)).alias("__key")
    )
    return _first_per_group(keyed, size, *CLICK_COLUMNS).select(*CATEGORY, "part")


def category_part_samples(month_clicks: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``size`` distinct part numbers per class and category, each equally likely."""
    parts = month_clicks.where(F.col("part").isNotNull()).select(*CATEGORY, "part").distinct()
    keyed = parts.withColumn("__key", uniform_key(seed, *[F.col(c) for c in CATEGORY], F.col("part")))
    return _first_per_group(keyed, size, "part").select(*CATEGORY, "part")


# Relative error of the lossy click summary, as a fraction of all clicks.
SUMMARY_EPSILON = 0.001

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("part", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)


def _lossy_click_summary(epsilon: float):
    """Per-task weighted lossy counting over Arrow batches.

    Each entry keeps the clicks counted since it was (re)inserted and the most
    it can have missed before that. After each batch, entries whose count
    plus possible miss is at most epsilon times the clicks seen so far are
    dropped. Every surviving count is at most epsilon * (task's clicks) below
    the truth and never above it, and the table stays near 1 / epsilon entries.
    """

    def summarize(batches):
        import pandas as pd

        keys = ["part", "manufacturer", "part_null", "mfr_null"]
        table = pd.DataFrame(columns=keys + ["count", "miss"]).set_index(keys)
        seen = 0.0
        for pdf in batches:
            pdf = pdf[pdf["clicks"].notna()]
            if pdf.empty:
                continue
            frame = pd.DataFrame(
                {
                    "part": pdf["part"].fillna(""),
                    "manufacturer": pdf["manufacturer"].fillna(""),
                    "part_null": pdf["part"].isna(),
                    "mfr_null": pdf["manufacturer"].isna(),
                    "clicks": pdf["clicks"].astype("int64"),
                }
            )
            batch = frame.groupby(keys)["clicks"].sum()
            fresh = batch.index.difference(table.index)
            table = table.reindex(table.index.union(batch.index))
            table.loc[fresh, "count"] = 0
            table.loc[fresh, "miss"] = epsilon * seen
            table.loc[batch.index, "count"] = table.loc[batch.index, "count"] + batch
            seen += float(batch.sum())
            table = table[table["count"] + table["miss"] > epsilon * seen]
        out = table.reset_index()
        if out.empty:
            return
        yield pd.DataFrame(
            {
                "part": out["part"].where(~out["part_null"].astype(bool), None),
                "manufacturer": out["manufacturer"].where(~out["mfr_null"].astype(bool), None),
                "click_count": out["count"].astype("int64"),
            }
        )

    return summarize


def approx_click_totals(month_clicks: DataFrame, epsilon: float = SUMMARY_EPSILON) -> DataFrame:
    """Click totals from per-task lossy summaries merged by a Spark aggregation.

    Each total is at most epsilon times all clicks below the exact total and
    never above it; pairs whose every count is null never appear.
    """
    rows = month_clicks.select("part", "manufacturer", "clicks")
    partial = rows.mapInPandas(_lossy_click_summary(epsilon), _SUMMARY_SCHEMA)
    return partial.groupBy("part", "manufacturer").agg(F.sum("click_count").alias("click_count"))


def approx_top_clicked_parts(
    month_clicks: DataFrame, top_k: int = TOP_K, epsilon: float = SUMMARY_EPSILON
) -> DataFrame:
    """The most-clicked pairs from the bounded-error summary, ordered as the exact list."""
    return top_clicked_parts(approx_click_totals(month_clicks, epsilon), top_k)
