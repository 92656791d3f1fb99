"""Quote scoring against market medians, the outlier audit and outlier fences.

A quote is one distributor's ladder in one market (region, round, part,
manufacturer). Its median and maximum depend only on the ladder, so they are
read from the ladder itself; each distinct quote then votes once in its
market's median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.ladder import first_price_rise, nearest_rank_element, tier_prices
from tierscope.functions.quantiles import approx_quantile_stats, nearest_rank_stats
from tierscope.schema import KEPT, MARKET, QUOTE

# Outlier thresholds on a quote's ratios to its market median. A quote is
# audited above the upper bounds and kept strictly inside them: a ratio of
# exactly 20 is neither audited nor kept, a max ratio of exactly 50 is kept.
RATIO_LIMIT = 20.0
MAX_RATIO_LIMIT = 50.0
# Lower bounds; very cheap quotes pass, only negative ratios fail.
MIN_RATIO = 0.0
MIN_MAX_RATIO = 0.0

SCORE_COLUMNS = QUOTE + ["market_median", "quote_median", "quote_max", "ratio", "max_ratio"]


def with_quote_prices(df: DataFrame) -> DataFrame:
    """Add quote_median and quote_max read from each row's ladder.

    The sorted prices are computed once in their own projection and both
    statistics read them.
    """
    prices = F.col("__prices")
    return (
        df.withColumn("__prices", tier_prices("ladder"))
        .withColumns(
            {
                "quote_median": nearest_rank_element(prices, 0.5),
                "quote_max": F.get(prices, F.size(prices) - 1),
            }
        )
        .drop("__prices")
    )


def quote_price_stats(clean: DataFrame) -> DataFrame:
    """One row per distinct quote with the median and maximum of its tier prices."""
    return with_quote_prices(clean.select(*QUOTE).distinct())


def market_medians(quotes: DataFrame) -> DataFrame:
    """Nearest-rank median of the quote medians of each market, each quote voting once."""
    return nearest_rank_stats(quotes, MARKET, "quote_median", {"market_median": 0.5})


def approx_market_medians(quotes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Market medians from one bounded quantile sketch per market."""
    return approx_quantile_stats(quotes, MARKET, "quote_median", {"market_median": 0.5}, accuracy=accuracy)


def _ratios() -> dict[str, Column]:
    return {
        "ratio": F.try_divide(F.col("quote_median"), F.col("market_median")),
        "max_ratio": F.try_divide(F.col("quote_max"), F.col("market_median")),
    }


def quote_scores(quotes: DataFrame, medians: DataFrame) -> DataFrame:
    """Each quote with its market median and its two ratios to it.

    Markets match by plain equality, so a quote with a null market column
    gets a null median and null ratios.
    """
    return quotes.join(medians, MARKET, "left").withColumns(_ratios()).select(*SCORE_COLUMNS)


def is_audited(
    ratio_limit: float = RATIO_LIMIT,
    max_ratio_limit: float = MAX_RATIO_LIMIT,
    min_ratio: float = MIN_RATIO,
    min_max_ratio: float = MIN_MAX_RATIO,
) -> Column:
    """A quote priced far from its market; a null ratio never qualifies."""
    r, m = F.col("ratio"), F.col("max_ratio")
    return (r > ratio_limit) | (m > max_ratio_limit) | (r < min_ratio) | (m < min_max_ratio)


def is_kept(
    ratio_limit: float = RATIO_LIMIT,
    max_ratio_limit: float = MAX_RATIO_LIMIT,
    min_ratio: float = MIN_RATIO,
    min_max_ratio: float = MIN_MAX_RATIO,
) -> Column:
    """A quote inside the thresholds; written on its own, not as the audit's negation."""
    r, m = F.col("ratio"), F.col("max_ratio")
    return (r >= min_ratio) & (r < ratio_limit) & (m >= min_max_ratio) & (m <= max_ratio_limit)


def outlier_audit(scores: DataFrame, **limits: float) -> DataFrame:
    """Quotes priced far from their market's median, over every round."""
    return scores.where(is_audited(**limits))


def kept_offers(clean: DataFrame, medians: DataFrame, **limits: float) -> DataFrame:
    """Cleaned offers whose quote passes the outlier test.

    Each offer is scored in place from its own ladder and joined to its
    market's median on the four scalar market columns, which gives the same
    answer as matching its quote on the ladder without shuffling ladders. Rows
    with a null market column or distributor are dropped.
    """
    scored = (
        with_quote_prices(clean.where(F.col("distributor").isNotNull()))
        .join(medians, MARKET, "inner")
        .withColumns(_ratios())
    )
    return scored.where(is_kept(**limits)).select(*KEPT)


def suffix_columns(df: DataFrame, keep: list[str], suffix: str) -> DataFrame:
    """Append ``_suffix`` to every column not in ``keep``, all renamed at once."""
    return df.toDF(*[c if c in keep else f"{c}_{suffix}" for c in df.columns])


def outlier_fences(
    df: DataFrame,
    keys: list[str],
    value: str,
    *,
    k_std: float = 5.0,
    k_iqr: float = 5.0,
    low_factor: float = 0.1,
    high_factor: float = 10.0,
) -> DataFrame:
    """Per-group summary of ``value`` with outlier bounds; returns bounds, not flagged rows.

    Standard-deviation fences are mean -/+ k_std * stddev and IQR fences are
    median -/+ k_iqr * IQR, infinite for a single value. The final bounds widen
    the IQR fences to at least low_factor and high_factor times the median.
    Columns other than the keys carry the suffix ``_<value>``.
    """
    stats = nearest_rank_stats(
        df,
        keys,
        value,
        {"median": 0.5, "q1": 0.25, "q3": 0.75},
        moments={"mean": "mean", "stddev": "stddev", "count": "n"},
    )
    single = F.col("n") == 1
    neg_inf, pos_inf = F.lit(float("-inf")), F.lit(float("inf"))
    iqr = F.col("q3") - F.col("q1")
    fenced = stats.withColumns(
        {
            "IQR": iqr,
            "std_outlier_lb": F.when(single, neg_inf).otherwise(F.col("mean") - k_std * F.col("stddev")),
            "std_outlier_up": F.when(single, pos_inf).otherwise(F.col("mean") + k_std * F.col("stddev")),
            "iqr_outlier_lb": F.when(single, neg_inf).otherwise(F.col("median") - k_iqr * iqr),
            "iqr_outlier_up": F.when(single, pos_inf).otherwise(F.col("median") + k_iqr * iqr),
        }
    ).withColumns(
        {
            "outlier_lb": F.least(F.col("iqr_outlier_lb"), F.col("median") * low_factor),
            "outlier_up": F.greatest(F.col("iqr_outlier_up"), F.col("median") * high_factor),
        }
    )
    ordered = fenced.select(
        *keys,
        "median",
        "q1",
        "q3",
        "mean",
        "stddev",
        "IQR",
        "std_outlier_lb",
        "std_outlier_up",
        "iqr_outlier_lb",
        "iqr_outlier_up",
        "outlier_lb",
        "outlier_up",
    )
    return suffix_columns(ordered, keys, value)


def offer_tiers(df: DataFrame, *cols: str) -> DataFrame:
    """One row per ladder tier with ``cols``, the tier's price and its quantity."""
    return df.select(*cols, F.explode("ladder").alias("__tier")).select(
        *cols, F.col("__tier.price").alias("price"), F.col("__tier.quantity").alias("quantity")
    )


def price_outlier_fences(clean: DataFrame) -> DataFrame:
    """Outlier fences of each market's tier prices; every tier of every row counts."""
    return outlier_fences(offer_tiers(clean, *MARKET), MARKET, "price")


def fence_outlier_tiers(clean: DataFrame, fences: DataFrame) -> DataFrame:
    """Distinct tiers priced outside their market's final outlier bounds."""
    tiers = offer_tiers(clean, *MARKET, "distributor", "listing_key")
    bounds = fences.select(*MARKET, "outlier_lb_price", "outlier_up_price")
    out = tiers.join(bounds, MARKET, "inner").where(
        F.col("price").isNotNull()
        & ((F.col("price") < F.col("outlier_lb_price")) | (F.col("price") > F.col("outlier_up_price")))
    )
    return out.select(
        *MARKET, "distributor", "listing_key", "quantity", "price", "outlier_lb_price", "outlier_up_price"
    ).distinct()


def distributor_price_ratio(scores: DataFrame) -> DataFrame:
    """Per distributor and round: scored quotes, their median ratio and how many were audited."""
    scored = scores.where(F.col("ratio").isNotNull())
    stats = nearest_rank_stats(
        scored,
        ["distributor", "round_no"],
        "ratio",
        {"median_ratio": 0.5},
        moments={"count": "quotes"},
        sums={"audited": is_audited().cast("long")},
    )
    return stats.select("distributor", "round_no", "quotes", "median_ratio", "audited")


def nonmonotone_ladders(clean: DataFrame) -> DataFrame:
    """Distinct quotes whose ladder charges more per unit at a larger break than at the one before."""
    return (
        clean.select(*QUOTE)
        .distinct()
        .withColumn("first_rise_quantity", first_price_rise("ladder"))
        .where(F.col("first_rise_quantity").isNotNull())
    )
