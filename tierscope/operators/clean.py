"""Cleaning, validation and deduplication of raw offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.labels import (
    fill_unspecified,
    half_of_month,
    listing_key,
    observation_date,
    region_of,
    round_of,
    round_since,
)
from tierscope.schema import FILLED_LABELS, OFFER_COLUMNS

# Regions whose offers are not sold into the target market.
EXCLUDED_REGIONS = ["Europe", "Asia"]

CLEAN_COLUMNS = OFFER_COLUMNS + ["region", "half", "month_no", "round_no", "listing_key"]


def normalize_part_numbers(offers: DataFrame) -> DataFrame:
    """Upper-case the searched and listed part numbers; nothing is trimmed."""
    return offers.withColumns({"part": F.upper("part"), "listed_part": F.upper("listed_part")})


def derive_offer_labels(offers: DataFrame, base_year: int | None = None) -> DataFrame:
    """Add region, half, month_no, round_no and listing_key, then fill missing labels.

    Rounds count within their year, or from ``base_year`` on where it is given,
    so that those of a feed of several years follow each other.

    The listing key is built from the raw labels before they are filled, so a
    null, an empty and a 'null' label stay three listings. The date is parsed
    once in its own projection and the rounds derive from it.
    """
    dated = offers.withColumn("__day", observation_date(F.col("observed_on")))
    day = F.col("__day")
    halves = dated.withColumn("half", half_of_month(day))
    derived = halves.withColumns(
        {
            "region": region_of(F.col("stock_note")),
            "month_no": F.month(day),
            "round_no": round_of(F.month(day), F.col("half")) if base_year is None else round_since(base_year, day),
            "listing_key": listing_key(),
        }
    ).drop("__day")
    return derived.withColumns({c: fill_unspecified(F.col(c)) for c in FILLED_LABELS})


def sellable(offers: DataFrame) -> DataFrame:
    """Offers one can buy now: a buy link, stock, a ladder, and not a Europe or Asia listing."""
    return offers.where(
        F.col("buy_url").isNotNull()
        & (F.col("stock") > 0)
        & F.col("ladder").isNotNull()
        & (F.size("ladder") > 0)
        & ~F.col("region").isin(*EXCLUDED_REGIONS)
    )


def clean_offers(offers: DataFrame, base_year: int | None = None) -> DataFrame:
    """Normalised, labelled and filtered offers; repeated rows are kept."""
    labelled = derive_offer_labels(normalize_part_numbers(offers), base_year)
    return labelled.transform(sellable).select(*CLEAN_COLUMNS)


def _bad_tier(t: Column) -> Column:
    price = t["price"]
    return (
        t["quantity"].isNull()
        | price.isNull()
        | (t["quantity"] < 1)
        | (price < 0)
        | F.isnan(price)
        | price.isin(float("inf"), float("-inf"))
    )


# Validation checks, in report order: (name, failing condition).
def validation_checks() -> list[tuple[str, Column]]:
    ladder = F.col("ladder")
    return [
        ("bad_date", observation_date(F.col("observed_on")).isNull()),
        ("no_part", F.col("part").isNull() | F.col("part").rlike(r"^\s*$")),
        ("no_ladder", ladder.isNull() | (F.size(ladder) == 0)),
        ("bad_tier", F.coalesce(F.exists(ladder, _bad_tier), F.lit(False))),
    ]


def with_reasons(offers: DataFrame) -> DataFrame:
    """Offers with ``reasons``: the names of the checks each row fails, in check order."""
    flags = [F.when(cond, F.lit(name)) for name, cond in validation_checks()]
    return offers.select(*OFFER_COLUMNS, F.filter(F.array(*flags), lambda r: r.isNotNull()).alias("reasons"))


def validate_offers(offers: DataFrame) -> DataFrame:
    """Rows that fail at least one check, with all their columns and their reasons."""
    return with_reasons(offers).where(F.size("reasons") > 0)


def passing_offers(offers: DataFrame) -> DataFrame:
    """Rows that pass every check, columns unchanged."""
    return with_reasons(offers).where(F.size("reasons") == 0).select(*OFFER_COLUMNS)


def dedupe_offers(offers: DataFrame) -> DataFrame:
    """One row per distinct raw row; nulls equal nulls and ladders compare tier by tier."""
    return offers.select(*OFFER_COLUMNS).distinct()


COLLISION_KEYS = [
    "distributor",
    "part",
    "manufacturer",
    "item_no",
    "package_type",
    "custom_date_code",
    "date_code",
    "min_qty",
    "order_multiple",
]


def listing_key_collisions(clean: DataFrame) -> DataFrame:
    """Groups that look alike once labels are filled yet carry several listing keys."""
    return (
        clean.groupBy(*COLLISION_KEYS)
        .agg(F.count_distinct("listing_key").alias("listing_keys"), F.count(F.lit(1)).alias("offers"))
        .where(F.col("listing_keys") > 1)
    )
