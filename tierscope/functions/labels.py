"""Label cleaning: part numbers, regions, half-month rounds, listing keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierscope.schema import UNSPECIFIED

# A calendar date yyyy-MM-dd, alone or followed by 'T' or a space and more.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|\z)"

# Stock-note keywords in precedence order, and the region each one names.
REGION_KEYWORDS = [("americas", "Americas"), ("europe", "Europe"), ("asia", "Asia")]

# Labelled segments of the listing key, in key order: (label, column).
LISTING_KEY_SEGMENTS = [
    ("distributor", "distributor"),
    ("din=", "item_no"),
    ("package=", "package_type"),
    ("custom_dateCode=", "custom_date_code"),
    ("dateCode=", "date_code"),
    ("minQty=", "min_qty"),
    ("multiple=", "order_multiple"),
]

# Spellings of a missing label.
MISSING_LABELS = ["", "null"]


def observation_date(observed_on: Column) -> Column:
    """The observation date when ``observed_on`` starts with a real calendar date, else null."""
    return F.when(
        observed_on.rlike(DATE_PREFIX),
        F.try_to_date(F.substring(observed_on, 1, 10), "yyyy-MM-dd"),
    )


def half_of_month(day: Column) -> Column:
    """1 for days 1-14, 2 from the 15th; null for a null date."""
    return F.when(F.dayofmonth(day) < 15, F.lit(1)).when(day.isNotNull(), F.lit(2))


def round_of(month: Column, half: Column) -> Column:
    """Half-month round of the year, 1 to 24."""
    return (F.lit(2) * (month - 1) + half).cast("int")


def round_since(base_year: int, day: Column) -> Column:
    """Half-month round counted from January of ``base_year``, which has rounds 1 to 24."""
    return (24 * (F.year(day) - base_year)).cast("int") + round_of(F.month(day), half_of_month(day))


def region_of(stock_note: Column) -> Column:
    """Region named by a stock note; the first keyword that matches wins."""
    note = F.lower(stock_note)
    expr = None
    for keyword, region in REGION_KEYWORDS:
        hit = note.contains(keyword)
        expr = F.when(hit, region) if expr is None else expr.when(hit, region)
    return expr.otherwise(UNSPECIFIED)


def listing_key() -> Column:
    """Pipe-joined labelled segments identifying a listing; a null value drops its segment."""
    return F.concat_ws(
        "|", *[F.concat(F.lit(label), F.col(c).cast("string")) for label, c in LISTING_KEY_SEGMENTS]
    )


def fill_unspecified(c: Column) -> Column:
    """'Unspecified' for a null, empty or 'null' label."""
    return F.when(c.isNull() | c.isin(*MISSING_LABELS), F.lit(UNSPECIFIED)).otherwise(c)
