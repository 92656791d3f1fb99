"""Declared schemas and the column groups the price job is keyed on."""

from __future__ import annotations

from pyspark.sql import types as T

TIER = T.StructType(
    [
        T.StructField("quantity", T.LongType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)
LADDER = T.ArrayType(TIER, True)

OFFERS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("observed_on", T.StringType(), True),
        T.StructField("part", T.StringType(), True),
        T.StructField("listed_part", T.StringType(), True),
        T.StructField("manufacturer", T.StringType(), True),
        T.StructField("distributor", T.StringType(), True),
        T.StructField("stock_note", T.StringType(), True),
        T.StructField("item_no", T.StringType(), True),
        T.StructField("package_type", T.StringType(), True),
        T.StructField("date_code", T.StringType(), True),
        T.StructField("custom_date_code", T.StringType(), True),
        T.StructField("min_qty", T.LongType(), True),
        T.StructField("order_multiple", T.LongType(), True),
        T.StructField("stock", T.LongType(), True),
        T.StructField("buy_url", T.StringType(), True),
        T.StructField("ladder", LADDER, True),
    ]
)

# Offers whose ladders are priced in the currency that each row names.
OFFER_ARCHIVE = T.StructType([*OFFERS.fields, T.StructField("currency", T.StringType(), True)])

EXCHANGE_RATES = T.StructType(
    [
        T.StructField("rate_id", T.LongType(), True),
        T.StructField("rate_date", T.DateType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("usd_rate", T.DoubleType(), True),
    ]
)

SITE_CLICKS = T.StructType(
    [
        T.StructField("click_month", T.StringType(), True),
        T.StructField("site", T.StringType(), True),
        T.StructField("part", T.StringType(), True),
        T.StructField("manufacturer", T.StringType(), True),
        T.StructField("clicks", T.LongType(), True),
        T.StructField("part_class", T.StringType(), True),
        T.StructField("part_category", T.StringType(), True),
    ]
)

PART_WATCHLIST = T.StructType(
    [
        T.StructField("watch_id", T.LongType(), True),
        T.StructField("part", T.StringType(), True),
        T.StructField("manufacturer", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("added_at", T.TimestampType(), True),
    ]
)

OFFER_COLUMNS = [f.name for f in OFFERS.fields]

# The nine columns that identify one distributor listing over time.
LISTING = [
    "region",
    "distributor",
    "manufacturer",
    "part",
    "package_type",
    "custom_date_code",
    "date_code",
    "item_no",
    "listing_key",
]

# The listing columns in the order joins, groupings and windows use them: the
# most selective first, so sorts on them mostly resolve on the first column.
LISTING_KEYS = [
    "listing_key",
    "part",
    "manufacturer",
    "distributor",
    "region",
    "item_no",
    "package_type",
    "custom_date_code",
    "date_code",
]

# A market is the peer group a quote is compared with.
MARKET = ["region", "round_no", "part", "manufacturer"]

# A quote is one distributor's ladder in one market.
QUOTE = MARKET + ["distributor", "ladder"]

# Columns of a kept offer: listing, round, order terms, stock, ladder, quote maximum.
KEPT = LISTING + ["round_no", "min_qty", "order_multiple", "stock", "ladder", "quote_max"]

# Columns of a current price point.
CURRENT_POINT = LISTING + [
    "round_no",
    "min_qty",
    "order_multiple",
    "stock",
    "quote_max",
    "price",
    "quantity",
]

RANGE_STATS = [
    "min_price",
    "max_price",
    "q1_price",
    "q3_price",
    "median_price",
    "mean_price",
    "std_price",
]

# Labels that become 'Unspecified' when missing.
FILLED_LABELS = ["item_no", "package_type", "date_code", "custom_date_code"]
UNSPECIFIED = "Unspecified"
