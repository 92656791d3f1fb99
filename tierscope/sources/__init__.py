"""Readers for the offer feed, click records and watchlist, and table writers."""

from tierscope.sources.sinks import (
    write_avro,
    write_avro_and_csv,
    write_csv,
    write_parquet,
    read_avro,
    read_saved_table,
)
from tierscope.sources.tables import (
    read_offers,
    read_offers_of_year,
    read_site_month,
    read_part_watchlist,
    read_site_clicks,
    stream_offers,
    stream_site_clicks,
)

__all__ = [
    "read_offers",
    "read_offers_of_year",
    "read_site_month",
    "read_site_clicks",
    "read_part_watchlist",
    "stream_offers",
    "stream_site_clicks",
    "write_parquet",
    "write_csv",
    "write_avro",
    "write_avro_and_csv",
    "read_avro",
    "read_saved_table",
]
