"""DuckDB SQL stating what the click and report queries return, used to test them."""

from __future__ import annotations

from tierscope.operators.price_sql import (
    CURRENT_POINT_SQL,
    LISTING_SQL,
    RANGE_STATS_SQL,
    listing_match,
    price_query,
)

SITE_MONTH_CLICKS_SQL = "SELECT * FROM site_clicks WHERE click_month = '2024/05' AND site = 'main'"

CLICK_TOTALS_SQL = f"""
SELECT part, manufacturer, CAST(sum(clicks) AS BIGINT) AS click_count
FROM ({SITE_MONTH_CLICKS_SQL}) GROUP BY part, manufacturer
"""

TOP_CLICKED_PARTS_SQL = f"""
SELECT part, manufacturer, click_count FROM ({CLICK_TOTALS_SQL})
ORDER BY click_count DESC NULLS LAST, part ASC NULLS LAST, manufacturer ASC NULLS LAST
LIMIT 1500
"""

TOP_STEP_SQL = f"top AS ({TOP_CLICKED_PARTS_SQL})"
CARRIERS_STEP_SQL = """carriers AS (
  SELECT part, count(DISTINCT distributor) AS number_of_carrier, count(DISTINCT manufacturer) AS number_of_mfr
  FROM current_prices GROUP BY part)"""
POPULAR_STEP_SQL = """popular AS (
  SELECT DISTINCT c.*, t.click_count, k.number_of_carrier, k.number_of_mfr
  FROM current_prices c JOIN top t ON c.part = t.part AND c.manufacturer = t.manufacturer
  LEFT JOIN carriers k ON c.part = k.part)"""

POPULAR_CURRENT_PRICES_SQL = price_query(
    f"SELECT {CURRENT_POINT_SQL}, click_count, number_of_carrier, number_of_mfr FROM popular",
    TOP_STEP_SQL,
    CARRIERS_STEP_SQL,
    POPULAR_STEP_SQL,
)

POPULAR_PRICE_RANGES_SQL = price_query(
    f"""SELECT DISTINCT {', '.join('r.' + c for c in LISTING_SQL.split(', '))}, r.quantity,
      {', '.join('r.' + c for c in RANGE_STATS_SQL.split(', '))}, t.click_count
    FROM ranges r JOIN top t ON r.part = t.part AND r.manufacturer = t.manufacturer""",
    TOP_STEP_SQL,
)

POPULAR_PARTS_REPORT_SQL = price_query(
    f"""SELECT {', '.join('p.' + c for c in CURRENT_POINT_SQL.split(', '))}, p.click_count, p.number_of_carrier,
      p.number_of_mfr, {', '.join('r.' + c for c in RANGE_STATS_SQL.split(', '))}
    FROM popular p LEFT JOIN ranges r ON {listing_match('p', 'r')} AND p.quantity = r.quantity""",
    TOP_STEP_SQL,
    CARRIERS_STEP_SQL,
    POPULAR_STEP_SQL,
)

_CURVE = "{'quantity': quantity, 'price': price, 'stock': stock, 'min_price': min_price, 'median_price': median_price, 'max_price': max_price}"

PRICE_CURVES_SQL = price_query(
    f"""SELECT {LISTING_SQL}, list({_CURVE} ORDER BY quantity, price, stock) AS curve
    FROM with_history h
    WHERE EXISTS (SELECT 1 FROM part_watchlist w WHERE upper(w.part) = h.part
                  AND (w.manufacturer IS NULL OR w.manufacturer = h.manufacturer))
    GROUP BY {LISTING_SQL}"""
)

POPULAR_PART_CURVES_SQL = price_query(
    f"""SELECT {', '.join('h.' + c for c in LISTING_SQL.split(', '))}, t.click_count,
      list({{'quantity': h.quantity, 'price': h.price, 'stock': h.stock, 'min_price': h.min_price,
             'median_price': h.median_price, 'max_price': h.max_price}} ORDER BY h.quantity, h.price, h.stock) AS curve
    FROM with_history h JOIN top t ON h.part = t.part AND h.manufacturer = t.manufacturer
    GROUP BY {', '.join('h.' + c for c in LISTING_SQL.split(', '))}, t.click_count""",
    TOP_STEP_SQL,
)

TOP_PARTS_WITHOUT_OFFERS_SQL = price_query(
    """SELECT t.part, t.manufacturer, t.click_count,
      EXISTS (SELECT 1 FROM current_prices c WHERE c.part = upper(t.part) AND c.manufacturer = t.manufacturer) AS case_match
    FROM top t
    WHERE NOT EXISTS (SELECT 1 FROM current_prices c WHERE c.part = t.part AND c.manufacturer = t.manufacturer)""",
    TOP_STEP_SQL,
)
