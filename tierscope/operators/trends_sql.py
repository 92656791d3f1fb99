"""DuckDB SQL stating what the trend queries return, used to test them."""

from __future__ import annotations

from tierscope.operators.price_sql import LISTING_SQL, nearest_rank_sql, price_query

ROUND_PRICE_CHANGES_SQL = price_query(
    f"""SELECT {LISTING_SQL}, quantity, round_no, median_price, points,
      lag(round_no) OVER w AS previous_round, lag(median_price) OVER w AS previous_median_price,
      100.0 * (median_price - lag(median_price) OVER w) / nullif(lag(median_price) OVER w, 0) AS change_pct
    FROM (
      SELECT {LISTING_SQL}, quantity, round_no, {nearest_rank_sql('price', 0.5)} AS median_price, count(price) AS points
      FROM history_points GROUP BY {LISTING_SQL}, quantity, round_no)
    WINDOW w AS (PARTITION BY {LISTING_SQL}, quantity ORDER BY round_no)"""
)

LADDER_DISCOUNT_DEPTH_SQL = price_query(
    f"""SELECT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, quote_max,
      lo.quantity AS smallest_quantity, lo.price AS price_at_smallest,
      hi.quantity AS largest_quantity, hi.price AS price_at_largest,
      100.0 * (lo.price - hi.price) / nullif(lo.price, 0) AS discount_pct
    FROM (
      SELECT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, quote_max,
        min({{'quantity': quantity, 'price': price}}) AS lo, max({{'quantity': quantity, 'price': price}}) AS hi
      FROM current_prices GROUP BY {LISTING_SQL}, round_no, min_qty, order_multiple, stock, quote_max)"""
)

DISTRIBUTOR_SHARE_SQL = price_query(
    """SELECT h.part, h.manufacturer, h.distributor, h.points,
      h.points / sum(h.points) OVER (PARTITION BY h.part, h.manufacturer) AS share_of_points,
      coalesce(w.cheapest_points, 0) AS cheapest_points,
      coalesce(w.cheapest_points, 0) / nullif(sum(coalesce(w.cheapest_points, 0)) OVER (PARTITION BY h.part, h.manufacturer), 0)
        AS share_of_cheapest
    FROM (SELECT part, manufacturer, distributor, count(*) AS points FROM current_prices GROUP BY ALL) h
    LEFT JOIN (
      SELECT part, manufacturer, distributor, count(*) AS cheapest_points FROM (
        SELECT *, row_number() OVER (PARTITION BY part, manufacturer, quantity ORDER BY price, distributor, listing_key) AS rn
        FROM current_prices) WHERE rn = 1 GROUP BY ALL) w
      ON h.part = w.part AND h.manufacturer = w.manufacturer AND h.distributor = w.distributor"""
)
