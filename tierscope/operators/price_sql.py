"""DuckDB SQL stating what the price queries return, used to test them.

The statements follow the plain formulation of each rule: quotes are built by
exploding ladders and grouping on the ladder itself, kept offers join back on
the whole quote, and the history grid uses two separate joins. The Spark
operators compute the same rows with fewer shuffles, so these statements
check those rewrites independently. Tables are views named ``offers``,
``site_clicks`` and ``part_watchlist``.
"""

from __future__ import annotations

LISTING_SQL = "region, distributor, manufacturer, part, package_type, custom_date_code, date_code, item_no, listing_key"


def listing_match(a: str, b: str) -> str:
    """SQL equality of the nine listing columns of relations ``a`` and ``b``."""
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in LISTING_SQL.split(", "))


def listing_of(a: str) -> str:
    return ", ".join(f"{a}.{c}" for c in LISTING_SQL.split(", "))


def price_at_sql(ladder: str, quantity: str) -> str:
    """Price of the tier with the largest break <= quantity, the later of equal breaks."""
    return (
        f"(list_max(list_filter(list_transform({ladder}, lambda t, i: "
        f"{{'q': coalesce(t.quantity, 0), 'i': i, 'p': coalesce(t.price, 0.0)}}), "
        f"lambda s: s.q <= {quantity}))).p"
    )


def nearest_rank_sql(value: str, fraction: float) -> str:
    """Nearest-rank quantile: the value at position ceil(fraction * n) of the sorted non-null values."""
    return (
        f"CASE WHEN count({value}) > 0 THEN list_sort(list({value}) FILTER (WHERE {value} IS NOT NULL))"
        f"[CAST(ceil({fraction} * count({value})) AS BIGINT)] END"
    )


def _fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} = 'null' THEN 'Unspecified' ELSE {c} END AS {c}"


DATED_OFFERS_SQL = """
SELECT *,
  CASE WHEN regexp_full_match(substr(observed_on, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND (length(observed_on) = 10 OR substr(observed_on, 11, 1) IN ('T', ' '))
       THEN CAST(try_strptime(substr(observed_on, 1, 10), '%Y-%m-%d') AS DATE) END AS obs_date
FROM offers
"""

CLEAN_OFFERS_SQL = f"""
WITH labelled AS (
  SELECT *,
    CASE WHEN contains(lower(stock_note), 'americas') THEN 'Americas'
         WHEN contains(lower(stock_note), 'europe') THEN 'Europe'
         WHEN contains(lower(stock_note), 'asia') THEN 'Asia'
         ELSE 'Unspecified' END AS region,
    CAST(CASE WHEN obs_date IS NULL THEN NULL WHEN day(obs_date) < 15 THEN 1 ELSE 2 END AS INTEGER) AS half,
    CAST(month(obs_date) AS INTEGER) AS month_no,
    concat_ws('|', 'distributor' || distributor, 'din=' || item_no, 'package=' || package_type,
              'custom_dateCode=' || custom_date_code, 'dateCode=' || date_code,
              'minQty=' || CAST(min_qty AS VARCHAR), 'multiple=' || CAST(order_multiple AS VARCHAR)) AS listing_key
  FROM ({DATED_OFFERS_SQL})
)
SELECT request_id, fetched_at, observed_on, upper(part) AS part, upper(listed_part) AS listed_part,
  manufacturer, distributor, stock_note, {_fill('item_no')}, {_fill('package_type')}, {_fill('date_code')},
  {_fill('custom_date_code')}, min_qty, order_multiple, stock, buy_url, ladder, region, half, month_no,
  CAST(2 * (month_no - 1) + half AS INTEGER) AS round_no, listing_key
FROM labelled
WHERE buy_url IS NOT NULL AND stock > 0 AND ladder IS NOT NULL AND len(ladder) > 0
  AND region NOT IN ('Europe', 'Asia')
"""

OFFER_COLUMNS_SQL = (
    "request_id, fetched_at, observed_on, part, listed_part, manufacturer, distributor, stock_note, item_no, "
    "package_type, date_code, custom_date_code, min_qty, order_multiple, stock, buy_url, ladder"
)

VALIDATE_OFFERS_SQL = f"""
WITH checked AS (
  SELECT *,
    obs_date IS NULL AS bad_date,
    part IS NULL OR regexp_full_match(part, '\\s*') AS no_part,
    ladder IS NULL OR len(ladder) = 0 AS no_ladder,
    coalesce(list_bool_or(list_transform(ladder, lambda t: t.quantity IS NULL OR t.price IS NULL
      OR t.quantity < 1 OR t.price < 0 OR isnan(t.price) OR isinf(t.price))), false) AS bad_tier
  FROM ({DATED_OFFERS_SQL})
), reasoned AS (
  SELECT *, list_filter([CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN no_part THEN 'no_part' END,
    CASE WHEN no_ladder THEN 'no_ladder' END, CASE WHEN bad_tier THEN 'bad_tier' END],
    lambda r: r IS NOT NULL) AS reasons
  FROM checked
)
SELECT {OFFER_COLUMNS_SQL}, reasons FROM reasoned WHERE len(reasons) > 0
"""

DEDUPE_OFFERS_SQL = f"SELECT DISTINCT {OFFER_COLUMNS_SQL} FROM offers"

LISTING_KEY_COLLISIONS_SQL = f"""
SELECT distributor, part, manufacturer, item_no, package_type, custom_date_code, date_code, min_qty, order_multiple,
  count(DISTINCT listing_key) AS listing_keys, count(*) AS offers
FROM ({CLEAN_OFFERS_SQL})
GROUP BY ALL HAVING count(DISTINCT listing_key) > 1
"""

LATEST_ROUND_SQL = f"SELECT CAST(max(round_no) AS INTEGER) AS latest_round FROM ({CLEAN_OFFERS_SQL})"

# Shared chain of named steps; each query selects from the step it needs.
PRICE_STEPS_SQL = f"""
clean AS ({CLEAN_OFFERS_SQL}),
latest AS (SELECT max(round_no) AS r FROM clean),
quote_tiers AS (
  SELECT region, round_no, part, manufacturer, distributor, ladder, t.price AS price
  FROM (SELECT region, round_no, part, manufacturer, distributor, ladder, unnest(ladder) AS t FROM clean)
),
quotes AS (
  SELECT region, round_no, part, manufacturer, distributor, ladder,
    {nearest_rank_sql('price', 0.5)} AS quote_median, max(price) AS quote_max
  FROM quote_tiers GROUP BY region, round_no, part, manufacturer, distributor, ladder
),
medians AS (
  SELECT region, round_no, part, manufacturer, {nearest_rank_sql('quote_median', 0.5)} AS market_median
  FROM quotes GROUP BY region, round_no, part, manufacturer
),
scores AS (
  SELECT q.region, q.round_no, q.part, q.manufacturer, q.distributor, q.ladder, m.market_median,
    q.quote_median, q.quote_max,
    q.quote_median / nullif(m.market_median, 0) AS ratio, q.quote_max / nullif(m.market_median, 0) AS max_ratio
  FROM medians m RIGHT JOIN quotes q
    ON m.region = q.region AND m.round_no = q.round_no AND m.part = q.part AND m.manufacturer = q.manufacturer
),
audit AS (SELECT * FROM scores WHERE ratio > 20 OR max_ratio > 50 OR ratio < 0 OR max_ratio < 0),
kept AS (
  SELECT {listing_of('c')}, c.round_no, c.min_qty, c.order_multiple, c.stock, c.ladder, s.quote_max
  FROM clean c LEFT JOIN scores s
    ON c.region = s.region AND c.round_no = s.round_no AND c.part = s.part AND c.manufacturer = s.manufacturer
   AND c.distributor = s.distributor AND c.ladder = s.ladder
  WHERE s.ratio < 20 AND s.ratio >= 0 AND s.max_ratio <= 50 AND s.max_ratio >= 0
),
current_offers AS (SELECT * FROM kept WHERE round_no = (SELECT r FROM latest)),
history_offers AS (SELECT * FROM kept WHERE round_no >= (SELECT r FROM latest) - 6),
current_points AS (
  SELECT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, quote_max, t.price AS price, t.quantity AS quantity
  FROM (SELECT *, unnest(ladder) AS t FROM current_offers)
  UNION ALL
  SELECT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, quote_max,
    {price_at_sql('ladder', 'stock')} AS price, stock AS quantity
  FROM current_offers
),
current_prices AS (
  SELECT DISTINCT * FROM current_points
  WHERE (stock >= quantity OR stock IS NULL) AND (min_qty <= quantity OR min_qty IS NULL)
    AND price > 0 AND quantity > 0
),
break_quantities AS (
  SELECT DISTINCT {LISTING_SQL}, t.quantity AS quantity FROM (SELECT *, unnest(ladder) AS t FROM history_offers)
),
stock_quantities AS (SELECT DISTINCT {LISTING_SQL}, stock AS quantity FROM current_offers),
at_stocks AS (
  SELECT h.*, s.quantity AS quantity FROM history_offers h LEFT JOIN stock_quantities s ON {listing_match('h', 's')}
),
at_breaks AS (
  SELECT h.*, b.quantity AS quantity FROM history_offers h LEFT JOIN break_quantities b ON {listing_match('h', 'b')}
),
history_points AS (
  SELECT DISTINCT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, ladder, price, quantity FROM (
    SELECT *, {price_at_sql('ladder', 'quantity')} AS price FROM at_stocks
    UNION ALL
    SELECT *, {price_at_sql('ladder', 'quantity')} AS price FROM at_breaks
  )
  WHERE price > 0 AND (stock >= quantity OR stock IS NULL) AND (min_qty <= quantity OR min_qty IS NULL)
),
ranges AS (
  SELECT {LISTING_SQL}, quantity, min(price) AS min_price, max(price) AS max_price,
    {nearest_rank_sql('price', 0.25)} AS q1_price, {nearest_rank_sql('price', 0.75)} AS q3_price,
    {nearest_rank_sql('price', 0.5)} AS median_price, avg(price) AS mean_price, stddev_samp(price) AS std_price
  FROM history_points GROUP BY {LISTING_SQL}, quantity
),
with_history AS (
  SELECT c.*, r.min_price, r.max_price, r.q1_price, r.q3_price, r.median_price, r.mean_price, r.std_price
  FROM current_prices c LEFT JOIN ranges r ON {listing_match('c', 'r')} AND c.quantity = r.quantity
)
"""


def price_query(select: str, *steps: str) -> str:
    """A statement over the shared price steps, with optional further named steps."""
    more = "".join(f", {step}" for step in steps)
    return f"WITH {PRICE_STEPS_SQL}{more} {select}"


CURRENT_POINT_SQL = f"{LISTING_SQL}, round_no, min_qty, order_multiple, stock, quote_max, price, quantity"
KEPT_SQL = f"{LISTING_SQL}, round_no, min_qty, order_multiple, stock, ladder, quote_max"
SCORE_SQL = "region, round_no, part, manufacturer, distributor, ladder, market_median, quote_median, quote_max, ratio, max_ratio"
RANGE_STATS_SQL = "min_price, max_price, q1_price, q3_price, median_price, mean_price, std_price"

QUOTE_PRICE_STATS_SQL = price_query("SELECT * FROM quotes")
MARKET_MEDIANS_SQL = price_query("SELECT * FROM medians")
QUOTE_SCORES_SQL = price_query(f"SELECT {SCORE_SQL} FROM scores")
OUTLIER_AUDIT_SQL = price_query(f"SELECT {SCORE_SQL} FROM audit")
KEPT_OFFERS_SQL = price_query(f"SELECT {KEPT_SQL} FROM kept")
CURRENT_OFFERS_SQL = price_query(f"SELECT {KEPT_SQL} FROM current_offers")
HISTORY_OFFERS_SQL = price_query(f"SELECT {KEPT_SQL} FROM history_offers")
OFFER_PRICE_TIERS_SQL = price_query(
    f"SELECT {KEPT_SQL}, t.price AS price, t.quantity AS quantity FROM (SELECT *, unnest(ladder) AS t FROM current_offers)"
)
PRICE_AT_STOCK_SQL = price_query(
    f"SELECT {KEPT_SQL}, {price_at_sql('ladder', 'stock')} AS price, stock AS quantity FROM current_offers"
)
CURRENT_PRICES_SQL = price_query(f"SELECT {CURRENT_POINT_SQL} FROM current_prices")
HISTORY_BREAK_QUANTITIES_SQL = price_query("SELECT * FROM break_quantities")
CURRENT_STOCK_QUANTITIES_SQL = price_query("SELECT * FROM stock_quantities")
QUANTITY_GRID_SQL = price_query(
    f"""SELECT {', '.join('h.' + c for c in KEPT_SQL.split(', '))}, g.quantity FROM history_offers h JOIN (
      SELECT DISTINCT * FROM (SELECT * FROM break_quantities UNION ALL SELECT * FROM stock_quantities)
      WHERE quantity IS NOT NULL) g ON {listing_match('h', 'g')}"""
)
HISTORY_PRICE_POINTS_SQL = price_query("SELECT * FROM history_points")
PRICE_RANGES_SQL = price_query(f"SELECT {LISTING_SQL}, quantity, {RANGE_STATS_SQL} FROM ranges")
CURRENT_WITH_HISTORY_SQL = price_query(f"SELECT {CURRENT_POINT_SQL}, {RANGE_STATS_SQL} FROM with_history")
CURRENT_VS_RANGE_SQL = price_query(
    f"""SELECT {CURRENT_POINT_SQL}, min_price, median_price, max_price,
      CASE WHEN min_price IS NULL THEN 'no_history' WHEN price < min_price THEN 'below'
           WHEN price > max_price THEN 'above' ELSE 'within' END AS position,
      100.0 * (price - median_price) / nullif(median_price, 0) AS pct_vs_median
    FROM with_history"""
)
LISTINGS_WITHOUT_CURRENT_PRICE_SQL = price_query(
    f"""SELECT {listing_of('h')}, CAST(max(h.round_no) AS INTEGER) AS last_round
    FROM history_offers h
    WHERE EXISTS (SELECT 1 FROM ranges r WHERE {listing_match('h', 'r')})
      AND NOT EXISTS (SELECT 1 FROM current_prices c WHERE {listing_match('h', 'c')})
    GROUP BY {listing_of('h')}"""
)
CARRIER_COUNTS_SQL = price_query(
    """SELECT part, count(DISTINCT distributor) AS number_of_carrier, count(DISTINCT manufacturer) AS number_of_mfr
    FROM current_prices GROUP BY part"""
)
CARRIER_COUNTS_BY_ROUND_SQL = price_query(
    """SELECT round_no, part, count(DISTINCT distributor) AS distributors, count(DISTINCT manufacturer) AS manufacturers,
      count(DISTINCT listing_key) AS listings, count(*) AS offers
    FROM kept GROUP BY round_no, part"""
)
LISTING_LIFECYCLE_SQL = price_query(
    f"""SELECT {LISTING_SQL}, CAST(min(round_no) AS INTEGER) AS first_round, CAST(max(round_no) AS INTEGER) AS last_round,
      count(DISTINCT round_no) AS rounds_seen, count(*) AS offers,
      coalesce(max(round_no) = (SELECT r FROM latest), false) AS in_latest
    FROM kept GROUP BY {LISTING_SQL}"""
)
BUYABLE_PRICES_NOW_SQL = f"""
WITH clean AS ({CLEAN_OFFERS_SQL}),
now AS (SELECT * FROM clean WHERE round_no = (SELECT max(round_no) FROM clean)),
points AS (
  SELECT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, t.price AS price, t.quantity AS quantity
  FROM (SELECT *, unnest(ladder) AS t FROM now)
  UNION ALL
  SELECT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, {price_at_sql('ladder', 'stock')}, stock FROM now
)
SELECT DISTINCT * FROM points
WHERE price > 0 AND quantity > 0 AND (stock >= quantity OR stock IS NULL) AND (min_qty <= quantity OR min_qty IS NULL)
"""

WATCHLIST_PRICES_SQL = price_query(
    f"""SELECT w.watch_id, {listing_of('o')}, o.stock, o.min_qty, o.order_multiple, w.quantity AS quantity,
      {price_at_sql('o.ladder', 'w.quantity')} AS unit_price,
      {price_at_sql('o.ladder', 'w.quantity')} * w.quantity AS extended_price,
      coalesce({price_at_sql('o.ladder', 'w.quantity')} > 0 AND w.quantity <= o.stock
        AND (o.min_qty IS NULL OR o.min_qty <= w.quantity), false) AS buyable
    FROM (SELECT DISTINCT * FROM current_offers) o
    JOIN part_watchlist w ON upper(w.part) = o.part AND (w.manufacturer IS NULL OR w.manufacturer = o.manufacturer)"""
)
CHEAPEST_CURRENT_OFFERS_SQL = price_query(
    """SELECT b.part, b.manufacturer, b.quantity, b.price, b.distributor, b.listing_key, n.listings FROM (
      SELECT *, row_number() OVER (PARTITION BY part, manufacturer, quantity ORDER BY price, distributor, listing_key) AS rn
      FROM current_prices) b
    JOIN (SELECT part, manufacturer, quantity, count(DISTINCT listing_key) AS listings FROM current_prices
          GROUP BY part, manufacturer, quantity) n
      ON b.part = n.part AND b.manufacturer = n.manufacturer AND b.quantity = n.quantity
    WHERE b.rn = 1"""
)


def _points_of(rows: str) -> str:
    return f"""SELECT DISTINCT * FROM (
      SELECT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, quote_max, t.price AS price, t.quantity AS quantity
      FROM (SELECT *, unnest(ladder) AS t FROM {rows})
      UNION ALL
      SELECT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, quote_max, {price_at_sql('ladder', 'stock')}, stock
      FROM {rows})
    WHERE (stock >= quantity OR stock IS NULL) AND (min_qty <= quantity OR min_qty IS NULL) AND price > 0 AND quantity > 0"""


LAST_KNOWN_PRICES_SQL = price_query(
    _points_of("last_rows"),
    f"""last_rows AS (
      SELECT k.* FROM kept k JOIN (SELECT {LISTING_SQL}, max(round_no) AS last FROM kept GROUP BY {LISTING_SQL}) m
        ON {listing_match('k', 'm')} AND k.round_no = m.last)""",
)
BACKFILL_CURRENT_PRICES_SQL = price_query(_points_of("kept"))
PRICE_AT_QUANTITIES_SQL = price_query(
    f"""SELECT DISTINCT {LISTING_SQL}, round_no, min_qty, order_multiple, stock, quote_max, q AS quantity,
      {price_at_sql('ladder', 'q')} AS unit_price,
      coalesce({price_at_sql('ladder', 'q')} > 0 AND q <= stock AND (min_qty IS NULL OR min_qty <= q), false) AS buyable
    FROM current_offers, (SELECT CAST(unnest([1, 10, 100, 1000, 10000]) AS BIGINT) AS q)"""
)
BACKFILL_PRICE_RANGES_SQL = price_query(
    f"""SELECT CAST(as_of_round AS INTEGER) AS as_of_round, {LISTING_SQL}, quantity, min(price) AS min_price,
      max(price) AS max_price, {nearest_rank_sql('price', 0.25)} AS q1_price, {nearest_rank_sql('price', 0.75)} AS q3_price,
      {nearest_rank_sql('price', 0.5)} AS median_price, avg(price) AS mean_price, stddev_samp(price) AS std_price
    FROM back_points GROUP BY as_of_round, {LISTING_SQL}, quantity""",
    "as_of_rounds AS (SELECT DISTINCT round_no AS as_of_round FROM kept)",
    """spread AS (SELECT r.as_of_round, k.* FROM as_of_rounds r
                 JOIN kept k ON k.round_no BETWEEN r.as_of_round - 6 AND r.as_of_round)""",
    "as_of_current AS (SELECT * FROM spread WHERE round_no = as_of_round)",
    f"""back_breaks AS (SELECT DISTINCT as_of_round, {LISTING_SQL}, t.quantity AS quantity
                       FROM (SELECT *, unnest(ladder) AS t FROM spread))""",
    f"back_stocks AS (SELECT DISTINCT as_of_round, {LISTING_SQL}, stock AS quantity FROM as_of_current)",
    f"""back_grid AS (SELECT h.*, g.quantity AS quantity FROM spread h
        JOIN (SELECT * FROM back_breaks UNION SELECT * FROM back_stocks) g
          ON h.as_of_round = g.as_of_round AND {listing_match('h', 'g')})""",
    f"""back_points AS (
      SELECT DISTINCT as_of_round, {LISTING_SQL}, round_no, min_qty, order_multiple, stock, ladder, price, quantity
      FROM (SELECT *, {price_at_sql('ladder', 'quantity')} AS price FROM back_grid)
      WHERE price > 0 AND (stock >= quantity OR stock IS NULL) AND (min_qty <= quantity OR min_qty IS NULL))""",
)
FENCES_STEP_SQL = f"""fences AS (
    SELECT region, round_no, part, manufacturer, median AS median_price, q1 AS q1_price, q3 AS q3_price,
      mean AS mean_price, sd AS stddev_price, q3 - q1 AS IQR_price,
      CASE WHEN n = 1 THEN CAST('-inf' AS DOUBLE) ELSE mean - 5 * sd END AS std_outlier_lb_price,
      CASE WHEN n = 1 THEN CAST('inf' AS DOUBLE) ELSE mean + 5 * sd END AS std_outlier_up_price,
      CASE WHEN n = 1 THEN CAST('-inf' AS DOUBLE) ELSE median - 5 * (q3 - q1) END AS iqr_outlier_lb_price,
      CASE WHEN n = 1 THEN CAST('inf' AS DOUBLE) ELSE median + 5 * (q3 - q1) END AS iqr_outlier_up_price,
      least(CASE WHEN n = 1 THEN CAST('-inf' AS DOUBLE) ELSE median - 5 * (q3 - q1) END, 0.1 * median) AS outlier_lb_price,
      greatest(CASE WHEN n = 1 THEN CAST('inf' AS DOUBLE) ELSE median + 5 * (q3 - q1) END, 10 * median) AS outlier_up_price
    FROM (
      SELECT region, round_no, part, manufacturer, count(price) AS n, {nearest_rank_sql('price', 0.5)} AS median,
        {nearest_rank_sql('price', 0.25)} AS q1, {nearest_rank_sql('price', 0.75)} AS q3,
        avg(price) AS mean, stddev_samp(price) AS sd
      FROM (SELECT region, round_no, part, manufacturer, unnest(ladder).price AS price FROM clean)
      GROUP BY region, round_no, part, manufacturer))"""
PRICE_OUTLIER_FENCES_SQL = price_query("SELECT * FROM fences", FENCES_STEP_SQL)
FENCE_OUTLIER_TIERS_SQL = price_query(
    """SELECT DISTINCT t.region, t.round_no, t.part, t.manufacturer, t.distributor, t.listing_key, t.quantity, t.price,
      f.outlier_lb_price, f.outlier_up_price
    FROM (SELECT region, round_no, part, manufacturer, distributor, listing_key, x.quantity AS quantity, x.price AS price
          FROM (SELECT *, unnest(ladder) AS x FROM clean)) t
    JOIN fences f ON t.region = f.region AND t.round_no = f.round_no AND t.part = f.part AND t.manufacturer = f.manufacturer
    WHERE t.price IS NOT NULL AND (t.price < f.outlier_lb_price OR t.price > f.outlier_up_price)""",
    FENCES_STEP_SQL,
)
DISTRIBUTOR_PRICE_RATIO_SQL = price_query(
    f"""SELECT distributor, round_no, count(*) AS quotes, {nearest_rank_sql('ratio', 0.5)} AS median_ratio,
      count(*) FILTER (WHERE ratio > 20 OR max_ratio > 50 OR ratio < 0 OR max_ratio < 0) AS audited
    FROM scores WHERE ratio IS NOT NULL GROUP BY distributor, round_no"""
)
NONMONOTONE_LADDERS_SQL = price_query(
    """SELECT region, round_no, part, manufacturer, distributor, ladder, quantity AS first_rise_quantity FROM (
      SELECT *, row_number() OVER (PARTITION BY region, round_no, part, manufacturer, distributor, ladder ORDER BY quantity, i) AS rn
      FROM (
        SELECT *, price > lag(price) OVER (PARTITION BY region, round_no, part, manufacturer, distributor, ladder
                                           ORDER BY quantity, i) AS rises
        FROM (SELECT region, round_no, part, manufacturer, distributor, ladder, t.quantity AS quantity, t.price AS price, i
              FROM (SELECT *, unnest(ladder) AS t, generate_subscripts(ladder, 1) AS i
                    FROM (SELECT DISTINCT region, round_no, part, manufacturer, distributor, ladder FROM clean)))
        WHERE quantity IS NOT NULL AND price IS NOT NULL)
      WHERE rises)
    WHERE rn = 1"""
)
ROUND_STAGE_COUNTS_SQL = price_query(
    """SELECT c.round_no, c.cleaned, coalesce(q.n, 0) AS quotes, coalesce(a.n, 0) AS audited, coalesce(k.n, 0) AS kept
    FROM (SELECT round_no, count(*) AS cleaned FROM clean GROUP BY round_no) c
    LEFT JOIN (SELECT round_no, count(*) AS n FROM quotes GROUP BY round_no) q ON c.round_no IS NOT DISTINCT FROM q.round_no
    LEFT JOIN (SELECT round_no, count(*) AS n FROM audit GROUP BY round_no) a ON c.round_no IS NOT DISTINCT FROM a.round_no
    LEFT JOIN (SELECT round_no, count(*) AS n FROM kept GROUP BY round_no) k ON c.round_no IS NOT DISTINCT FROM k.round_no"""
)
LATE_OFFERS_SQL = f"""
SELECT request_id, fetched_at, observed_on, part, distributor, round_no, round_end,
  CAST(floor((epoch_us(fetched_at) - epoch_us(round_end)) / 1000000) AS BIGINT) AS late_seconds
FROM (
  SELECT *, CAST(2 * (month(obs_date) - 1) + CASE WHEN day(obs_date) < 15 THEN 1 ELSE 2 END AS INTEGER) AS round_no,
    to_timestamp(epoch(CASE WHEN day(obs_date) < 15 THEN make_date(year(obs_date), month(obs_date), 15)
                            ELSE CAST(date_trunc('month', obs_date) + INTERVAL 1 MONTH AS DATE) END)) AS round_end
  FROM ({DATED_OFFERS_SQL}) WHERE obs_date IS NOT NULL)
WHERE epoch_us(fetched_at) >= epoch_us(round_end)
"""
