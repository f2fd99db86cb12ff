"""Statistics queries in DuckDB SQL. Approximate aggregations are computed exactly here."""

from marketloom.plans.common_sql import (
    PRODUCTS_CTE,
    REQUESTS_CTE,
    SEARCHES_CTE,
    floor_timestamp,
)

CATEGORY_STATS = f"""
WITH {PRODUCTS_CTE}
SELECT category, count(*) AS total_products, avg(amount) AS avg_price, count(DISTINCT brand) AS brands_count
FROM products WHERE NOT banned GROUP BY ALL
"""

BRAND_STATS = f"""
WITH {PRODUCTS_CTE}
SELECT brand, count(*) AS total_products, avg(amount) AS avg_price FROM products WHERE NOT banned GROUP BY ALL
"""

CATEGORY_BRAND_STATS = f"""
WITH {PRODUCTS_CTE}
SELECT category, brand, count(*) AS product_count, avg(amount) AS avg_price, min(amount) AS min_price,
    max(amount) AS max_price
FROM products WHERE NOT banned GROUP BY ALL
"""

SORTED_PRICES = f"""
WITH {PRODUCTS_CTE}
SELECT category, list(amount ORDER BY amount) AS amounts
FROM products WHERE NOT banned AND amount IS NOT NULL GROUP BY ALL
"""

SEARCH_POPULARITY = f"""
WITH {SEARCHES_CTE}
SELECT query_text, count(*) AS search_count, count(DISTINCT user_id) AS unique_users
FROM searches WHERE query_text IS NOT NULL GROUP BY ALL
"""

TRENDING_QUERIES = f"""
WITH {SEARCHES_CTE},
daily AS (
    SELECT (msg_ts AT TIME ZONE 'UTC')::DATE AS search_day, lower(query_text) AS phrase, count(*) AS searches
    FROM searches WHERE query_text <> '' GROUP BY ALL)
SELECT today.search_day,
    (row_number() OVER (
        PARTITION BY today.search_day ORDER BY today.searches - coalesce(previous.searches, 0) DESC, today.phrase
    ))::INT AS rank_no,
    today.phrase AS query_text, today.searches, coalesce(previous.searches, 0) AS previous_searches
FROM daily today LEFT JOIN daily previous
    ON previous.phrase = today.phrase AND previous.search_day = today.search_day - 1
WHERE today.searches > coalesce(previous.searches, 0)
QUALIFY rank_no <= 10
"""

ACTIVE_USERS = f"""
WITH {SEARCHES_CTE}, {REQUESTS_CTE},
activity AS (
    SELECT user_id, (msg_ts AT TIME ZONE 'UTC')::DATE AS active_day
    FROM (SELECT user_id, msg_ts FROM searches UNION ALL SELECT user_id, msg_ts FROM requests) WHERE user_id <> '')
SELECT active_day, count(*) AS records, count(DISTINCT user_id) AS daily_users,
    (SELECT count(DISTINCT user_id) FROM activity recent WHERE today.active_day - recent.active_day BETWEEN 0 AND 6)
        AS weekly_users
FROM activity today GROUP BY active_day
"""

DASHBOARD_TOTALS = f"""
WITH {PRODUCTS_CTE}
SELECT dimension, CASE dimension WHEN 'category' THEN category ELSE brand END AS label, count(*) AS total_products,
    count(amount) AS priced_products, avg(amount) AS avg_price
FROM products, (VALUES ('category'), ('brand')) dimensions(dimension) WHERE NOT banned GROUP BY ALL
"""

WINDOW_STATS = f"""
WITH {PRODUCTS_CTE}
SELECT {floor_timestamp("msg_ts", 30)} AS window_start, category, count(*) AS total_products, avg(amount) AS avg_price,
    count(DISTINCT brand) AS brands_count
FROM products WHERE NOT banned GROUP BY ALL
"""

HOURLY_SEARCH_POPULARITY = f"""
WITH {SEARCHES_CTE}
SELECT {floor_timestamp("msg_ts", 3600)} AS hour_start, query_text, count(*) AS search_count,
    count(DISTINCT user_id) AS unique_users
FROM searches WHERE query_text IS NOT NULL GROUP BY ALL
"""
