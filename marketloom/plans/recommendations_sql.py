"""The recommendation queries in DuckDB SQL. Generated IDs and explanation text are omitted."""

from marketloom.plans.common_sql import (
    CATALOG_CTE,
    REQUESTS_CTE,
    RESPONSES_CTE,
    SEARCHES_CTE,
    finite_or_null,
    floor_timestamp,
    ranked_offers_cte,
)

PREVIEW_OFFERS = f"""
WITH {CATALOG_CTE},
wishes AS (SELECT 1 AS wish_no, 'посуда' AS category, 'VORLULEQO' AS brand, 3000 AS max_price),
{ranked_offers_cte("wishes", "wish_no")}
SELECT rank_no, ordinal, product_id, name, amount, score, category_met, brand_met, price_met
FROM ranked_offers JOIN catalog USING (ordinal)
"""

CALL_PREFERENCES_CTE = f"""wishes AS (
    SELECT call_id, nullif(category, '') AS category, nullif(brand, '') AS brand,
        nullif({finite_or_null("max_price")}, 0) AS max_price
    FROM shopper_calls WHERE command = 'recommendations')"""

REQUEST_EVENTS = f"""
WITH {CALL_PREFERENCES_CTE}
SELECT call_id,
    concat_ws(',', CASE WHEN category IS NOT NULL THEN 'category' END, CASE WHEN brand IS NOT NULL THEN 'brand' END,
        CASE WHEN max_price IS NOT NULL THEN 'max_price' END) AS wish_names,
    category, brand, max_price
FROM wishes
"""

OFFERS_TO_CALLS = f"""
WITH {CATALOG_CTE}, {CALL_PREFERENCES_CTE}, {ranked_offers_cte("wishes", "call_id")}
SELECT call_id, rank_no, ordinal, product_id, score
FROM wishes LEFT JOIN ranked_offers USING (call_id) LEFT JOIN catalog USING (ordinal)
"""

ALLOWED_OFFERS = f"""
WITH {CATALOG_CTE}, {REQUESTS_CTE}, {ranked_offers_cte("requests", "partition_no, msg_offset", "NOT banned")}
SELECT partition_no, msg_offset, rank_no, ordinal, product_id, score FROM ranked_offers JOIN catalog USING (ordinal)
"""

OFFERS_TO_REQUESTS = f"""
WITH {CATALOG_CTE}, {REQUESTS_CTE}, {ranked_offers_cte("requests", "partition_no, msg_offset")}
SELECT partition_no, msg_offset, rank_no, request_id, user_id, ordinal, product_id, score,
    concat_ws('; ', CASE WHEN category_met THEN 'category' END, CASE WHEN brand_met THEN 'brand' END,
        CASE WHEN price_met THEN 'price' END) AS matched
FROM ranked_offers JOIN requests USING (partition_no, msg_offset) JOIN catalog USING (ordinal)
"""

OUTCOMES_CTE = f"""{REQUESTS_CTE}, {RESPONSES_CTE},
outcomes AS (
    SELECT request.msg_ts, request.partition_no, request.msg_offset, request.user_id,
        reply.partition_no AS reply_partition, reply.msg_offset AS reply_offset,
        (epoch_us(reply.msg_ts) - epoch_us(request.msg_ts)) // 1000 AS wait_ms, coalesce(len(items), 0)::INT AS offers
    FROM requests request LEFT JOIN responses reply ON reply.msg_key = nullif(request.user_id, '')
        AND epoch_us(reply.msg_ts) - epoch_us(request.msg_ts) BETWEEN 0 AND 30000000
    QUALIFY row_number() OVER (
        PARTITION BY request.partition_no, request.msg_offset
        ORDER BY reply.msg_ts, reply.partition_no, reply.msg_offset) = 1)"""

FIRST_REPLIES = f"WITH {OUTCOMES_CTE} SELECT * EXCLUDE (msg_ts) FROM outcomes"

HOURLY_LATENCY = f"""
WITH {OUTCOMES_CTE},
hours AS (
    SELECT {floor_timestamp("msg_ts", 3600)} AS hour_start, count(*) AS requests, count(wait_ms) AS answered,
        list(wait_ms ORDER BY wait_ms) FILTER (wait_ms IS NOT NULL) AS waits
    FROM outcomes GROUP BY ALL)
SELECT hour_start, requests, answered, requests - answered AS timed_out, waits[(answered + 1) // 2] AS median_wait_ms,
    waits[(95 * answered + 99) // 100] AS p95_wait_ms
FROM hours
"""

COVERAGE = f"""
WITH {RESPONSES_CTE},
listed AS (
    SELECT category, (SELECT count(*) FROM offers WHERE offers.product_id = c.product_id) AS times
    FROM catalog_products c WHERE product_id <> ''
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ordinal DESC) = 1)
SELECT category, count(*) AS products, count(*) FILTER (times > 0) AS offered_products, sum(times)::BIGINT AS offers,
    max(times) AS top_offers, offered_products / products AS coverage
FROM listed GROUP BY category
"""

DEMAND_AND_SUPPLY = f"""
WITH {CATALOG_CTE}, {REQUESTS_CTE},
supply AS (SELECT lower(category) AS label, amount FROM catalog WHERE category <> '' AND NOT banned),
demand AS (
    SELECT lower(category) AS label, CASE WHEN max_price IS NOT NULL
        THEN (SELECT count(*) FROM supply WHERE supply.label = lower(category) AND amount <= max_price)
            END AS affordable
    FROM requests WHERE category <> '')
SELECT label AS category, count(demand.label) AS requests,
    (SELECT count(*) FROM supply WHERE supply.label = labels.label) AS products, count(affordable) AS budget_requests,
    avg(affordable) AS avg_affordable, count(*) FILTER (affordable = 0) AS priced_out
FROM (SELECT label FROM supply UNION SELECT label FROM demand) labels LEFT JOIN demand USING (label)
GROUP BY labels.label
"""

PROFILES = f"""
WITH {SEARCHES_CTE}, {REQUESTS_CTE},
activity AS (
    SELECT user_id, count(*) FILTER (searched) AS searches, count(*) FILTER (NOT searched) AS requests,
        max(msg_ts) AS last_seen
    FROM (SELECT user_id, msg_ts, true AS searched FROM searches UNION ALL SELECT user_id, msg_ts, false FROM requests)
    WHERE user_id <> '' GROUP BY ALL)
SELECT user_id, searches, requests,
    (SELECT lower(category) AS wish FROM requests r WHERE r.user_id = activity.user_id AND category <> ''
        GROUP BY wish ORDER BY count(*) DESC, wish LIMIT 1) AS top_category,
    (SELECT lower(brand) AS wish FROM requests r WHERE r.user_id = activity.user_id AND brand <> ''
        GROUP BY wish ORDER BY count(*) DESC, wish LIMIT 1) AS top_brand,
    (SELECT median(max_price) FROM requests r WHERE r.user_id = activity.user_id) AS median_budget, last_seen
FROM activity
"""

PRECEDING_SEARCHES = f"""
WITH {SEARCHES_CTE}, {REQUESTS_CTE}
SELECT r.partition_no, r.msg_offset, r.user_id, query_text, (epoch_us(r.msg_ts) - epoch_us(s.msg_ts)) // 1000 AS gap_ms
FROM requests r LEFT JOIN searches s ON s.user_id = nullif(r.user_id, '') AND query_text IS NOT NULL
    AND epoch_us(r.msg_ts) - epoch_us(s.msg_ts) BETWEEN 0 AND 1800000000
QUALIFY row_number() OVER (
    PARTITION BY r.partition_no, r.msg_offset ORDER BY s.msg_ts DESC, s.partition_no DESC, s.msg_offset DESC) = 1
"""
