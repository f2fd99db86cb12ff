"""The search queries in DuckDB SQL. Generated user IDs are omitted."""

from marketloom.plans.common_sql import CATALOG_CTE, SEARCHES_CTE, parse_decimal

PHRASE_MATCHES = f"""
WITH {CATALOG_CTE}
SELECT ordinal, product_id, name, brand, category FROM catalog WHERE contains(text, lower('НАДЁЖН'))
"""

SEARCH_EVENTS = """
SELECT call_id, coalesce(user_id, '') = '' AS anonymous, query_text,
    coalesce(cardinality(filters), 0)::INT AS filter_count, 'product_search' AS event_type, called_at AS sent_at
FROM shopper_calls WHERE command = 'search'
"""

SEARCH_HITS = f"""
WITH {CATALOG_CTE},
hits AS (
    SELECT call_id, (row_number() OVER (PARTITION BY call_id ORDER BY ordinal))::INT AS hit_no, ordinal
    FROM shopper_calls JOIN catalog ON contains(text, lower(query_text))
    WHERE command = 'search' QUALIFY hit_no <= coalesce(hit_limit, 10))
SELECT hits.*, name, amount, price.currency, brand, category FROM hits JOIN catalog USING (ordinal)
"""

FILTERED_HITS = f"""
WITH {CATALOG_CTE},
calls AS (
    SELECT call_id, lower(query_text) AS phrase, coalesce(hit_limit, 10) AS hit_limit,
        lower(nullif(filters['category'], '')) AS only_category, lower(nullif(filters['brand'], '')) AS only_brand,
        {parse_decimal("filters['max_price']")} AS budget
    FROM shopper_calls WHERE command = 'search')
SELECT call_id, (row_number() OVER (PARTITION BY call_id ORDER BY ordinal))::INT AS hit_no, ordinal, product_id
FROM calls JOIN catalog ON contains(text, phrase)
WHERE NOT banned AND (only_category IS NULL OR only_category = lower(category))
    AND (only_brand IS NULL OR only_brand = lower(brand)) AND (budget IS NULL OR amount <= budget)
QUALIFY hit_no <= hit_limit
"""

MATCHES_CTE = f"""{SEARCHES_CTE}, {CATALOG_CTE},
phrases AS (
    SELECT lower(query_text) AS phrase, count(*) AS search_count, count(DISTINCT user_id) AS unique_users,
        max(msg_ts) AS last_searched
    FROM searches WHERE query_text IS NOT NULL GROUP BY ALL),
matches AS (SELECT phrase, search_count, ordinal FROM phrases JOIN catalog ON contains(text, phrase))"""

UNANSWERED_QUERIES = f"""
WITH {MATCHES_CTE}
SELECT phrase AS query_text, search_count, unique_users, last_searched FROM phrases ANTI JOIN matches USING (phrase)
"""

CORRECTIONS = f"""
WITH {MATCHES_CTE}
SELECT typed.phrase AS query_text, typed.search_count, meant.phrase AS correction,
    meant.search_count AS correction_searches
FROM (FROM phrases ANTI JOIN matches USING (phrase)) typed, (FROM phrases SEMI JOIN matches USING (phrase)) meant
WHERE abs(length(typed.phrase) - length(meant.phrase)) <= 1 AND EXISTS (
    SELECT 1 FROM range(length(typed.phrase) + 1) places(n)
    WHERE typed.phrase[:n] = meant.phrase[:n]
        AND (typed.phrase[n + 2:] IN (meant.phrase[n + 1:], meant.phrase[n + 2:])
            OR typed.phrase[n + 1:] = meant.phrase[n + 2:]
            OR typed.phrase[n + 2] || typed.phrase[n + 1] || typed.phrase[n + 3:] = meant.phrase[n + 1:]))
QUALIFY row_number() OVER (PARTITION BY typed.phrase ORDER BY meant.search_count DESC, meant.phrase) = 1
"""

PRODUCT_POPULARITY = f"""
WITH {MATCHES_CTE},
placed AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY ordinal) AS place FROM matches)
SELECT ordinal, product_id, coalesce(sum(search_count), 0)::BIGINT AS matched_searches,
    count(phrase) AS matched_queries,
    coalesce(sum(search_count) FILTER (place <= 10), 0)::BIGINT AS shown_searches
FROM catalog LEFT JOIN placed USING (ordinal) GROUP BY ALL
"""

HIT_COUNTS = f"""
WITH {MATCHES_CTE},
totals AS (SELECT phrase, count(*) AS hits, min(ordinal) AS first_ordinal FROM matches GROUP BY ALL)
SELECT partition_no, msg_offset, query_text, coalesce(hits, 0) AS hit_count, first_ordinal
FROM searches LEFT JOIN totals ON phrase = lower(query_text)
"""

SESSIONS = f"""
WITH {SEARCHES_CTE},
marked AS (
    SELECT *, row_number() OVER in_time AS place,
        coalesce(epoch_us(msg_ts) - epoch_us(lag(msg_ts) OVER in_time) > 1800000000, true) AS opens
    FROM searches WHERE user_id <> ''
        WINDOW in_time AS (PARTITION BY user_id ORDER BY msg_ts, partition_no, msg_offset))
SELECT user_id, min(msg_ts) AS session_start, max(msg_ts) AS session_end, count(*) AS searches,
    count(DISTINCT query_text) AS distinct_queries, first(query_text ORDER BY place) AS first_query,
    last(query_text ORDER BY place) AS last_query
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY place) AS session_no FROM marked)
GROUP BY user_id, session_no
"""
