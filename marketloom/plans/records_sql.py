"""The record queries in DuckDB SQL."""

from marketloom.plans.common_sql import (
    ALL_LOGS_CTE,
    PRODUCTS_CTE,
    REQUESTS_CTE,
    SEARCHES_CTE,
    number,
    valid_json_records,
)

PARSED_PRODUCTS = f"""
WITH {PRODUCTS_CTE}
SELECT partition_no, msg_offset, log.msg_key AS product_key, log.msg_ts, product_id, name,
    doc ->> 'description' AS description, category, brand, amount, currency,
    CASE WHEN json_type(doc, '$.tags') = 'ARRAY'
        THEN coalesce(list_aggregate(doc ->> '$.tags[*]', 'string_agg', '|'), '') END AS tags_text,
    store_id, doc ->> 'created_at' AS created_at, {number("$.filter_passed_at")} AS filter_passed_at
FROM product_log log LEFT JOIN sent USING (partition_no, msg_offset)
"""

PARSED_SEARCHES = f"""
WITH {SEARCHES_CTE}
SELECT partition_no, msg_offset, log.msg_key AS user_key, log.msg_ts, user_id, query_text,
    doc ->> 'timestamp' AS sent_at, doc ->> 'event_type' AS event_type,
    CASE WHEN json_type(doc, '$.filters') = 'OBJECT' THEN len(json_keys(doc, '$.filters'))::INT END AS filter_count,
    doc ->> '$.filters.category' AS filter_category, doc ->> '$.filters.brand' AS filter_brand
FROM search_log log LEFT JOIN searches USING (partition_no, msg_offset)
"""

PARSED_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT partition_no, msg_offset, log.msg_key AS user_key, user_id, request_id, doc ->> 'timestamp' AS sent_at,
    category, brand, max_price,
    CASE WHEN json_type(doc, '$.preferences') = 'OBJECT' THEN len(json_keys(doc, '$.preferences'))::INT END
        AS wish_count
FROM request_log log LEFT JOIN requests USING (partition_no, msg_offset)
"""

MALFORMED_RECORDS = f"""
WITH {ALL_LOGS_CTE}
SELECT log_name, partition_no, msg_offset, msg_key, msg_value,
    CASE WHEN coalesce(msg_value, '') = '' THEN 'empty' WHEN json_valid(msg_value) THEN 'not_object'
        ELSE 'invalid_json' END AS fault
FROM logs WHERE json_type(TRY_CAST(msg_value AS JSON)) IS DISTINCT FROM 'OBJECT'
"""

PARTITION_HEALTH = f"""
WITH {ALL_LOGS_CTE}
SELECT log_name, partition_no, count(*) AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
    count(*) FILTER (epoch_us(newest) - epoch_us(msg_ts) > 30000000) AS late_records,
    count(*) FILTER (copy_no > 1) AS resends
FROM (
    SELECT *, msg_offset - max(msg_offset) OVER earlier - 1 AS skipped, max(msg_ts) OVER earlier AS newest,
        row_number() OVER (PARTITION BY log_name, partition_no, msg_key, msg_ts, msg_value) AS copy_no
    FROM logs
    WINDOW earlier AS (
        PARTITION BY log_name, partition_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY ALL
"""

FIELD_INVENTORY = f"""
WITH {ALL_LOGS_CTE}
SELECT log_name, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type) END AS json_type,
    count(*) AS records, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM {valid_json_records("logs")}, json_each(doc) field
GROUP BY ALL
"""

HOT_KEYS = f"""
WITH {ALL_LOGS_CTE}
SELECT log_name, msg_key, (sum(count(*)) OVER (PARTITION BY log_name))::BIGINT AS log_records,
    count(*) AS approx_records
FROM logs GROUP BY log_name, msg_key
QUALIFY msg_key <> '' AND 100 * approx_records >= log_records
"""

DISTINCT_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT msg_key, msg_ts, msg_value, request_id, partition_no, msg_offset FROM requests
QUALIFY row_number() OVER (PARTITION BY msg_key, msg_ts, msg_value ORDER BY partition_no, msg_offset) = 1
"""
