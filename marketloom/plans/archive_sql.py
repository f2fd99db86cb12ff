"""The archive queries in DuckDB SQL, excluding processing timestamps and formatting-dependent JSON text."""

from marketloom.plans.common_sql import (
    ALL_LOGS_CTE,
    PRODUCTS_CTE,
    VALID_LINES_CTE,
    matches_product_key,
)

ARCHIVED_PRODUCTS = """
SELECT partition_no, msg_offset, topic, epoch_us(msg_ts) // 1000 AS timestamp_ms, nullif(msg_key, '') AS msg_key,
    coalesce(json_type(TRY_CAST(msg_value AS JSON)) <> 'NULL', false) AS has_data,
    TRY_CAST(msg_value AS JSON) ->> '$.name' AS name
FROM product_log
"""

APPROVED_LINES = f"""
WITH {PRODUCTS_CTE}
SELECT product_id, name, amount, 'approved' AS filter_status,
    list_unique(json_keys(doc) || ['filter_passed_at', 'filter_status'])::INT AS field_count
FROM products WHERE NOT banned
"""

TOPIC_HEADS = f"""
WITH {PRODUCTS_CTE},
records AS (
    SELECT 'shop-products' AS topic, msg_ts, partition_no, msg_offset, msg_key FROM product_log
    UNION ALL SELECT 'filtered-products', msg_ts, partition_no, msg_offset, msg_key FROM products WHERE NOT banned
    UNION ALL SELECT 'client-searches', msg_ts, partition_no, msg_offset, msg_key FROM search_log
    UNION ALL SELECT 'client-recommendations', msg_ts, partition_no, msg_offset, msg_key FROM request_log)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY msg_ts, partition_no, msg_offset))::INT AS record_no,
    partition_no, msg_offset, nullif(msg_key, '') AS msg_key
FROM records QUALIFY record_no <= 50
"""

DELIVERIES = f"""
WITH {ALL_LOGS_CTE}
SELECT topic, partition_no, count(*) AS records_read, count(*) AS lines_written,
    count(*) FILTER (coalesce(msg_key, '') = '') AS keyless_lines,
    count(*) FILTER (json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT') AS object_lines,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM logs GROUP BY ALL
"""

DEDUPLICATED_LINES_CTE = f"""{VALID_LINES_CTE},
first_copies AS (
    SELECT *, count(*) OVER (PARTITION BY topic, partition_no, msg_offset) AS copies FROM whole_lines
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_offset ORDER BY file_name, line_no) = 1)"""

RESTORED_RECORDS = f"""
WITH {DEDUPLICATED_LINES_CTE}
SELECT topic, partition_no, msg_offset, make_timestamptz(millis * 1000) AS msg_ts, msg_key,
    CASE WHEN json_type(data) = 'OBJECT' THEN len(json_keys(data))::INT END AS field_count, copies
FROM first_copies
"""

WRITER_LAG = f"""
WITH {DEDUPLICATED_LINES_CTE}
SELECT topic, epoch_ms(millis)::DATE AS record_day, count(*) AS records, sum(copies - 1)::BIGINT AS rewritten_lines,
    avg(epoch_us(written_at) // 1000 - millis) AS avg_lag_ms, max(epoch_us(written_at) // 1000 - millis) AS max_lag_ms
FROM first_copies GROUP BY ALL
"""

RECALLS = f"""
WITH {DEDUPLICATED_LINES_CTE},
archived AS (
    SELECT partition_no, msg_offset, data ->> '$.product_id' AS product_id, data ->> '$.sku' AS sku,
        data ->> '$.store_id' AS store_id
    FROM first_copies WHERE topic = 'filtered-products')
SELECT archived.*, entry_seq, reason FROM archived JOIN denylist ON {matches_product_key("denylist", "archived")}
QUALIFY row_number() OVER (PARTITION BY partition_no, msg_offset ORDER BY entry_seq) = 1
"""
