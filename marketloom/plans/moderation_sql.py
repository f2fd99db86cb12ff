"""The moderation queries in DuckDB SQL, excluding processing timestamp columns."""

from marketloom.plans.common_sql import (
    EDITED_DENYLIST_CTE,
    PRODUCTS_CTE,
    RESPONSES_CTE,
    banned,
    matches_product_key,
)

APPROVED_FIELDS = f"""
WITH {PRODUCTS_CTE}
SELECT partition_no, msg_offset, nullif(msg_key, '') AS msg_key,
    array_to_string(list_sort(list_distinct(json_keys(doc) || ['filter_passed_at', 'filter_status'])), ',')
        AS field_names,
    doc ->> '$.promo.code' AS promo_code, 'approved' AS filter_status
FROM products WHERE NOT banned
"""

REJECTION_EVENTS = f"""
WITH {PRODUCTS_CTE}
SELECT partition_no, msg_offset, coalesce(product_id, 'Unknown') AS msg_key,
    coalesce(product_id, 'Unknown') AS product_id, coalesce(name, 'Unknown') AS product_name, sku, store_id,
    'banned_product' AS reason
FROM products WHERE banned
"""

MODERATION_OUTCOMES = f"""
WITH {PRODUCTS_CTE}
SELECT partition_no, msg_offset, 'approved' AS outcome, nullif(msg_key, '') AS out_key, product_id, name,
    'approved' AS note
FROM products WHERE NOT banned
UNION ALL
SELECT partition_no, msg_offset, 'rejected', coalesce(product_id, 'Unknown'), coalesce(product_id, 'Unknown'),
    coalesce(name, 'Unknown'), 'banned_product'
FROM products WHERE banned
UNION ALL
SELECT partition_no, msg_offset, 'malformed', NULL, NULL, NULL, NULL
FROM product_log ANTI JOIN products USING (partition_no, msg_offset)
"""

MODERATION_TOTALS = f"""
WITH {PRODUCTS_CTE}
SELECT count(*) AS processed, count(*) FILTER (banned) AS filtered, count(*) FILTER (NOT banned) AS passed,
    (SELECT count(*) FROM product_log) - count(*) AS malformed
FROM products
"""

LATEST_PRODUCTS = f"""
WITH {PRODUCTS_CTE}
SELECT product_id, name, sku, amount, available, msg_ts, banned, count(*) OVER (PARTITION BY product_id) AS records
FROM products WHERE product_id <> ''
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC) = 1
"""

STORE_REPORT = f"""
WITH {PRODUCTS_CTE},
flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM denylist d WHERE nullif(d.product_id, '') = p.product_id) AS by_id,
        EXISTS (SELECT 1 FROM denylist d WHERE nullif(d.sku, '') = p.sku) AS by_sku
    FROM products p)
SELECT store_id, count(*) AS processed, count(*) FILTER (banned) AS filtered,
    count(*) FILTER (by_id AND NOT by_sku) AS by_id_only, count(*) FILTER (by_sku AND NOT by_id) AS by_sku_only,
    count(*) FILTER (by_id AND by_sku) AS by_both,
    count(DISTINCT nullif(product_id, '')) FILTER (banned) AS banned_products, filtered / processed AS filtered_share
FROM flagged GROUP BY store_id
"""

BANNED_OFFERS = f"""
WITH {RESPONSES_CTE}
SELECT product_id, sku, count(*) AS offers, count(*) FILTER (place = 1) AS first_places,
    count(DISTINCT user_id) AS users, min(msg_ts) AS first_offered, max(msg_ts) AS last_offered
FROM offers offer WHERE {banned("offer")} GROUP BY ALL
"""

EDITED_ENTRIES = f"""
WITH {EDITED_DENYLIST_CTE}
SELECT origin, source_id, row_number() OVER (ORDER BY since, source_id) AS list_no, product_id, sku, name, reason,
    added_at
FROM edited
"""

NUMBERED_ENTRIES = """
SELECT row_number() OVER (ORDER BY entry_seq) AS list_no, coalesce(product_id, 'N/A') AS product_id, sku, name, reason
FROM denylist
"""

ENTRY_HITS = f"""
WITH {PRODUCTS_CTE}
SELECT entry_seq, count(msg_offset) AS hits, count(DISTINCT store_id) AS stores, max(msg_ts) AS last_hit, redundant
FROM (
    SELECT *,
        (coalesce(product_id, '') = '' OR entry_seq > min(entry_seq) OVER (PARTITION BY product_id))
        AND (coalesce(sku, '') = '' OR entry_seq > min(entry_seq) OVER (PARTITION BY sku)) AS redundant
    FROM denylist) entry
LEFT JOIN products ON {matches_product_key("entry", "products")}
GROUP BY ALL
"""

CHANGE_IMPACT = f"""
WITH {EDITED_DENYLIST_CTE}
SELECT ordinal, CASE WHEN was THEN 'restore' ELSE 'take_down' END AS effect, product_id, sku, store_id
FROM (SELECT *, {banned("c")} AS was, {banned("c", "edited")} AS will_be FROM catalog_products c)
WHERE was <> will_be
"""

VERDICTS_AS_OF = f"""
WITH {PRODUCTS_CTE}, {EDITED_DENYLIST_CTE}
SELECT partition_no, msg_offset, product_id,
    EXISTS (
        SELECT 1 FROM lifetimes
        WHERE {matches_product_key("lifetimes", "products")} AND since <= msg_ts AND coalesce(lifted_at > msg_ts, true)
    ) AS banned_then,
    banned AS banned_at_start
FROM products
"""

LINKS_CTE = f"""{PRODUCTS_CTE},
listings AS (SELECT product_id, sku FROM catalog_products UNION SELECT product_id, sku FROM products),
links AS (SELECT * FROM listings WHERE product_id NOT IN ('', '-') AND sku NOT IN ('', '-')),
arcs AS (
    SELECT 'product_id' AS kind, product_id AS name, 'sku' AS to_kind, sku AS to_name FROM links
    UNION ALL SELECT 'sku', sku, 'product_id', product_id FROM links)"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {LINKS_CTE},
reached AS (
    SELECT product_id, 'product_id' AS kind, product_id AS name FROM listings WHERE product_id NOT IN ('', '-')
    UNION SELECT product_id, to_kind, to_name FROM reached JOIN arcs USING (kind, name))
SELECT product_id, min(name) FILTER (kind = 'product_id') AS group_id, count(*) FILTER (kind = 'product_id') AS ids,
    count(*) FILTER (kind = 'sku') AS skus
FROM reached GROUP BY product_id
"""

BAN_EVASION_KEYS = f"""
WITH RECURSIVE {LINKS_CTE},
listed AS (
    SELECT 'product_id' AS kind, product_id AS name, entry_seq FROM denylist
    UNION ALL SELECT 'sku', sku, entry_seq FROM denylist),
reached(kind, name, hops, entry_seq) USING KEY (kind, name) AS (
    SELECT kind, name, 0, min(entry_seq) FROM listed WHERE name IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT to_kind, to_name, min(hops) + 1, min(entry_seq)
    FROM reached JOIN arcs USING (kind, name)
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached seen WHERE seen.kind = to_kind AND seen.name = to_name)
    GROUP BY ALL)
SELECT kind, name AS linked_key, hops, entry_seq FROM reached WHERE hops > 0
"""
