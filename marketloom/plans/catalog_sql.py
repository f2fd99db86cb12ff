"""The catalog queries in DuckDB SQL."""

from marketloom.plans.common_sql import CATALOG_CTE, PRODUCTS_CTE, RESPONSES_CTE

LATEST_VERSIONS_CTE = f"""{PRODUCTS_CTE}, {CATALOG_CTE},
listed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS copies FROM catalog WHERE product_id <> ''
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ordinal DESC) = 1),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS copies FROM products WHERE product_id <> ''
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC) = 1)"""

MERGED_CATALOG = f"""
WITH {LATEST_VERSIONS_CTE}
SELECT product_id, CASE WHEN product_id IN (SELECT product_id FROM listed) THEN 'updated' ELSE 'inserted'
    END AS outcome,
    name, sku, category, amount, available
FROM latest WHERE NOT banned
UNION ALL
SELECT product_id, 'kept', name, sku, category, amount, stock.available
FROM listed ANTI JOIN latest USING (product_id) WHERE NOT banned
"""

PRICE_HISTORY = f"""
WITH {PRODUCTS_CTE},
marked AS (
    SELECT *, (amount, currency) IS DISTINCT FROM lag((amount, currency)) OVER (
        PARTITION BY product_id ORDER BY msg_ts, partition_no, msg_offset) AS opens
    FROM sent WHERE product_id <> ''),
versioned AS (
    SELECT *,
        (sum(opens::INT) OVER (PARTITION BY product_id ORDER BY msg_ts, partition_no, msg_offset))::INT AS version_no
    FROM marked)
SELECT product_id, version_no, amount, currency, min(msg_ts) AS valid_from,
    lead(min(msg_ts)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to, count(*) AS records
FROM versioned GROUP BY product_id, version_no, amount, currency
"""

STOCK_OUTS = f"""
WITH {PRODUCTS_CTE}
SELECT product_id, min(msg_ts) FILTER (available <= 0) AS sold_out_at,
    min(msg_ts) FILTER (available > 0) AS restocked_at, count(*) FILTER (available <= 0) AS records
FROM (
    SELECT *, count(*) FILTER (available > 0) OVER (
        PARTITION BY product_id ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC) AS restocks_to_come
    FROM sent WHERE product_id <> '')
GROUP BY product_id, restocks_to_come HAVING records > 0
"""

OFFER_FRESHNESS = f"""
WITH {PRODUCTS_CTE}, {RESPONSES_CTE},
announced AS (
    SELECT * FROM sent WHERE product_id <> ''
    QUALIFY row_number() OVER (PARTITION BY product_id, msg_ts ORDER BY partition_no DESC, msg_offset DESC) = 1)
SELECT (offers.msg_ts AT TIME ZONE 'UTC')::DATE AS offer_day, count(*) AS offers,
    count(*) FILTER (announced.msg_ts IS NULL) AS unannounced,
    count(*) FILTER (offers.amount <> announced.amount) AS stale_price, count(*) FILTER (available <= 0) AS sold_out
FROM offers ASOF LEFT JOIN announced ON offers.product_id = announced.product_id AND offers.msg_ts >= announced.msg_ts
GROUP BY ALL
"""

RECONCILIATION = f"""
WITH {LATEST_VERSIONS_CTE}
SELECT product_id, coalesce(listed.copies, 0) AS catalog_rows, coalesce(latest.copies, 0) AS log_records,
    listed.amount AS catalog_amount, latest.amount AS log_amount,
    CASE WHEN log_records = 0 THEN 'never_sent' WHEN catalog_rows = 0 THEN 'not_in_catalog'
        WHEN catalog_amount IS NOT DISTINCT FROM log_amount THEN 'in_sync' ELSE 'price_differs' END AS status
FROM listed FULL JOIN latest USING (product_id)
"""

CATALOG_QUALITY_ISSUES = f"""
WITH {CATALOG_CTE},
checked AS (
    SELECT ordinal, product_id, store_id, [
        CASE WHEN coalesce(product_id, '') = '' THEN 'no_product_id' END,
        CASE WHEN coalesce(sku, '') = '' THEN 'no_sku' END,
        CASE WHEN coalesce(name, '') = '' THEN 'no_name' END,
        CASE WHEN coalesce(category, '') = '' THEN 'no_category' END,
        CASE WHEN coalesce(brand, '') = '' THEN 'no_brand' END,
        CASE WHEN amount IS NULL THEN 'no_price' WHEN amount <= 0 THEN 'bad_price' END,
        CASE WHEN product_id <> '' AND ordinal > min(ordinal) OVER (PARTITION BY product_id) THEN 'repeated_id' END,
        CASE WHEN sku <> '' AND count(DISTINCT nullif(product_id, '')) OVER (PARTITION BY sku) > 1 THEN 'shared_sku' END
    ] AS problems
    FROM catalog)
SELECT ordinal, problem, product_id, store_id FROM checked, unnest(problems) found(problem) WHERE problem IS NOT NULL
"""
