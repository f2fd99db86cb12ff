"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is deliberately naive, even where that means nested-loop joins, so that it verifies the Spark plans
independently instead of duplicating their logic.
"""


def valid_json_records(log_table: str) -> str:
    """Build a subquery for the log records whose payload is a JSON object, exposing that object as ``doc``."""
    return f"(SELECT * FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM {log_table}) WHERE json_type(doc) = 'OBJECT')"


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(json_path: str) -> str:
    """Build an expression that extracts the JSON number at ``json_path`` in ``doc``."""
    value = f"TRY_CAST(doc ->> '{json_path}' AS DOUBLE)"
    return f"CASE WHEN json_type(doc, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {finite_or_null(value)} END"


def parse_decimal(text: str) -> str:
    """Build an expression that parses a plain decimal string as a double."""
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({text} AS DOUBLE) END"


def matches_product_key(entry_alias: str, product_alias: str) -> str:
    """Build a predicate that matches a denylist entry or edit to a product on a non-empty ID or SKU."""
    return f"(nullif({entry_alias}.product_id, '') = {product_alias}.product_id OR nullif({entry_alias}.sku, '') = {product_alias}.sku)"


def banned(product_alias: str, denylist_table: str = "denylist") -> str:
    """Build a predicate that checks whether any denylist entry matches a product."""
    return f"EXISTS (SELECT 1 FROM {denylist_table} listed WHERE {matches_product_key('listed', product_alias)})"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Build an expression that rounds a timestamp down to a multiple of ``seconds``."""
    return f"to_timestamp(epoch_us({timestamp}) // {seconds * 1_000_000} * {seconds})"


ALL_LOGS_CTE = """logs AS (
    SELECT 'product_log' AS log_name, * FROM product_log UNION ALL SELECT 'search_log', * FROM search_log
    UNION ALL SELECT 'request_log', * FROM request_log UNION ALL SELECT 'response_log', * FROM response_log)"""

PRODUCTS_CTE = f"""sent AS (
    SELECT *, doc ->> 'product_id' AS product_id, doc ->> 'sku' AS sku, doc ->> 'name' AS name,
        doc ->> 'category' AS category, doc ->> 'brand' AS brand, doc ->> 'store_id' AS store_id,
        {number("$.price.amount")} AS amount, doc ->> '$.price.currency' AS currency,
        ({number("$.stock.available")})::BIGINT AS available
    FROM {valid_json_records("product_log")}),
products AS (SELECT *, {banned("sent")} AS banned FROM sent)"""

SEARCHES_CTE = f"""searches AS (
    SELECT *, doc ->> 'user_id' AS user_id, doc ->> 'query' AS query_text FROM {valid_json_records("search_log")})"""

REQUESTS_CTE = f"""requests AS (
    SELECT *, doc ->> 'user_id' AS user_id, doc ->> 'request_id' AS request_id,
        doc ->> '$.preferences.category' AS category, doc ->> '$.preferences.brand' AS brand,
        coalesce({number("$.preferences.max_price")}, {parse_decimal("doc ->> '$.preferences.max_price'")}) AS max_price
    FROM {valid_json_records("request_log")})"""

RESPONSES_CTE = f"""responses AS (
    SELECT *, doc ->> 'user_id' AS user_id, json_extract(doc, '$.recommendations[*]') AS items
    FROM {valid_json_records("response_log")}),
offers AS (
    SELECT user_id, msg_ts, place, item ->> 'product_id' AS product_id, item ->> 'sku' AS sku,
        TRY_CAST(item ->> '$.price.amount' AS DOUBLE) AS amount
    FROM (SELECT user_id, msg_ts, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM responses))"""

CATALOG_CTE = f"""catalog AS (
    SELECT *, {finite_or_null("price.amount")} AS amount, {banned("listing")} AS banned,
        lower(concat(name, ' ', description, ' ', list_aggregate(tags, 'string_agg', ' '), ' ', brand, ' ', category))
            AS text
    FROM catalog_products listing)"""

VALID_LINES_CTE = """whole_lines AS (
    SELECT file_name, line_no, meta ->> 'topic' AS topic, (meta ->> 'partition')::INT AS partition_no,
        (meta ->> 'offset')::BIGINT AS msg_offset, (meta ->> 'timestamp')::BIGINT AS millis, meta ->> 'key' AS msg_key,
        CASE WHEN json_type(doc, '$.data') <> 'NULL' THEN json_extract(doc, '$.data') END AS data,
        TRY_CAST(doc ->> 'written_at' AS TIMESTAMP) AS written_at
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS doc, json_extract(doc, '$.broker_metadata') AS meta
        FROM archive_lines)
    WHERE (meta ->> 'topic') IS NOT NULL AND json_type(meta, '$.partition') LIKE '%BIGINT'
        AND json_type(meta, '$.offset') LIKE '%BIGINT' AND json_type(meta, '$.timestamp') LIKE '%BIGINT')"""

EDITED_DENYLIST_CTE = f"""entries AS (
    SELECT 'stored' AS origin, entry_seq AS source_id, '-infinity'::TIMESTAMPTZ AS since, product_id, sku, name, reason,
        {finite_or_null("added_at")} AS added_at
    FROM denylist
    UNION ALL
    SELECT 'edit', edit_id, edited_at, nullif(product_id, ''), nullif(sku, ''), nullif(name, ''), nullif(reason, ''),
        epoch_us(edited_at) / 1e6
    FROM denylist_edits WHERE command = 'ban' AND (product_id <> '' OR sku <> '')),
lifetimes AS (
    SELECT *, (
        SELECT min(edited_at) FROM denylist_edits edit
        WHERE command = 'unban' AND {matches_product_key("edit", "entries")} AND (edited_at, edit_id) > (since, source_id)
    ) AS lifted_at
    FROM entries),
edited AS (SELECT * FROM lifetimes WHERE lifted_at IS NULL)"""


def ranked_offers_cte(
    preferences_table: str, key_cols: str, predicate: str = "true"
) -> str:
    """Build a CTE of the top five offers for each row of ``preferences_table`` by scoring every catalog row."""
    return f"""ranked_offers AS (
    SELECT *, (row_number() OVER (PARTITION BY {key_cols} ORDER BY score DESC, ordinal))::INT AS rank_no
    FROM (
        SELECT {key_cols}, ordinal,
            coalesce(lower(nullif(wish.category, '')) = lower(catalog.category), false) AS category_met,
            coalesce(lower(nullif(wish.brand, '')) = lower(catalog.brand), false) AS brand_met,
            coalesce(amount <= wish.max_price, false) AS price_met,
            (50 * category_met::INT + 30 * brand_met::INT + 20 * price_met::INT + bonus)::INT AS score
        FROM {preferences_table} wish,
            (SELECT *, ('0x' || md5(coalesce(product_id, ''))[:8])::BIGINT % 20 AS bonus FROM catalog) catalog
        WHERE {predicate})
    WHERE score > 30 QUALIFY rank_no <= 5)"""
