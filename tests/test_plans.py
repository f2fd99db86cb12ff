"""Compare each predefined query with its reference SQL on the sample and edge-case datasets."""

import pytest

from marketloom.plans import (
    archive,
    archive_sql,
    catalog,
    catalog_sql,
    moderation,
    moderation_sql,
    monitoring,
    monitoring_sql,
    recommendations,
    recommendations_sql,
    records,
    records_sql,
    search,
    search_sql,
    statistics,
    statistics_sql,
)
from tests.support import assert_matches_sql

QUERIES = [
    (records.parse_products, records_sql.PARSED_PRODUCTS),
    (records.parse_searches, records_sql.PARSED_SEARCHES),
    (records.parse_requests, records_sql.PARSED_REQUESTS),
    (records.split_malformed, records_sql.MALFORMED_RECORDS),
    (records.topic_partition_audit, records_sql.PARTITION_HEALTH),
    (records.payload_field_drift, records_sql.FIELD_INVENTORY),
    (records.approx_hot_keys, records_sql.HOT_KEYS),
    (records.stream_drop_resends, records_sql.DISTINCT_REQUESTS),
    (moderation.approve_products, moderation_sql.APPROVED_FIELDS),
    (moderation.rejection_events, moderation_sql.REJECTION_EVENTS),
    (moderation.stream_moderation, moderation_sql.MODERATION_OUTCOMES),
    (moderation.stream_counters, moderation_sql.MODERATION_TOTALS),
    (moderation.stream_latest_products, moderation_sql.LATEST_PRODUCTS),
    (moderation.store_moderation_report, moderation_sql.STORE_REPORT),
    (moderation.banned_in_responses, moderation_sql.BANNED_OFFERS),
    (moderation.denylist_maintenance, moderation_sql.EDITED_ENTRIES),
    (moderation.denylist_list, moderation_sql.NUMBERED_ENTRIES),
    (moderation.denylist_entry_hits, moderation_sql.ENTRY_HITS),
    (moderation.denylist_change_impact, moderation_sql.CHANGE_IMPACT),
    (moderation.moderation_as_of, moderation_sql.VERDICTS_AS_OF),
    (moderation.product_identity_groups, moderation_sql.IDENTITY_GROUPS),
    (moderation.ban_propagation, moderation_sql.BAN_EVASION_KEYS),
    (catalog.catalog_upsert, catalog_sql.MERGED_CATALOG),
    (catalog.product_price_history, catalog_sql.PRICE_HISTORY),
    (catalog.stock_out_periods, catalog_sql.STOCK_OUTS),
    (catalog.offer_freshness, catalog_sql.OFFER_FRESHNESS),
    (catalog.publish_reconciliation, catalog_sql.RECONCILIATION),
    (catalog.catalog_validation, catalog_sql.CATALOG_QUALITY_ISSUES),
    (statistics.category_stats, statistics_sql.CATEGORY_STATS),
    (statistics.brand_stats, statistics_sql.BRAND_STATS),
    (statistics.category_brand_stats, statistics_sql.CATEGORY_BRAND_STATS),
    (statistics.search_popularity, statistics_sql.SEARCH_POPULARITY),
    (statistics.trending_queries, statistics_sql.TRENDING_QUERIES),
    (statistics.stream_dashboard_stats, statistics_sql.DASHBOARD_TOTALS),
    (statistics.stream_window_stats, statistics_sql.WINDOW_STATS),
    (statistics.stream_search_popularity, statistics_sql.HOURLY_SEARCH_POPULARITY),
    (search.search_catalog, search_sql.PHRASE_MATCHES),
    (search.search_events, search_sql.SEARCH_EVENTS),
    (search.shopper_search, search_sql.SEARCH_HITS),
    (search.search_with_filters, search_sql.FILTERED_HITS),
    (search.zero_hit_queries, search_sql.UNANSWERED_QUERIES),
    (search.search_corrections, search_sql.CORRECTIONS),
    (search.product_search_popularity, search_sql.PRODUCT_POPULARITY),
    (search.stream_search_hits, search_sql.HIT_COUNTS),
    (search.stream_search_sessions, search_sql.SESSIONS),
    (recommendations.recommend_preview, recommendations_sql.PREVIEW_OFFERS),
    (recommendations.request_events, recommendations_sql.REQUEST_EVENTS),
    (recommendations.shopper_recommendations, recommendations_sql.OFFERS_TO_CALLS),
    (recommendations.recommend_allowed, recommendations_sql.ALLOWED_OFFERS),
    (recommendations.stream_recommendations, recommendations_sql.OFFERS_TO_REQUESTS),
    (recommendations.stream_response_lookup, recommendations_sql.FIRST_REPLIES),
    (recommendations.response_latency_report, recommendations_sql.HOURLY_LATENCY),
    (recommendations.recommendation_coverage, recommendations_sql.COVERAGE),
    (recommendations.category_demand_supply, recommendations_sql.DEMAND_AND_SUPPLY),
    (recommendations.user_preference_profiles, recommendations_sql.PROFILES),
    (recommendations.search_before_request, recommendations_sql.PRECEDING_SEARCHES),
    (archive.stream_archive, archive_sql.ARCHIVED_PRODUCTS),
    (archive.stream_approved_file_sink, archive_sql.APPROVED_LINES),
    (archive.archive_topic_heads, archive_sql.TOPIC_HEADS),
    (archive.archive_all_topics, archive_sql.DELIVERIES),
    (archive.archive_replay, archive_sql.RESTORED_RECORDS),
    (archive.archive_remoderation, archive_sql.RECALLS),
    (archive.archive_lag, archive_sql.WRITER_LAG),
    (monitoring.metric_align, monitoring_sql.ALIGNED_SAMPLES),
    (monitoring.target_uptime, monitoring_sql.UPTIME),
    (monitoring.alert_availability, monitoring_sql.DOWN_TICKS),
    (monitoring.alert_threshold, monitoring_sql.THRESHOLD_BREACHES),
    (monitoring.alert_ratio, monitoring_sql.RATIO_BREACHES),
    (monitoring.alert_compare, monitoring_sql.COMPARISON_BREACHES),
    (monitoring.alert_rate, monitoring_sql.RATE_BREACHES),
    (monitoring.alert_sustained, monitoring_sql.ALERT_RUNS),
    (monitoring.alert_annotate, monitoring_sql.ALERT_STATES),
    (monitoring.alert_rule_report, monitoring_sql.RULE_REPORT),
    (monitoring.alert_incidents, monitoring_sql.INCIDENTS),
    (monitoring.capacity_forecast, monitoring_sql.CAPACITY_TRENDS),
    (monitoring.stream_alerts, monitoring_sql.FIRED_ALERTS),
    (monitoring.stream_alert_notifications, monitoring_sql.NOTIFICATIONS),
    (monitoring.stream_metric_rollup, monitoring_sql.ROLLUP),
    (monitoring.consumer_group_lag, monitoring_sql.CONSUMER_LAG),
]
# The reference SQL cannot reproduce time-dependent values, generated IDs or free text. Other tests cover these columns.
COLUMNS_NOT_IN_SQL = {
    moderation.approve_products: ["payload"],
    moderation.rejection_events: ["filtered_at"],
    statistics.stream_dashboard_stats: ["batches"],
    search.search_events: ["user_id"],
    recommendations.recommend_preview: ["recommendation_reason"],
    recommendations.request_events: ["user_id", "request_id"],
    archive.stream_archive: ["written_at"],
    archive.archive_replay: ["msg_value"],
    monitoring.alert_annotate: ["description"],
}


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(
        query(spark, data_dir),
        sql,
        data_dir,
        unstated=COLUMNS_NOT_IN_SQL.get(query, ()),
    )
