"""The monitoring queries in DuckDB SQL. Ticks are represented as epoch seconds."""

from marketloom.plans.common_sql import floor_timestamp

TICKS_CTE = """ticks AS (
    SELECT metric, job, instance, area, (epoch_us(ts) + 14999999) // 15000000 * 15 AS sec, sample_value AS value, ts
    FROM metric_samples WHERE isfinite(sample_value)
    QUALIFY row_number() OVER (PARTITION BY metric, job, instance, area, sec
        ORDER BY ts DESC, sample_value DESC) = 1)"""

BREACHES_CTE = f"""{TICKS_CTE},
steps AS (
    SELECT *, sec - lag(sec) OVER series AS seconds,
        CASE WHEN value < lag(value) OVER series THEN value ELSE value - lag(value) OVER series END AS growth
    FROM ticks WINDOW series AS (PARTITION BY metric, job, instance, area ORDER BY sec)),
rated AS (
    SELECT *, sum(growth) OVER recent / sum(seconds) OVER recent AS rate FROM steps
    WINDOW recent AS (PARTITION BY metric, job, instance, area
        ORDER BY sec RANGE BETWEEN 299 PRECEDING AND CURRENT ROW)),
readings AS (
    SELECT rule_name, kind, threshold, own.job, own.instance, own.area, own.sec, other.value AS other_value,
        CASE kind WHEN 'ratio' THEN own.value / nullif(other.value, 0) WHEN 'rate' THEN rate ELSE own.value
            END AS observed
    FROM alert_rules rule
    JOIN rated own ON own.metric = rule.metric AND (job_pattern IS NULL OR regexp_full_match(own.job, job_pattern))
        AND (rule.area IS NULL OR rule.area = own.area)
    LEFT JOIN ticks other ON other.metric = other_metric AND other.job = own.job AND other.instance = own.instance
        AND other.area IS NOT DISTINCT FROM own.area AND other.sec = own.sec),
held AS (
    SELECT *, to_timestamp(sec) AS tick FROM readings
    WHERE CASE WHEN kind = 'equal' THEN observed = threshold WHEN kind = 'below' THEN observed < other_value
        WHEN kind IN ('above', 'ratio', 'rate') THEN observed > threshold END)"""

RUNS_CTE = f"""{BREACHES_CTE},
stretches AS (
    SELECT *, sec - 15 * row_number() OVER (PARTITION BY rule_name, job, instance, area ORDER BY sec) AS stretch
        FROM held),
states AS (
    SELECT stretches.*, severity, service, summary,
        sec - min(sec) OVER (PARTITION BY rule_name, job, instance, stretches.area, stretch) >= hold_seconds AS firing
    FROM stretches JOIN alert_rules USING (rule_name)),
runs AS (
    SELECT rule_name, job, instance, area, min(tick) AS active_since, max(tick) AS last_tick, count(*) AS ticks,
        min(tick) FILTER (firing) AS fired_at, max(observed) AS max_observed, count(*) FILTER (firing) AS firing_ticks
    FROM states GROUP BY rule_name, job, instance, area, stretch)"""

ALIGNED_SAMPLES = f"""
WITH {TICKS_CTE}
SELECT metric, job, instance, area, to_timestamp(sec) AS tick, value AS tick_value, ts AS sampled_at FROM ticks
"""

UPTIME = f"""
WITH {TICKS_CTE},
marked AS (
    SELECT *, value = 0 AS down,
        sec - 15 * row_number() OVER (PARTITION BY job, instance, area, value = 0 ORDER BY sec) AS stretch
    FROM ticks WHERE metric = 'up')
SELECT job, instance, area, count(*) AS ticks, count(*) FILTER (down) AS down_ticks,
    (max(sec) - min(sec)) // 15 + 1 - count(*) AS missing_ticks, count(*) FILTER (NOT down) / count(*) AS uptime,
    count(DISTINCT stretch) FILTER (down) AS outages,
        15 * coalesce(max(span) FILTER (down), 0) AS longest_outage_seconds
FROM (SELECT *, count(*) OVER (PARTITION BY job, instance, area, down, stretch) AS span FROM marked)
GROUP BY job, instance, area
"""

BREACHES_SELECT = (
    f"WITH {BREACHES_CTE} SELECT rule_name, job, instance, area, tick, observed"
)
DOWN_TICKS = f"{BREACHES_SELECT} FROM held WHERE kind = 'equal'"
THRESHOLD_BREACHES = f"{BREACHES_SELECT} FROM held WHERE kind = 'above'"
RATIO_BREACHES = f"{BREACHES_SELECT} FROM held WHERE kind = 'ratio'"
COMPARISON_BREACHES = f"{BREACHES_SELECT}, other_value FROM held WHERE kind = 'below'"
RATE_BREACHES = f"{BREACHES_SELECT} FROM held WHERE kind = 'rate'"

ALERT_RUNS = f"WITH {RUNS_CTE} SELECT * EXCLUDE (firing_ticks) FROM runs"

ALERT_STATES = f"""
WITH {RUNS_CTE}
SELECT rule_name, job, instance, area, tick, observed, CASE WHEN firing THEN 'firing' ELSE 'pending' END AS alert_state,
    severity, service, replace(summary, '{{instance}}', instance) AS summary
FROM states
"""

RULE_REPORT = f"""
WITH {RUNS_CTE}
SELECT rule_name, count(active_since) AS runs, count(fired_at) AS fired_runs,
    count(DISTINCT instance) FILTER (fired_at IS NOT NULL) AS instances,
    15 * coalesce(sum(firing_ticks), 0)::BIGINT AS firing_seconds,
        15 * coalesce(max(firing_ticks), 0) AS longest_seconds
FROM alert_rules LEFT JOIN runs USING (rule_name) GROUP BY rule_name
"""

CAPACITY_TRENDS = f"""
WITH {BREACHES_CTE}
SELECT rule_name, job, instance, area, count(*) AS ticks, to_timestamp(max(sec)) AS last_tick,
    regr_intercept(observed, age) AS trend_now, trend_now + 86400 * regr_slope(observed, age) AS trend_next_day,
    coalesce(trend_next_day > threshold, false) AS at_risk
FROM (
    SELECT *, sec - max(sec) OVER (PARTITION BY rule_name, job, instance, area) AS age
    FROM readings WHERE kind = 'ratio' AND observed IS NOT NULL)
GROUP BY rule_name, job, instance, area, threshold HAVING count(*) >= 2
"""

FIRED_ALERTS = f"""
WITH {RUNS_CTE}
SELECT rule_name, job, instance, runs.area, active_since, fired_at, last_tick, severity, service,
    replace(summary, '{{instance}}', instance) AS summary
FROM runs JOIN alert_rules USING (rule_name) WHERE fired_at IS NOT NULL
"""

INCIDENTS = f"""
WITH {RUNS_CTE}
SELECT instance, min(tick) AS started_at, max(tick) AS last_tick, count(DISTINCT run) AS alerts,
    count(DISTINCT run) FILTER (severity = 'critical') AS critical_alerts,
    string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rules
FROM (
    SELECT *, (rule_name, job, area, stretch) AS run,
        sec - 15 * dense_rank() OVER (PARTITION BY instance ORDER BY sec) AS incident
    FROM states WHERE firing)
GROUP BY instance, incident
"""

NOTIFICATIONS = f"""
WITH {RUNS_CTE},
sets AS (
    SELECT rule_name, severity, sec, list(DISTINCT instance ORDER BY instance) AS names
        FROM states WHERE firing GROUP BY ALL),
changes AS (
    SELECT now.*, CASE WHEN previous.names IS NULL THEN 'start' WHEN previous.names <> now.names THEN 'change'
        END AS change
    FROM sets now LEFT JOIN sets previous ON previous.rule_name = now.rule_name AND previous.sec = now.sec - 15),
timed AS (
    SELECT *, sec - max(sec) FILTER (change IS NOT NULL) OVER (PARTITION BY rule_name ORDER BY sec) AS unchanged
        FROM changes)
SELECT rule_name, to_timestamp(sec + 10) AS notify_at, coalesce(change, 'repeat') AS cause, severity,
    len(names)::INT AS firing_count, array_to_string(names, ',') AS instances
FROM timed WHERE unchanged % 3600 = 0
"""

ROLLUP = f"""
SELECT metric, job, instance, area, {floor_timestamp("ts", 300)} AS window_start, count(*) AS samples, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS avg_value, arg_max(value, ts) AS latest_value
FROM (
    SELECT metric, job, instance, area, ts, max(sample_value) AS value
    FROM metric_samples WHERE isfinite(sample_value) GROUP BY ALL)
GROUP BY ALL
"""

LAGS_CTE = """arrivals AS (
    SELECT topic, partition_no, (epoch_us(arrived) + 14999999) // 15000000 * 15 AS sec,
        max(msg_offset) + 1 AS end_offset
    FROM (SELECT *, max(msg_ts) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS arrived
        FROM (FROM product_log UNION ALL FROM search_log UNION ALL FROM request_log UNION ALL FROM response_log))
    GROUP BY ALL),
commits AS (
    SELECT *, (epoch_us(committed_at) + 14999999) // 15000000 * 15 AS sec FROM consumer_offsets
    WHERE committed_offset >= 0
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_no, sec
        ORDER BY committed_at DESC, commit_id DESC) = 1),
moments AS (
    SELECT group_id, topic, partition_no, sec FROM commits
    UNION SELECT group_id, topic, partition_no, sec
    FROM arrivals JOIN (SELECT DISTINCT group_id, topic, partition_no FROM commits) USING (topic, partition_no)),
lags AS (
    SELECT moments.*, end_offset, committed_offset, greatest(end_offset - committed_offset, 0) AS offset_lag
    FROM moments ASOF JOIN arrivals USING (topic, partition_no, sec)
    ASOF JOIN commits USING (group_id, topic, partition_no, sec))"""

CONSUMER_LAG = (
    f"WITH {LAGS_CTE} SELECT * EXCLUDE (sec), to_timestamp(sec) AS tick FROM lags"
)

LAG_ALERTS = f"""
WITH {LAGS_CTE},
held AS (
    SELECT *, max(sec) OVER () AS final,
        lead(sec) OVER (PARTITION BY group_id, topic, partition_no ORDER BY sec) AS next_sec
    FROM lags),
behind AS (
    SELECT group_id, topic, final, tick, max(offset_lag) AS worst
    FROM (SELECT *, unnest(range(sec, coalesce(next_sec, final + 15), 15)) AS tick FROM held WHERE offset_lag > 1000)
    GROUP BY ALL)
SELECT group_id, topic, to_timestamp(min(tick)) AS active_since, to_timestamp(min(tick) + 300) AS fired_at,
    to_timestamp(max(tick)) AS last_tick, max(worst) AS peak_lag, max(tick) = final AS ongoing
FROM (SELECT *, tick - 15 * row_number() OVER (PARTITION BY group_id, topic ORDER BY tick) AS run FROM behind)
GROUP BY group_id, topic, final, run HAVING max(tick) - min(tick) >= 300
"""
