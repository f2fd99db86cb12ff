"""Queries over the metric samples and the alert rules."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import alerts, conditions, lag, metrics
from marketloom.operators.conditions import RuleSet
from marketloom.operators.joins import union_all
from marketloom.sources.tables import LOG_TABLES, TableReader
from marketloom.streaming import monitoring as streams
from marketloom.workspace import generate_temp_path


def metric_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align metric samples to 15-second evaluation ticks."""
    return metrics.align_to_ticks(TableReader(spark, data_dir).read("metric_samples"))


def target_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, outages and missed scrapes per target."""
    return metrics.compute_uptime(TableReader(spark, data_dir).read("metric_samples"))


def alert_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which a target is down."""
    return conditions.evaluate_rules(
        *_load_ticks_and_rules(spark, data_dir, conditions.EQUAL)
    ).drop("other_value")


def alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which a gauge exceeds its threshold."""
    return conditions.evaluate_rules(
        *_load_ticks_and_rules(spark, data_dir, conditions.ABOVE)
    ).drop("other_value")


def alert_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which the ratio of two series, such as disk usage, exceeds its threshold."""
    return conditions.evaluate_rules(
        *_load_ticks_and_rules(spark, data_dir, conditions.RATIO)
    ).drop("other_value")


def alert_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which one series is below another."""
    return conditions.evaluate_rules(
        *_load_ticks_and_rules(spark, data_dir, conditions.BELOW)
    )


def alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which a counter's rate of increase exceeds its threshold."""
    return conditions.evaluate_rules(
        *_load_ticks_and_rules(spark, data_dir, conditions.RATE)
    ).drop("other_value")


def alert_sustained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's runs of consecutive breaches, whether they fired or stayed pending."""
    ticks, rules = _load_ticks_and_rules(spark, data_dir)
    return alerts.aggregate_alert_runs(conditions.evaluate_rules(ticks, rules), rules)


def alert_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts at each tick with their state, labels and annotations."""
    ticks, rules = _load_ticks_and_rules(spark, data_dir)
    return alerts.with_alert_state(conditions.evaluate_rules(ticks, rules), rules)


def alert_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rules, reporting how often each is breached, how often it fires and for how long."""
    ticks, rules = _load_ticks_and_rules(spark, data_dir)
    return alerts.build_rule_report(
        alerts.aggregate_alert_runs(conditions.evaluate_rules(ticks, rules), rules),
        rules,
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each instance's overlapping alerts into incidents."""
    ticks, rules = _load_ticks_and_rules(spark, data_dir)
    return alerts.group_into_incidents(
        alerts.get_fired_alerts(
            alerts.aggregate_alert_runs(conditions.evaluate_rules(ticks, rules), rules),
            rules,
        )
    )


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast disk and heap usage and flag targets projected to exceed their threshold within a day."""
    return conditions.forecast_capacity(
        *_load_ticks_and_rules(spark, data_dir, conditions.RATIO)
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules on the metric stream and return the fired alerts."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "alerts")
    table = streams.alert_table(spark, f"{work_dir}/alerts")
    samples = tables.stream("metric_samples")
    rules = tables.read("alert_rules")
    streams.start_alerting(
        samples, rules, table.path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate grouped alert notifications from the metric stream."""
    tables = TableReader(spark, data_dir)
    work_dir = generate_temp_path(spark, "notifications")
    table = streams.notification_table(spark, f"{work_dir}/notices")
    samples = tables.stream("metric_samples")
    rules = tables.read("alert_rules")
    streams.start_alerting(
        samples,
        rules,
        f"{work_dir}/alerts",
        f"{work_dir}/checkpoint",
        notices=table.path,
    ).awaitTermination()
    return table.read()


def stream_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the metric stream into five-minute windows."""
    work_dir = generate_temp_path(spark, "rollup")
    table = streams.rollup_table(spark, f"{work_dir}/summaries")
    streams.start_rollup(
        TableReader(spark, data_dir).stream("metric_samples"),
        table.path,
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return table.read()


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offset lag over time per consumer group and partition."""
    tables = TableReader(spark, data_dir)
    return lag.compute_consumer_lag(
        union_all(map(tables.scan, LOG_TABLES)), tables.read("consumer_offsets")
    )


def consumer_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer groups whose lag on a topic stayed above 1,000 records for five minutes."""
    return lag.detect_lag_alerts(consumer_group_lag(spark, data_dir))


def _load_ticks_and_rules(
    spark: SparkSession, data_dir: str, *kinds: str
) -> tuple[DataFrame, RuleSet]:
    tables = TableReader(spark, data_dir)
    rules = RuleSet.of(tables.read("alert_rules"), *kinds)
    return rules.ticks(tables.read("metric_samples")), rules
