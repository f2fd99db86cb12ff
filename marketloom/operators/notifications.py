"""Group firing alerts into notifications.

A rule sends a notification when it starts firing or its set of firing instances changes, and a reminder every hour
while the set is unchanged. Changes are detected from new instances or a different instance count, so the sets
themselves are collected only for the ticks that trigger a notification.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.operators.conditions import RuleSet
from marketloom.operators.joins import null_safe_join, materialize_lookup
from marketloom.operators.metrics import TICK_SECONDS, follows_previous_tick
from marketloom.workspace import materialize

# A notification is sent 10 seconds after the tick that triggers it, and repeated hourly while nothing changes.
DELAY_SECONDS = 10
REMINDER_SECONDS = clock.HOUR


def notices(alerts: DataFrame, rules: RuleSet) -> DataFrame:
    """Build all notifications for the fired alerts."""
    firing_ticks = _explode_firing_ticks(alerts)
    return _format_notifications(
        _find_due_notifications(_detect_firing_changes(firing_ticks), F.lit(None)),
        firing_ticks,
        rules,
    )


def build_notifications_after(
    watermark: Column, sent_notifications: DataFrame, alerts: DataFrame, rules: RuleSet
) -> DataFrame:
    """Build notifications for ticks after ``watermark``, continuing the reminder schedule of the hour up to it."""
    recent_alerts = alerts.filter(F.col("last_tick") >= watermark)
    firing_ticks = _explode_firing_ticks(
        recent_alerts.withColumn("fired_at", F.greatest("fired_at", watermark))
    )
    last_sent = sent_notifications.groupBy("rule_name").agg(
        clock.add_seconds(F.max("notify_at"), -DELAY_SECONDS).alias("last_sent")
    )
    changes = (
        _detect_firing_changes(firing_ticks)
        .filter(F.col("tick") > watermark)
        .join(last_sent, "rule_name", "left")
    )
    return _format_notifications(
        _find_due_notifications(changes, F.col("last_sent")), firing_ticks, rules
    )


def _explode_firing_ticks(alerts: DataFrame) -> DataFrame:
    """Explode alerts into one row per rule, instance and firing tick."""
    tick_seconds = F.sequence(
        F.unix_seconds("fired_at"), F.unix_seconds("last_tick"), F.lit(TICK_SECONDS)
    )
    return materialize(
        alerts.repartition("rule_name", "instance")
        .select("rule_name", "instance", F.explode(tick_seconds).alias("second"))
        .select("rule_name", "instance", F.timestamp_seconds("second").alias("tick"))
        .distinct()
    )


def _detect_firing_changes(firing_ticks: DataFrame) -> DataFrame:
    """Return one row per rule and firing tick, with ``change`` set to ``start``, ``change`` or null."""
    instance_window = Window.partitionBy("rule_name", "instance").orderBy("tick")
    rule_window = Window.partitionBy("rule_name").orderBy("tick")
    has_changed = ~F.col("all_stayed") | (
        F.col("size") != F.lag("size").over(rule_window)
    )
    return (
        firing_ticks.withColumn("stayed", follows_previous_tick(instance_window))
        .groupBy("rule_name", "tick")
        .agg(F.count("*").alias("size"), F.bool_and("stayed").alias("all_stayed"))
        .withColumn(
            "change",
            F.when(~follows_previous_tick(rule_window), "start").when(
                has_changed, "change"
            ),
        )
    )


def _find_due_notifications(changes: DataFrame, last_sent: Column) -> DataFrame:
    """Return the ticks that trigger a notification, each with its ``cause``."""
    changed_at = F.max(F.when(F.col("change").isNotNull(), F.col("tick")))
    schedule_start = F.coalesce(
        changed_at.over(Window.partitionBy("rule_name").orderBy("tick")), last_sent
    )
    cause = F.coalesce(
        "change",
        F.when(
            clock.seconds_between(schedule_start, "tick") % REMINDER_SECONDS == 0,
            "repeat",
        ),
    )
    return changes.select("rule_name", "tick", cause.alias("cause")).dropna()


def _format_notifications(
    due_notifications: DataFrame, firing_ticks: DataFrame, rules: RuleSet
) -> DataFrame:
    notifications = (
        null_safe_join(
            firing_ticks, materialize_lookup(due_notifications), ["rule_name", "tick"]
        )
        .groupBy("rule_name", "tick", "cause")
        .agg(F.sort_array(F.collect_list("instance")).alias("names"))
    )
    return rules.attach(notifications, "severity").select(
        "rule_name",
        clock.add_seconds("tick", DELAY_SECONDS).alias("notify_at"),
        "cause",
        "severity",
        F.size("names").alias("firing_count"),
        F.array_join("names", ",").alias("instances"),
    )
