"""Derive alerts and incidents from the ticks at which rules are breached.

A *run* is a maximal sequence of consecutive ticks at which one target breaches one rule. It starts as pending and
*fires* once it has lasted the rule's ``hold_seconds``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import ColumnOrName, column
from marketloom.operators.conditions import ALERT_KEYS, RuleSet
from marketloom.operators.metrics import (
    TICK_SECONDS,
    follows_previous_tick,
    with_streak_id,
)


def aggregate_alert_runs(
    breaches: DataFrame, rules: RuleSet, since: str = "tick"
) -> DataFrame:
    """Return one row per run, with the tick at which it fired, or null if it stayed pending.

    ``since`` names the column holding the start time of each row's breach, so that a single row can summarize the
    earlier part of a run.
    """
    runs = (
        with_streak_id(breaches, ALERT_KEYS)
        .groupBy(*ALERT_KEYS, "stretch")
        .agg(
            F.min(since).alias("active_since"),
            F.max("tick").alias("last_tick"),
            F.max("observed").alias("max_observed"),
        )
    )
    fire_at = clock.ceil_timestamp(
        clock.add_seconds("active_since", F.greatest("hold_seconds", F.lit(0))),
        TICK_SECONDS,
    )
    return rules.attach(runs, "hold_seconds").select(
        *ALERT_KEYS,
        "active_since",
        "last_tick",
        (
            F.floor(clock.seconds_between("active_since", "last_tick") / TICK_SECONDS)
            + 1
        ).alias("ticks"),
        F.when(fire_at <= F.col("last_tick"), fire_at).alias("fired_at"),
        "max_observed",
    )


def get_fired_alerts(runs: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the runs that fired, with their rule's labels and rendered summary."""
    labelled = rules.attach(
        runs.filter(F.col("fired_at").isNotNull()), "severity", "service", "summary"
    )
    summary = _render_instance_template("summary").alias("summary")
    return labelled.select(
        *ALERT_KEYS,
        "active_since",
        "fired_at",
        "last_tick",
        "severity",
        "service",
        summary,
    )


def with_alert_state(breaches: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the alert state (``pending`` or ``firing``) and the rule's rendered templates to each breaching tick."""
    tick_window = Window.partitionBy(*ALERT_KEYS).orderBy("tick")
    with_start = breaches.withColumn(
        "opened",
        F.when(follows_previous_tick(tick_window), None).otherwise(F.col("tick")),
    )
    with_duration = with_start.withColumn(
        "lasted", clock.seconds_between(F.max("opened").over(tick_window), "tick")
    )
    value = F.expr("format_number(observed, '0.###')")
    return rules.attach(
        with_duration, "hold_seconds", "severity", "service", "summary", "description"
    ).select(
        *ALERT_KEYS,
        "tick",
        "observed",
        F.when(F.col("lasted") >= F.col("hold_seconds"), "firing")
        .otherwise("pending")
        .alias("alert_state"),
        "severity",
        "service",
        _render_instance_template("summary").alias("summary"),
        _render_instance_template(
            F.replace("description", F.lit("{value}"), value)
        ).alias("description"),
    )


def build_rule_report(runs: DataFrame, rules: RuleSet) -> DataFrame:
    """Report how often each rule was breached and fired, on how many instances and for how long."""
    firing_seconds = clock.seconds_between("fired_at", "last_tick") + TICK_SECONDS
    totals = runs.groupBy("rule_name").agg(
        F.count("*").alias("runs"),
        F.count("fired_at").alias("fired_runs"),
        F.count_distinct(
            F.when(F.col("fired_at").isNotNull(), F.col("instance"))
        ).alias("instances"),
        F.sum(firing_seconds).alias("firing_seconds"),
        F.max(firing_seconds).alias("longest_seconds"),
    )
    return rules.table.select("rule_name").join(totals, "rule_name", "left").fillna(0)


def group_into_incidents(fired_alerts: DataFrame) -> DataFrame:
    """Merge each instance's overlapping or adjacent alerts, so that one failure produces one incident."""
    instance_window = Window.partitionBy("instance").orderBy("fired_at")
    previous_end = F.max("last_tick").over(
        instance_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_incident = F.col("fired_at") <= clock.add_seconds(
        previous_end, TICK_SECONDS
    )
    return (
        fired_alerts.withColumn(
            "opened", F.when(continues_incident, None).otherwise(F.col("fired_at"))
        )
        .withColumn("started_at", F.max("opened").over(instance_window))
        .groupBy("instance", "started_at")
        .agg(
            F.max("last_tick").alias("last_tick"),
            F.count("*").alias("alerts"),
            F.count_if(F.col("severity") == "critical").alias("critical_alerts"),
            F.array_join(F.sort_array(F.collect_set("rule_name")), ",").alias("rules"),
        )
    )


def _render_instance_template(template: ColumnOrName) -> Column:
    return F.replace(column(template), F.lit("{instance}"), "instance")
