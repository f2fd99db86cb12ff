"""Tests for alert conditions and how late samples update streaming results."""

import re

import pyarrow.parquet as pq
import pytest

from marketloom import schemas
from marketloom.operators import alerts, conditions
from marketloom.operators.conditions import RuleSet
from marketloom.plans.monitoring import alert_annotate, alert_sustained
from marketloom.plans.monitoring_sql import ALERT_RUNS
from marketloom.sources.tables import TableReader
from marketloom.streaming import history, monitoring
from tests.awkward import make_rule
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_df,
    collect_sorted_rows,
)


def make_samples(values, metric="m", instance="one"):
    """Build metric samples from a mapping of seconds to values."""
    labels = {"metric": metric, "job": "web", "instance": instance}
    return [
        {**labels, "ts": at(second), "sample_value": float(value)}
        for second, value in values.items()
    ]


def evaluate(spark, samples, *rules):
    rule_set = RuleSet.of(make_df(spark, schemas.ALERT_RULES, rules))
    return (
        conditions.evaluate_rules(
            rule_set.ticks(make_df(spark, schemas.METRIC_SAMPLES, samples)), rule_set
        ),
        rule_set,
    )


def test_missing_tick_starts_new_run(spark):
    breaches, rules = evaluate(
        spark,
        make_samples(dict.fromkeys([0, 15, 45, 60, 75, 90], 0)),
        make_rule("down", "equal", "m", 30, threshold=0.0),
    )
    runs = alerts.aggregate_alert_runs(breaches, rules)
    assert collect_sorted_rows(runs, "active_since", "ticks", "fired_at") == [
        (at(45), 4, at(75)),
        (at(0), 2, None),
    ]


def test_ratio_rule_ignores_zero_divisor_and_value_at_threshold(spark):
    samples = make_samples({0: 9, 15: 5, 30: 9, 45: 9}) + make_samples(
        {0: 0, 15: 10, 30: 10}, "limit"
    )
    breaches, _ = evaluate(
        spark,
        samples,
        make_rule("full", "ratio", "m", 0, other_metric="limit", threshold=0.5),
    )
    assert collect_sorted_rows(breaches, "tick", "observed") == [(at(30), 0.9)]


def test_rate_rule_handles_counter_resets_and_gaps(spark):
    breaches, _ = evaluate(
        spark,
        make_samples({0: 100, 15: 130, 30: 60, 1230: 660}),
        make_rule("errors", "rate", "m", 0, threshold=0.0),
    )
    assert collect_sorted_rows(breaches, "tick", "observed") == [
        (at(15), 2.0),
        (at(30), 3.0),
        (at(1230), 0.5),
    ]


def test_constant_series_at_threshold_is_not_at_risk(spark):
    seconds = range(0, 3000, 15)
    samples = make_samples(dict.fromkeys(seconds, 90)) + make_samples(
        dict.fromkeys(seconds, 100), "limit"
    )
    rules = RuleSet.of(
        make_df(
            spark,
            schemas.ALERT_RULES,
            [make_rule("full", "ratio", "m", 0, other_metric="limit", threshold=0.9)],
        )
    )
    forecast = conditions.forecast_capacity(
        rules.ticks(make_df(spark, schemas.METRIC_SAMPLES, samples)), rules
    )
    assert collect_sorted_rows(forecast, "trend_next_day", "at_risk") == [(0.9, False)]


def test_runs_match_sql_when_rules_are_too_large_to_broadcast(
    spark, awkward_dir, as_if_large
):
    assert not RuleSet.of(TableReader(spark, awkward_dir).read("alert_rules")).small
    assert_matches_sql(alert_sustained(spark, awkward_dir), ALERT_RUNS, awkward_dir)


def test_description_renders_value_and_literal_instance_name(spark, awkward_dir):
    annotated = alert_annotate(spark, awkward_dir).dropna(subset="description")
    for description, observed, instance in collect_sorted_rows(
        annotated, "description", "observed", "instance"
    ):
        value, name = re.fullmatch(r"(-?[0-9.]+) on (.*)", description).groups()
        assert (float(value), name) == (pytest.approx(observed, abs=0.001), instance)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes a batch, restarts the alerting job and returns its alerts and notifications."""
    (tmp_path / "samples").mkdir()
    stream = spark.readStream.schema(schemas.METRIC_SAMPLES).parquet(
        str(tmp_path / "samples")
    )
    fired_alerts = monitoring.alert_table(spark, str(tmp_path / "alerts"))
    notifications = monitoring.notification_table(spark, str(tmp_path / "notices"))

    def run_batch(rule, samples):
        batch_id = len(list((tmp_path / "samples").iterdir()))
        pq.write_table(
            make_arrow_table(schemas.METRIC_SAMPLES, samples),
            tmp_path / "samples" / f"{batch_id}.parquet",
        )
        rules = make_df(spark, schemas.ALERT_RULES, [rule])
        monitoring.start_alerting(
            stream,
            rules,
            fired_alerts.path,
            str(tmp_path / "checkpoint"),
            notices=notifications.path,
        ).awaitTermination()
        return collect_sorted_rows(
            fired_alerts.read(), "active_since", "last_tick"
        ), collect_sorted_rows(notifications.read(), "notify_at", "cause")

    return run_batch


def test_late_samples_merge_runs_and_retract_alerts(deliver):
    down_rule = make_rule("down", "equal", "m", 30, threshold=0.0)
    assert deliver(down_rule, make_samples({0: 0, 14: 0, 45: 0})) == ([], [])
    assert deliver(down_rule, make_samples({30: 0})) == (
        [(at(0), at(45))],
        [(at(40), "start")],
    )
    assert deliver(down_rule, make_samples({15: 1})) == ([], [])


def test_hourly_repeat_interval_is_preserved_across_batches(deliver):
    down_rule = make_rule("down", "equal", "m", 0, threshold=0.0)
    deliver(down_rule, make_samples(dict.fromkeys(range(0, 7200, 15), 0)))
    fired_alerts, notifications = deliver(
        down_rule, make_samples(dict.fromkeys(range(7200, 11_000, 15), 0))
    )
    assert fired_alerts == [(at(0), at(10_995))]
    assert notifications == [
        (at(10), "start"),
        *((at(10 + hour * 3600), "repeat") for hour in (1, 2, 3)),
    ]


def test_counter_rate_spans_multi_day_gap(deliver):
    rate_rule = make_rule("errors", "rate", "m", 0, threshold=1.0)
    gap_seconds = 3 * 86400
    deliver(rate_rule, make_samples({0: 0}))
    assert deliver(rate_rule, make_samples({gap_seconds: 2 * gap_seconds}))[0] == [
        (at(gap_seconds), at(gap_seconds))
    ]


def test_late_sample_in_gap_computes_rate_from_previous_tick(deliver):
    rate_rule = make_rule("errors", "rate", "m", 0, threshold=1.0)
    deliver(rate_rule, make_samples({0: 0, 15: 0, 9000: 7000, 20_000: 7000}))
    assert deliver(rate_rule, make_samples({3000: 6000}))[0] == [(at(3000), at(3000))]
    assert deliver(rate_rule, make_samples({4500: 6500}))[0] == [(at(3000), at(3000))]


def test_new_counter_does_not_rescan_old_history(deliver, monkeypatch):
    rate_rule = make_rule("errors", "rate", "m", 0, threshold=1.0)
    scanned_paths = []
    read_parquet = history.read_parquet

    def read_parquet_spy(spark, schema, folders):
        scanned_paths.extend(folders)
        return read_parquet(spark, schema, folders)

    deliver(rate_rule, make_samples({hour * 3600: hour for hour in range(12)}))
    monkeypatch.setattr(history, "read_parquet", read_parquet_spy)
    deliver(
        rate_rule,
        [
            sample | {"instance": "new"}
            for sample in make_samples({12 * 3600 + 1800: 5})
        ],
    )
    assert len(scanned_paths) == 1
