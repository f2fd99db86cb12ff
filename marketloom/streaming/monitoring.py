"""Streaming jobs for metric rollups and alerting. Late samples trigger recomputation of the affected results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions import clock
from marketloom.operators import alerts, conditions, metrics, notifications
from marketloom.operators.conditions import (
    ALERT_KEYS,
    RATE,
    RATE_WINDOW_SECONDS,
    RuleSet,
)
from marketloom.operators.joins import null_safe_join, union_all
from marketloom.operators.metrics import TICK_SECONDS
from marketloom.schemas import SERIES_KEYS, TARGET_KEYS
from marketloom.sources.stores import KeyedTable
from marketloom.streaming.history import History, Spans
from marketloom.streaming.runner import Batch, for_each_batch
from marketloom.workspace import materialize

RUN_KEY = (*ALERT_KEYS, "active_since")
RUN_COLUMNS = (
    "rule_name string, job string, instance string, area string, "
    "active_since timestamp, fired_at timestamp, last_tick timestamp"
)
TICK_COLUMNS = "metric string, job string, instance string, area string, tick timestamp, tick_value double, sampled_at timestamp"
LOOKBACK_SECONDS = 2 * RATE_WINDOW_SECONDS


def rollup_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_rollup`."""
    key_columns = "metric string, job string, instance string, area string, window_start timestamp"
    agg_columns = "samples long, min_value double, max_value double, avg_value double, latest_value double"
    return KeyedTable(
        spark, path, f"{key_columns}, {agg_columns}", [*SERIES_KEYS, "window_start"]
    )


def start_rollup(
    samples: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain five-minute aggregates for each series."""
    table = rollup_table(samples.sparkSession, path)
    window_start = clock.floor_timestamp("ts", metrics.ROLLUP_SECONDS)

    def upsert_rollups(batch_df: DataFrame, batch: Batch) -> None:
        windowed_df = metrics.deduplicate_samples(batch_df).withColumn(
            "window_start", window_start
        )
        history = History.extended(
            f"{checkpoint}/history", windowed_df, SERIES_KEYS, "window_start"
        )
        if history is None:
            return
        affected_df = history.fresh
        if batch.number:
            affected_df = metrics.deduplicate_samples(
                history.within(Spans.of(history.touched(*table.keys), table.keys))
            )
        table.upsert(metrics.downsample(affected_df), batch.number)

    return for_each_batch(samples, upsert_rollups, checkpoint, every)


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of fired alerts maintained by :func:`start_alerting`."""
    return KeyedTable(
        spark,
        path,
        f"{RUN_COLUMNS}, severity string, service string, summary string",
        RUN_KEY,
    )


def notification_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of notifications maintained by :func:`start_alerting`."""
    schema = "rule_name string, notify_at timestamp, cause string, severity string, firing_count int, instances string"
    return KeyedTable(spark, path, schema, ["rule_name", "notify_at"])


def start_alerting(
    samples: DataFrame,
    rules_df: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    notices: str | None = None,
) -> StreamingQuery:
    """Evaluate alert rules over the samples and upsert fired alerts into the table at ``path``.

    If ``notices`` is set, grouped notifications are written to a table at that path, but not sent. All alert runs,
    including pending ones, are stored with the checkpoint, so each target resumes from its earliest new sample.
    """
    spark = samples.sparkSession
    rules = RuleSet.of(rules_df)
    run_table = KeyedTable(spark, f"{checkpoint}/runs", RUN_COLUMNS, RUN_KEY)
    gap_table = KeyedTable(
        spark, f"{checkpoint}/pauses", TICK_COLUMNS, [*SERIES_KEYS, "tick"]
    )
    fired_table = alert_table(spark, path)

    def evaluate_batch(batch_df: DataFrame, batch: Batch) -> None:
        history = History.extended(
            f"{checkpoint}/history",
            metrics.align_to_ticks(batch_df),
            TARGET_KEYS,
            "tick",
        )
        if history is None:
            return
        if batch.number:
            spans = Spans.of(history.touched(*TARGET_KEYS).drop("until"), TARGET_KEYS)
            stale_runs_df = _get_runs_to_reevaluate(
                run_table.read(before=batch.number), spans
            )
            ticks_df = _get_required_ticks(
                history, spans, rules, gap_table, batch.number
            )
            runs_df = _reevaluate_runs(ticks_df, spans, stale_runs_df, rules)
            recompute_from = spans.first
        else:
            gap_table.upsert(_get_ticks_before_gaps(history.fresh, rules), batch.number)
            runs_df = alerts.aggregate_alert_runs(
                conditions.evaluate_rules(history.fresh, rules), rules
            )
            stale_runs_df = None
            recompute_from = None
        runs_df = materialize(runs_df.drop("ticks", "max_observed"))
        run_table.upsert(runs_df, batch.number, replacing=stale_runs_df)
        fired_table.upsert(
            alerts.get_fired_alerts(runs_df, rules),
            batch.number,
            replacing=stale_runs_df,
        )
        if notices:
            _update_notifications(
                notification_table(spark, notices),
                fired_table.read(),
                rules,
                recompute_from,
                batch.number,
            )

    return for_each_batch(
        samples.filter(rules.reading()), evaluate_batch, checkpoint, every
    )


def _get_runs_to_reevaluate(runs_df: DataFrame, spans: Spans) -> DataFrame:
    """Return the stored runs that end no earlier than one tick before their target's first new sample."""
    recent_df = runs_df.filter(
        F.col("last_tick")
        >= clock.add_seconds(clock.from_epoch_micros(spans.first), -TICK_SECONDS)
    )
    is_affected = F.col("last_tick") >= clock.add_seconds("since", -TICK_SECONDS)
    return materialize(
        null_safe_join(recent_df, spans.rows, TARGET_KEYS, where=is_affected)
    )


def _reevaluate_runs(
    ticks_df: DataFrame, spans: Spans, stale_runs_df: DataFrame, rules: RuleSet
) -> DataFrame:
    """Re-evaluate each target from its first new sample and merge with the unchanged prefixes of its stale runs."""
    merged_df = metrics.merge_aligned_ticks(ticks_df)
    active_df = null_safe_join(
        conditions.evaluate_rules(merged_df, rules),
        spans.rows,
        TARGET_KEYS,
        "left_semi",
        where=F.col("tick") >= F.col("since"),
    )
    prefixes_df = stale_runs_df.filter(F.col("active_since") < F.col("since")).select(
        *ALERT_KEYS,
        clock.add_seconds("since", -TICK_SECONDS).alias("tick"),
        F.col("active_since").alias("held_since"),
    )
    return alerts.aggregate_alert_runs(
        union_all([active_df.withColumn("held_since", F.col("tick")), prefixes_df]),
        rules,
        since="held_since",
    )


def _get_required_ticks(
    history: History, spans: Spans, rules: RuleSet, gap_table: KeyedTable, batch_no: int
) -> DataFrame:
    """Return recent ticks for the affected targets, plus each counter's baseline tick before its first rate window.

    A baseline older than the lookback period must precede a gap. ``gap_table``, which is updated here, stores the last
    tick before each gap, including each counter's latest tick, so older history is never scanned.
    """
    recent_df = materialize(history.within(spans, LOOKBACK_SECONDS))
    if not rules.has(RATE):
        return recent_df
    gap_ticks_df = materialize(
        null_safe_join(gap_table.read(before=batch_no), spans.rows, TARGET_KEYS)
    )
    is_before_lookback = F.col("tick") < clock.add_seconds("since", -LOOKBACK_SECONDS)
    gap_table.upsert(
        _get_ticks_before_gaps(metrics.merge_aligned_ticks(recent_df), rules),
        batch_no,
        replacing=gap_ticks_df.filter(~is_before_lookback),
    )
    baselines_df = (
        gap_ticks_df.filter(is_before_lookback)
        .groupBy(*SERIES_KEYS)
        .agg(F.max(F.struct("sampled_at", "tick_value")).alias("last"))
    )
    return union_all([recent_df, baselines_df.select(*SERIES_KEYS, "last.*")])


def _get_ticks_before_gaps(ticks_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the counter ticks that have no subsequent tick within one rate window."""
    next_tick = F.lead("tick").over(Window.partitionBy(*SERIES_KEYS).orderBy("tick"))
    counters_df = ticks_df.filter(rules.reading(RATE)).withColumn(
        "gap", clock.seconds_between("tick", next_tick)
    )
    return counters_df.filter(
        F.col("gap").isNull() | (F.col("gap") > RATE_WINDOW_SECONDS)
    ).drop("gap")


def _update_notifications(
    table: KeyedTable,
    alerts_df: DataFrame,
    rules: RuleSet,
    recompute_from: int | None,
    batch_no: int,
) -> None:
    """Rebuild notifications from ``recompute_from`` (epoch microseconds; ``None`` for all) and upsert the changes."""
    if recompute_from is None:
        table.upsert(notifications.notices(alerts_df, rules), batch_no)
        return
    cutoff_ts = clock.add_seconds(
        clock.from_epoch_micros(recompute_from), -TICK_SECONDS
    )
    is_recent = F.col("notify_at") >= clock.add_seconds(
        cutoff_ts, -notifications.REMINDER_SECONDS
    )
    is_unaffected = F.col("notify_at") <= clock.add_seconds(
        cutoff_ts, notifications.DELAY_SECONDS
    )
    existing_df = materialize(table.read(before=batch_no).filter(is_recent))
    recomputed_df = materialize(
        notifications.build_notifications_after(
            cutoff_ts, existing_df.filter(is_unaffected), alerts_df, rules
        )
    )
    table.upsert(
        recomputed_df.subtract(existing_df),
        batch_no,
        replacing=existing_df.filter(~is_unaffected).subtract(recomputed_df),
    )
