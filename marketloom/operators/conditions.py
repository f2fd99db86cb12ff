"""Evaluate alert rules to find the ticks at which they are breached.

Rules are rows of ``schemas.ALERT_RULES``. A rule *selects* the series of its metric whose job label fully matches
``job_pattern`` and whose area equals the rule's; null acts as a wildcard. Its ``kind`` determines the comparison:

========== ===========================================================
``equal``  value = threshold
``above``  value > threshold
``ratio``  value / value of ``other_metric`` > threshold
``below``  value < value of ``other_metric``
``rate``   increase per second over the last five minutes > threshold
========== ===========================================================
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import finite_or_null
from marketloom.operators import metrics
from marketloom.operators.joins import get_broadcast_limit, total_bytes
from marketloom.schemas import TARGET_KEYS

EQUAL, ABOVE, RATIO, BELOW, RATE = KINDS = ("equal", "above", "ratio", "below", "rate")
RATE_WINDOW_SECONDS = 5 * clock.MINUTE
ALERT_KEYS = ("rule_name", *TARGET_KEYS)


@dataclass(frozen=True)
class RuleSet:
    """Alert rules, the metrics each rule kind ``reads``, and whether the table is ``small`` enough to broadcast."""

    table: DataFrame
    reads: dict[str, set[str]]
    small: bool

    @classmethod
    def of(cls, rules: DataFrame, *kinds: str) -> "RuleSet":
        """Build a rule set from the rules of the given kinds, or from all rules if no kind is given."""
        table = (rules.filter(_is_kind(*kinds)) if kinds else rules).withColumn(
            "threshold", finite_or_null("threshold")
        )
        operand_sets = (
            F.collect_set(F.struct("kind", F.col(name).alias("metric")))
            for name in ("metric", "other_metric")
        )
        operands, size_bytes = table.agg(
            F.concat(*operand_sets), total_bytes(table)
        ).first()
        metrics_by_kind = {
            kind: {operand.metric for operand in operands if operand.kind == kind}
            - {None}
            for kind in KINDS
        }
        return cls(
            table,
            metrics_by_kind,
            size_bytes <= get_broadcast_limit(rules.sparkSession),
        )

    def has(self, *kinds: str) -> bool:
        """Return whether there is a rule of any of the given kinds."""
        return any(self.reads[kind] for kind in kinds)

    def reading(self, *kinds: str) -> Column:
        """Return a predicate matching the metrics that rules of these kinds read. Spark pushes it down to the scan."""
        return F.col("metric").isin(
            sorted({name for kind in kinds or KINDS for name in self.reads[kind]})
        )

    def ticks(self, samples: DataFrame) -> DataFrame:
        """Filter samples to the metrics these rules read and align them to ticks."""
        return metrics.align_to_ticks(samples.filter(self.reading()))

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join the given rule columns to ``df`` on ``rule_name``."""
        return df.join(
            self._joinable(self.table.select("rule_name", *columns)), "rule_name"
        )

    def operands(self) -> DataFrame:
        """Return one row per rule and ``metric`` it compares; ``is_own`` is false for its ``other_metric``."""
        id_columns = [
            "rule_name",
            "kind",
            "threshold",
            "job_pattern",
            F.col("area").alias("rule_area"),
        ]
        operands = self.table.unpivot(
            id_columns, ["metric", "other_metric"], "operand", "metric"
        )
        flagged = operands.withColumn("is_own", F.col("operand") == "metric")
        return self._joinable(flagged.filter(F.col("is_own") | _is_kind(RATIO, BELOW)))

    def _joinable(self, rules: DataFrame) -> DataFrame:
        return F.broadcast(rules) if self.small else rules


def evaluate_rules(ticks: DataFrame, rules: RuleSet) -> DataFrame:
    """Return every breach by rule, target and tick, with the ``observed`` value and any ``other_value``.

    All rule kinds share one pass over the ticks and at most one shuffle, by rule and target.
    """
    observations = compute_observations(ticks, rules)
    if rules.has(RATE):
        observations = _with_rates(
            observations.filter(_is_kind(RATE) | _breach_condition())
        )
    return observations.filter(_breach_condition()).select(
        *ALERT_KEYS, "tick", "observed", "other_value"
    )


def compute_observations(ticks: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute each rule's observed value per tick of the series it selects. For ``rate`` rules this is the raw counter.

    Ticks that do not breach an ``equal`` or ``above`` rule are filtered out before any regex matching.
    """
    is_primary_metric = F.col("is_own")
    has_two_metrics = _is_kind(RATIO, BELOW)
    anchored_pattern = F.concat(F.lit(r"\A(?:"), "job_pattern", F.lit(r")\z"))
    observations = (
        ticks.join(rules.operands(), "metric")
        .withColumns(
            {
                "observed": F.when(is_primary_metric, F.col("tick_value")),
                "other_value": F.when(~is_primary_metric, F.col("tick_value")),
            }
        )
        .filter(has_two_metrics | _is_kind(RATE) | _breach_condition())
        .filter(F.col("rule_area").isNull() | (F.col("rule_area") == F.col("area")))
        .filter(F.col("job_pattern").isNull() | F.regexp_like("job", anchored_pattern))
    )
    if not rules.has(RATIO, BELOW):
        return observations
    value = F.max("observed")
    other_value = F.max("other_value")
    observed = F.when(
        _is_kind(RATIO), finite_or_null(F.try_divide(value, other_value))
    ).otherwise(value)
    return (
        observations.repartition(*ALERT_KEYS)
        .groupBy(*ALERT_KEYS, "tick", "kind", "threshold")
        .agg(observed.alias("observed"), other_value.alias("other_value"))
    )


def forecast_capacity(ticks: DataFrame, rules: RuleSet) -> DataFrame:
    """Fit a least-squares trend per ``ratio`` rule and target, and flag those forecast above the threshold in a day."""
    # Measure time relative to the last tick, as fitting against epoch seconds would lose half the significant digits.
    relative_time = clock.seconds_between(
        F.max("tick").over(Window.partitionBy(*ALERT_KEYS)), "tick"
    )
    # Cap the mean at the max: floating-point error could push a series that equals its threshold just above it.
    mean = F.least(F.avg("observed"), F.max("observed"))
    fits = (
        compute_observations(ticks, rules)
        .filter(_is_kind(RATIO) & F.col("observed").isNotNull())
        .withColumn("time", relative_time)
        .groupBy(*ALERT_KEYS, "threshold")
        .agg(
            F.count("*").alias("ticks"),
            F.max("tick").alias("last_tick"),
            mean.alias("mean"),
            F.regr_slope("observed", "time").alias("slope"),
            F.avg("time").alias("mean_time"),
        )
    )

    def predict(horizon_seconds: int) -> Column:
        return F.col("mean") + F.col("slope") * (horizon_seconds - F.col("mean_time"))

    return fits.filter(F.col("ticks") >= 2).select(
        *ALERT_KEYS,
        "ticks",
        "last_tick",
        predict(0).alias("trend_now"),
        predict(clock.DAY).alias("trend_next_day"),
        F.coalesce(predict(clock.DAY) > F.col("threshold"), F.lit(False)).alias(
            "at_risk"
        ),
    )


def _is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def _breach_condition() -> Column:
    observed = F.col("observed")
    threshold = F.col("threshold")
    return (
        F.when(_is_kind(EQUAL), observed == threshold)
        .when(_is_kind(BELOW), observed < F.col("other_value"))
        .when(_is_kind(ABOVE, RATIO, RATE), observed > threshold)
    )


def _with_rates(observations: DataFrame) -> DataFrame:
    """Convert counters to rates: total increase over total duration of the tick intervals that end in the window.

    A decrease is treated as a counter reset, so that interval's increase is the new value.
    """
    time_window = Window.partitionBy(*ALERT_KEYS).orderBy("second")
    value = F.col("observed")
    previous_value = F.lag("observed").over(time_window)
    deltas = observations.withColumn("second", F.unix_seconds("tick")).withColumns(
        {
            "growth": F.when(value < previous_value, value).otherwise(
                value - previous_value
            ),
            "length": F.col("second") - F.lag("second").over(time_window),
        }
    )
    rate_window = time_window.rangeBetween(1 - RATE_WINDOW_SECONDS, 0)
    rates = deltas.withColumn(
        "rate", F.sum("growth").over(rate_window) / F.sum("length").over(rate_window)
    )
    return rates.withColumn(
        "observed", F.when(_is_kind(RATE), finite_or_null("rate")).otherwise(value)
    )
