"""Alert rules: defaults for the marketplace's services, or custom rules read from files."""

from pyspark.sql import DataFrame, SparkSession

from marketloom import schemas
from marketloom.sources import json_arrays

# Targets that must be up: rule name, job pattern, seconds down before the rule fires, severity, service.
OUTAGE_RULES = [
    ("broker_silent", "broker-.*", 30, "critical", "broker"),
    ("coordinator_silent", "coordinator", 30, "critical", "coordinator"),
    ("index_silent", "search-index", 30, "critical", "search-index"),
    ("compute_master_silent", "compute-master", 60, "critical", "compute"),
    ("compute_worker_silent", "compute-worker", 60, "warning", "compute"),
    ("shop_gateway_silent", "shop-gateway", 60, "warning", "shop-gateway"),
    ("shopper_gateway_silent", "shopper-gateway", 60, "warning", "shopper-gateway"),
    ("moderator_silent", "moderator", 60, "warning", "moderator"),
]

# Broker thresholds: rule name, kind, metric, other metric, threshold, seconds before the rule fires, severity.
BROKER_LIMIT_RULES = [
    (
        "broker_disk_filling",
        "ratio",
        "broker_log_bytes",
        "broker_log_limit_bytes",
        0.85,
        300,
        "warning",
    ),
    (
        "broker_leaders_short",
        "below",
        "broker_leaders",
        "broker_partitions",
        None,
        120,
        "warning",
    ),
    (
        "broker_replicas_offline",
        "above",
        "broker_offline_replicas",
        None,
        0.0,
        60,
        "critical",
    ),
    (
        "broker_writes_failing",
        "rate",
        "broker_failed_writes_total",
        None,
        10.0,
        120,
        "warning",
    ),
    ("consumers_behind", "above", "consumer_lag_peak", None, 1000.0, 300, "warning"),
]

# Search index heap threshold, with the same fields as BROKER_LIMIT_RULES.
HEAP_LIMIT_RULE = (
    "index_heap_filling",
    "ratio",
    "index_memory_used_bytes",
    "index_memory_max_bytes",
    0.9,
    300,
    "warning",
)


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Return the default alert rules as a DataFrame."""

    def build_outage_rule(values: tuple) -> dict:
        rule = dict(
            zip(
                ("rule_name", "job_pattern", "hold_seconds", "severity", "service"),
                values,
            )
        )
        templates = {
            "summary": "{instance} is down",
            "description": f"The {rule['service']} on {{instance}} does not answer",
        }
        return {**rule, **templates, "kind": "equal", "metric": "up", "threshold": 0.0}

    def build_limit_rule(values: tuple, **labels: str) -> dict:
        rule = dict(
            zip(
                (
                    "rule_name",
                    "kind",
                    "metric",
                    "other_metric",
                    "threshold",
                    "hold_seconds",
                    "severity",
                ),
                values,
            )
        )
        templates = {
            "summary": f"{rule['metric']} is out of bounds",
            "description": "The check reads {value} on {instance}",
        }
        return {**rule, **templates, **labels}

    rules = [
        *map(build_outage_rule, OUTAGE_RULES),
        *(build_limit_rule(values, service="broker") for values in BROKER_LIMIT_RULES),
        build_limit_rule(HEAP_LIMIT_RULE, service="search-index", area="heap"),
    ]
    return spark.createDataFrame(rules, schemas.ALERT_RULES)


def load_rules(spark: SparkSession, path: str | None) -> DataFrame:
    """Load rules from a ``.parquet`` table or JSON array files, or return the defaults if no path is given."""
    if path is None:
        return build_default_rules(spark)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.ALERT_RULES).parquet(path)
    return json_arrays.read_elements(
        spark.read, path, schemas.ALERT_RULES, "place"
    ).drop("place")
