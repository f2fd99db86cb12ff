"""Tests for consumer lag and lag alerts."""

from marketloom import schemas
from marketloom.operators import lag
from marketloom.plans import monitoring, monitoring_sql
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    make_record,
    collect_sorted_rows,
)

LAG_SCHEMA = (
    "group_id string, topic string, partition_no int, tick timestamp, offset_lag long"
)


def test_lag_tracks_end_offset_and_latest_commit(spark, either_size):
    # Offset 12 was sent first but cannot have arrived before offset 11.
    sent_at = {10: 1, 11: 20, 12: 0, 40: 61}
    records = make_df(
        spark,
        schemas.LOG,
        [make_record(offset, None, seconds) for offset, seconds in sent_at.items()],
    )
    commits = [
        (1, 5, -20),
        (3, 11, 30),
        (2, 13, 30),
        (4, -1, 31),
        (5, None, 32),
        (6, 99, 90),
    ]
    offsets = make_df(
        spark,
        schemas.CONSUMER_OFFSETS,
        [
            (seq, "g", "test", 0, offset, at(seconds))
            for seq, offset, seconds in commits
        ],
    )
    assert collect_sorted_rows(
        lag.compute_consumer_lag(records, offsets),
        "tick",
        "end_offset",
        "committed_offset",
        "offset_lag",
    ) == [
        (at(15), 11, 5, 6),
        (at(30), 13, 11, 2),
        (at(75), 41, 11, 30),
        (at(90), 41, 99, 0),
    ]


def test_alert_run_can_span_partitions_and_must_last_five_minutes(spark):
    lag_changes = [
        (0, 0, 1001),
        (0, 150, 0),
        (1, 150, 5000),
        (1, 315, 1000),
        (0, 600, 2000),
        (0, 900, 0),
        (1, 1200, 1500),
    ]
    rows = [
        ("g", "t", partition, at(seconds), offset_lag)
        for partition, seconds, offset_lag in lag_changes
    ] + [("h", "t", 0, at(1800), 0)]
    assert collect_sorted_rows(
        lag.detect_lag_alerts(make_df(spark, LAG_SCHEMA, rows))
    ) == [
        ("g", "t", at(0), at(300), at(300), 5000, False),
        ("g", "t", at(1200), at(1500), at(1800), 1500, True),
    ]


def test_empty_input_produces_no_alerts(spark):
    assert lag.detect_lag_alerts(make_df(spark, LAG_SCHEMA, [])).isEmpty()


def test_alerts_match_per_tick_reference_sql(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    assert_matches_sql(
        monitoring.consumer_lag_alerts(spark, data_dir),
        monitoring_sql.LAG_ALERTS,
        data_dir,
        unstated=(),
    )
