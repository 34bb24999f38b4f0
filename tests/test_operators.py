import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc

from tempolake.operators import expectations, numbering, ranking, sequences
from tempolake.sources.literal import literal_frame
from tests.helpers import at, as_multiset, largest_task_share

MAX_GAP = timedelta(minutes=30)


def generate_random_events(count):
    rng = random.Random(7)
    start = at("1969-12-30")
    step = timedelta(minutes=10)
    timestamps = [start + step * rng.randrange(600) for _ in range(count)]
    timestamps = [
        ts + timedelta(microseconds=rng.choice([0, 0, 1])) for ts in timestamps
    ]
    return sorted(
        (rng.choice([1, 1, 2]), ts, event_id) for event_id, ts in enumerate(timestamps)
    )


def get_adjacent_event_pairs(events):
    return [
        (a[2], b[2])
        for a, b in pairwise(events)
        if a[0] == b[0] and b[1] - a[1] <= MAX_GAP
    ]


def test_rule_evaluating_to_null_counts_as_failure(spark):
    df = literal_frame(spark, [(1,), (-1,), (None,)], "n INT")
    rules = {"positive": "n > 0", "present": "n IS NOT NULL"}
    assert as_multiset(expectations.expect_or_drop(df, rules)) == as_multiset([(1,)])
    assert dict(df.select("n", expectations.failed_rules(rules)).collect()) == {
        1: None,
        -1: "positive",
        None: "positive,present",
    }


def test_deduplication_drops_seen_keys_including_null(spark):
    df = literal_frame(
        spark, [(1, 1), (2, 2), (2, 1), (None, 1)], "id INT, arrival INT"
    )
    seen_keys_df = literal_frame(spark, [(1,), (1,), (None,), (3,)], "id INT")
    assert as_multiset(
        ranking.first_per_new_key(df, seen_keys_df, ["id"], ["arrival"])
    ) == as_multiset([(2, 1)])


@pytest.mark.parametrize("gaps_per_slot", [1, 4])
def test_previous_event_is_found_across_time_buckets(spark, gaps_per_slot):
    events = generate_random_events(500)
    events_df = literal_frame(spark, events, "key INT, time TIMESTAMP_NTZ, id INT")
    result_df = sequences.with_previous_event(
        events_df, "key", "time", "id", MAX_GAP, gaps_per_slot
    )
    assert as_multiset(result_df.select("previous.id", "id")) == as_multiset(
        get_adjacent_event_pairs(events)
    )


def test_events_with_same_timestamp_are_split_across_tasks_and_stay_ordered(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    burst_events = [
        (1, at("1970-01-01 12:00"), event_id) for event_id in range(1000, 51_000)
    ]
    events = sorted(generate_random_events(500) + burst_events)
    events_df = literal_frame(session, events, "key INT, time TIMESTAMP_NTZ, id INT")
    result_df = sequences.with_previous_event(
        events_df, "key", "time", "id", MAX_GAP
    ).select("previous.id", "id")
    assert as_multiset(result_df) == as_multiset(get_adjacent_event_pairs(events))
    assert largest_task_share(result_df) < 0.25


def test_incremental_sessionization_matches_single_batch(spark):
    events, expected = generate_random_events(400), []
    for key, ts, _ in events:
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= MAX_GAP:
            expected[-1][2:] = ts, expected[-1][3] + 1
        else:
            expected.append([key, ts, ts, 1])

    def to_intervals(batch):
        schema = "key INT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, n BIGINT"
        return literal_frame(spark, [(key, ts, ts, 1) for key, ts, _ in batch], schema)

    def sessionize(intervals_df):
        return sequences.merge_intervals(
            intervals_df, "key", "start", "end", MAX_GAP, ["n"]
        )

    assert as_multiset(sessionize(to_intervals(events))) == as_multiset(expected)
    first_batch_df = to_intervals(events[::2])
    second_batch_df = to_intervals(events[1::2])
    assert as_multiset(
        sessionize(sessionize(first_batch_df).union(second_batch_df))
    ) == as_multiset(expected)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = numbering.with_global_row_number(
        session.range(1000), [desc("id")], "position"
    )
    assert as_multiset(numbered_df) == as_multiset(
        (1000 - position, position) for position in range(1, 1001)
    )


def test_repeat_rows_numbers_copies_across_blocks(spark):
    repeated_df = numbering.repeat_rows(spark.range(8), col("id"), "n", block=3)
    assert as_multiset(repeated_df) == as_multiset(
        (count, n) for count in range(8) for n in range(1, count + 1)
    )
