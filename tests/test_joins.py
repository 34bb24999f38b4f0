from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tempolake.gold.star import plays_with_names, plays_with_versions
from tempolake.operators import joins
from tempolake.operators.joins import JoinStep
from tempolake.operators.ranking import first_per_key
from tempolake.scratch import materialize
from tempolake.sources.literal import literal_frame
from tests.helpers import as_multiset, final_plan


def star(fact_df, dim_df, key, how):
    """Star-join two tables. `how` is ignored because star joins are always left joins."""
    step = JoinStep(dim_df, "d", ["d.id"], f"f.{key} = d.{key}")
    return joins.star_join([JoinStep(fact_df, "f", ["f.*"]), step])


@pytest.fixture
def cluster(spark):
    """Return a session with many shuffle partitions and automatic broadcast joins disabled."""
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "200",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    return session


def make_skewed_tables(session, hot_key):
    """Build a fact table with a third of its rows on `hot_key`, and a deduplicated dimension."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 10_000).alias("key")
    payload = xxhash64("id").alias("payload")
    fact_df = session.range(0, 30_000, numPartitions=50).select(key, payload)
    changes_df = session.range(27_000).select((col("id") % 9000).alias("key"), "id")
    return fact_df, first_per_key(changes_df, ["key"], ["id"])


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("join", [joins.lookup, star])
def test_skewed_join_balances_partitions_and_preserves_results(cluster, join, hot_key):
    fact_df, dim_df = make_skewed_tables(cluster, hot_key)
    expected_df = fact_df.join(dim_df, "key", "left")
    joined_df = join(fact_df, dim_df, "key", "left")
    rows = joined_df.select("*", spark_partition_id()).collect()
    assert as_multiset(row[:-1] for row in rows) == as_multiset(expected_df)
    partition_sizes = Counter(row[-1] for row in rows).values()
    assert max(partition_sizes) <= 3 * median(partition_sizes)
    assert "explode" not in final_plan(joined_df)


def test_dominant_key_does_not_mask_other_hot_keys(cluster):
    row_id = col("id")
    key = (
        when(row_id < 90_000, -1)
        .when(row_id < 90_400, -2)
        .otherwise(row_id)
        .alias("key")
    )
    assert joins.hot_keys(cluster.range(100_000).select(key), col("key")) == [-1, -2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_salts_hot_keys_above_broadcast_limit(at_scale, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_HOT_ROWS", 0)
    fact_df, dim_df = make_skewed_tables(at_scale, 7)
    joined_df = joins.lookup(fact_df, dim_df, "key", how)
    assert as_multiset(joined_df) == as_multiset(fact_df.join(dim_df, "key", how))
    assert "Broadcast" not in final_plan(joined_df)


@pytest.mark.parametrize(
    "fact_key, member_key",
    [("lpad(key, 4 + pmod(payload, 2), '0')", "key"), ("struct(key)", "struct(key)")],
)
def test_skewed_join_handles_mismatched_and_struct_key_types(
    at_scale, fact_key, member_key
):
    fact_df, dim_df = make_skewed_tables(at_scale, 7)
    fact_df = fact_df.withColumn("key", F.expr(fact_key))
    dim_df = dim_df.withColumn("key", F.expr(member_key))
    assert as_multiset(joins.lookup(fact_df, dim_df, "key")) == as_multiset(
        fact_df.join(dim_df, "key")
    )


def test_fact_filter_is_pushed_down_to_every_scan(at_scale):
    fact_df, dim_df = make_skewed_tables(at_scale, 7)
    joined_df = star(materialize(fact_df), dim_df, "key", "left").filter("payload > 5")
    scans = [line for line in final_plan(joined_df).splitlines() if "FileScan" in line]
    assert scans and all(
        "> 5)" in scan or "GreaterThan(payload,5)" in scan for scan in scans
    )


@pytest.mark.parametrize(
    "condition",
    ["f.at BETWEEN d.low AND d.high", "d.low <= f.at AND f.at < d.high AND d.id > 2"],
)
@pytest.mark.parametrize("scale", ["{}", "date_add(DATE '2020-01-01', INT({}))"])
def test_range_join_on_large_table_uses_binning(at_scale, condition, scale):
    def build_columns(**expressions):
        return [
            F.expr(scale.format(expr)).alias(name) for name, expr in expressions.items()
        ]

    fact_df = at_scale.range(3000).select(*build_columns(at="nullif(id - 20, 7)"))
    bounds = build_columns(
        low="nullif(id * 5, 50)", high="if(id = 300, 999999, id * 5 + id % 9 - 1)"
    )
    ranges_df = at_scale.range(500).select("id", *bounds)
    steps = [
        JoinStep(fact_df, "f", ["f.at"]),
        JoinStep(ranges_df, "d", ["d.id"], condition),
    ]
    expected_df = fact_df.alias("f").join(
        ranges_df.alias("d"), F.expr(condition), "left"
    )
    assert as_multiset(joins.star_join(steps)) == as_multiset(
        expected_df.select("at", "id")
    )
    assert "NestedLoop" not in final_plan(joins.star_join(steps))


@pytest.mark.parametrize(
    "condition", ["f.key < d.key", "f.key = d.key OR f.payload = d.id"]
)
def test_large_table_join_requires_equality_or_bounded_range(at_scale, condition):
    fact_df, dim_df = make_skewed_tables(at_scale, 7)
    with pytest.raises(ValueError, match="needs an equality or a two-sided range"):
        joins.star_join(
            [JoinStep(fact_df, "f"), JoinStep(dim_df, "d", ["d.id"], condition)]
        )


def test_small_dimension_is_broadcast_without_salting(spark):
    plan = final_plan(joins.lookup(*make_skewed_tables(spark, 7), "key"))
    assert "BroadcastHashJoin" in plan and "explode" not in plan


def test_null_keys_match_only_in_null_safe_join(any_session):
    left_df = literal_frame(any_session, [(1,), (2,), (None,)], "id INT")
    right_df = literal_frame(
        any_session, [(1, "a"), (1, "a"), (None, "n")], "id INT, name STRING"
    )
    assert as_multiset(
        joins.null_safe_join(left_df, right_df, ["id"], "left_semi")
    ) == as_multiset([(1,), (None,)])
    assert as_multiset(joins.lookup(left_df, right_df, "id")) == as_multiset(
        [(1, "a"), (1, "a")]
    )
    assert as_multiset(
        joins.lookup(left_df, right_df, "id", "left_anti")
    ) == as_multiset([(2,), (None,)])
    flagged_df = joins.with_membership_flag(left_df, right_df, "id", "known")
    assert as_multiset(flagged_df) == as_multiset(
        [(1, True), (2, False), (None, False)]
    )


def test_star_join_supports_range_conditions_and_earlier_aliases(any_session):
    fact_df = literal_frame(any_session, [(5,), (50,)], "amount INT")
    ranges_df = literal_frame(
        any_session, [(0, 10, 1)], "low INT, high INT, label_id INT"
    )
    labels_df = literal_frame(any_session, [(1, "small")], "label_id INT, label STRING")
    steps = [
        JoinStep(fact_df, "f", ["f.amount"]),
        JoinStep(ranges_df, "b", condition="f.amount BETWEEN b.low AND b.high"),
        JoinStep(
            labels_df, "l", ["upper(l.label) AS label"], "b.label_id = l.label_id"
        ),
    ]
    assert as_multiset(joins.star_join(steps)) == as_multiset(
        [(5, "SMALL"), (50, None)]
    )
    with pytest.raises(ValueError, match="needs a condition"):
        joins.star_join([steps[0], JoinStep(ranges_df, "b")])


@pytest.mark.parametrize("chain", [plays_with_names, plays_with_versions])
def test_hot_key_detection_does_not_execute_upstream_joins(
    at_scale, monkeypatch, chain
):
    original_hot_keys, plans = joins.hot_keys, []

    def hot_keys_spy(df, key):
        plans.append(final_plan(df))
        return original_hot_keys(df, key)

    monkeypatch.setattr(joins, "hot_keys", hot_keys_spy)
    ids_df = at_scale.range(90)
    validity_cols = ["0 AS __START_AT", "int(NULL) AS __END_AT"]
    play_cols = ["id AS stream_id", "id AS stream_timestamp", "30 AS listen_duration"]
    user_cols = ["'a' AS user_name", "'b' AS country", "'c' AS subscription_type"]
    track_cols = ["'d' AS track_name", "1 AS artist_id", "60 AS duration_sec"]
    joined_df = chain(
        ids_df.selectExpr(*play_cols, "id % 3 AS user_id", "least(id, 50) AS track_id"),
        ids_df.selectExpr("id AS user_id", *user_cols, *validity_cols),
        ids_df.selectExpr("id AS track_id", *track_cols, *validity_cols),
    )
    assert joined_df.dropna().count() == 90
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
